"""Ratio and percentage expressions. Division by zero returns null."""

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, try_mod


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since decimal division would limit the result to six decimal places."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean(column: str) -> Column:
    """Aggregate a column to its mean, using the exact sum so the result does not depend on row order."""
    return ratio(F.sum(column), count(column))


def percent_of_total(column: str, *partition_cols: str) -> Column:
    """Return each row's percentage of the column total within ``partition_cols``.

    Use only on small report tables: each window partition is processed by a single task.
    """
    return 100 * ratio(
        col(column), F.sum(column).over(Window.partitionBy(*partition_cols))
    )


def rounded_ratio(numerator: Column, denominator: Column, places: int) -> Column:
    """Divide a non-negative amount by a count, rounding the exact quotient half to even.

    The rounding direction comes from the remainder, which avoids double rounding.
    """
    scaled = numerator.cast("decimal(38,4)") * 10**places
    remainder = try_mod(scaled, denominator)
    quotient = try_divide(scaled - remainder, denominator)
    should_round_up = (2 * remainder > denominator) | (
        (2 * remainder == denominator) & (quotient % 2 == 1)
    )
    return ((quotient + should_round_up.cast("int")) / 10**places).cast("double")
