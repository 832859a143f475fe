"""Exact order statistics: select the customers at given ranks without a full sort.

Large tables use Floyd-Rivest selection (1975). A sample provides a pivot on either side of each target
position, one pass counts the values between pivots, and only the ranges that contain a target position are
ranked. An unrepresentative sample makes a range larger but cannot change the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tillroll.operators.joins import LookupTable, join_lookup
from tillroll.operators.ranking import (
    VALUE_SORT_COLUMNS,
    find_common_type,
    to_sortable_values,
    with_rank,
)
from tillroll.runtime import limits

_MAX_SAMPLE_FRACTION = 0.05


def select_values_at_positions(
    customers_df: DataFrame,
    measures: Sequence[str],
    positions: Sequence[str],
    group_cols: Sequence[str] = (),
    passthrough_cols: Sequence[str] = (),
    group_rows: int | None = None,
) -> DataFrame:
    """Return the ``value`` and ``customer_id`` at each position per group and ``measure``, breaking ties by ID.

    Each position is a SQL expression for a zero-based index in terms of ``group_size``, the non-null value count.
    ``slot`` is a row's index into ``positions``. ``group_rows`` is a known upper bound on the size of a group.
    """
    max_group_rows = customers_df.count() if group_rows is None else group_rows
    max_window_rows = limits.MAX_WINDOW_ROWS.of(customers_df.sparkSession)
    partition_cols = [*group_cols, "measure"]
    values_df = to_sortable_values(
        customers_df, measures, [*group_cols, *passthrough_cols]
    )
    if max_group_rows <= max_window_rows:
        ranked_df = with_rank(
            values_df, VALUE_SORT_COLUMNS, partition_cols, max_group_rows
        )
    else:
        is_sampled = F.abs(xxhash64("customer_id") / 2.0**63) < min(
            _MAX_SAMPLE_FRACTION, max_window_rows / max_group_rows
        )
        sample_df = with_rank(
            values_df.filter(is_sampled),
            VALUE_SORT_COLUMNS,
            partition_cols,
            max_window_rows,
        )
        ranked_df = _rank_target_ranges(
            _with_range_id(values_df, sample_df, partition_cols, positions), positions
        )

    positions_sql = ", ".join(positions)
    value = coalesce(
        "long_value", col("rough_value").cast(find_common_type(customers_df, measures))
    )
    return (
        ranked_df.filter(f"rank - 1 IN ({positions_sql})")
        .selectExpr("*", f"posexplode(array({positions_sql})) AS (slot, position)")
        .filter("position = rank - 1")
        .select(
            *partition_cols,
            "group_size",
            "slot",
            value.alias("value"),
            "customer_id",
            *passthrough_cols,
        )
    )


def _with_range_id(
    values_df: DataFrame,
    sample_df: DataFrame,
    partition_cols: list[str],
    positions: Sequence[str],
) -> DataFrame:
    """Add ``ranking``, a null-safe join key, and ``stretch``, the range ID (number of pivots below the row)."""
    # A quantile's rank in a sample of n has a standard deviation of at most sqrt(n) / 2; use a 4-sigma margin.
    margin_sql = "bigint(2 * sqrt(group_size))"
    pivot_positions = [
        f"({position}) {sign} {margin_sql}" for position in positions for sign in "-+"
    ]
    join_key = struct(partition_cols).alias("ranking")
    sort_key = struct(*VALUE_SORT_COLUMNS).alias("place")
    pivots_df = (
        sample_df.filter(f"rank - 1 IN ({', '.join(pivot_positions)})")
        .groupBy(join_key)
        .agg(sort_array(collect_list(sort_key)).alias("fences"))
    )
    bucketed_df = join_lookup(
        values_df.select("*", join_key, sort_key), pivots_df, "ranking", "left"
    ).withColumn("stretch", lit(0))
    # Use binary search: one comparison per pivot can generate a method too large for the JVM to compile.
    for step in (2**bit for bit in reversed(range(len(pivot_positions).bit_length()))):
        range_id_sql = (
            f"stretch + if(get(fences, stretch + {step - 1}) < place, {step}, 0)"
        )
        bucketed_df = bucketed_df.withColumn("stretch", expr(range_id_sql))
    return bucketed_df.select(*values_df.columns, "ranking", "stretch")


def _rank_target_ranges(values_df: DataFrame, positions: Sequence[str]) -> DataFrame:
    """Return the rows in ranges that contain a target position, with their rank in the full group."""
    group_window = Window.partitionBy("ranking")
    range_keys = ["ranking", "stretch"]
    count_cols = {
        "skipped": F.sum("count").over(group_window.orderBy("stretch")) - col("count"),
        "group_size": F.sum("count").over(group_window),
    }
    contains_target_sql = " OR ".join(
        f"({position}) - skipped BETWEEN 0 AND count - 1" for position in positions
    )
    target_ranges_df = (
        values_df.groupBy(range_keys)
        .count()
        .withColumns(count_cols)
        .filter(contains_target_sql)
    )
    range_lookup = LookupTable(
        target_ranges_df.withColumnRenamed("group_size", "ranking_size")
    )
    max_range_rows = range_lookup.table.agg(F.max("count")).first()[0]
    ranked_df = with_rank(
        range_lookup.join_to(values_df, range_keys),
        VALUE_SORT_COLUMNS,
        range_keys,
        max_range_rows or 0,
    )
    return ranked_df.withColumns(
        {"rank": col("rank") + col("skipped"), "group_size": col("ranking_size")}
    )
