"""Exact ranking for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType

from tillroll.operators.joins import join_lookup
from tillroll.runtime import limits
from tillroll.runtime.checkpoints import materialize

# Sorts the output of ``to_sortable_values`` by exact value, then customer id, both ascending.
VALUE_SORT_COLUMNS = ("rough_value", "long_value", "customer_id")

# Numbers with up to this many significant digits stay distinct as doubles.
_DOUBLE_DIGITS = 15


def with_rank(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    group_rows: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank``, ascending by ``order_by`` within each group, and ``group_size``.

    ``order_by`` must uniquely identify rows within a group. ``group_rows`` is a known upper bound on group
    size; a whole group is ranked in a single task only if that bound is within the window row limit.
    """
    if (
        not group_by
        or group_rows is None
        or group_rows > limits.MAX_WINDOW_ROWS.of(df.sparkSession)
    ):
        return _rank_by_range_partition(df, order_by, group_by)
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "rank": row_number().over(window).cast("bigint"),
            "group_size": count("*").over(unbounded_window),
        }
    )


def _rank_by_range_partition(
    df: DataFrame, order_by: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """Range-partition and sort, number each partition's rows, then offset by the group's rows in earlier partitions.

    Range bounds are sampled, so the numbered rows are materialized: counts and ranks must come from
    the same partitioning, even after an executor is lost.
    """
    numbered = materialize(
        df.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = numbered.groupBy(*group_by, "_range").agg(
        count("*").alias("rows"), F.min("_serial").alias("first")
    )

    # These windows process only one row per group and partition. The struct key makes the join null-safe.
    group_window = Window.partitionBy(*group_by)
    join_key = struct(*group_by, "_range").alias("_run")
    rows_before = F.sum("rows").over(group_window.orderBy("_range")) - col("rows")
    offsets = partition_stats.select(
        join_key,
        (rows_before + 1 - col("first")).alias("_shift"),
        F.sum("rows").over(group_window).alias("group_size"),
    )
    return join_lookup(numbered.select("*", join_key), offsets, "_run").select(
        *df.columns, (col("_serial") + col("_shift")).alias("rank"), "group_size"
    )


def to_sortable_values(
    customers: DataFrame, measures: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per customer and non-null ``measure``, sortable by ``VALUE_SORT_COLUMNS``.

    Wide decimals are slow to sort, so values are cast to double. The exact value is kept as well only
    where the cast could lose precision.
    """
    common_type = find_common_type(customers, measures)
    precision_limit = 10 ** (
        _DOUBLE_DIGITS
        - (common_type.scale if isinstance(common_type, DecimalType) else 0)
    )
    structs_sql = ", ".join(
        f"struct('{name}' AS measure, double({name}) AS rough_value, "
        f"if(abs(double({name})) >= {precision_limit}, CAST({name} AS {common_type.simpleString()}), NULL) AS long_value)"
        for name in measures
    )
    values = customers.selectExpr(*keep, "customer_id", f"inline(array({structs_sql}))")
    return values.filter("rough_value IS NOT NULL")


def find_common_type(customers: DataFrame, measures: Sequence[str]) -> DataType:
    """Return the common data type that all the measure columns can be widened to."""
    return customers.select(coalesce(*measures)).schema[0].dataType


def compute_ordinal_ranks(
    customers: DataFrame, measures: Sequence[str], group_rows: int | None = None
) -> DataFrame:
    """Compute ``<measure>_rank_asc`` and ``<measure>_rank_desc`` per customer; both break ties by ascending id."""
    sort_keys = {
        f"{measure}_rank_{direction}": value
        for measure in measures
        for direction, value in (("asc", col(measure)), ("desc", -col(measure)))
    }
    values = to_sortable_values(customers.withColumns(sort_keys), list(sort_keys))
    ranked = with_rank(values, VALUE_SORT_COLUMNS, ["measure"], group_rows)
    return ranked.groupBy("customer_id").agg(
        *(
            F.max(when(col("measure") == name, col("rank"))).alias(name)
            for name in sort_keys
        )
    )
