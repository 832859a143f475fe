"""Volume and data quality profiling of invoice lines, before and after cleaning."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bround,
    coalesce,
    col,
    count_distinct,
    count_if,
    date_format,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from tillroll.functions import clock
from tillroll.functions.arithmetic import ratio, rounded_ratio
from tillroll.functions.parsing import nan_to_null
from tillroll.operators import cleaning
from tillroll.runtime.checkpoints import materialize

# Cleaning steps in order, each mapped to the rejection reason of the rows it drops.
_FUNNEL_STEPS = {
    "start": None,
    "parse_dates": None,
    "drop_anonymous": "anonymous",
    "cast_customer_id": None,
    "drop_cancellations": "cancelled",
    "keep_positive": "not_positive",
    "add_line_total": None,
}

_DISTINCT_COUNT_COLUMNS = {
    "customers": "customer_id",
    "invoices": "invoice",
    "countries": "country",
}

# 2^14 registers give a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def dataset_overview(raw: DataFrame) -> DataFrame:
    """Return one row with size, date range and exact distinct counts. A metric is null if its column is missing."""
    missing_columns = {
        name: column
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
        if column not in raw.columns
    }
    expected_columns = ["invoice_date", *_DISTINCT_COUNT_COLUMNS.values()]
    lines = raw.withColumns(
        {
            name: lit(None).cast("string")
            for name in expected_columns
            if name not in raw.columns
        }
    )
    lines = cleaning.parse_dates(lines).withColumn(
        "customer_id", _nan_to_null(lines.schema["customer_id"])
    )
    return compute_sales_stats(lines.withColumn("total_price", lit(0))).select(
        col("lines").alias("row_count"),
        lit(len(raw.columns)).alias("column_count"),
        "first_date",
        "last_date",
        *(
            lit(None).cast("bigint").alias(name) if name in missing_columns else name
            for name in _DISTINCT_COUNT_COLUMNS
        ),
    )


def compute_approx_overview(raw: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct counts per month, for undated lines, and overall (``'all'``).

    Only fixed-size HyperLogLog sketches are shuffled, and the overall row is merged from the monthly ones.
    """
    values = {
        name: _nan_to_null(raw.schema[column])
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    }
    # Hash first so the sketch accepts doubles and counts empty strings, which it would otherwise skip.
    hashes = [
        when(value.isNotNull(), xxhash64(value)).alias(name)
        for name, value in values.items()
    ]
    periods = (
        cleaning.parse_dates(raw)
        .select(clock.month_start(col("invoice_date")).alias("period_name"), *hashes)
        .groupBy("period_name")
        .agg(
            F.count("*").alias("row_count"),
            *(hll_sketch_agg(name, _HLL_LG_CONFIG_K).alias(name) for name in values),
        )
        .withColumn(
            "period_name",
            coalesce(date_format("period_name", "yyyy-MM"), lit("undated")),
        )
    )
    overall = periods.agg(
        lit("all").alias("period_name"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in values),
    )
    estimates = [hll_sketch_estimate(name).alias(name) for name in values]
    return periods.unionByName(overall).select("period_name", "row_count", *estimates)


@dataclass(frozen=True)
class LineTally:
    """Row counts (``lines``) and per-column null counts, grouped by country and rejection reason.

    Built in a single scan of the raw lines. All three reports are derived from this small aggregate.
    """

    counts: DataFrame
    schema: StructType

    @classmethod
    def of(cls, raw: DataFrame) -> "LineTally":
        can_clean = set(cleaning.REQUIRED_COLUMNS) <= set(raw.columns)
        reason = cleaning.rejection_reason() if can_clean else lit(None).cast("string")
        return cls(
            materialize(
                _count_rows_and_nulls(raw, col("country"), reason.alias("reason"))
            ),
            raw.schema,
        )

    def null_profile(self) -> DataFrame:
        return _build_null_profile(self.counts, self.schema)

    def top_countries(self, count: int = 10) -> DataFrame:
        return _get_top_countries(self.counts, count)

    def cleaning_funnel(self) -> DataFrame:
        return _build_cleaning_funnel(self.counts)


def null_profile(df: DataFrame) -> DataFrame:
    """Return each column's data type and count of null or NaN values, in a single scan."""
    return _build_null_profile(_count_rows_and_nulls(df), df.schema)


def top_countries(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the countries with the most lines."""
    return _get_top_countries(lines.withColumn("lines", lit(1)), count)


def cleaning_funnel(raw: DataFrame) -> DataFrame:
    """Count the lines remaining after each cleaning step, in a single scan."""
    return _build_cleaning_funnel(
        raw.select(cleaning.rejection_reason().alias("reason"), lit(1).alias("lines"))
    )


def build_order_rollup(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per customer, invoice and country, preserving the customer metrics."""
    return lines.groupBy(*_DISTINCT_COUNT_COLUMNS.values()).agg(
        F.count("*").alias("lines"),
        F.min("invoice_date").alias("first_date"),
        F.max("invoice_date").alias("invoice_date"),
        F.sum("total_price").alias("total_price"),
    )


def compute_sales_stats_from_orders(orders: DataFrame) -> DataFrame:
    """Compute the same statistics as ``compute_sales_stats`` from the output of ``build_order_rollup``."""
    return orders.agg(
        _sum_or_zero(col("lines")).alias("lines"),
        F.min("first_date").alias("first_date"),
        F.max("invoice_date").alias("last_date"),
        _sum_or_zero(col("total_price")).alias("revenue"),
        *(
            count_distinct(column).alias(name)
            for name, column in _DISTINCT_COUNT_COLUMNS.items()
        ),
    )


def compute_sales_stats(lines: DataFrame) -> DataFrame:
    """Aggregate clean lines into one row of statistics, used by the cleaning summary and the headline KPIs."""
    # Three distinct counts make Spark copy each input row four times, so lines are rolled up to orders first.
    return compute_sales_stats_from_orders(build_order_rollup(lines))


def build_cleaning_summary(raw_rows: Column, sales_stats: DataFrame) -> DataFrame:
    """Build a one-row data quality summary comparing the raw row count with ``compute_sales_stats`` output."""
    rows_removed = col("raw_rows") - col("lines")
    return sales_stats.withColumn("raw_rows", raw_rows).select(
        "raw_rows",
        col("lines").alias("clean_rows"),
        rows_removed.alias("rows_removed"),
        rounded_ratio(100 * rows_removed, col("raw_rows"), 2).alias("removal_pct"),
        *_DISTINCT_COUNT_COLUMNS,
        "first_date",
        "last_date",
        bround("revenue", 2).alias("total_revenue"),
        rounded_ratio(col("revenue"), col("invoices"), 2).alias("avg_order_value"),
    )


def compute_headline_kpis(sales_stats: DataFrame) -> DataFrame:
    """Compute the dashboard's headline KPIs from the output of ``compute_sales_stats``."""
    return sales_stats.select(
        "customers",
        "revenue",
        ratio(col("revenue"), col("invoices")).alias("avg_order_value"),
        "countries",
        date_format(col("first_date").cast("date"), "MMM yyyy").alias("first_month"),
        date_format(col("last_date").cast("date"), "MMM yyyy").alias("last_month"),
    )


def compute_average_order_value(lines: DataFrame) -> DataFrame:
    """Compute the mean invoice total, along with the fallback value derivable from the customer table alone.

    The two differ because an invoice shared by several customers counts toward each customer's frequency.
    """
    invoices = (
        lines.groupBy("invoice", "customer_id")
        .agg(F.sum("total_price").alias("total"))
        .groupBy("invoice")
        .agg(F.sum("total").alias("total"), F.count("*").alias("buyers"))
    )
    return invoices.agg(
        F.count("*").alias("order_count"),
        ratio(F.sum("total"), F.count("*")).alias("avg_order_value"),
        coalesce(F.sum("buyers"), lit(0)).alias("customer_order_count"),
        ratio(F.sum("total"), F.sum("buyers")).alias("fallback_order_value"),
    )


def _count_rows_and_nulls(df: DataFrame, *keys: Column) -> DataFrame:
    null_counts = [
        count_if(_nan_to_null(field).isNull()).alias(f"missing_{i}")
        for i, field in enumerate(df.schema)
    ]
    return df.groupBy(*keys).agg(F.count("*").alias("lines"), *null_counts)


def _build_null_profile(counts: DataFrame, schema: StructType) -> DataFrame:
    profiles = [
        struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            _sum_or_zero(col(f"missing_{i}")).alias("null_count"),
        )
        for i, field in enumerate(schema)
    ]
    return (
        counts.agg(
            _sum_or_zero(col("lines")).alias("rows"), array(*profiles).alias("profiles")
        )
        .select(inline("profiles"), "rows")
        .withColumn("null_pct", rounded_ratio(100 * col("null_count"), col("rows"), 2))
        .withColumn("has_nulls", col("null_count") > 0)
        .drop("rows")
    )


def _get_top_countries(counts: DataFrame, count: int) -> DataFrame:
    sort_keys = [desc("line_count"), "country"]
    country_counts = (
        counts.filter(col("country").isNotNull())
        .groupBy("country")
        .agg(F.sum("lines").alias("line_count"))
    )
    rank = row_number().over(Window.orderBy(*sort_keys))
    return (
        country_counts.orderBy(*sort_keys)
        .limit(count)
        .select(rank.alias("place"), "country", "line_count")
    )


def _build_cleaning_funnel(counts: DataFrame) -> DataFrame:
    steps = []
    rows_left = _sum_or_zero(col("lines"))
    for step_no, (name, reason) in enumerate(_FUNNEL_STEPS.items()):
        rows_dropped = _sum_or_zero(when(col("reason") == reason, col("lines")))
        rows_left -= rows_dropped
        step_columns = lit(step_no).alias("step_no"), lit(name).alias("step_name")
        steps.append(
            struct(
                *step_columns,
                rows_left.alias("rows_left"),
                rows_dropped.alias("rows_dropped"),
            )
        )
    return counts.agg(array(*steps).alias("steps")).select(inline("steps"))


def _sum_or_zero(value: Column) -> Column:
    return coalesce(F.sum(value), lit(0))


def _nan_to_null(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    return (
        nan_to_null(value)
        if isinstance(field.dataType, DoubleType | FloatType)
        else value
    )
