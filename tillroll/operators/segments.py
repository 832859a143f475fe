"""Reports by segment, or by any other grouping column of the customer table, such as a cluster.

Each report aggregates first, so the windows for percentages and ranks process only one row per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    desc,
    inline,
    lit,
    row_number,
    sqrt,
    stddev_samp,
    struct,
    var_pop,
    when,
)

from tillroll.functions import clock
from tillroll.functions.arithmetic import mean, percent_of_total, ratio, rounded_ratio
from tillroll.operators import rfm
from tillroll.operators.joins import LookupTable, join_lookup
from tillroll.sources.schemas import RFM_METRICS, require_columns

# Default display values for segments with no catalog entry.
CATALOG_DEFAULTS = {
    "recommendation": "No recommendation",
    "color": "#6C63FF",
    "icon": "👤",
}
DEFAULT_ACTION = "No action available."


def with_catalog(customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the description, recommendation, colour and icon of each row's segment."""
    return join_lookup(customers, catalog, "segment", "left").fillna(CATALOG_DEFAULTS)


def with_recommended_action(customers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add the ``recommended_action`` of each row's segment."""
    actions = catalog.select(
        "segment", col("recommendation").alias("recommended_action")
    )
    return join_lookup(customers, actions, "segment", "left").fillna(
        {"recommended_action": DEFAULT_ACTION}
    )


def compute_group_profiles(
    customers: DataFrame, group_col: str, *partition_cols: str
) -> DataFrame:
    """Compute the mean RFM metrics, customer count and percentage for each group, such as a segment or a cluster."""
    means = [mean(measure).alias(f"avg_{measure}") for measure in RFM_METRICS]
    profiles = customers.groupBy(*partition_cols, group_col).agg(
        *means, F.count("*").alias("customers")
    )
    return profiles.withColumn("pct", percent_of_total("customers", *partition_cols))


def unpivot_profiles(profiles: DataFrame, *keys: str) -> DataFrame:
    """Unpivot ``compute_group_profiles`` output to one row per group and metric, for radar charts."""
    means = [col(f"avg_{measure}").alias(measure) for measure in RFM_METRICS]
    return profiles.unpivot(list(keys), means, "metric", "metric_value")


def segment_distribution(customers: DataFrame, group_col: str = "segment") -> DataFrame:
    """Compute each group's customer count, percentage (to one decimal place) and rank by size."""
    total_customers = F.sum("customers").over(Window.partitionBy())
    group_counts = customers.groupBy(group_col).agg(F.count("*").alias("customers"))
    return group_counts.withColumns(
        {
            "pct": rounded_ratio(100 * col("customers"), total_customers, 1),
            "place": row_number().over(Window.orderBy(desc("customers"), group_col)),
        }
    )


def build_segment_summary(
    customers: DataFrame, catalog: DataFrame, group_col: str = "segment"
) -> DataFrame:
    """Return each group's profile with the catalog recommendation for the segment of the same name."""
    return _with_recommendation(
        compute_group_profiles(customers, group_col),
        catalog,
        group_col,
        CATALOG_DEFAULTS["recommendation"],
    )


def marketing_actions(
    customers: DataFrame, catalog: DataFrame, group_col: str = "segment"
) -> DataFrame:
    """Return the recommended action for each non-empty group, ranked by customer count."""
    return _with_recommendation(
        segment_distribution(customers, group_col), catalog, group_col, DEFAULT_ACTION
    ).select(
        col(group_col).alias("segment_name"),
        col("customers").alias("customer_count"),
        col("recommendation").alias("recommended_action"),
        "place",
    )


def segment_revenue(customers: DataFrame, group_col: str = "segment") -> DataFrame:
    """Compute each group's revenue and its percentage of the total."""
    revenue = customers.groupBy(group_col).agg(F.sum("monetary").alias("revenue"))
    return revenue.withColumn("revenue_pct", percent_of_total("revenue"))


def group_report(
    customers: DataFrame, catalog: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Report size, revenue, mean metrics, mean z-scores and recommendation for each of several grouping columns.

    Customers with a null grouping value are excluded from that grouping and its percentages, but still count toward
    the z-score mean and standard deviation. High-cardinality columns are safe: only one row of totals is collected.
    """
    require_columns(customers, [*group_cols, *RFM_METRICS], "the customer table")
    labels = {name: col(f"`{name}`").cast("string") for name in group_cols}
    metric_stats = [
        array(mean(name), when(F.min(name) != F.max(name), stddev_samp(name)))
        for name in RFM_METRICS
    ]
    totals = [
        array(
            F.count(label),
            F.sum(when(label.isNotNull(), col("monetary"))).cast("double"),
        )
        for label in labels.values()
    ]
    metric_stats, totals = customers.agg(array(*metric_stats), array(*totals)).first()

    def build_group_struct(name: str, grouping_totals: Sequence[float]) -> Column:
        totals_col = lit(grouping_totals).cast("array<double>").alias("totals")
        return struct(
            lit(name).alias("grouped_by"), labels[name].alias("group_name"), totals_col
        )

    def mean_zscore(
        measure: str, overall_mean: float | None, stddev: float | None
    ) -> Column:
        return (mean(measure) - overall_mean) / stddev if stddev else mean(measure) * 0

    exploded = customers.select(
        inline(array(*map(build_group_struct, labels, totals))), *RFM_METRICS
    )
    groups = (
        exploded.filter(col("group_name").isNotNull())
        .groupBy("grouped_by", "group_name")
        .agg(
            F.count("*").alias("customers"),
            (100 * ratio(F.count("*"), F.max(col("totals")[0]))).alias("pct"),
            F.sum("monetary").alias("revenue"),
            (100 * ratio(F.sum("monetary"), F.max(col("totals")[1]))).alias(
                "revenue_pct"
            ),
            *(mean(measure).alias(f"avg_{measure}") for measure in RFM_METRICS),
            *(
                mean_zscore(measure, *stats).alias(f"mean_{measure}_z")
                for measure, stats in zip(RFM_METRICS, metric_stats)
            ),
        )
    )
    return _with_recommendation(
        groups, catalog, "group_name", CATALOG_DEFAULTS["recommendation"]
    )


def compute_segment_zscores(
    customers: DataFrame, group_col: str = "segment"
) -> DataFrame:
    """Compute each group's mean z-score per metric, using the overall mean and sample standard deviation.

    The overall statistics are pooled from the per-group moments, so only one pass is needed.
    """
    moments = (
        customers.unpivot(group_col, list(RFM_METRICS), "metric", "value")
        .groupBy(group_col, "metric")
        .agg(
            F.count("value").alias("n"),
            mean("value").alias("mean"),
            var_pop("value").alias("variance"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    metric_window = Window.partitionBy("metric")

    def weighted_sum(value: Column) -> Column:
        return F.sum(col("n") * value).over(metric_window)

    offset = col("offset")
    centred = moments.withColumn(
        "offset", col("mean") - ratio(weighted_sum(col("mean")), weighted_sum(lit(1)))
    )
    stddev = sqrt(
        ratio(weighted_sum(col("variance") + offset * offset), weighted_sum(lit(1)) - 1)
    )
    is_constant = F.min("low").over(metric_window) == F.max("high").over(metric_window)
    mean_zscore = when(offset.isNotNull() & is_constant, 0.0).otherwise(
        ratio(offset, stddev)
    )
    return centred.select(group_col, "metric", mean_zscore.alias("mean_z"))


def compute_monthly_orders(lines: DataFrame) -> DataFrame:
    """Compute order totals by ``month_start``; an invoice whose lines span months gets one row per month."""
    return rfm.compute_order_totals(
        lines, clock.month_start(col("invoice_date")).alias("month_start")
    )


def segment_monthly_revenue(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate customers, orders and revenue by month and current segment from dated ``compute_monthly_orders`` rows."""
    monthly_totals = (
        _build_segment_lookup(customers)
        .join_to(orders.filter(col("month_start").isNotNull()), "customer_id")
        .groupBy("month_start", "segment")
        .agg(
            count_distinct("customer_id").alias("customers"),
            count_distinct("invoice").alias("orders"),
            F.sum("total_price").alias("revenue"),
        )
    )
    return monthly_totals.withColumns(
        {
            "avg_order_value": ratio(col("revenue"), col("orders")),
            "revenue_pct": percent_of_total("revenue", "month_start"),
        }
    )


def aggregate_product_purchases(lines: DataFrame) -> DataFrame:
    """Sum ``units`` and ``revenue`` per customer and product."""
    return (
        lines.filter(col("stock_code").isNotNull())
        .groupBy("customer_id", "stock_code")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
    )


def segment_top_products(
    lines: DataFrame, customers: DataFrame, count: int = 10
) -> DataFrame:
    """Return the products with the most buyers in each segment."""
    products = (
        _build_segment_lookup(customers)
        .join_to(aggregate_product_purchases(lines), "customer_id", skewed_like=lines)
        .groupBy("segment", "stock_code")
        .agg(
            F.count("*").alias("buyers"),
            F.sum("units").alias("units"),
            F.sum("revenue").alias("revenue"),
        )
    )
    # Spark applies the limit within each task before the shuffle, so no task receives all the rows of a large segment.
    popularity_window = Window.partitionBy("segment").orderBy(
        desc("buyers"), desc("revenue"), "stock_code"
    )
    top_products = products.withColumn(
        "place", row_number().over(popularity_window)
    ).filter(col("place") <= count)
    return top_products.select(
        "segment", "place", "stock_code", "buyers", "units", "revenue"
    )


def _with_recommendation(
    report: DataFrame, catalog: DataFrame, group_col: str, default: str
) -> DataFrame:
    recommendations = catalog.select(col("segment").alias("_name"), "recommendation")
    joined = report.join(
        recommendations, col(group_col).cast("string") == col("_name"), "left"
    )
    return joined.drop("_name").fillna({"recommendation": default})


def _build_segment_lookup(customers: DataFrame) -> LookupTable:
    return LookupTable(customers.select("customer_id", "segment"))
