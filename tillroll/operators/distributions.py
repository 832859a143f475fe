"""Distribution statistics for customer recency, frequency and spend.

Spark's exact ``percentile`` collects all distinct values in one task. Exact quantiles here use the
``order_statistics`` module instead, which selects only the two values adjacent to each quantile.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    floor,
    inline,
    kurtosis,
    least,
    lit,
    map_from_entries,
    percentile_approx,
    sequence,
    signum,
    skewness,
    stddev_samp,
    struct,
    try_element_at,
    when,
)

from tillroll.functions.arithmetic import mean, percent_of_total, rounded_ratio
from tillroll.functions.scoring import log_transform
from tillroll.operators import buckets
from tillroll.operators.order_statistics import select_values_at_positions
from tillroll.operators.ranking import VALUE_SORT_COLUMNS, to_sortable_values, with_rank
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.tables import create_small_table

_QUARTILES = 4


def compute_exact_quantiles(
    customers_df: DataFrame,
    measures: Sequence[str],
    percentiles: Sequence[int],
    rows: int | None = None,
) -> DataFrame:
    """Compute ``p<percentile>`` for each ``metric`` that has values, linearly interpolated and unrounded."""
    positions, quantiles = [], []
    for percentile in percentiles:
        scaled_position_sql = f"{percentile} * (group_size - 1)"
        lower_slot = len(positions)
        upper_slot = len(positions) + 1
        positions += [
            f"{scaled_position_sql} DIV 100",
            f"({scaled_position_sql} + 99) DIV 100",
        ]
        remainder_sql = f"{scaled_position_sql} % 100"
        weight_sql = f"CASE slot WHEN {lower_slot} THEN 100 - {remainder_sql} WHEN {upper_slot} THEN {remainder_sql} END"
        quantiles.append(expr(f"sum(value * {weight_sql}) / 100 AS p{percentile}"))
    order_stats_df = select_values_at_positions(
        customers_df, measures, positions, group_rows=rows
    )
    return order_stats_df.groupBy(col("measure").alias("metric")).agg(*quantiles)


def describe_measures(
    customers_df: DataFrame,
    measures: Sequence[str] = RFM_METRICS,
    rows: int | None = None,
) -> DataFrame:
    """Compute each measure's count, mean, sample stddev, min, max and exact quartiles to two decimal places."""
    moments_df = (
        _unpivot_measures(customers_df, measures)
        .groupBy("metric")
        .agg(
            count("*").alias("n"),
            F.sum("value").alias("total"),
            stddev_samp("value").alias("deviation"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    quartiles_df = compute_exact_quantiles(customers_df, measures, (25, 50, 75), rows)
    metric_names_df = create_small_table(
        customers_df.sparkSession, [(name,) for name in measures], "metric string"
    )
    # Safe to broadcast: all three tables have at most one row per measure.
    stats_df = metric_names_df.join(
        broadcast(moments_df.join(quartiles_df, "metric")), "metric", "left"
    )
    return stats_df.select(
        "metric",
        coalesce("n", lit(0)).alias("value_count"),
        (signum("total") * rounded_ratio(F.abs("total"), col("n"), 2)).alias(
            "mean_value"
        ),
        # Round off floating-point noise first so that half-even rounding detects exact ties.
        bround(F.round("deviation", 9), 2).alias("std_value"),
        *(
            bround(name, 2).alias(name)
            for name in ("min_value", "p25", "p50", "p75", "max_value")
        ),
    )


def summarize(customers_df: DataFrame, rows: int | None = None) -> DataFrame:
    """Return one row with customer and segment counts and the mean and exact median of each measure."""
    medians_df = compute_exact_quantiles(customers_df, RFM_METRICS, (50,), rows)
    median_by_measure = medians_df.select(
        map_from_entries(collect_list(struct("metric", "p50")))
    ).scalar()
    summary_df = customers_df.agg(
        count("*").alias("customers"),
        count_distinct("segment").alias("segments"),
        *(mean(measure).alias(f"{measure}_mean") for measure in RFM_METRICS),
    )
    stat_cols = [
        (f"{measure}_mean", col("medians")[measure].alias(f"{measure}_median"))
        for measure in RFM_METRICS
    ]
    return summary_df.withColumn("medians", median_by_measure).select(
        "customers", "segments", *itertools.chain(*stat_cols)
    )


def compute_approx_quantiles(
    customers_df: DataFrame,
    percentiles: Sequence[int] = (20, 25, 40, 50, 60, 75, 80),
    measures: Sequence[str] = RFM_METRICS,
) -> DataFrame:
    """Estimate quantiles in one pass with a mergeable sketch. Each estimate is a value present in the data."""
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = percentile_approx(
        col("value").cast("double"), probabilities, buckets.SKETCH_ACCURACY
    )
    return (
        _unpivot_measures(customers_df, measures)
        .groupBy("metric")
        .agg(
            count("*").alias("value_count"),
            estimates.alias("estimate"),
            lit(list(percentiles)).alias("pct"),
        )
        .select("metric", "value_count", inline(arrays_zip("pct", "estimate")))
        .select("metric", "pct", "value_count", "estimate")
    )


def compute_histograms(
    customers_df: DataFrame, measures: Sequence[str] = RFM_METRICS, bins: int = 50
) -> DataFrame:
    """Count customers per equal-width bin, including empty bins. The last bin includes its upper edge."""
    values_df = _unpivot_measures(customers_df, measures).withColumn(
        "value", col("value").cast("decimal(38,4)")
    )
    padding = when(F.min("value") == F.max("value"), expr("0.5BD")).otherwise(0)
    ranges_df = values_df.groupBy("metric").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") - F.min("value") + 2 * padding).alias("span"),
    )
    # Integer division of decimals assigns values that lie exactly on an edge to the correct bin.
    bin_no = least(expr(f"(value - low) * {bins} DIV span") + 1, lit(bins)).cast("int")
    counts_df = (
        values_df.join(broadcast(ranges_df), "metric")
        .groupBy("metric", "low", "span", bin_no.alias("bin_no"))
        .count()
        .groupBy("metric", "low", "span")
        .agg(map_from_entries(collect_list(struct("bin_no", "count"))).alias("counts"))
    )

    def compute_bin_edge(edge_index: Column) -> Column:
        return (col("low") * bins + col("span") * edge_index).cast("double") / bins

    return counts_df.withColumn("bin_no", explode(sequence(lit(1), lit(bins)))).select(
        "metric",
        "bin_no",
        compute_bin_edge(col("bin_no") - 1).alias("bin_start"),
        compute_bin_edge(col("bin_no")).alias("bin_end"),
        coalesce(try_element_at("counts", "bin_no"), lit(0)).alias("customers"),
    )


def compute_skewness_and_kurtosis(
    customers_df: DataFrame, measures: Sequence[str] = RFM_METRICS
) -> DataFrame:
    """Compute each measure's skewness and excess kurtosis, before and after the clustering log transform."""
    value = col("value").cast("double")
    return (
        _unpivot_measures(customers_df, measures)
        .groupBy("metric")
        .agg(
            skewness(value).alias("skewness"),
            skewness(log_transform(value)).alias("log_skewness"),
            kurtosis(value).alias("excess_kurtosis"),
            kurtosis(log_transform(value)).alias("log_excess_kurtosis"),
        )
    )


def revenue_concentration(customers_df: DataFrame) -> DataFrame:
    """Compute revenue and cumulative revenue share per customer percentile, ranked by descending spend."""
    spend_df = customers_df.select(
        "customer_id", "monetary", (-col("monetary")).alias("highest_first")
    )
    ranked_df = with_rank(
        to_sortable_values(spend_df, ["highest_first"], keep=["monetary"]),
        VALUE_SORT_COLUMNS,
    )
    percentiles_df = ranked_df.groupBy(
        expr("int((100 * rank - 1) DIV group_size + 1) AS top_pct")
    ).agg(
        count("*").alias("customers"),
        F.min("monetary").alias("least_spend"),
        F.sum("monetary").alias("revenue"),
    )
    shares_df = percentiles_df.withColumn("revenue_pct", percent_of_total("revenue"))
    return shares_df.withColumn(
        "cumulative_pct", F.sum("revenue_pct").over(Window.orderBy("top_pct"))
    )


def score_drift(
    earlier_df: DataFrame, later_df: DataFrame, thresholds: buckets.Cuts
) -> DataFrame:
    """Compare the share of customers per bucket between two snapshots, using fixed thresholds.

    ``moved_pct`` is the total variation distance: the share of customers that would have to change bucket to
    restore a measure's earlier distribution. As it grows, scores based on these thresholds become less comparable.
    """
    bucket_cols = [
        thresholds.bucket_by_value(measure).alias(measure) for measure in RFM_METRICS
    ]
    earlier_buckets_df = earlier_df.select(lit(False).alias("is_later"), *bucket_cols)
    later_buckets_df = later_df.select(lit(True).alias("is_later"), *bucket_cols)
    abs_diff = F.abs(col("later_pct") - col("earlier_pct"))
    return (
        earlier_buckets_df.unionByName(later_buckets_df)
        .unpivot("is_later", list(RFM_METRICS), "metric", "bucket_no")
        .dropna()
        .groupBy("metric", "bucket_no")
        .agg(
            count_if(~col("is_later")).alias("earlier"),
            count_if("is_later").alias("later"),
        )
        .withColumns(
            {
                f"{period}_pct": percent_of_total(period, "metric")
                for period in ("earlier", "later")
            }
        )
        .withColumn("moved_pct", F.sum(abs_diff).over(Window.partitionBy("metric")) / 2)
        .drop("earlier", "later")
    )


def score_matrix(scored_df: DataFrame, levels: int = 5) -> DataFrame:
    """Cross-tabulate customers by recency score (rows) and frequency-monetary score (columns)."""
    return _cross_tabulate(scored_df, "r_score", "fm_score", levels)


def quartile_matrix(customers_df: DataFrame, rows: int | None = None) -> DataFrame:
    """Cross-tabulate unscored customers by quartile: recency and spend by value, tie-heavy frequency by rank."""
    boundaries = buckets.compute_exact_boundaries(
        customers_df, RFM_METRICS, _QUARTILES, rows
    )
    quartiles_df = customers_df.select(
        (_QUARTILES + 1 - boundaries.bucket_by_value("recency")).alias("r_quartile"),
        floor(
            (
                boundaries.bucket_by_rank("frequency")
                + boundaries.bucket_by_value("monetary")
            )
            / 2
        ).alias("fm"),
    )
    return _cross_tabulate(quartiles_df, "r_quartile", "fm", _QUARTILES)


def _cross_tabulate(
    customers_df: DataFrame, row_col: str, pivot_col: str, levels: int
) -> DataFrame:
    count_cols = [
        count_if(col(pivot_col) == level).alias(f"fm_{level}")
        for level in range(1, levels + 1)
    ]
    return (
        customers_df.filter(col(row_col).isNotNull()).groupBy(row_col).agg(*count_cols)
    )


def _unpivot_measures(customers_df: DataFrame, measures: Sequence[str]) -> DataFrame:
    return customers_df.unpivot([], list(measures), "metric", "value").filter(
        col("value").isNotNull()
    )
