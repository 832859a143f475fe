"""Queries for customer RFM metrics, scoring and lookups."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import buckets, distributions, ranking, rfm, search
from tillroll.queries.common import (
    cast_decimals_to_double,
    load_metrics,
    load_metrics_before_and_after_feed,
    load_purchases,
    load_scored_customers,
)
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.shop import ShopTables

SPEND_TIERS = ("platinum", "gold", "silver", "bronze")


def rfm_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value."""
    return cast_decimals_to_double(
        load_metrics(spark, data_dir).table.select("customer_id", *RFM_METRICS)
    )


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's R, F and M scores (1 to 5), combined RFM code and FM score."""
    scored_df = load_scored_customers(spark, data_dir)
    return scored_df.select(
        "customer_id", "r_score", "f_score", "m_score", "rfm_score", "fm_score"
    )


def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign scores and segments using approximate quintiles, which avoids a sort."""
    scored_df = rfm.score_by_approx_quantiles(load_metrics(spark, data_dir).table)
    return cast_decimals_to_double(
        scored_df.select(
            "customer_id",
            *RFM_METRICS,
            "r_score",
            "f_score",
            "m_score",
            "fm_score",
            "segment"
        )
    )


def ordinal_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's ascending and descending ordinal ranks by frequency and monetary value."""
    metrics_df, row_count = load_metrics(spark, data_dir)
    return ranking.compute_ordinal_ranks(
        metrics_df, ["frequency", "monetary"], row_count
    )


def rank_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket customers into four spend tiers of nearly equal size."""
    metrics_df, row_count = load_metrics(spark, data_dir)
    spend_df = metrics_df.select("customer_id", "monetary")
    return cast_decimals_to_double(
        buckets.with_tiers(
            spend_df, "monetary", SPEND_TIERS, ascending=False, rows=row_count
        )
    )


def value_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's quartile for each RFM metric, keeping ties in the same quartile."""
    metrics_df, row_count = load_metrics(spark, data_dir)
    return buckets.with_value_buckets(metrics_df, RFM_METRICS, 4, row_count).drop(
        "last_purchase", *RFM_METRICS
    )


def describe_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return descriptive statistics for each RFM metric."""
    metrics_df, row_count = load_metrics(spark, data_dir)
    return cast_decimals_to_double(
        distributions.describe_measures(metrics_df, rows=row_count)
    )


def approx_rfm_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate quartile and quintile boundaries for each RFM metric."""
    return distributions.compute_approx_quantiles(load_metrics(spark, data_dir).table)


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer and segment counts, and the mean and median of each RFM metric."""
    metrics = load_metrics(spark, data_dir)
    return cast_decimals_to_double(
        distributions.summarize(rfm.score(metrics), metrics.rows)
    )


def rfm_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers in 50 equal-width bins for each RFM metric."""
    return distributions.compute_histograms(load_metrics(spark, data_dir).table)


def measure_skewness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the skewness of each RFM metric before and after a log transform."""
    return distributions.compute_skewness_and_kurtosis(
        load_metrics(spark, data_dir).table
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative revenue share of the top 1, 2, ... 100 percent of customers."""
    return cast_decimals_to_double(
        distributions.revenue_concentration(load_metrics(spark, data_dir).table)
    )


def score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score drift after applying the feed, using the historical score thresholds."""
    metrics_before, metrics_after = load_metrics_before_and_after_feed(spark, data_dir)
    thresholds = buckets.Cuts.collect(rfm.compute_score_boundaries(metrics_before))
    return distributions.score_drift(
        metrics_before.table, metrics_after.table, thresholds
    )


def score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate customers by recency score and FM score."""
    return distributions.score_matrix(load_scored_customers(spark, data_dir))


def quartile_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate unscored customers by recency quartile and frequency-monetary quartile."""
    return distributions.quartile_matrix(*load_metrics(spark, data_dir))


def customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of each customer lookup request."""
    requests_df = ShopTables(spark, data_dir).lookup_requests
    return cast_decimals_to_double(
        search.look_up_customers(requests_df, load_scored_customers(spark, data_dir))
    )


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest invoice lines for each customer in the lookup requests."""
    return cast_decimals_to_double(
        search.get_recent_lines(
            ShopTables(spark, data_dir).lookup_requests, load_purchases(spark, data_dir)
        )
    )
