"""Recency, frequency and monetary (RFM) metrics per customer, and the scores and segments derived from them."""

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr, lit, struct

from tillroll.functions import clock, scoring
from tillroll.operators import buckets
from tillroll.runtime.checkpoints import materialize, materialize_observing
from tillroll.settings import ScoringSettings
from tillroll.sources.schemas import CUSTOMERS_SCHEMA, LOG_FEATURES, RFM_METRICS

DEFAULT_LEVELS = ScoringSettings.levels

# The only clean line columns needed to compute the RFM metrics.
RFM_INPUT_COLUMNS = ("customer_id", "invoice", "invoice_date", "total_price")


class RfmMetrics(NamedTuple):
    """A materialized table with one row per customer, plus its row count for planning downstream steps."""

    table: DataFrame
    rows: int


def compute_order_totals(lines: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate lines to one row per customer and invoice with a ``line_count``, preserving the RFM metrics."""
    return lines.groupBy("customer_id", "invoice", *extra_keys).agg(
        F.max("invoice_date").alias("invoice_date"),
        F.sum("total_price").alias("total_price"),
        count("*").alias("line_count"),
    )


def compute_customer_totals(lines: DataFrame) -> DataFrame:
    """Compute each customer's ``last_purchase``, ``frequency`` (distinct invoices) and ``monetary`` (exact spend).

    Spark aggregates by customer and invoice first, so high-volume customers do not cause skew.
    """
    return lines.groupBy("customer_id").agg(*customer_total_aggregates())


def customer_total_aggregates() -> list[Column]:
    """Return the aggregates used by ``compute_customer_totals``, so callers can add others in the same pass."""
    return [
        F.max("invoice_date").alias("last_purchase"),
        count_distinct("invoice").alias("frequency"),
        F.sum("total_price").alias("monetary"),
    ]


def recency(reference_date: Column) -> Column:
    """Return whole days from ``last_purchase`` to the reference date; negative if the purchase is later."""
    return clock.whole_days_between(col("last_purchase"), reference_date)


def compute_metrics_from_totals(
    totals: DataFrame, analysis_date: datetime | None = None
) -> RfmMetrics:
    """Add ``recency`` relative to the analysis date, which defaults to 24 hours after the latest purchase overall."""
    materialized, observed = materialize_observing(
        totals, rows=count(lit(1)), latest=F.max("last_purchase").cast("string")
    )
    latest_purchase = clock.timestamp_ntz_lit(
        observed.latest or clock.PLACEHOLDER_TIMESTAMP
    )
    reference_date = (
        clock.timestamp_ntz_lit(analysis_date)
        if analysis_date
        else latest_purchase + clock.day_interval(1)
    )
    return RfmMetrics(
        materialized.withColumn("recency", recency(reference_date)), observed.rows
    )


def compute_customer_metrics(
    lines: DataFrame, analysis_date: datetime | None = None
) -> RfmMetrics:
    """Aggregate clean lines to one row per customer. Lines after the analysis date are still included."""
    return compute_metrics_from_totals(compute_customer_totals(lines), analysis_date)


def compute_metrics_before_and_after(
    history: DataFrame, new_lines: DataFrame
) -> tuple[RfmMetrics, RfmMetrics]:
    """Compute the metrics before and after adding ``new_lines``, in a single pass over the history."""
    flagged_history = history.select(*RFM_INPUT_COLUMNS, lit(True).alias("is_earlier"))
    lines = flagged_history.unionByName(
        new_lines.select(*RFM_INPUT_COLUMNS), allowMissingColumns=True
    )
    orders = lines.groupBy("customer_id", "invoice").agg(
        expr("max(invoice_date) FILTER (WHERE is_earlier)").alias("before_date"),
        expr("sum(total_price) FILTER (WHERE is_earlier)").alias("before_total"),
        F.max("invoice_date").alias("after_date"),
        F.sum("total_price").alias("after_total"),
    )

    def aggregate_totals(prefix: str) -> Column:
        return struct(
            F.max(f"{prefix}_date").alias("last_purchase"),
            count(f"{prefix}_total").alias("frequency"),
            F.sum(f"{prefix}_total").alias("monetary"),
        ).alias(prefix)

    totals = materialize(
        orders.groupBy("customer_id").agg(
            aggregate_totals("before"), aggregate_totals("after")
        )
    )
    before_totals = totals.filter(col("before.frequency") > 0).select(
        "customer_id", "before.*"
    )
    return compute_metrics_from_totals(before_totals), compute_metrics_from_totals(
        totals.select("customer_id", "after.*")
    )


def with_scores(
    customers: DataFrame,
    bucket_fn: Callable[[str], Column],
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Add the five score columns and ``segment``, using ``bucket_fn`` to bucket each metric. Low recency scores high."""
    r = col("r_score")
    f = col("f_score")
    m = col("m_score")
    scores = {
        "r_score": levels + 1 - bucket_fn("recency"),
        "f_score": bucket_fn("frequency"),
        "m_score": bucket_fn("monetary"),
    }
    return (
        customers.withColumns(scores)
        .withColumns(
            {"rfm_score": scoring.rfm_code(r, f, m), "fm_score": scoring.fm_score(f, m)}
        )
        .withColumn("segment", scoring.segment_name(r, col("fm_score")))
    )


def compute_score_boundaries(
    metrics: RfmMetrics, levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Compute the score boundaries for each metric; see ``buckets.compute_boundary_table``."""
    return buckets.compute_boundary_table(
        metrics.table, RFM_METRICS, levels, group_rows=metrics.rows
    )


def score(metrics: RfmMetrics, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Score and segment customers by their exact rank among all customers."""
    boundaries = buckets.Cuts.collect(compute_score_boundaries(metrics, levels))
    return with_scores(metrics.table, boundaries.bucket_by_rank, levels)


def score_within_group(
    customers: DataFrame,
    group_col: str,
    group_rows: int | None = None,
    levels: int = DEFAULT_LEVELS,
) -> DataFrame:
    """Score and segment customers by their exact rank within a group, such as a country or a month."""
    with_boundaries, boundaries = buckets.attach_group_boundaries(
        customers, RFM_METRICS, levels, group_col, group_rows
    )
    return with_scores(with_boundaries, boundaries.bucket_by_rank, levels).drop("_cuts")


def score_by_approx_quantiles(
    customers: DataFrame, levels: int = DEFAULT_LEVELS
) -> DataFrame:
    """Score and segment customers using approximate quantiles; equal values get equal scores."""
    bucket_columns = buckets.approx_bucket_columns(customers, RFM_METRICS, levels)
    return with_scores(customers, lambda measure: bucket_columns[measure], levels)


def with_log_features(customers: DataFrame) -> DataFrame:
    """Clip negative spend to zero and add log-transformed metrics for clustering."""
    log_columns = {
        name: scoring.log_transform(col(measure))
        for name, measure in zip(LOG_FEATURES, RFM_METRICS)
    }
    return customers.withColumn(
        "monetary", scoring.clip_at_zero(col("monetary"))
    ).withColumns(log_columns)


def segment_customers(
    lines: DataFrame, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Build the customer table (metrics, scores, segment and log features) from clean lines."""
    scored = score(
        compute_customer_metrics(lines, settings.analysis_date), settings.levels
    )
    return with_log_features(scored).select(CUSTOMERS_SCHEMA.names)
