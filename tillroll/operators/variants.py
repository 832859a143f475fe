"""Alternative segmentations: per country, net of returns, or with duplicate lines removed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from tillroll.functions import scoring
from tillroll.operators import buckets, rfm
from tillroll.runtime.checkpoints import materialize
from tillroll.sources.schemas import RFM_METRICS


def get_primary_countries(lines: DataFrame) -> DataFrame:
    """Return each customer's most frequent country by line count, breaking ties by code point order."""
    counts = (
        lines.filter(col("country").isNotNull())
        .groupBy("customer_id", "country")
        .count()
    )
    most_frequent = F.min(struct(-col("count"), "country"))
    return counts.groupBy("customer_id").agg(most_frequent["country"].alias("country"))


def segments_within_country(lines: DataFrame) -> DataFrame:
    """Score customers within their primary country, returning ``local_segment`` alongside ``global_segment``."""
    metrics = rfm.compute_customer_metrics(lines)
    global_segments = rfm.score(metrics).select(
        "customer_id", *RFM_METRICS, col("segment").alias("global_segment")
    )
    with_country = materialize(
        global_segments.join(get_primary_countries(lines), "customer_id", "left")
    )
    local_scores = rfm.score_within_group(
        with_country, "country", metrics.rows
    ).withColumnRenamed("segment", "local_segment")
    return local_scores.select(
        "customer_id",
        "country",
        "r_score",
        "f_score",
        "m_score",
        "local_segment",
        "global_segment",
    )


def score_net_of_returns(lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute spend and segment before and after subtracting credit notes. Net spend is ranked even if negative."""
    return_totals = returns.groupBy("customer_id").agg(
        F.sum("total_price").alias("returned")
    )
    totals = (
        rfm.compute_customer_totals(lines)
        .join(return_totals, "customer_id", "left")
        .withColumn("returned", coalesce("returned", lit(0)))
        .withColumn("net", col("monetary") - col("returned"))
    )
    net_monetary = scoring.clip_at_zero(col("net"))
    return _score_with_alternative_spend(
        rfm.compute_metrics_from_totals(totals), "net", "net_segment"
    ).select(
        "customer_id",
        col("monetary").alias("gross_monetary"),
        "returned",
        net_monetary.alias("net_monetary"),
        scoring.log_transform(net_monetary).alias("net_monetary_log"),
        col("segment").alias("gross_segment"),
        "net_segment",
    )


def repeated_lines_impact(lines: DataFrame) -> DataFrame:
    """Return the customers whose spend or segment changes when lines are deduplicated on all columns."""
    line_counts = lines.groupBy(lines.columns).count()
    totals = (
        line_counts.withColumns(
            {
                "price_once": col("total_price"),
                "total_price": col("total_price") * col("count"),
            }
        )
        .groupBy("customer_id")
        .agg(
            *rfm.customer_total_aggregates(),
            F.sum("price_once").alias("monetary_once"),
            F.sum(col("count") - 1).alias("extra_lines"),
        )
    )
    scored = _score_with_alternative_spend(
        rfm.compute_metrics_from_totals(totals), "monetary_once", "segment_once"
    )
    # Materialize so the filter compares the two stored segment columns instead of recomputing them.
    comparison = materialize(
        scored.select(
            "customer_id",
            "extra_lines",
            "monetary",
            "monetary_once",
            "segment",
            "segment_once",
        )
    )
    return comparison.filter(
        (col("extra_lines") > 0) | (col("segment") != col("segment_once"))
    )


def _score_with_alternative_spend(
    metrics: rfm.RfmMetrics, alt_spend_col: str, alt_segment_col: str
) -> DataFrame:
    """Add the standard scores plus a second segment based on an alternative spend column, sharing a single sort."""
    boundaries = buckets.compute_exact_boundaries(
        metrics.table, [*RFM_METRICS, alt_spend_col], rfm.DEFAULT_LEVELS, metrics.rows
    )
    alt_fm_score = scoring.fm_score(
        col("f_score"), boundaries.bucket_by_rank(alt_spend_col)
    )
    return (
        rfm.with_scores(metrics.table, boundaries.bucket_by_rank)
        .withColumn("other_fm", alt_fm_score)
        .withColumn(
            alt_segment_col, scoring.segment_name(col("r_score"), col("other_fm"))
        )
    )
