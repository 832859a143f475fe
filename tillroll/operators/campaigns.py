"""Segment-based campaigns: audience selection, stratified sampling, A/B test assignment and lift measurement."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
)

from tillroll.functions import clock, parsing
from tillroll.functions.arithmetic import ratio
from tillroll.functions.scoring import VALUABLE_LAPSED_SEGMENTS
from tillroll.operators import segments
from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import with_rank
from tillroll.sources.schemas import RFM_METRICS

TREATMENT, CONTROL = "treatment", "control"
UNSCORED_SEGMENT = "Unscored"


def winback_audience(
    lines: DataFrame, customers: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Rank high-value lapsed customers by spend, adding each one's recommended action and top product by spend."""
    lapsed = customers.filter(col("segment").isin(*VALUABLE_LAPSED_SEGMENTS)).select(
        "customer_id",
        "segment",
        "recency",
        "monetary",
        (-col("monetary")).alias("highest_first"),
    )
    audience = with_rank(lapsed, ["highest_first", "customer_id"])
    audience_lines = join_lookup(
        lines, audience.select("customer_id"), "customer_id", "semi"
    )
    top_products = (
        segments.aggregate_product_purchases(audience_lines)
        .groupBy("customer_id")
        .agg(
            F.min(struct(-col("revenue"), "stock_code"))["stock_code"].alias(
                "top_stock_code"
            )
        )
    )
    return (
        segments.with_recommended_action(
            audience.join(top_products, "customer_id", "left"), catalog
        )
        .withColumnRenamed("rank", "place")
        .select(
            "customer_id",
            "segment",
            "recency",
            "monetary",
            "recommended_action",
            "top_stock_code",
            "place",
        )
    )


def sample_segments(
    customers: DataFrame, sample_size: int = 200, seed: int = 42
) -> DataFrame:
    """Sample up to ``sample_size`` customers per segment; ``weight`` is the number of customers each represents."""
    # Spark applies the limit within each task before the shuffle, so no task receives an entire segment.
    sample_window = Window.partitionBy("segment").orderBy(
        _seeded_customer_hash("sample", seed), "customer_id"
    )
    sampled = customers.withColumn("draw", row_number().over(sample_window)).filter(
        col("draw") <= sample_size
    )
    weights = customers.groupBy("segment").agg(
        greatest(count("*") / sample_size, lit(1.0)).alias("weight")
    )
    return sampled.join(weights, "segment").select(
        "customer_id", *RFM_METRICS, "segment", "weight"
    )


def assign_test_arms(
    customers: DataFrame, seed: int = 42, row_count: int | None = None
) -> DataFrame:
    """Randomly split each segment into control and treatment halves; any extra customer goes to treatment."""
    hashed = customers.select(
        "customer_id", "segment", _seeded_customer_hash("arm", seed).alias("lot")
    )
    ranked = with_rank(hashed, ["lot", "customer_id"], ["segment"], row_count)
    arm = when(2 * col("rank") <= col("group_size"), CONTROL).otherwise(TREATMENT)
    return ranked.select("customer_id", "segment", arm.alias("arm"))


def get_first_enrolments(contacts: DataFrame) -> DataFrame:
    """Return the earliest valid enrolment per campaign and customer, with ``enrolled_at`` and ``arm``."""
    valid_contacts = contacts.filter(
        col("arm").isin(TREATMENT, CONTROL)
        & parsing.is_valid_customer_id(col("customer_id"))
    )
    return (
        valid_contacts.groupBy(
            "campaign", parsing.to_customer_id(col("customer_id")).alias("customer_id")
        )
        .agg(F.min(struct("enrolled_at", "contact_id", "arm")).alias("first"))
        .select("campaign", "customer_id", "first.enrolled_at", "first.arm")
    )


def campaign_lift(
    contacts: DataFrame,
    purchases: DataFrame,
    customers: DataFrame,
    window_days: int = 30,
) -> DataFrame:
    """Compute each arm's conversion rate and spend per enrolment, and the absolute lift, by campaign and segment."""
    sales = purchases.groupBy("customer_id", "invoice_date").agg(
        F.sum("total_price").alias("amount")
    )
    enrolments = get_first_enrolments(contacts)
    elapsed = col("invoice_date") - col("enrolled_at")
    conversions = (
        join_lookup(sales, enrolments, "customer_id")
        .filter(
            (elapsed >= clock.day_interval(0))
            & (elapsed < clock.day_interval(window_days))
        )
        .groupBy("campaign", "customer_id")
        .agg(F.sum("amount").alias("spend"))
    )
    outcomes = (
        enrolments.join(conversions, ["campaign", "customer_id"], "left")
        .join(customers.select("customer_id", "segment"), "customer_id", "left")
        .fillna({"segment": UNSCORED_SEGMENT})
    )
    metrics = {arm: _arm_aggregates(arm) for arm in (TREATMENT, CONTROL)}
    return outcomes.groupBy("campaign", "segment").agg(
        *(
            metrics[arm][name].alias(f"{arm}_{name}")
            for name in ("size", "rate", "spend")
            for arm in metrics
        ),
        *(
            (metrics[TREATMENT][name] - metrics[CONTROL][name]).alias(f"{name}_lift")
            for name in ("rate", "spend")
        ),
    )


def _arm_aggregates(arm: str) -> dict[str, Column]:
    size = count_if(col("arm") == arm)
    spend = when(col("arm") == arm, col("spend"))
    return {
        "size": size,
        "rate": ratio(count(spend), size),
        "spend": ratio(coalesce(F.sum(spend), lit(0)), size),
    }


def _seeded_customer_hash(salt: str, seed: int) -> Column:
    """Return a deterministic pseudo-random value per customer, so reruns and task retries give the same result."""
    return xxhash64(lit(salt), lit(seed), "customer_id")
