"""Queries for segment membership, revenue, trends and alternative scoring rules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, history, rfm, segments, variants
from tillroll.plans import snapshots
from tillroll.queries.common import (
    cast_decimals_to_double,
    load_purchases,
    load_scored_customers,
)
from tillroll.runtime.checkpoints import materialize, new_scratch_folder
from tillroll.sources.shop import ShopTables

MIGRATION_PERIOD = (datetime(2024, 7, 1), datetime(2025, 1, 1))


def segment_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each customer with the catalog attributes of their segment."""
    customers_df = load_scored_customers(spark, data_dir).select(
        "customer_id", "segment"
    )
    enriched_df = segments.with_catalog(
        customers_df, ShopTables(spark, data_dir).segment_catalog
    )
    return enriched_df.select(
        *customers_df.columns, "description", "recommendation", "color", "icon"
    )


def segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and share of each segment."""
    return segments.segment_distribution(load_scored_customers(spark, data_dir))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's customer count, purchase metrics and recommended action."""
    return segments.build_segment_summary(
        load_scored_customers(spark, data_dir),
        ShopTables(spark, data_dir).segment_catalog,
    )


def marketing_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommended action for each segment, largest audience first."""
    catalog_df = ShopTables(spark, data_dir).segment_catalog
    return segments.marketing_actions(
        load_scored_customers(spark, data_dir), catalog_df
    )


def segment_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's share of total revenue."""
    return cast_decimals_to_double(
        segments.segment_revenue(load_scored_customers(spark, data_dir))
    )


def segment_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's z-score for each RFM metric, relative to the overall customer mean."""
    return segments.compute_segment_zscores(load_scored_customers(spark, data_dir))


def segment_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly revenue, orders and buyers by current segment."""
    orders_df = materialize(
        segments.compute_monthly_orders(load_purchases(spark, data_dir))
    )
    return cast_decimals_to_double(
        segments.segment_monthly_revenue(
            orders_df, rfm.score(rfm.compute_customer_metrics(orders_df))
        )
    )


def segment_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular products in each segment."""
    lines_df = load_purchases(spark, data_dir)
    return cast_decimals_to_double(
        segments.segment_top_products(lines_df, load_scored_customers(spark, data_dir))
    )


def segment_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer transitions between segments in the second half of 2024."""
    return history.segment_migration(load_purchases(spark, data_dir), *MIGRATION_PERIOD)


def monthly_segment_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill per-customer snapshots and return month-end segment sizes."""
    snapshots_df = snapshots.backfill_snapshots(
        load_purchases(spark, data_dir), new_scratch_folder(spark, "snapshots")
    )
    return cast_decimals_to_double(history.segment_trend(snapshots_df))


def segment_history_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's segment history as validity intervals (SCD Type 2)."""
    timeline = history.build_monthly_timeline(load_purchases(spark, data_dir))
    snapshots_df = timeline.month_end_snapshots(timeline.months)
    return snapshots.save_segment_history(
        snapshots_df, new_scratch_folder(spark, "history")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each first-purchase cohort."""
    return cast_decimals_to_double(
        history.cohort_retention(load_purchases(spark, data_dir))
    )


def segments_within_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers relative to others in the same country."""
    return variants.segments_within_country(load_purchases(spark, data_dir))


def net_of_returns_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spend and segments net of returns (credit notes)."""
    returns_df = cleaning.get_return_lines(ShopTables(spark, data_dir).invoice_lines)
    return cast_decimals_to_double(
        variants.score_net_of_returns(load_purchases(spark, data_dir), returns_df)
    )


def repeated_lines_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose spend or segment changes when invoice lines are deduplicated."""
    return cast_decimals_to_double(
        variants.repeated_lines_impact(load_purchases(spark, data_dir))
    )
