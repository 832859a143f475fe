"""End-to-end batch jobs, each returning its main output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import rfm
from tillroll.plans import cleaning, clustering, incremental, scoring, segmentation
from tillroll.queries.common import (
    cast_decimals_to_double,
    load_metrics_before_and_after_feed,
    load_purchases,
)
from tillroll.runtime.checkpoints import new_scratch_folder
from tillroll.runtime.concurrency import run_concurrently
from tillroll.settings import ScoringSettings
from tillroll.sources.customer_table import read_customer_table
from tillroll.sources.shop import ShopTables

DECEMBER_QUARTILE_SETTINGS = ScoringSettings(
    analysis_date=datetime(2024, 12, 1), levels=4
)


def segment_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the customer table, and export it as CSV."""
    output_dir = new_scratch_folder(spark, "segmentation")
    customers_df = scoring.save_customers(load_purchases(spark, data_dir), output_dir)
    scoring.export_customers(customers_df, output_dir)
    return cast_decimals_to_double(customers_df)


def rfm_features_at_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stage on saved clean lines, as of 1 December 2024 with four score levels."""
    output_dir = new_scratch_folder(spark, "scoring")
    cleaning.save_clean_lines(ShopTables(spark, data_dir).invoice_lines, output_dir)
    lines_df = cleaning.load_clean_lines(spark, f"{output_dir}/clean_lines")
    return cast_decimals_to_double(
        scoring.run_scoring(lines_df, output_dir, DECEMBER_QUARTILE_SETTINGS).table
    )


def cluster_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the saved customer table and return labels from the best K-Means and DBSCAN models."""
    output_dir = new_scratch_folder(spark, "clustering")
    scoring.save_customers(load_purchases(spark, data_dir), output_dir)
    result = clustering.run_clustering(
        read_customer_table(spark, [f"{output_dir}/customers"]), output_dir
    )
    return result.table.select(
        "customer_id",
        "kmeans_cluster",
        "dbscan_cluster",
        "best_k",
        "eps",
        "min_samples",
    )


def full_segmentation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline with default settings and return the customer table with K-Means clusters."""
    raw_df = ShopTables(spark, data_dir).invoice_lines
    return cast_decimals_to_double(
        segmentation.run_full_pipeline(raw_df, new_scratch_folder(spark, "run")).table
    )


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all dashboard tables and return the headline KPIs."""
    tables = ShopTables(spark, data_dir)
    output_dir = new_scratch_folder(spark, "dashboard")
    return cast_decimals_to_double(
        segmentation.refresh_dashboard(
            tables.invoice_lines, tables.segment_catalog, output_dir
        ).table
    )


def exploration_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all exploratory analysis metrics, from raw data quality to marketing actions."""
    tables = ShopTables(spark, data_dir)
    output_dir = new_scratch_folder(spark, "study")
    return segmentation.run_exploration(
        tables.invoice_lines, tables.segment_catalog, output_dir
    ).table


def merge_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored customer totals in two batches and return the updated totals."""
    store = incremental.CustomerTotalsStore(spark, new_scratch_folder(spark, "ledger"))
    store.start(load_purchases(spark, data_dir))
    for batch_df in incremental.split_by_time(
        ShopTables(spark, data_dir).line_feed, batches=2
    ):
        store.merge(batch_df)
    return cast_decimals_to_double(store.totals.read())


def segment_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segment changes caused by the feed, as published to the downstream customer system."""
    store = incremental.SegmentChangeStore(spark, new_scratch_folder(spark, "register"))
    metrics_before, metrics_after = load_metrics_before_and_after_feed(spark, data_dir)
    _, rescored_df = run_concurrently(
        lambda: store.start(rfm.score(metrics_before)), lambda: rfm.score(metrics_after)
    )
    return cast_decimals_to_double(store.publish_changes(rescored_df))
