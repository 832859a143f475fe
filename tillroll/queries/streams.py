"""Streaming jobs that process all available input and return their output table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.clustering.model import ClusterModel
from tillroll.operators.clustering.points import standardize
from tillroll.plans.clustering import load_model, save_model
from tillroll.queries.common import (
    cast_decimals_to_double,
    load_purchases,
    load_scored_customers,
)
from tillroll.runtime.checkpoints import new_scratch_folder
from tillroll.sources import files
from tillroll.sources.schemas import LINE_FEED_SCHEMA, RAW_LINES_SCHEMA
from tillroll.sources.shop import ShopTables
from tillroll.streaming import customers, feed
from tillroll.streaming.baseline import Baseline
from tillroll.streaming.connectors import SinkConfig, read_stream

STREAM_ANALYSIS_DATE = datetime(2025, 3, 1)


def stream_clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid feed messages, deduplicated."""
    return cast_decimals_to_double(
        feed.clean_stream(
            _read_feed_stream(spark, data_dir), _create_destination(spark, data_dir)
        ).result()
    )


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the feed into headline KPIs per invoice day."""
    return cast_decimals_to_double(
        feed.track_daily_figures(
            _read_feed_stream(spark, data_dir), _create_destination(spark, data_dir)
        ).result()
    )


def stream_cleaning_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly data quality metrics for the feed."""
    return feed.monitor_quality(
        _read_feed_stream(spark, data_dir), _create_destination(spark, data_dir)
    ).result()


def stream_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-customer metrics by reading the historical invoice lines as a stream."""
    raw_df = read_stream(
        spark, ShopTables(spark, data_dir).location("invoice_lines"), RAW_LINES_SCHEMA
    )
    return cast_decimals_to_double(
        customers.track_metrics(
            raw_df, _create_destination(spark, data_dir, "invoice_lines")
        ).result()
    )


def stream_segment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and segment the feed's buyers using the historical score thresholds."""
    baseline = _build_baseline(spark, data_dir)
    sink_config = _create_destination(spark, data_dir, "invoice_lines")
    return cast_decimals_to_double(
        customers.score_buyers(
            _read_feed_stream(spark, data_dir),
            baseline,
            STREAM_ANALYSIS_DATE,
            sink_config,
        ).result()
    )


def stream_winback_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for lapsed customers who make a new purchase in the feed."""
    scored_df = load_scored_customers(spark, data_dir)
    return customers.alert_on_reactivations(
        _read_feed_stream(spark, data_dir),
        scored_df,
        _create_destination(spark, data_dir),
    ).result()


def stream_cluster_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the feed's buyers to K-Means clusters fitted on historical data."""
    baseline = _build_baseline(spark, data_dir)
    sink_config = _create_destination(spark, data_dir, "invoice_lines")
    model_path = save_model(
        spark,
        ClusterModel.from_fixed_start(standardize(baseline.customers)),
        baseline.folder,
    )
    messages_df = _read_feed_stream(spark, data_dir)
    model = load_model(spark, model_path)
    return customers.assign_buyer_clusters(
        messages_df, baseline, STREAM_ANALYSIS_DATE, model, sink_config
    ).result()


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, ShopTables(spark, data_dir).location("line_feed"), LINE_FEED_SCHEMA
    )


def _build_baseline(spark: SparkSession, data_dir: str) -> Baseline:
    return Baseline.freeze(
        load_purchases(spark, data_dir), new_scratch_folder(spark, "baseline")
    )


def _create_destination(
    spark: SparkSession, data_dir: str, *also_in_state: str
) -> SinkConfig:
    """Create a sink config with a new folder, sized for state from the feed and the ``also_in_state`` tables."""
    table_sizes = (
        files.get_total_bytes(spark, ShopTables(spark, data_dir).location(name))
        for name in ("line_feed", *also_in_state)
    )
    return SinkConfig(new_scratch_folder(spark, "stream"), input_bytes=sum(table_sizes))
