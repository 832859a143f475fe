"""Customer-level streaming jobs: RFM metrics, segments, cluster assignments and reactivation alerts."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, isnull, lit, min_by, struct, when
from pyspark.sql.types import StructType

from tillroll.functions import clock, scoring
from tillroll.operators import buckets, cleaning, rfm
from tillroll.operators.clustering.model import ClusterModel
from tillroll.operators.joins import LookupTable, join_lookup, build_key_range_filter
from tillroll.runtime.checkpoints import materialize, new_scratch_folder
from tillroll.sources.keyed_table import KeyedTable
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.tables import write_table
from tillroll.streaming.baseline import Baseline
from tillroll.streaming.connectors import (
    SinkConfig,
    RunningJob,
    upsert_batches,
    upsert_rows,
)
from tillroll.streaming.state import (
    preaggregate_by_key,
    deduplicate_values,
    deduplicate_messages,
    union_streams,
)

_CUSTOMER_KEY = ["customer_id"]
_ORDER_KEY = ["customer_id", "invoice"]
_SCORE_COLUMNS = (
    "r_score",
    "f_score",
    "m_score",
    "fm_score",
    "segment",
    "previous_segment",
)
_ALERTS_SCHEMA = (
    "customer_id bigint, segment string, last_purchase timestamp_ntz, message_id bigint, invoice string, "
    "returned_at timestamp_ntz, days_away bigint"
)


def track_metrics(raw_df: DataFrame, destination: SinkConfig) -> RunningJob:
    """Maintain running RFM metrics per customer from a stream of raw lines.

    A new purchase can change every customer's recency, so recency is computed at read time instead of stored.
    """
    lines_df = cleaning.clean_lines(raw_df)
    if "message_id" in lines_df.columns:
        facts_df = union_streams(
            _select_amounts(lines_df),
            _flag_new_orders(deduplicate_values(lines_df.select(_ORDER_KEY))),
        )
    else:
        facts_df = _build_amount_and_order_facts(lines_df)
    job = upsert_rows(_aggregate_running_totals(facts_df), _CUSTOMER_KEY, destination)

    def read_metrics() -> DataFrame:
        totals_df = job.read()
        anchor = totals_df.select(
            F.max("last_purchase") + clock.day_interval(1)
        ).scalar()
        return totals_df.withColumn("recency", rfm.recency(anchor)).select(
            *_CUSTOMER_KEY, *RFM_METRICS, "last_purchase"
        )

    return RunningJob(job.query, read_metrics)


def score_buyers(
    feed: DataFrame, baseline: Baseline, anchor: datetime, destination: SinkConfig
) -> RunningJob:
    """Rescore customers against the baseline thresholds as their purchases arrive."""
    thresholds = buckets.Cuts.collect(baseline.thresholds)
    scored_df = rfm.with_scores(
        _compute_buyer_metrics(feed, baseline, anchor), thresholds.bucket_by_value
    )
    return upsert_rows(
        scored_df.select(*_CUSTOMER_KEY, *RFM_METRICS, *_SCORE_COLUMNS),
        _CUSTOMER_KEY,
        destination,
    )


def assign_buyer_clusters(
    feed: DataFrame,
    baseline: Baseline,
    anchor: datetime,
    model: ClusterModel,
    destination: SinkConfig,
) -> RunningJob:
    """Reassign customers to the nearest cluster of a trained model as their purchases arrive."""
    assigned_df = model.assign(
        rfm.with_log_features(_compute_buyer_metrics(feed, baseline, anchor))
    )
    return upsert_rows(
        assigned_df.select(*_CUSTOMER_KEY, "cluster_id", "centre_distance"),
        _CUSTOMER_KEY,
        destination,
    )


def alert_on_reactivations(
    feed: DataFrame, customers_df: DataFrame, destination: SinkConfig
) -> RunningJob:
    """Maintain one alert per reactivated lapsed customer, for their earliest new purchase.

    ``customers_df`` holds the historical customers, with ``segment`` and ``last_purchase`` columns.

    Duplicate deliveries do not change which purchase is earliest, so this job needs no state beyond its output
    table. It writes only alerts that are new or have moved to an earlier date. Each micro-batch filters the
    lapsed customers and existing alerts down to its own buyers, so neither full table is shuffled.
    """
    is_lapsed = col("segment").isin(*scoring.LAPSED_SEGMENTS)
    lapsed_df = customers_df.filter(is_lapsed).select(
        *_CUSTOMER_KEY, "segment", "last_purchase"
    )
    lapsed_df = write_table(
        lapsed_df.orderBy(_CUSTOMER_KEY),
        new_scratch_folder(feed.sparkSession, "lapsed"),
    )
    table = KeyedTable(
        feed.sparkSession,
        destination.table,
        StructType.fromDDL(_ALERTS_SCHEMA),
        _CUSTOMER_KEY,
    )

    def get_earliest_alerts(alerts_df: DataFrame) -> DataFrame:
        earliest_alert = min_by(
            struct(alerts_df.columns), struct("returned_at", "message_id", "is_new")
        )
        return (
            alerts_df.groupBy(_CUSTOMER_KEY)
            .agg(earliest_alert.alias("alert"))
            .select("alert.*")
        )

    def compute_changed_alerts(batch_df: DataFrame) -> DataFrame:
        purchases_df = materialize(
            batch_df.withColumnRenamed("invoice_date", "returned_at")
        )
        buyers = LookupTable(purchases_df.select(_CUSTOMER_KEY).distinct())
        in_key_range = build_key_range_filter(buyers.table, *_CUSTOMER_KEY)
        reactivations_df = (
            join_lookup(
                purchases_df,
                lapsed_df.filter(in_key_range).join(
                    buyers.hinted, _CUSTOMER_KEY, "semi"
                ),
                _CUSTOMER_KEY,
            )
            .filter(col("returned_at") > col("last_purchase"))
            .withColumn("days_away", rfm.recency(col("returned_at")))
        )
        alert_history_df = (
            table.history()
            .filter(in_key_range)
            .join(buyers.hinted, _CUSTOMER_KEY, "semi")
        )
        incoming_df = reactivations_df.select(
            *table.schema.names, lit(True).alias("is_new")
        )
        existing_df = alert_history_df.select(
            *table.schema.names, lit(False).alias("is_new")
        )
        return get_earliest_alerts(incoming_df.unionByName(existing_df)).filter(
            "is_new"
        )

    lines_df = cleaning.clean_lines(feed).select(
        "message_id", *_ORDER_KEY, "invoice_date"
    )
    return upsert_batches(lines_df, compute_changed_alerts, table, destination)


def _select_amounts(lines_df: DataFrame) -> DataFrame:
    amounts_df = deduplicate_messages(
        lines_df, "customer_id", "invoice_date", "total_price"
    )
    return amounts_df.toDF("customer_id", "last_purchase", "monetary")


def _build_amount_and_order_facts(lines_df: DataFrame) -> DataFrame:
    """Build amount and new-order facts in one scan. Both use the same columns, so Spark reuses the shuffle."""
    renamed_df = lines_df.withColumnsRenamed(
        {"invoice_date": "last_purchase", "total_price": "monetary"}
    )
    orders_df = preaggregate_by_key(
        renamed_df, _ORDER_KEY, last_purchase="max", monetary="sum"
    ).repartition(*_ORDER_KEY)
    return union_streams(
        orders_df, _flag_new_orders(orders_df.dropDuplicates(_ORDER_KEY))
    )


def _flag_new_orders(orders_df: DataFrame) -> DataFrame:
    return orders_df.withColumn("is_new_order", lit(True))


def _aggregate_running_totals(
    facts_df: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Aggregate customer totals from amount rows plus one ``is_new_order`` row per order."""
    is_amount = isnull("is_new_order")
    return facts_df.groupBy(_CUSTOMER_KEY).agg(
        F.max("last_purchase").alias("last_purchase"),
        count(when(~is_amount, col("invoice"))).alias("frequency"),
        F.sum(when(is_amount, col("monetary"))).alias("monetary"),
        *extra_aggregates,
    )


def _compute_buyer_metrics(
    feed: DataFrame, baseline: Baseline, anchor: datetime
) -> DataFrame:
    """Compute RFM metrics over the baseline and feed combined, for customers who appear in the feed.

    The baseline seeds the state in the first micro-batch, so later batches do not need to read it.
    """
    lines_df = cleaning.clean_lines(feed)
    baseline_orders_df, baseline_customers_df = baseline.as_streams()
    initial_state_df = baseline_customers_df.select(
        *_CUSTOMER_KEY, "last_purchase", "monetary", "r_score", "fm_score"
    )
    previous_segment = scoring.segment_name(F.max("r_score"), F.max("fm_score"))
    new_orders_df = deduplicate_values(
        union_streams(
            lines_df.select(_ORDER_KEY), baseline_orders_df.select(_ORDER_KEY)
        )
    )
    totals_df = _aggregate_running_totals(
        union_streams(
            _select_amounts(lines_df).withColumn("in_feed", lit(True)),
            initial_state_df,
            _flag_new_orders(new_orders_df),
        ),
        when(F.max("fm_score").isNotNull(), previous_segment).alias("previous_segment"),
        bool_or("in_feed").alias("in_feed"),
    )
    return totals_df.filter("in_feed").withColumn(
        "recency", rfm.recency(clock.timestamp_ntz_lit(anchor))
    )
