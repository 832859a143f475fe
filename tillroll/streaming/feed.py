"""Streaming jobs that read only the feed: the clean table, daily KPIs and data quality monitoring."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, lit

from tillroll.functions import clock
from tillroll.functions.arithmetic import ratio
from tillroll.operators import cleaning
from tillroll.streaming.connectors import (
    SinkConfig,
    RunningJob,
    append_rows,
    upsert_rows,
)
from tillroll.streaming.state import (
    deduplicate_values,
    deduplicate_messages,
    union_streams,
)

_DAILY_DISTINCT_COLUMNS = {
    "customers": "customer_id",
    "orders": "invoice",
    "countries": "country",
}
_CLEANING_OUTCOMES = ("anonymous", "cancelled", "not_positive", "kept")


def clean_stream(feed: DataFrame, destination: SinkConfig) -> RunningJob:
    """Append each valid message to the clean table exactly once."""
    return append_rows(cleaning.clean_messages(feed), destination)


def track_daily_figures(feed: DataFrame, destination: SinkConfig) -> RunningJob:
    """Maintain KPIs per invoice day. A late-arriving line updates the row for its invoice day."""
    lines_df = cleaning.clean_lines(feed).withColumn(
        "invoice_day", col("invoice_date").cast("date")
    )
    dated_df = lines_df.filter(col("invoice_day").isNotNull())
    value_columns = [
        col(column).cast("string").alias(name)
        for name, column in _DAILY_DISTINCT_COLUMNS.items()
    ]
    unpivoted_df = dated_df.unpivot(
        "invoice_day", value_columns, "kind", "value"
    ).dropna()
    amounts_df = deduplicate_messages(dated_df, "invoice_day", "total_price")
    daily_df = (
        union_streams(amounts_df, deduplicate_values(unpivoted_df))
        .groupBy("invoice_day")
        .agg(
            count("total_price").alias("line_count"),
            *(
                count_if(col("kind") == name).alias(name)
                for name in _DAILY_DISTINCT_COLUMNS
            ),
            F.sum("total_price").alias("revenue"),
        )
        .withColumn("avg_order_value", ratio(col("revenue"), col("orders")))
    )
    return upsert_rows(daily_df, ["invoice_day"], destination)


def monitor_quality(feed: DataFrame, destination: SinkConfig) -> RunningJob:
    """Count deliveries, distinct messages, cleaning outcomes and undated or late lines per ``sent_at`` hour."""
    deliveries_df = cleaning.parse_dates(feed).select(
        "message_id",
        clock.hour_start(col("sent_at")).alias("hour_start"),
        coalesce(cleaning.rejection_reason(), lit("kept")).alias("outcome"),
        (col("sent_at") - col("invoice_date") > clock.day_interval(1)).alias("is_late"),
    )
    messages_df = deduplicate_messages(
        deliveries_df, "hour_start", "outcome", "is_late"
    )
    outcome = col("outcome")
    hourly_df = (
        union_streams(deliveries_df.select("hour_start"), messages_df)
        .groupBy("hour_start")
        .agg(
            count_if(outcome.isNull()).alias("deliveries"),
            count(outcome).alias("messages"),
            *(count_if(outcome == name).alias(name) for name in _CLEANING_OUTCOMES),
            count_if((outcome == "kept") & isnull("is_late")).alias("undated"),
            count_if((outcome == "kept") & col("is_late")).alias("late"),
        )
    )
    return upsert_rows(hourly_df, ["hour_start"], destination)
