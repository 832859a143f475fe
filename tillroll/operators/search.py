"""Batch lookups for customer search requests."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    row_number,
    when,
)

from tillroll.functions.parsing import parse_customer_id
from tillroll.operators.joins import join_lookup

_CUSTOMER_PROFILE_COLUMNS = (
    "recency",
    "frequency",
    "monetary",
    "r_score",
    "fm_score",
    "segment",
)
_LINE_DETAIL_COLUMNS = ("stock_code", "description", "quantity", "price")


def look_up_customers(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per request with its ``status`` (found, not_found, invalid or empty) and customer profile."""
    raw_id = col("typed_id")
    parsed = requests.select(
        "request_id",
        (raw_id.isNull() | (raw_id == "")).alias("is_empty"),
        parse_customer_id(raw_id).alias("customer_id"),
    )
    profiles = customers.select(
        "customer_id", *_CUSTOMER_PROFILE_COLUMNS, lit(True).alias("is_known")
    )
    status = (
        when(col("is_empty"), "empty")
        .when(col("customer_id").isNull(), "invalid")
        .when(col("is_known"), "found")
        .otherwise("not_found")
    )
    joined = join_lookup(parsed, profiles, "customer_id", "left")
    return joined.select(
        "request_id", status.alias("status"), "customer_id", *_CUSTOMER_PROFILE_COLUMNS
    )


def get_recent_lines(
    requests: DataFrame, lines: DataFrame, count: int = 10
) -> DataFrame:
    """Return the most recent clean lines for each requested customer, with null dates last."""
    requested_ids = requests.select(
        parse_customer_id(col("typed_id")).alias("customer_id")
    ).distinct()
    tiebreakers = [asc_nulls_last(name) for name in ("invoice", *_LINE_DETAIL_COLUMNS)]
    # Spark applies the limit within each task before the shuffle, so high-volume customers do not cause skew.
    recency_window = Window.partitionBy("customer_id").orderBy(
        desc_nulls_last("invoice_date"), *tiebreakers
    )
    return (
        join_lookup(lines, requested_ids, "customer_id", "semi")
        .withColumn("place", row_number().over(recency_window))
        .filter(col("place") <= count)
        .select(
            "customer_id",
            "place",
            "invoice",
            "invoice_date",
            *_LINE_DETAIL_COLUMNS,
            "total_price"
        )
    )
