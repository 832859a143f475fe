"""Point-in-time snapshots of the customer table.

A snapshot contains every customer with an invoice line strictly before its ``cutoff``, with metrics as of
that cutoff. Lines are scanned once for any number of snapshots: each is assigned to the first cutoff after
it, and per-customer running totals carry it forward to later cutoffs.
"""

from collections.abc import Sequence
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    isnull,
    lag,
    lead,
    when,
)

from tillroll.errors import SettingsError
from tillroll.functions import clock
from tillroll.functions.arithmetic import mean, percent_of_total
from tillroll.operators import rfm
from tillroll.runtime.checkpoints import materialize_observing

NEW_CUSTOMER = "New"


class Timeline(NamedTuple):
    """Each customer's running totals, with one row for every ``cutoff`` at which they changed.

    ``months`` holds the start date of each month in which those changes occurred.
    """

    changes: DataFrame
    months: list[date]
    customers: int

    def metrics_at(self, cutoffs: Sequence[Column]) -> DataFrame:
        """Return recency, frequency and spend as of each cutoff for customers with a prior purchase."""

        def is_valid_at(cutoff: Column) -> Column:
            return (cutoff >= col("cutoff")) & (
                isnull("until") | (cutoff < col("until"))
            )

        cutoff_array = array(*cutoffs).cast("array<timestamp_ntz>")
        exploded_df = self.changes.withColumn(
            "cutoff", explode(F.filter(cutoff_array, is_valid_at))
        )
        return exploded_df.drop("until").withColumn(
            "recency", rfm.recency(col("cutoff"))
        )

    def snapshots_at(self, cutoffs: Sequence[Column]) -> DataFrame:
        """Return ``metrics_at`` with scores and segments, ranked independently within each snapshot."""
        return rfm.score_within_group(
            self.metrics_at(cutoffs), "cutoff", self.customers
        )

    def month_end_snapshots(self, months: Sequence[date]) -> DataFrame:
        """Return month-end snapshots with ``month_start``. Requires a timeline from ``build_monthly_timeline``."""
        snapshots_df = self.snapshots_at(
            [clock.next_month_start(clock.timestamp_ntz_lit(month)) for month in months]
        )
        return snapshots_df.withColumn(
            "month_start", add_months(col("cutoff").cast("date"), -1)
        )


def build_timeline(lines_df: DataFrame, cutoffs: Sequence[Column]) -> Timeline:
    """Build a timeline for the given literal cutoffs, which must be in ascending order."""
    return _materialize_timeline(
        lines_df,
        coalesce(*(when(col("invoice_date") < cutoff, cutoff) for cutoff in cutoffs)),
    )


def build_monthly_timeline(lines_df: DataFrame) -> Timeline:
    """Build a timeline with a cutoff at the end of every month that has a dated invoice line."""
    return _materialize_timeline(lines_df, clock.next_month_start(col("invoice_date")))


def _materialize_timeline(lines_df: DataFrame, next_cutoff: Column) -> Timeline:
    # Both windows have at most one row per cutoff in each partition, regardless of the number of lines.
    invoice_window = Window.partitionBy("customer_id", "invoice")
    customer_window = Window.partitionBy("customer_id").orderBy("cutoff")
    changes_df = (
        lines_df.groupBy("customer_id", "invoice", next_cutoff.alias("cutoff"))
        .agg(
            F.max("invoice_date").alias("last_purchase"),
            F.sum("total_price").alias("spend"),
        )
        .withColumn("is_new", col("cutoff") == F.min("cutoff").over(invoice_window))
        .filter(col("is_new").isNotNull())
        .groupBy("customer_id", "cutoff")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            count_if("is_new").alias("orders"),
            F.sum("spend").alias("spend"),
        )
        .select(
            "customer_id",
            "cutoff",
            lead("cutoff").over(customer_window).alias("until"),
            "last_purchase",
            F.sum("orders").over(customer_window).alias("frequency"),
            F.sum("spend").over(customer_window).alias("monetary"),
        )
    )
    months = collect_set(clock.month_start(col("last_purchase"))).cast("array<string>")
    materialized_df, observed = materialize_observing(
        changes_df, months=months, customers=count_if(isnull("until"))
    )
    return Timeline(
        materialized_df,
        sorted(map(date.fromisoformat, observed.months)),
        observed.customers,
    )


def segment_migration(
    lines_df: DataFrame, earlier: datetime, later: datetime
) -> DataFrame:
    """Count customers per segment transition between two cutoffs. New customers start in ``NEW_CUSTOMER``."""
    if earlier >= later:
        raise SettingsError(f"{earlier} is not before {later}.")
    cutoffs = [clock.timestamp_ntz_lit(earlier), clock.timestamp_ntz_lit(later)]
    snapshots_df = build_timeline(lines_df, cutoffs).snapshots_at(cutoffs)
    previous_segment = lag("segment", default=NEW_CUSTOMER).over(
        Window.partitionBy("customer_id").orderBy("cutoff")
    )
    return (
        snapshots_df.select(
            "cutoff",
            previous_segment.alias("from_segment"),
            col("segment").alias("to_segment"),
        )
        .filter(col("cutoff") == clock.timestamp_ntz_lit(later))
        .groupBy("from_segment", "to_segment")
        .agg(count("*").alias("customers"))
        .withColumn("pct_of_from", percent_of_total("customers", "from_segment"))
    )


def segment_trend(snapshots_df: DataFrame) -> DataFrame:
    """Compute customer count, mean recency and frequency, and total spend per ``month_start`` and segment."""
    return snapshots_df.groupBy("month_start", "segment").agg(
        count("*").alias("customers"),
        mean("recency").alias("avg_recency"),
        mean("frequency").alias("avg_frequency"),
        F.sum("monetary").alias("total_monetary"),
    )


def build_segment_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each customer's segment. The current row has a null ``valid_to``."""
    customer_window = Window.partitionBy("customer_id").orderBy("cutoff")
    remaining_window = customer_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    segment_changes_df = snapshots_df.select(
        "customer_id",
        "segment",
        "cutoff",
        count("*").over(remaining_window).alias("remaining"),
        lag("segment").over(customer_window).alias("before"),
    ).filter(~col("segment").eqNullSafe(col("before")))
    return segment_changes_df.select(
        "customer_id",
        "segment",
        col("cutoff").cast("date").alias("valid_from"),
        lead("cutoff").over(customer_window).cast("date").alias("valid_to"),
        (col("remaining") - lead("remaining", default=0).over(customer_window))
        .cast("int")
        .alias("snapshots"),
    )


def cohort_retention(lines_df: DataFrame) -> DataFrame:
    """Compute monthly buyers, revenue and retention for each cohort, defined by month of first purchase."""
    customer_months_df = (
        lines_df.groupBy(
            "customer_id", clock.month_start(col("invoice_date")).alias("month_start")
        )
        .agg(
            F.sum("total_price").alias("revenue"),
            count("invoice_date").alias("dated_lines"),
        )
        .filter(col("dated_lines") > 0)
    )
    cohort_size = F.max("buyers").over(Window.partitionBy("cohort_start"))
    return (
        customer_months_df.withColumn(
            "cohort_start", F.min("month_start").over(Window.partitionBy("customer_id"))
        )
        .groupBy("cohort_start", "month_start")
        .agg(count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumn("retention_pct", 100 * col("buyers") / cohort_size)
    )
