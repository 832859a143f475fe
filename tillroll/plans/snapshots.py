"""Jobs that backfill month-end snapshots of the customer table and derive the segment history from them."""

import itertools
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from tillroll.operators import history
from tillroll.sources import files
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.tables import write_table

_SNAPSHOT_COLUMNS = (
    "customer_id",
    "cutoff",
    *RFM_METRICS,
    "r_score",
    "f_score",
    "m_score",
    "segment",
    "month_start",
)


def backfill_snapshots(
    lines: DataFrame,
    folder: str,
    months: Collection[date] | None = None,
    resume: bool = False,
    months_per_commit: int = 24,
) -> DataFrame:
    """Write ``snapshots``, partitioned by ``month_start``, and return the full table.

    Only the partitions for ``months`` (month start dates; all by default) are overwritten. With ``resume``,
    completed partitions are skipped. Each completion marker is stored in its partition directory, so it is
    deleted when the partition is overwritten and recreated only after the new rows are committed.
    """
    spark = lines.sparkSession
    location = f"{folder}/snapshots"
    timeline = history.build_monthly_timeline(lines)
    completed_partitions = (
        set(files.list_complete_subdirs(spark, location)) if resume else set()
    )
    requested_months = [
        month for month in timeline.months if months is None or month in months
    ]
    pending_months = [
        month
        for month in requested_months
        if _partition_dir_name(month) not in completed_partitions
    ]

    # If no months are pending, write one empty batch so the table is still created.
    for batch in list(itertools.batched(pending_months, months_per_commit)) or [()]:
        snapshots = timeline.month_end_snapshots(batch).select(*_SNAPSHOT_COLUMNS)
        writer = snapshots.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy("month_start").parquet(location)
        for month in batch:
            files.mark_complete(spark, f"{location}/{_partition_dir_name(month)}")
    return spark.read.schema(snapshots.schema).parquet(location)


def save_segment_history(snapshots: DataFrame, folder: str) -> DataFrame:
    """Write ``segment_history``: each customer's segments with their validity periods (SCD Type 2)."""
    return write_table(
        history.build_segment_history(snapshots), f"{folder}/segment_history"
    )


def _partition_dir_name(month: date) -> str:
    return f"month_start={month}"
