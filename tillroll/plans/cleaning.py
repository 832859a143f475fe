"""Ingestion, profiling and cleaning jobs for invoice lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, profiling
from tillroll.plans.outputs import JobResult, publish_reports
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources import csv_records, files
from tillroll.sources.csv_by_name import read_csv_by_name
from tillroll.sources.csv_tables import write_csv
from tillroll.sources.landing import load_or_ingest
from tillroll.sources.schemas import (
    CLEAN_LINES_SCHEMA,
    RAW_LINES_SCHEMA,
    require_columns,
)
from tillroll.sources.tables import read_table, write_table


def ingest_csv_records(records: DataFrame, output_dir: str) -> DataFrame:
    """Parse valid CSV records into typed columns, and write invalid ones to ``quarantine``."""
    write_table(csv_records.get_invalid_records(records), f"{output_dir}/quarantine")
    return csv_records.parse_valid_records(records)


def load_raw_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read raw lines from Parquet or CSV with a header, raising a clear error if they are missing."""
    if files.holds_parquet(spark, path):
        return read_table(spark, path, "raw invoice lines")
    return read_csv_by_name(spark, path, RAW_LINES_SCHEMA, "raw invoice lines")


def land_raw_lines(
    spark: SparkSession,
    sources: Mapping[str, str],
    output_dir: str,
    force: bool = False,
) -> DataFrame:
    """Load ``raw_lines`` if complete, otherwise ingest it from the first available source; see ``load_or_ingest``."""
    return load_or_ingest(
        spark, sources, f"{output_dir}/raw_lines", f"{output_dir}/quarantine", force
    )


def profile_raw(
    raw: DataFrame, output_dir: str, with_funnel: bool = False
) -> dict[str, DataFrame]:
    """Publish the raw lines' overview, null profile, top countries and optional cleaning funnel, in two scans."""
    require_columns(raw, ["country"], "the raw invoice lines")

    def publish_count_reports() -> dict[str, DataFrame]:
        line_counts = profiling.LineTally.of(raw)
        funnel = (
            {"cleaning_funnel": line_counts.cleaning_funnel()} if with_funnel else {}
        )
        return publish_reports(
            output_dir,
            null_profile=line_counts.null_profile(),
            top_countries=line_counts.top_countries(),
            **funnel,
        )

    overview, count_reports = run_concurrently(
        lambda: publish_reports(
            output_dir, dataset_overview=profiling.dataset_overview(raw)
        ),
        publish_count_reports,
    )
    return overview | count_reports


def save_clean_lines(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean_lines``. All raw columns are required because downstream stages depend on them."""
    require_columns(raw, RAW_LINES_SCHEMA.names, "the raw invoice lines")
    return write_table(cleaning.clean_lines(raw), f"{output_dir}/clean_lines")


def load_clean_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read saved clean lines from Parquet or CSV with a header, raising a clear error if they are missing."""
    if files.holds_parquet(spark, path):
        return read_table(spark, path, "clean lines", CLEAN_LINES_SCHEMA)
    # Clean lines never have a null invoice, so an empty CSV field means an empty string.
    return read_csv_by_name(spark, path, CLEAN_LINES_SCHEMA, "clean lines").fillna(
        {"invoice": ""}
    )


def export_clean_lines(lines: DataFrame, output_dir: str) -> DataFrame:
    """Write ``clean_lines.csv``, and return its files as read back."""
    return write_csv(lines, f"{output_dir}/clean_lines.csv")


def save_rejected_lines(raw: DataFrame, output_dir: str) -> DataFrame:
    """Write ``rejected_lines``: the lines dropped by cleaning, with their rejection reasons."""
    return write_table(cleaning.get_rejected_lines(raw), f"{output_dir}/rejected_lines")


def summarize_cleaning(
    funnel: DataFrame, orders: DataFrame, output_dir: str
) -> dict[str, DataFrame]:
    """Publish the before-and-after summary from the funnel and the clean lines' ``build_order_rollup`` output."""
    raw_rows = funnel.selectExpr("max(rows_left)").scalar()
    return publish_reports(
        output_dir,
        cleaning_summary=profiling.build_cleaning_summary(
            raw_rows, profiling.compute_sales_stats_from_orders(orders)
        ),
    )


def run_cleaning(raw: DataFrame, output_dir: str) -> JobResult:
    """Run the cleaning stage: save the clean lines and report what was removed. Scans the raw lines twice."""
    lines, reports = run_concurrently(
        lambda: save_clean_lines(raw, output_dir),
        lambda: publish_reports(
            output_dir, cleaning_funnel=profiling.cleaning_funnel(raw)
        ),
    )
    summary = summarize_cleaning(
        reports["cleaning_funnel"], profiling.build_order_rollup(lines), output_dir
    )
    return JobResult(lines, reports | summary)
