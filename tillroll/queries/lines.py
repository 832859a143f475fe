"""Queries for ingesting, profiling, cleaning and exporting invoice lines."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import profiling
from tillroll.plans import cleaning
from tillroll.queries.common import cast_decimals_to_double, load_purchases
from tillroll.runtime.checkpoints import new_scratch_folder
from tillroll.sources.shop import ShopTables


def read_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid CSV export records into typed columns and quarantine malformed records."""
    return cleaning.ingest_csv_records(
        ShopTables(spark, data_dir).export_records, new_scratch_folder(spark, "import")
    )


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, date range and distinct customer, invoice and country counts of the raw lines."""
    return profiling.dataset_overview(ShopTables(spark, data_dir).invoice_lines)


def approx_distinct_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts per month and overall, cheap enough for routine profiling."""
    return profiling.compute_approx_overview(ShopTables(spark, data_dir).invoice_lines)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null statistics of each raw column."""
    return profiling.null_profile(ShopTables(spark, data_dir).invoice_lines)


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten countries by raw line count."""
    return profiling.top_countries(ShopTables(spark, data_dir).invoice_lines)


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the valid purchases made by known customers."""
    raw_df = ShopTables(spark, data_dir).invoice_lines
    return cast_decimals_to_double(
        cleaning.run_cleaning(raw_df, new_scratch_folder(spark, "cleaning")).table
    )


def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the lines dropped by cleaning, with their rejection reasons, for auditing."""
    return cleaning.save_rejected_lines(
        ShopTables(spark, data_dir).invoice_lines, new_scratch_folder(spark, "audit")
    )


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines remaining after each cleaning step."""
    return profiling.cleaning_funnel(ShopTables(spark, data_dir).invoice_lines)


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a single-row summary of the data before and after cleaning."""
    sales_stats = profiling.compute_sales_stats(load_purchases(spark, data_dir))
    raw_row_count = (
        ShopTables(spark, data_dir).invoice_lines.selectExpr("count(*)").scalar()
    )
    return cast_decimals_to_double(
        profiling.build_cleaning_summary(raw_row_count, sales_stats)
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline KPIs without rebuilding the other dashboard tables."""
    return cast_decimals_to_double(
        profiling.compute_headline_kpis(
            profiling.compute_sales_stats(load_purchases(spark, data_dir))
        )
    )


def average_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean invoice total and its approximation from the customer table."""
    return profiling.compute_average_order_value(load_purchases(spark, data_dir))


def export_clean_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the clean lines as CSV and read them back."""
    return cast_decimals_to_double(
        cleaning.export_clean_lines(
            load_purchases(spark, data_dir), new_scratch_folder(spark, "export")
        )
    )
