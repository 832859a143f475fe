"""The scoring stage, which builds and saves the customer table from clean lines."""

from pyspark.sql import DataFrame

from tillroll.operators import distributions, rfm, segments
from tillroll.plans.outputs import JobResult, publish_reports
from tillroll.settings import ScoringSettings
from tillroll.sources.csv_tables import write_csv
from tillroll.sources.tables import write_table


def save_customers(
    lines: DataFrame, folder: str, settings: ScoringSettings = ScoringSettings()
) -> DataFrame:
    """Score and segment customers, and write the ``customers`` table."""
    return write_table(rfm.segment_customers(lines, settings), f"{folder}/customers")


def export_customers(customers: DataFrame, folder: str) -> DataFrame:
    """Write ``customers.csv``, for tools that cannot read Parquet."""
    return write_csv(customers, f"{folder}/customers.csv")


def report_customers(customers: DataFrame, folder: str) -> dict[str, DataFrame]:
    """Report the means, medians and segment counts of a saved customer table."""
    return publish_reports(
        folder,
        customer_summary=distributions.summarize(customers),
        segment_distribution=segments.segment_distribution(customers),
    )


def run_scoring(
    lines: DataFrame, folder: str, settings: ScoringSettings = ScoringSettings()
) -> JobResult:
    """Save the customer table and publish its summary reports."""
    customers = save_customers(lines, folder, settings)
    return JobResult(customers, report_customers(customers, folder))
