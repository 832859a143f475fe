"""The shared job result type and report writer."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillroll.sources.tables import write_tables


class JobResult(NamedTuple):
    """A job's saved output table and its reports, which are small enough to print."""

    table: DataFrame
    reports: Mapping[str, DataFrame]


def publish_reports(folder: str, **reports: DataFrame) -> dict[str, DataFrame]:
    """Write each report to ``<folder>/reports/<name>`` and return the reports as read back from storage."""
    return write_tables(
        {name: report.coalesce(1) for name, report in reports.items()},
        f"{folder}/reports",
    )
