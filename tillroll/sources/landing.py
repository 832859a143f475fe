"""Idempotent ingestion of CSV exports into the raw table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillroll.sources import csv_records, files
from tillroll.sources.tables import find_first_available, write_table


def load_or_ingest(
    spark: SparkSession,
    sources: Mapping[str, str],
    target_path: str,
    quarantine_path: str,
    force: bool = False,
) -> DataFrame:
    """Return the raw table, ingesting it first if it is missing or incomplete, or if ``force`` is set.

    ``sources`` maps names to locations, in priority order. Only the first source with data is read,
    and its name is stored in the ``origin`` column. Invalid records are written to ``quarantine_path``.
    """
    if not force and files.is_complete(spark, target_path):
        return spark.read.parquet(target_path)

    location = find_first_available(
        spark, list(sources.values()), "landed table and no CSV source"
    )
    origin = next(name for name in sources if sources[name] == location)
    records_df = csv_records.read_records(spark, location)

    # Write the raw table last, so that its completion marker also covers the quarantine table.
    write_table(csv_records.get_invalid_records(records_df), quarantine_path)
    lines_df = csv_records.parse_valid_records(records_df).drop("file_name")
    return write_table(lines_df.withColumn("origin", lit(origin)), target_path)
