"""Helpers for reading and writing Parquet tables."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillroll.errors import MissingInputError, UnreadableInputError
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources import files
from tillroll.sources.schemas import require_columns


def find_first_available(
    spark: SparkSession, locations: Sequence[str], description: str
) -> str:
    """Return the first location that contains data, skipping any with an uncommitted write."""
    for location in locations:
        if files.has_data(spark, location) and not files.has_uncommitted_write(
            spark, location
        ):
            return location
    raise MissingInputError(
        f"Found no {description}. Looked in: {', '.join(locations) or 'nowhere'}."
    )


def read_table(
    spark: SparkSession,
    location: str,
    description: str,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table, raising a descriptive error if it is missing, is not Parquet or lacks a column of ``schema``."""
    if not files.holds_parquet(
        spark, find_first_available(spark, [location], description)
    ):
        raise UnreadableInputError(
            f"The {description} at {location} is not a Parquet table."
        )
    stored_df = spark.read.parquet(location)
    if schema is None:
        return stored_df
    require_columns(stored_df, schema.names, f"the {description} at {location}")
    return spark.read.schema(schema).parquet(location)


def write_table(frame: DataFrame, location: str) -> DataFrame:
    """Write a table, overwriting any existing or partial output, and return a DataFrame that reads it back."""
    frame.write.mode("overwrite").parquet(location)
    return frame.sparkSession.read.schema(frame.schema).parquet(location)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write tables concurrently to ``<folder>/<name>``, and return DataFrames that read them back."""
    write_tasks = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(*write_tasks)))


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame, e.g. of model parameters, via Arrow so it has a known size and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
