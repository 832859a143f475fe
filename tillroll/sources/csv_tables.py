"""Read and write tables as CSV with a header row, using options that preserve values on a round trip."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from tillroll.functions.parsing import TIMESTAMP_FORMAT

# By default Spark escapes with backslashes and trims whitespace on write; both would change values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

# Multiline CSV files are not splittable, so each must be small enough for one task.
_ROWS_PER_FILE = 1_000_000


def build_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Build a writer for this CSV dialect. Nulls and empty strings are written as empty fields and read as null."""
    return df.write.options(
        **_CSV_OPTIONS, emptyValue="", maxRecordsPerFile=_ROWS_PER_FILE
    )


def write_csv(df: DataFrame, location: str) -> DataFrame:
    """Write ``df`` as CSV, overwriting any previous export, and read it back."""
    build_csv_writer(df).mode("overwrite").csv(location)
    return read_csv(df.sparkSession, location, df.schema)


def read_csv(
    spark: SparkSession,
    location: str | list[str],
    schema: StructType | None = None,
    **overrides: str | bool,
) -> DataFrame:
    """Read a CSV export, failing on a header or type mismatch. Without a schema, all columns are strings."""
    options = {
        **_CSV_OPTIONS,
        "multiLine": True,
        "mode": "FAILFAST",
        "enforceSchema": False,
        **overrides,
    }
    return spark.read.options(**options).csv(location, schema=schema)
