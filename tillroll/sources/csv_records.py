"""Parse invoice line CSV exports from external systems, with one record per line of text.

Spark's CSV reader tolerates stray quotes and parses ``+5`` or ``1e3`` as numbers, so it would silently accept
malformed records. Each line is therefore validated against a strict regex before its fields are cast.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)
from pyspark.sql.types import DoubleType, LongType, StringType, StructField

from tillroll.functions.parsing import nan_to_null
from tillroll.sources.schemas import RAW_LINES_SCHEMA

# Export header line; its fields correspond to those of RAW_LINES_SCHEMA, in order.
HEADER = "Invoice,StockCode,Description,Quantity,InvoiceDate,Price,Customer ID,Country"

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_INTEGER_PATTERN = r"-?[0-9]{1,18}+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]++)?|NaN"
_FIELD_PATTERN_BY_TYPE = {
    StringType(): _ANY_FIELD_PATTERN,
    LongType(): f'"(?:{_INTEGER_PATTERN})?"|(?:{_INTEGER_PATTERN})?',
    DoubleType(): f'"(?:{_DECIMAL_PATTERN})?"|(?:{_DECIMAL_PATTERN})?',
}
_VALID_RECORD_PATTERN = (
    r"\A"
    + ",".join(
        f"(?:{_FIELD_PATTERN_BY_TYPE[field.dataType]})" for field in RAW_LINES_SCHEMA
    )
    + r"\z"
)
_WELL_FORMED_RECORD_PATTERN = (
    r"\A" + ",".join([f"(?:{_ANY_FIELD_PATTERN})"] * len(RAW_LINES_SCHEMA)) + r"\z"
)


def read_records(spark: SparkSession, location: str) -> DataFrame:
    """Read every line of the files under ``location`` as ``file_name`` and ``line_text``."""
    # Without an explicit lineSep, the reader would also split on a lone carriage return inside a field.
    lines_df = spark.read.text(location, lineSep="\n", recursiveFileLookup=True)
    raw_line = col("value")
    stripped_line = when(
        raw_line.endswith("\r"), left(raw_line, length(raw_line) - 1)
    ).otherwise(raw_line)
    return lines_df.select(
        col("_metadata.file_path").alias("file_name"), stripped_line.alias("line_text")
    )


def parse_valid_records(records_df: DataFrame) -> DataFrame:
    """Parse valid records into ``file_name`` and eight typed columns, without trimming or cleaning values."""
    fields = regexp_extract_all(
        concat("line_text", lit(",")), lit(f"({_ANY_FIELD_PATTERN}),")
    )
    return (
        records_df.filter(col("line_text").rlike(_VALID_RECORD_PATTERN))
        .select("file_name", fields.alias("fields"))
        .select(
            "file_name",
            *(
                _cast_field(col("fields")[i], field)
                for i, field in enumerate(RAW_LINES_SCHEMA)
            ),
        )
    )


def get_invalid_records(records_df: DataFrame) -> DataFrame:
    """Return the records to quarantine, with their raw text and rejection reason. Skip headers and empty lines."""
    line_text = col("line_text")
    reason = when(line_text.rlike(_WELL_FORMED_RECORD_PATTERN), "bad_number").otherwise(
        "bad_fields"
    )
    invalid_df = records_df.filter(
        ~line_text.isin("", HEADER) & ~line_text.rlike(_VALID_RECORD_PATTERN)
    )
    return invalid_df.select("file_name", "line_text", reason.alias("reason"))


def _cast_field(raw_value: Column, field: StructField) -> Column:
    unquoted = replace(
        raw_value.substr(lit(2), length(raw_value) - 2), lit('""'), lit('"')
    )
    value = (
        when(raw_value.isin("", '""'), None)
        .when(raw_value.startswith('"'), unquoted)
        .otherwise(raw_value)
    )
    typed_value = value.try_cast(field.dataType)
    return (
        nan_to_null(typed_value) if field.dataType == DoubleType() else typed_value
    ).alias(field.name)
