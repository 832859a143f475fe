"""Read CSV files by header name, regardless of each file's column order."""

import csv
from collections import defaultdict
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tillroll.errors import MissingColumnsError, UnreadableInputError
from tillroll.functions.parsing import nan_to_null
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources import files
from tillroll.sources.csv_records import HEADER
from tillroll.sources.csv_tables import read_csv
from tillroll.sources.schemas import RAW_LINES_SCHEMA
from tillroll.sources.tables import find_first_available

# Maps export header names to the library's column names. A header may use either form.
_HEADER_TO_COLUMN = {
    **dict(zip(HEADER.split(","), RAW_LINES_SCHEMA.names)),
    "TotalPrice": "total_price",
}

_HEADER_BYTES = 16 * 1024


class _CsvLayout(NamedTuple):
    columns: tuple[str | None, ...]
    line_ending: str


def read_csv_by_name(
    spark: SparkSession, location: str, schema: StructType, description: str
) -> DataFrame:
    """Read the columns in ``schema`` from all files under ``location``, ignoring extra columns.

    Only the headers are read eagerly, so an unreadable file or missing column is reported before any output
    is overwritten. Files with the same layout share one scan. Newlines in quoted fields are preserved,
    empty fields and NaN become null, and a value that cannot be parsed as its column type fails the job.
    """
    paths = files.list_data_files(
        spark, find_first_available(spark, [location], description)
    )
    paths_by_layout = defaultdict(list)
    for path, layout in zip(
        paths,
        run_concurrently(
            *(partial(_detect_layout, spark, path, schema) for path in paths)
        ),
    ):
        paths_by_layout[layout].append(files.escape_glob(path))

    def read_layout(layout: _CsvLayout) -> DataFrame:
        fields = [
            schema[name] if name else StructField(f"_ignored_{position}", StringType())
            for position, name in enumerate(layout.columns)
        ]
        df = read_csv(
            spark,
            paths_by_layout[layout],
            StructType(fields),
            enforceSchema=True,
            lineSep=layout.line_ending,
        )
        return df.select(schema.names)

    nan_to_null_exprs = {
        field.name: nan_to_null(col(field.name))
        for field in schema
        if field.dataType == DoubleType()
    }
    return reduce(DataFrame.unionByName, map(read_layout, paths_by_layout)).withColumns(
        nan_to_null_exprs
    )


def _detect_layout(spark: SparkSession, path: str, schema: StructType) -> _CsvLayout:
    header_line = files.read_first_bytes(spark, path, _HEADER_BYTES).partition(b"\n")[0]
    try:
        [header] = csv.reader([header_line.decode("utf-8-sig")], strict=True)
    except (UnicodeDecodeError, csv.Error) as error:
        raise UnreadableInputError(
            f"{path} does not start with a CSV header in UTF-8."
        ) from error

    column_names = [_HEADER_TO_COLUMN.get(name, name) for name in header]
    if missing_or_duplicated := [
        name for name in schema.names if column_names.count(name) != 1
    ]:
        raise MissingColumnsError(
            f"Columns missing from or repeated in {path}: {', '.join(missing_or_duplicated)}."
        )
    columns = tuple(name if name in schema.names else None for name in column_names)
    return _CsvLayout(columns, "\r\n" if header_line.endswith(b"\r") else "\n")
