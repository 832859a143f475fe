"""Column expressions for documents, and helpers for joining results back to the input rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    regexp_count,
    struct,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

# Composite key that identifies a document in intermediate tables; see ``document_key``.
DOC_KEY_COLUMNS = ["doc", "version"]


def document_key(*also: str) -> list[Column]:
    """Return a non-null composite key that sorts by ID and distinguishes different texts with the same ID.

    Columns named in ``also`` are hashed together with the text.
    """
    doc_id = coalesce(col("doc_id").cast("bigint"), lit(2**63 - 1))
    return [doc_id.alias("doc"), xxhash64("text", *also).alias("version")]


def sanitized_text() -> Column:
    """Return the text as valid UTF-8, with null replaced by an empty string."""
    return coalesce(make_valid_utf8("text"), lit(""))


def word_count() -> Column:
    """Count the words in the text, delimited by ASCII whitespace."""
    return regexp_count(sanitized_text(), lit(WORD)).cast("bigint")


def with_struct_fields(
    docs: DataFrame, struct_col: Column, field_names: Iterable[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, replacing existing columns of the same name."""
    packed_df = docs.select(struct("*").alias("row"), struct_col.alias("result"))
    return unpack_row(packed_df, {name: col("result")[name] for name in field_names})


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left", also: Iterable[str] = ()
) -> DataFrame:
    """Join ``results`` on ``DOC_KEY_COLUMNS``, packing the document columns into ``row`` to avoid name collisions."""
    return docs.select(*document_key(*also), struct("*").alias("row")).join(
        results, DOC_KEY_COLUMNS, how
    )


def unpack_row(
    packed_df: DataFrame, columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct into top-level columns, adding or replacing those given in ``columns``."""
    row = reduce(
        lambda acc, field: acc.withField(*field), (columns or {}).items(), col("row")
    )
    return packed_df.select(row.alias("row")).select("row.*")
