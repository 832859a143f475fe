"""Remove duplicate and near-duplicate lines, such as menus, footers and licence notices, across a corpus."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_repeat,
    array_sort,
    coalesce,
    col,
    collect_set,
    flatten,
    get,
    isnull,
    lit,
    size,
    split,
    transform,
    when,
)

from tillroll.llm.core.documents import (
    DOC_KEY_COLUMNS,
    WORD,
    join_on_document_key,
    unpack_row,
)
from tillroll.llm.core.near_units import cluster_units
from tillroll.llm.core.sequences import Sequences, hash_character_shingles
from tillroll.llm.core.stages import settle


def find_line_clusters(
    docs: DataFrame,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return every line with an exact or near duplicate, and its cluster's representative; see ``cluster_units``.

    Lines are trimmed, lowercased and compared by their character shingles. A line shorter than a shingle is
    one shingle, and blank lines are ignored. Changing one character affects up to ``shingle_chars`` shingles,
    so longer shingles produce fewer false candidates but miss near duplicates among short lines.
    """

    def compute_shingles(lines: pa.Array) -> Sequences:
        return hash_character_shingles(
            pc.utf8_lower(pc.ascii_trim_whitespace(lines)), shingle_chars
        )

    return cluster_units(docs, WORD, compute_shingles, threshold, recall)


def dedup_lines(
    docs: DataFrame,
    shingle_chars: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Deduplicate lines, keeping each near-duplicate cluster's first line in the document with the lowest ID.

    Every row is returned, with the remaining lines in ``text``, the original line count in ``n_lines``, and
    zero-based line numbers in ``removed_lines``. Null and empty texts have no lines and are left unchanged. A
    text whose lines are all removed becomes empty. Long lines are not truncated. Rows with the same ID and text
    are treated as one document and get the same result; different texts with the same ID are ordered by their
    hash. Null IDs, other columns and empty inputs follow the package conventions.
    """
    removals = find_line_clusters(docs, shingle_chars, threshold, recall).filter(
        "is_removed"
    )
    removals_by_doc = removals.groupBy(*DOC_KEY_COLUMNS).agg(
        array_sort(collect_set("place")).alias("removed")
    )
    flagged = join_on_document_key(
        docs, settle(removals_by_doc.withColumn("flags", _line_mask(col("removed"))))
    )

    text = col("row.text")
    lines = split("row.text", "\n")
    remaining_lines = F.filter(
        lines, lambda _, line_number: ~get("flags", line_number).eqNullSafe(True)
    )
    return unpack_row(
        flagged,
        {
            "text": when(isnull("removed"), text).otherwise(
                array_join(remaining_lines, "\n")
            ),
            "n_lines": when(text != "", size(lines)).otherwise(0).cast("bigint"),
            "removed_lines": coalesce("removed", array()),
        },
    )


def _line_mask(line_numbers: Column) -> Column:
    """Convert ascending line numbers to a boolean mask ending at the last one, for constant-time lookups."""

    def build_mask_segment(line_number: Column, position: Column) -> Column:
        gap = line_number - coalesce(get(line_numbers, position - 1) + 1, lit(0))
        return array_append(array_repeat(lit(False), gap), True)

    return flatten(transform(line_numbers, build_mask_segment))
