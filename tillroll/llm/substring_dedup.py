"""Exact and near-duplicate removal of long passages across a corpus.

Long paragraphs are clustered with MinHash LSH banding and verified by exact Jaccard similarity. Runs of short
paragraphs are matched the same way. Paragraph matching misses a passage embedded in a longer paragraph, so it is
followed by an exact search for repeated word windows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    make_valid_utf8,
    struct,
    when,
)

from tillroll.errors import SettingsError
from tillroll.llm.core.documents import (
    DOC_KEY_COLUMNS,
    WHITESPACE_PATTERN,
    WORD,
    join_on_document_key,
    unpack_row,
)
from tillroll.llm.core.near_units import cluster_units
from tillroll.llm.core.sequences import Sequences, hash_ngrams, iter_text_slices, words
from tillroll.llm.core.stages import settle, small_arrow_batches
from tillroll.llm.line_runs import find_near_duplicate_runs
from tillroll.llm.passages import find_repeated_windows

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_RESULT_TYPE = pa.struct(
    {"text": pa.string(), "repeated_spans": _SPANS_TYPE, "removed_spans": _SPANS_TYPE}
)
_SPANS_DDL = "array<struct<start: bigint, end: bigint>>"


def find_paragraph_clusters(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Return each paragraph that has an exact or near duplicate, with its cluster's representative.

    A paragraph is a line of at least ``min_words`` words, compared by its lowercased word shingles.
    See ``cluster_units``.
    """
    if min_words < 1:
        raise SettingsError("A passage needs at least one word.")

    def hash_shingles(paragraphs: pa.Array) -> Sequences:
        return hash_ngrams(
            words(pc.utf8_lower(paragraphs)), shingle_words, keep_short=True
        )

    return cluster_units(
        docs,
        rf"(?:{WORD}{WHITESPACE_PATTERN}){{{min_words - 1}}}{WORD}",
        hash_shingles,
        threshold,
        recall,
    )


def dedup_substrings(
    docs: DataFrame,
    min_words: int = 50,
    shingle_words: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Remove duplicate paragraphs and repeated runs of ``min_words`` words, keeping the first occurrence.

    Consecutive short paragraphs are removed if they total at least ``min_words`` words and are a near duplicate
    of an earlier passage; see ``find_near_duplicate_runs``. A short line that repeats in isolation is kept.

    Occurrences are ordered by document id, then by position. Every row is returned, with the deduplicated
    ``text``. ``repeated_spans`` holds the character ranges of the original text that also occur elsewhere,
    including first occurrences, and ``removed_spans`` holds the ranges removed. Both are zero-based and
    end-exclusive.

    Null, empty and short texts are unchanged, and long texts are searched in full. Rows with the same id and
    text count as one document and get the same result; different texts with the same id are ordered by hash.
    Null ids, other columns and empty input follow the package conventions.
    """
    match_params = (min_words, shingle_words, threshold, recall)
    line_range = struct("place", "last")
    with small_arrow_batches(docs.sparkSession):
        clusters = find_paragraph_clusters(docs, *match_params)
        long_paragraphs = clusters.select(
            *DOC_KEY_COLUMNS, "place", col("place").alias("last"), "is_removed"
        )
        repeated_windows = settle(find_repeated_windows(docs, min_words))
        paragraph_matches = (
            long_paragraphs.unionByName(find_near_duplicate_runs(docs, *match_params))
            .groupBy(*DOC_KEY_COLUMNS)
            .agg(
                collect_set(line_range).alias("clustered"),
                collect_set(when(col("is_removed"), line_range)).alias("removed"),
            )
        )
        repeats = settle(
            settle(paragraph_matches).join(repeated_windows, DOC_KEY_COLUMNS, "full")
        )

    @arrow_udf(f"text string, repeated_spans {_SPANS_DDL}, removed_spans {_SPANS_DDL}")
    def dedup_texts(texts: pa.Array, matches: pa.Array) -> pa.Array:
        def dedup_row(text: pa.Scalar, row_matches: pa.StructScalar) -> dict | None:
            return (
                _remove_spans(text.as_py(), row_matches, min_words)
                if text.is_valid
                else None
            )

        chunks = (
            pa.array(map(dedup_row, texts[row_slice], matches[row_slice]), _RESULT_TYPE)
            for row_slice in iter_text_slices(texts.fill_null(""))
        )
        return pa.concat_arrays(list(chunks))

    has_repeats = col("clustered").isNotNull() | col("twice").isNotNull()
    matches = struct(
        *(
            coalesce(name, array()).alias(name)
            for name in repeats.drop(*DOC_KEY_COLUMNS).columns
        )
    )
    result = join_on_document_key(docs, repeats).withColumn(
        "cut", dedup_texts(when(has_repeats, make_valid_utf8("row.text")), matches)
    )
    span_columns = {
        name: coalesce(f"cut.{name}", array())
        for name in ("repeated_spans", "removed_spans")
    }
    return unpack_row(
        result, {"text": coalesce("cut.text", "row.text"), **span_columns}
    )


def _remove_spans(text: str, matches: pa.StructScalar, window_words: int) -> dict:
    """Convert line ranges and window start indices to merged character spans, and remove the duplicate spans."""
    code_points = np.frombuffer(f"\n{text}\n".encode("utf-32-le"), np.uint32)
    line_starts = np.flatnonzero(code_points == 10)
    in_word = (code_points != 32) & (code_points - 9 > 4)
    word_starts, word_ends = (
        np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    )

    def merge_spans(paragraph_field: str, window_field: str) -> list[tuple[int, int]]:
        first_lines, last_lines = (
            indices.to_numpy() for indices in matches[paragraph_field].values.flatten()
        )
        first_words = matches[window_field].values.to_numpy()
        starts = np.sort(
            np.concatenate([line_starts[first_lines], word_starts[first_words]])
        )
        ends = np.sort(
            np.concatenate(
                [
                    line_starts[last_lines + 1] - 1,
                    word_ends[first_words + window_words - 1],
                ]
            )
        )
        is_gap = np.ones(len(starts) + 1, bool)
        is_gap[1:-1] = starts[1:] > ends[:-1]
        return list(zip(starts[is_gap[:-1]].tolist(), ends[is_gap[1:]].tolist()))

    removed_spans = merge_spans("removed", "before")
    offsets = [0, *(offset for span in removed_spans for offset in span), len(text)]
    deduped_text = "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return {
        "text": deduped_text,
        "repeated_spans": merge_spans("clustered", "twice"),
        "removed_spans": removed_spans,
    }
