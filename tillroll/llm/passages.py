"""Detect exact duplicate passages at any word offset, within or across paragraphs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, shiftright, size, transform

from tillroll.llm.core.collisions import LATER, find_collisions, entries
from tillroll.llm.core.documents import DOC_KEY_COLUMNS, document_key, sanitized_text
from tillroll.llm.core.sequences import (
    Sequences,
    hash_ngrams,
    concat_ranges,
    iter_text_slices,
    words,
)
from tillroll.llm.core.stages import materialize_with_metrics

_WORD_BYTES = 5


def find_repeated_windows(docs: DataFrame, window_words: int) -> DataFrame:
    """Return the start positions of repeated word windows for each document key.

    ``twice`` lists the windows that occur more than once, and ``before`` those with an earlier occurrence.

    Hashing every window would shuffle more data than the corpus itself. Instead, half-length anchors are selected
    by content alone, such that every window contains one (closed syncmers, Edgar 2021). Only windows around a
    repeated anchor are then hashed, which misses no duplicates. Windows are compared by their 64-bit hashes.
    """
    anchor_words = window_words // 2 + 1
    texts = docs.select(*document_key(), sanitized_text().alias("text"))

    def iter_anchor_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_text_slices(batch["text"]):
            word_hashes = words(batch["text"][chunk])
            ngrams = hash_ngrams(word_hashes, anchor_words)
            starts = concat_ranges(word_hashes.bounds[:-1], ngrams.lengths)
            endpoint_min = np.minimum(
                word_hashes.values[starts],
                word_hashes.values[starts + anchor_words - 1],
            )
            yield _build_entries(
                batch[chunk],
                ngrams,
                endpoint_min
                == _sliding_window_min(word_hashes.values, anchor_words)[starts],
            )

    def iter_window_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_text_slices(batch["text"]):
            word_hashes = words(batch["text"][chunk])
            anchor_positions = batch["found"][chunk]
            ngrams = hash_ngrams(word_hashes, window_words)
            starts = concat_ranges(word_hashes.bounds[:-1], ngrams.lengths)
            row_starts = word_hashes.bounds[:-1].repeat(
                pc.list_value_length(anchor_positions).to_numpy()
            )
            anchors_before = np.bincount(
                row_starts + anchor_positions.flatten().to_numpy() + 1,
                minlength=len(word_hashes.values) + 1,
            )
            anchors_before = anchors_before.cumsum()
            yield _build_entries(
                batch[chunk],
                ngrams,
                anchors_before[starts + window_words - anchor_words + 1]
                > anchors_before[starts],
            )

    corpus_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    anchor_count = corpus_bytes / _WORD_BYTES * 2 / anchor_words
    repeated_anchors, metrics = materialize_with_metrics(
        find_collisions(
            texts,
            iter_anchor_entries,
            anchor_count,
            DOC_KEY_COLUMNS,
            lambda shared: shared["place"],
        ),
        anchors=F.sum(size("found")),
    )
    window_count = (metrics.anchors or 0) * anchor_words
    repeated_windows = find_collisions(
        texts.join(repeated_anchors, DOC_KEY_COLUMNS),
        iter_window_entries,
        window_count,
        DOC_KEY_COLUMNS,
        _encode_position_and_state,
    )

    def decode_positions(codes: Column) -> Column:
        return transform(codes, lambda code: shiftright(code, 1).cast("int"))

    later_occurrences = F.filter("found", lambda code: code % 2 == 1)
    return repeated_windows.select(
        *DOC_KEY_COLUMNS,
        decode_positions(col("found")).alias("twice"),
        decode_positions(later_occurrences).alias("before")
    )


def _build_entries(
    batch: pa.RecordBatch, ngrams: Sequences, mask: np.ndarray
) -> np.ndarray:
    row_indices = ngrams.rows[mask]
    doc_keys = {name: batch[name].to_numpy()[row_indices] for name in DOC_KEY_COLUMNS}
    return entries(
        ngrams.values[mask], **doc_keys, place=ngrams.places[mask].astype(np.int32)
    )


def _encode_position_and_state(shared: np.ndarray) -> np.ndarray:
    return shared["place"].astype(np.int64) * 2 + (shared["state"] == LATER)


def _sliding_window_min(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of every ``width`` consecutive values, computed by repeatedly doubling the window."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values
