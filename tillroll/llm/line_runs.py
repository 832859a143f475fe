"""Detect near-duplicate passages that span several short lines.

A run is a sequence of whole lines that has at least ``min_words`` words and cannot be split into two such
sequences, so every longer passage is made of runs. Using only the shortest run from each line is not enough: edits
can push it below the similarity threshold while a longer run still matches. Adjacent runs overlap and are similar,
so transitive clustering would chain through a whole text and include its first occurrence. Only direct matches count.
"""

import itertools
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    replace,
    struct,
)

from tillroll.llm.core.buckets import find_direct_matches
from tillroll.llm.core.collisions import find_collisions, entries
from tillroll.llm.core.documents import DOC_KEY_COLUMNS, document_key, sanitized_text
from tillroll.llm.core.minhash import (
    BandingConfig,
    make_jaccard_predicate,
    compute_span_band_keys,
    tune_bands,
)
from tillroll.llm.core.sequences import (
    Sequences,
    lengths_to_offsets,
    hash_ngrams,
    concat_ranges,
    find_run_offsets,
    iter_text_slices,
    words,
)
from tillroll.llm.core.stages import settle

_CANDIDATES_DDL = "doc bigint, version bigint, place int, last int, text string, buckets array<bigint>"
_MATCH_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "place": pa.int32(),
        "last": pa.int32(),
        "is_removed": pa.bool_(),
        "is_final": pa.bool_(),
    }
)
_MATCH_DDL = "node bigint, place int, last int, is_removed boolean, is_final boolean"
_MEMBER_BYTES = 64
_WORD_BYTES = 5
_RUNS_PER_BATCH = 4096

# In a large group of near duplicates, the first few comparisons almost always resolve a run.
_INITIAL_COMPARISONS = 16


class _RunBatch(NamedTuple):
    """Each run's row index, first and last line within that row, and band keys, plus the lines of all rows."""

    rows: np.ndarray
    places: np.ndarray
    lasts: np.ndarray
    keys: np.ndarray
    lines: pa.ListArray


def find_near_duplicate_runs(
    docs: DataFrame, min_words: int, shingle_words: int, threshold: float, recall: float
) -> DataFrame:
    """Return the document key, line range (``place`` to ``last``) and ``is_removed`` for each near-duplicate run.

    Runs match if they do not overlap and their lowercase word shingles have a Jaccard similarity of at least
    ``threshold``; the later one is marked for removal. A line at either end of a run is excluded unless it contains
    half of a shared shingle or is half covered by one. Exact duplicates are handled by ``find_repeated_windows``,
    and pairs of single lines by ``cluster_units``.
    """
    banding = tune_bands(threshold, recall)
    iter_runs = partial(
        _iter_run_batches,
        min_words=min_words,
        shingle_words=shingle_words,
        banding=banding,
    )

    def iter_band_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for chunk in iter_text_slices(batch["text"]):
            for batch_index, runs in enumerate(iter_runs(batch["text"][chunk])):
                yield _build_band_entries(batch[chunk], runs, batch_index)

    def iter_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_text_slices(batch["text"]):
                yield from (
                    _extract_candidates(batch[chunk], runs)
                    for runs in iter_runs(batch["text"][chunk])
                )

    texts = docs.select(*document_key(), sanitized_text().alias("text"))
    newline_count = octet_length("text") - octet_length(replace("text", lit("\n")))
    doc_sizes = docs.select(
        (newline_count + 1.0).alias("lines"), octet_length("text").alias("bytes")
    )
    line_count = col("lines")
    runs_per_line = least(
        line_count * min_words * _WORD_BYTES / (col("bytes") + 1) + 1,
        line_count,
        lit(min_words),
    )
    run_count = doc_sizes.agg(F.sum(line_count * runs_per_line)).first()[0] or 0
    collisions = settle(
        find_collisions(
            texts,
            iter_band_entries,
            run_count * banding.bands,
            ["version"],
            lambda colliding: colliding["key"],
        )
    )
    candidates = texts.join(collisions, "version").mapInArrow(
        iter_candidates, _CANDIDATES_DDL
    )
    first_occurrences = candidates.groupBy("text").agg(
        F.min(struct(*DOC_KEY_COLUMNS, "place", "last", "buckets")).alias("first")
    )
    distinct_runs = settle(
        first_occurrences.select(
            "first.*", "text", monotonically_increasing_id().alias("node")
        )
    )

    bucket_members = distinct_runs.select(
        explode("buckets").alias("bucket"),
        "node",
        (col("last") > col("place")).alias("is_probe"),
        (octet_length("text") + _MEMBER_BYTES).alias("bytes"),
    )
    payloads = distinct_runs.select(
        "node", struct(*DOC_KEY_COLUMNS, "place", "last", "text").alias("payload")
    )
    match_fn = partial(_match_runs, shingle_words=shingle_words, threshold=threshold)
    grouped_matches = find_direct_matches(
        bucket_members, payloads, match_fn, _MATCH_DDL
    ).groupBy("node", "is_removed")
    spans = grouped_matches.agg(
        F.min("place").alias("place"), F.max("last").alias("last")
    )
    return spans.join(distinct_runs.select("node", *DOC_KEY_COLUMNS), "node").select(
        *DOC_KEY_COLUMNS, "place", "last", "is_removed"
    )


def _iter_run_batches(
    texts: pa.Array, min_words: int, shingle_words: int, banding: BandingConfig
) -> Iterator[_RunBatch]:
    """Yield all runs in the texts, in batches of bounded size."""
    lines = pc.split_pattern(texts, "\n")
    word_hashes = words(pc.utf8_lower(lines.values))
    line_offsets = lines.offsets.to_numpy()
    non_empty_lines = np.flatnonzero(word_hashes.lengths)
    row_indices = lines.value_parent_indices().to_numpy()[non_empty_lines]
    word_offsets = lengths_to_offsets(word_hashes.lengths[non_empty_lines])
    line_positions = (non_empty_lines - line_offsets[row_indices]).astype(np.int32)
    min_ends = word_offsets.searchsorted(word_offsets + min_words)
    end_limits = np.minimum(
        min_ends.take(min_ends[:-1], mode="clip"),
        row_indices.searchsorted(row_indices, "right") + 1,
    )
    run_offsets = lengths_to_offsets(np.maximum(end_limits - min_ends[:-1], 0))

    for start in range(0, run_offsets[-1], _RUNS_PER_BATCH):
        run_indices = np.arange(start, min(start + _RUNS_PER_BATCH, run_offsets[-1]))
        start_lines = run_offsets.searchsorted(run_indices, "right") - 1
        end_lines = min_ends[start_lines] + run_indices - run_offsets[start_lines]
        keys = compute_span_band_keys(
            *_shingle_runs(
                word_hashes.values,
                word_offsets[start_lines],
                word_offsets[end_lines],
                shingle_words,
            ),
            banding,
        )
        yield _RunBatch(
            row_indices[start_lines],
            line_positions[start_lines],
            line_positions[end_lines - 1],
            keys.view(np.int64),
            lines,
        )


def _shingle_runs(
    word_hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, shingle_words: int
) -> tuple[np.ndarray, ...]:
    """Return a shared shingle array with each run's offset and shingle count. A short run yields one shingle."""
    covered_words = word_hashes[starts.min() : ends.max()]
    lengths = ends - starts
    shared_shingles = hash_ngrams(
        Sequences(covered_words, np.array([0, len(covered_words)])), shingle_words
    ).values
    is_short = lengths < shingle_words
    short_runs = Sequences(
        word_hashes[concat_ranges(starts[is_short], lengths[is_short])],
        lengths_to_offsets(lengths[is_short]),
    )
    shingles = np.concatenate(
        [
            shared_shingles,
            hash_ngrams(short_runs, shingle_words, keep_short=True).values,
        ]
    )
    shingle_starts = np.where(
        is_short, len(shared_shingles) + is_short.cumsum() - 1, starts - starts.min()
    )
    return shingles, shingle_starts, np.maximum(lengths - shingle_words + 1, 1)


def _build_band_entries(
    docs: pa.RecordBatch, runs: _RunBatch, batch_index: int
) -> np.ndarray:
    """Build band key entries, repeating a key only for disjoint runs, or nearly every text would collide with itself."""
    row_scoped_keys = (runs.keys + runs.rows[:, None]).ravel()
    order = row_scoped_keys.argsort()
    group_starts = find_run_offsets(row_scoped_keys[order])[:-1]
    run_indices = order // runs.keys.shape[1]
    has_disjoint_runs = np.maximum.reduceat(
        runs.places[run_indices], group_starts
    ) > np.minimum.reduceat(runs.lasts[run_indices], group_starts)
    # Keep the entries in text order so that the versions compress much better in the shuffle.
    key_indices = np.concatenate(
        [np.sort(order[group_starts]), order[group_starts[has_disjoint_runs]]]
    )
    occurrence_ids = (np.arange(len(key_indices)) >= len(group_starts)) + np.int32(
        2 * batch_index
    )
    versions = docs["version"].to_numpy()[runs.rows[key_indices // runs.keys.shape[1]]]
    return entries(
        runs.keys.ravel()[key_indices], version=versions, turn=occurrence_ids
    )


def _extract_candidates(docs: pa.RecordBatch, runs: _RunBatch) -> pa.RecordBatch:
    """Return the runs that have any of the colliding keys in ``found``, with their text and those keys."""
    is_colliding = (
        pc.is_in(runs.keys.ravel(), docs["found"].flatten())
        .to_numpy(False)
        .reshape(runs.keys.shape)
    )
    candidate_indices = np.flatnonzero(is_colliding.any(axis=1))
    rows = runs.rows[candidate_indices]
    first_lines = runs.places[candidate_indices]
    last_lines = runs.lasts[candidate_indices]
    line_counts = last_lines - first_lines + 1
    lines = runs.lines.values.take(
        concat_ranges(runs.lines.offsets.to_numpy()[rows] + first_lines, line_counts)
    )
    return pa.record_batch(
        {
            **{name: docs[name].take(rows) for name in DOC_KEY_COLUMNS},
            "place": first_lines,
            "last": last_lines,
            "text": pc.binary_join(
                pa.ListArray.from_arrays(lengths_to_offsets(line_counts), lines),
                pa.scalar("\n", lines.type),
            ),
            "buckets": pa.ListArray.from_arrays(
                lengths_to_offsets(is_colliding.sum(axis=1)[candidate_indices]),
                runs.keys[is_colliding],
            ),
        }
    )


def _match_runs(
    tiles: pa.Table, shingle_words: int, threshold: float
) -> pa.RecordBatch:
    """Return the line ranges each probe shares with earlier and, separately, later near duplicates in its tile."""
    runs = tiles["payload"].combine_chunks()
    is_probe = tiles["is_probe"].to_numpy()
    docs, versions, first_lines, last_lines = (
        runs.field(name).to_numpy() for name in (*DOC_KEY_COLUMNS, "place", "last")
    )
    doc_ranks = (
        np.unique(np.stack([docs, versions], axis=1), axis=0, return_inverse=True)[
            1
        ].ravel()
        << 32
    )
    starts = doc_ranks + first_lines
    ends = doc_ranks + last_lines
    nodes = tiles["label"].to_pylist()

    lines = pc.split_pattern(pc.utf8_lower(runs.field("text")), "\n")
    word_hashes = words(lines.values)
    line_offsets = lines.offsets.to_numpy()
    word_lines = word_hashes.rows
    word_offsets = word_hashes.bounds[line_offsets]
    min_overlaps = np.minimum(word_hashes.lengths, shingle_words) / 2
    shingles = hash_ngrams(
        Sequences(word_hashes.values, word_offsets), shingle_words, keep_short=True
    )
    make_tile_predicate = make_jaccard_predicate(shingles, threshold)
    shingles_by_run = np.split(shingles.values, shingles.bounds[1:-1])

    def find_shared_line_range(run: int, similar_runs: np.ndarray) -> tuple[int, int]:
        other_shingles = np.sort(
            np.concatenate([shingles_by_run[other] for other in similar_runs.tolist()])
        )
        is_shared = (
            other_shingles.take(
                other_shingles.searchsorted(shingles_by_run[run]), mode="clip"
            )
            == shingles_by_run[run]
        )
        shared_starts = is_shared.nonzero()[0] + word_offsets[run]
        start = shared_starts[0]
        end = min(shared_starts[-1] + shingle_words, word_offsets[run + 1])
        first = word_lines[start]
        last = word_lines[end - 1]
        shift = first_lines[run] - line_offsets[run]
        if word_hashes.bounds[first + 1] - start < min_overlaps[first]:
            first = word_lines[word_hashes.bounds[first + 1]]
        if end - word_hashes.bounds[last] < min_overlaps[last]:
            last = word_lines[word_hashes.bounds[last] - 1]
        return int(first + shift), int(last + shift)

    def iter_tile_matches(tile: slice) -> Iterator[tuple]:
        is_similar = make_tile_predicate(tile)
        is_candidate = ~is_probe[tile] | is_probe[tile].all()
        for probe in is_probe[tile].nonzero()[0].tolist():
            run = probe + tile.start
            earlier = (is_candidate & (ends[tile] < starts[run])).nonzero()[0]
            later = (is_candidate & (starts[tile] > ends[run])).nonzero()[0]
            for candidates, is_removed in (
                (earlier[:_INITIAL_COMPARISONS], True),
                (earlier[_INITIAL_COMPARISONS:], True),
                (later, False),
            ):
                if len(candidates) and len(
                    similar_runs := candidates[is_similar(probe, candidates)]
                ):
                    span = find_shared_line_range(run, similar_runs + tile.start)
                    is_final = is_removed and span == (
                        first_lines[run],
                        last_lines[run],
                    )
                    yield nodes[run], *span, is_removed, is_final
                    if is_final:
                        break

    tile_slices = itertools.starmap(
        slice, itertools.pairwise(find_run_offsets(tiles["tile"].to_numpy()).tolist())
    )
    matches = [match for tile in tile_slices for match in iter_tile_matches(tile)]
    return pa.RecordBatch.from_struct_array(pa.array(matches, pa.struct(_MATCH_SCHEMA)))
