"""Vectorized hashing of the characters, words and n-grams in a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Hashing needs about 50 bytes of memory per byte of text and is fastest when the data fits in the CPU cache.
_SLICE_BYTES = 128 * 1024
_ROW_BYTES = 32

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)


class Sequences(NamedTuple):
    """A ragged array stored as flat values and offsets: row i is ``values[bounds[i] : bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.bounds[1:] - self.bounds[:-1]

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.arange(len(self.bounds) - 1).repeat(self.lengths)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - self.bounds[:-1].repeat(self.lengths)

    def take(self, rows: np.ndarray) -> "Sequences":
        starts = self.bounds[rows]
        lengths = self.bounds[rows + 1] - starts
        return Sequences(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    lengths.cumsum(out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each pair of start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + (starts - offsets[:-1]).repeat(lengths)


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the end offset of the last run."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def iter_text_slices(
    texts: pa.Array, target_bytes: int = _SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each about ``target_bytes`` unless a single text is larger."""
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    offsets = find_run_offsets(cumulative_bytes // target_bytes).tolist()
    return map(slice, offsets, offsets[1:])


def to_code_points(texts: pa.Array) -> Sequences:
    """Return the Unicode code points of each text."""
    joined = _join_texts(texts, "").as_py().decode().encode("utf-32-le")
    return Sequences(
        np.frombuffer(joined, np.uint32),
        lengths_to_offsets(pc.utf8_length(texts).to_numpy()),
    )


def split_word_bytes(texts: pa.Array) -> tuple[Sequences, np.ndarray]:
    """Return the UTF-8 bytes of every word, and the offsets of each text into those words."""
    data = np.frombuffer(b" %b " % _join_texts(texts, " ").as_py(), np.uint8)
    in_word = (data != 32) & (data - 9 > 4)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    text_starts = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
    return Sequences(data[in_word], lengths_to_offsets(ends - starts)), np.searchsorted(
        starts, text_starts
    )


def hash_rows(rows: Sequences) -> np.ndarray:
    return _hash_spans(rows.values, rows.bounds[:-1], rows.bounds[1:])


def words(texts: pa.Array) -> Sequences:
    """Split each text on ASCII whitespace and return a 64-bit hash of each word."""
    word_bytes, offsets = split_word_bytes(texts)
    return Sequences(hash_rows(word_bytes), offsets)


def hash_ngrams(rows: Sequences, size: int, keep_short: bool = False) -> Sequences:
    """Return a 64-bit hash of each n-gram of ``size`` values. With ``keep_short``, a shorter row is one n-gram."""
    lengths = rows.lengths
    counts = np.maximum(lengths - size + 1, int(keep_short))
    starts = concat_ranges(rows.bounds[:-1], counts)
    ends = starts + np.minimum(lengths, size).repeat(counts)
    return Sequences(_hash_spans(rows.values, starts, ends), lengths_to_offsets(counts))


def hash_character_shingles(texts: pa.Array, size: int) -> Sequences:
    """Return a 64-bit hash of each shingle of ``size`` characters. A shorter text is one shingle.

    Code points are split into byte planes so that a single 64-bit load covers eight characters. Latin text
    has only one non-zero plane.
    """
    padded = to_code_points(pc.utf8_rpad(texts, size, "\n"))
    count = len(padded.values)
    hashes = np.zeros(len(padded.values), np.uint64)
    for byte_index in range(-(-int(padded.values.max(initial=0)).bit_length() // 8)):
        plane = np.concatenate(
            [padded.values.view(np.uint8)[byte_index::4], np.zeros(size + 8, np.uint8)]
        )
        for start in range(0, size, 8):
            unused_bits = 8 * max(0, start + 8 - size)
            partial_hashes = (
                np.ndarray(count, np.uint64, plane, start, (1,)) << unused_bits
            )
            partial_hashes ^= partial_hashes >> 29
            partial_hashes *= pow(_HASH_BASE, start + byte_index + 1, 2**64)
            hashes += partial_hashes
    hashes ^= hashes >> 32
    is_full_shingle = np.ones(count, bool)
    is_full_shingle[padded.bounds[1:, None] - np.arange(1, size)] = False
    return Sequences(
        hashes[is_full_shingle], lengths_to_offsets(padded.lengths - size + 1)
    )


def _join_texts(texts: pa.Array, separator: str) -> pa.BinaryScalar:
    text_list = pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary()))
    return pc.binary_join(text_list, separator.encode())[0]


def _hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute polynomial hashes from prefix sums, so each span takes constant time regardless of length."""
    prefix_sums = np.full(len(values) + 1, _HASH_BASE, np.uint64).cumprod()
    prefix_sums[1:] *= values + np.uint64(1)
    prefix_sums.cumsum(out=prefix_sums)
    hashes = prefix_sums.take(ends) - prefix_sums.take(starts)
    hashes *= (
        np.full(len(prefix_sums), _HASH_BASE_INVERSE, np.uint64).cumprod().take(starts)
    )
    return splitmix64(hashes)
