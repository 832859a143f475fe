"""MinHash signatures, LSH banding, and exact Jaccard verification of candidate pairs."""

import itertools
import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from tillroll.errors import SettingsError
from tillroll.llm.core.sequences import (
    Sequences,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    splitmix64,
)

_EMPTY_BIN = np.uint32(2**32 - 1)
_SCATTER_PASSES = 8
_BITMAP_ROWS = 24

# Shingles rehashed per batch. Repetitive text leaves most bins empty, and each empty bin rehashes the whole row.
_REHASHED_SHINGLES = 65_536


class BandingConfig(NamedTuple):
    """LSH parameters. Two texts are candidates if their signatures match in all ``rows`` of any of the ``bands``."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def tune_bands(threshold: float, recall: float, max_hashes: int = 144) -> BandingConfig:
    """Choose the longest bands that reach ``recall`` at the threshold, to minimize false positives."""
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise SettingsError("The threshold must be in (0, 1] and the recall in (0, 1).")
    for rows in range(max_hashes, 0, -1):
        for bands in range(1, max_hashes // rows + 1):
            if BandingConfig(bands, rows).recall(threshold) >= recall:
                return BandingConfig(bands, rows)
    return BandingConfig(math.ceil(math.log1p(-recall) / math.log1p(-threshold)), 1)


def compute_signatures(shingles: Sequences, num_hashes: int) -> np.ndarray:
    """Compute a signature of ``num_hashes`` minimum hashes for each non-empty row of shingles.

    Uses the similarity sketch of Dahlgaard, Knudsen and Thorup (2017), whose cost is nearly independent of
    ``num_hashes``. One hash function distributes a row's shingles over the bins, and each bin keeps its minimum.
    Rows with empty bins get further passes with new hash functions, whose values rank after the earlier ones.
    Any bin that is still empty falls back to its own MinHash.
    """
    values = shingles.values.astype(np.uint32)
    return _fill_empty_bins(
        _compute_bin_minima(values, shingles.lengths, num_hashes),
        values,
        shingles.bounds[:-1],
        shingles.lengths,
    )


def compute_band_keys(shingles: Sequences, banding: BandingConfig) -> np.ndarray:
    """Compute one 64-bit LSH key per row and band."""
    return _hash_bands(
        compute_signatures(shingles, banding.bands * banding.rows), banding
    )


def compute_span_band_keys(
    shingles: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    banding: BandingConfig,
) -> np.ndarray:
    """Compute the same keys as ``compute_band_keys`` for non-empty spans of a single sequence.

    Each shingle is binned once, however many spans contain it. The sequence is split into segments at every
    span boundary, and each span's minima come from a sparse-table range minimum query over its segments.
    """
    values = shingles.astype(np.uint32)
    num_hashes = banding.bands * banding.rows
    boundaries, boundary_indices = np.unique(
        np.concatenate([starts, starts + lengths]), return_inverse=True
    )
    start_segments, end_segments = boundary_indices.reshape(2, -1)
    range_minima = _compute_bin_minima(
        values[boundaries[0] : boundaries[-1]], np.diff(boundaries), num_hashes
    )
    width = 1
    minima = np.empty((len(starts), num_hashes), np.uint32)
    while width <= (end_segments - start_segments).max():
        spans = np.flatnonzero((end_segments - start_segments) // width == 1)
        minima[spans] = np.minimum(
            range_minima[start_segments[spans]],
            range_minima[end_segments[spans] - width],
        )
        range_minima = np.minimum(range_minima[:-width], range_minima[width:])
        width = 2 * width
    return _hash_bands(_fill_empty_bins(minima, values, starts, lengths), banding)


def _hash_multipliers(count: int) -> np.ndarray:
    return splitmix64(np.arange(count) + 1).astype(np.uint32) | 1


def _compute_bin_minima(
    values: np.ndarray, lengths: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return the minimum hash in each bin of each row. Some bins may remain empty."""
    minima = np.full((len(lengths), num_bins), _EMPTY_BIN)
    flat_minima = minima.ravel()
    rows = np.arange(len(minima))
    for pass_index, multiplier in enumerate(_hash_multipliers(_SCATTER_PASSES)):
        hashes = values * multiplier
        bin_indices = (rows * num_bins).repeat(lengths)
        bin_indices += (hashes >> 16) * num_bins >> 16
        np.minimum.at(flat_minima, bin_indices, hashes >> 4 | pass_index << 28)
        has_empty_bins = lengths * (pass_index + 1) < num_bins
        has_empty_bins[~has_empty_bins] = (
            minima[rows[~has_empty_bins]].max(axis=1) == _EMPTY_BIN
        )
        rows = rows[has_empty_bins]
        values = values[has_empty_bins.repeat(lengths)]
        lengths = lengths[has_empty_bins]
    return minima


def _fill_empty_bins(
    minima: np.ndarray, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Fill each empty bin with its own MinHash, computed over the row's span of ``values``."""
    flat_minima = minima.ravel()
    num_bins = minima.shape[1]
    empty_indices = np.flatnonzero(flat_minima == _EMPTY_BIN)
    multipliers = _hash_multipliers(_SCATTER_PASSES + num_bins)[_SCATTER_PASSES:]
    for start, end in itertools.pairwise(
        find_run_offsets(
            lengths[empty_indices // num_bins].cumsum() // _REHASHED_SHINGLES
        )
    ):
        rows, bins = np.divmod(empty_indices[start:end], num_bins)
        hashes = values[concat_ranges(starts[rows], lengths[rows])] * multipliers[
            bins
        ].repeat(lengths[rows])
        flat_minima[empty_indices[start:end]] = np.minimum.reduceat(
            hashes, lengths_to_offsets(lengths[rows])[:-1]
        )
    return minima


def _hash_bands(signatures: np.ndarray, banding: BandingConfig) -> np.ndarray:
    weighted = signatures * (splitmix64(~np.arange(signatures.shape[1])) | 1)
    return splitmix64(weighted.reshape(-1, banding.rows, banding.bands).sum(axis=1))


def make_jaccard_predicate(
    shingles: Sequences, threshold: float
) -> Callable[[slice], Callable]:
    """Return a factory that builds, for a tile of rows, a predicate for Jaccard similarity >= ``threshold``."""
    sorted_values = shingles.values.copy()
    for start, end in itertools.pairwise(shingles.bounds.tolist()):
        sorted_values[start:end].sort()
    is_first_occurrence = sorted_values != np.roll(sorted_values, 1)
    is_first_occurrence[shingles.bounds[:-1]] = True
    sizes = np.add.reduceat(is_first_occurrence, shingles.bounds[:-1], dtype=np.int64)
    sets = np.split(sorted_values[is_first_occurrence], sizes.cumsum()[:-1])

    def compute_similarities(probe: int, candidates: np.ndarray) -> np.ndarray:
        candidate_values = np.concatenate(
            [sets[candidate] for candidate in candidates.tolist()]
        )
        lengths = sizes[candidates]
        is_common = (
            sets[probe].take(sets[probe].searchsorted(candidate_values), mode="clip")
            == candidate_values
        )
        intersection_sizes = np.add.reduceat(
            is_common, lengths.cumsum() - lengths, dtype=np.int64
        )
        return intersection_sizes / (sizes[probe] + lengths - intersection_sizes)

    def make_tile_predicate(tile: slice) -> Callable[[int, np.ndarray], np.ndarray]:
        bitmaps = (
            _parity_bitmaps(sets[tile])
            if tile.stop - tile.start >= _BITMAP_ROWS
            else None
        )

        def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
            mask = np.ones(len(candidates), bool)
            if bitmaps is not None:
                hamming_distances = np.bitwise_count(
                    bitmaps[candidates] ^ bitmaps[probe]
                ).sum(axis=1, dtype=np.int64)
                total_sizes = sizes[tile][candidates] + sizes[tile][probe]
                mask = (total_sizes - hamming_distances) / (
                    total_sizes + hamming_distances
                ) >= threshold
            if mask.any():
                mask[mask.copy()] = (
                    compute_similarities(
                        probe + tile.start, candidates[mask] + tile.start
                    )
                    >= threshold
                )
            return mask

        return is_similar

    return make_tile_predicate


def _parity_bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """Build one bitmap per set, in which each element flips one bit (Sandes et al. 2020).

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
    This prunes most false candidates in a large tile at about 1% of the cost of an exact comparison.
    """
    elements = Sequences(
        np.concatenate(sets),
        lengths_to_offsets(np.array([len(shingle_set) for shingle_set in sets])),
    )
    num_bits = 64 * (len(elements.values) // (16 * len(sets)) + 1)
    flip_counts = np.bincount(
        elements.rows * num_bits + (elements.values % num_bits).view(np.int64),
        minlength=len(sets) * num_bits,
    )
    return (
        np.packbits(flip_counts.astype(np.uint8) & 1)
        .view(np.uint64)
        .reshape(len(sets), -1)
    )
