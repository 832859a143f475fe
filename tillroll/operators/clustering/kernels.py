"""Array routines that tasks run on one bounded block of points or edges."""

import itertools
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Tasks carry this module's code with them, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LEAF_POINTS = 128
_DISTANCE_CHUNK_SIZE = 65_536

# Distances are summed for a patch of so many nearby points at a time.
_BATCH_POINTS = 192
_STRIP_SIZE = 32_768

# Beyond this many squared radii from a patch's middle, a dot product loses under three of its sixteen digits.
_NEAR_SQUARED_RADII = 1.25
_MIN_SQUARED_DISTANCE = 1e-280


def to_coordinate_matrix(
    table: pa.Table | pa.RecordBatch, axes: Sequence[str]
) -> np.ndarray:
    """One row per point and one column per axis."""
    return np.column_stack([table[axis].to_numpy() for axis in axes])


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """From differences, not dot products, so that equal points are exactly zero apart."""
    total = np.square(left[:, 0, None] - right[:, 0])
    for axis in range(1, left.shape[1]):
        difference = left[:, axis, None] - right[:, axis]
        total += np.square(difference, out=difference)
    return total


def find_component_roots(
    sources: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of an edge list, and the smallest node that each is connected to."""
    nodes, ends = np.unique(np.concatenate([sources, targets]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        ends = root[ends]
        ends = ends[:, ends[0] != ends[1]]
    return nodes, nodes[root]


class PointBlock(NamedTuple):
    """Points sorted by cluster; ``starts`` are the rows at which the clusters begin."""

    positions: np.ndarray
    starts: np.ndarray


def compute_distance_sums(
    left: PointBlock, right: PointBlock
) -> tuple[np.ndarray, np.ndarray]:
    """For the points of each side, the sum of distances to every cluster of the other side."""
    to_right = np.empty((len(left.positions), len(right.starts)))
    to_left = np.zeros((len(left.starts), len(right.positions)))
    for cluster, (start, end) in enumerate(
        itertools.pairwise([*left.starts, len(left.positions)])
    ):
        for rows, sums in _iter_batch_distance_sums(
            left.positions[start:end], right, to_left[cluster]
        ):
            to_right[start + rows] = sums
    return to_right, to_left.T


def _iter_batch_distance_sums(
    points: np.ndarray, block: PointBlock, to_points: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Some rows of the points at a time, with their sums of distances to every cluster of the block.

    The distances from each of the block's points are added to ``to_points``, if that is given.
    """
    targets = np.asfortranarray(block.positions)
    clusters = np.arange(len(block.starts)).repeat(
        np.diff(block.starts, append=len(targets))
    )
    for rows in _iter_spatial_batches(points, np.arange(len(points))):
        sums = np.zeros((len(rows), len(block.starts)))
        for columns, squares in _iter_squared_distance_strips(points[rows], targets):
            distances = np.sqrt(squares, out=squares)
            owners = clusters[columns]
            if owners[0] == owners[-1]:
                sums[:, owners[0]] += distances @ np.ones(len(owners))
            else:
                starts = np.flatnonzero(
                    np.concatenate([[True], owners[1:] != owners[:-1]])
                )
                sums[:, owners[starts]] += np.add.reduceat(distances, starts, axis=1)
            if to_points is not None:
                to_points[columns] += np.ones(len(rows)) @ distances
        yield rows, sums


def _iter_spatial_batches(points: np.ndarray, rows: np.ndarray) -> Iterator[np.ndarray]:
    """The rows in small sets of nearby points, by halving along the widest axis."""
    if len(rows) > _BATCH_POINTS:
        along = points[rows, np.ptp(points[rows], axis=0).argmax()]
        for half in np.split(
            rows[along.argpartition(len(rows) // 2)], [len(rows) // 2]
        ):
            yield from _iter_spatial_batches(points, half)
    elif len(rows):
        yield rows


def _iter_squared_distance_strips(
    patch: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[slice | np.ndarray, np.ndarray]]:
    """Some targets at a time, with their squared distances to the patch; a target's other strips hold zeros.

    One matrix product gives a whole strip. Taken from the patch's middle, it cancels digits only for the targets
    near the patch, so those come from differences, and equal points stay exactly zero apart.
    """
    middle = (patch.min(axis=0) + patch.max(axis=0)) / 2
    norms = np.square(patch - middle).sum(axis=1)
    factors = np.column_stack([2 * (middle - patch), norms, np.ones(len(patch))])
    terms = np.ones((factors.shape[1], len(targets)))
    offsets = np.subtract(targets.T, middle[:, None], out=terms[:-2])
    np.einsum("ij,ij->j", offsets, offsets, out=terms[-1])
    near = np.flatnonzero(
        terms[-1] <= max(_NEAR_SQUARED_RADII * norms.max(), _MIN_SQUARED_DISTANCE)
    )
    terms[:, near] = 0

    step = _STRIP_SIZE // len(patch)
    for columns in (
        slice(first, first + step) for first in range(0, len(targets), step)
    ):
        yield columns, factors @ terms[:, columns]
    for columns in (near[first : first + step] for first in range(0, len(near), step)):
        yield columns, squared_distances(patch, np.asfortranarray(targets[columns]))


def compute_silhouette_terms(
    probes: np.ndarray,
    probe_clusters: np.ndarray,
    points: np.ndarray,
    clusters: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """What some points add to each probe's mean distance to its own cluster, and to the nearest other one.

    ``sizes`` are those of the points' whole clusters. The first is NaN for a probe alone in its cluster.
    """
    order = clusters.argsort(kind="stable")
    names, starts = np.unique(clusters[order], return_index=True)
    targets = np.asfortranarray(points[order])
    sizes = sizes[order][starts]
    others = np.where(sizes > 1, sizes - 1, np.nan)
    own, rival = np.empty((2, len(probes)))
    step = max(1, _DISTANCE_CHUNK_SIZE // len(targets))
    for rows in (slice(first, first + step) for first in range(0, len(probes), step)):
        distances = squared_distances(probes[rows], targets)
        sums = np.add.reduceat(np.sqrt(distances, out=distances), starts, axis=1)
        is_own = probe_clusters[rows, None] == names
        own[rows] = np.where(is_own, sums / others, 0).sum(axis=1)
        rival[rows] = np.where(is_own, np.inf, sums / sizes).min(axis=1)
    return own, rival


def group_by_position(points: pa.Table, axes: Sequence[str]) -> pa.Table:
    """Each distinct position, with the ``cluster`` of every row there in a ``cluster_list``."""
    return points.group_by(list(axes), use_threads=False).aggregate(
        [("cluster", "list")]
    )


def count_cluster_members(places: pa.Table, clusters: np.ndarray) -> np.ndarray:
    """For each row of ``by_position``, how many of its points are in each of the ascending ``clusters``."""
    lists = places["cluster_list"].combine_chunks()
    counts = np.zeros((len(lists), len(clusters)), np.int32)
    np.add.at(
        counts,
        (
            lists.value_parent_indices().to_numpy(),
            clusters.searchsorted(lists.flatten()),
        ),
        1,
    )
    return counts


def add_distance_sums(
    sums: np.ndarray, probes: np.ndarray, positions: np.ndarray, members: np.ndarray
) -> None:
    """Add each probe's distances to the ``members`` of every cluster, measuring a position only once."""
    order = np.lexsort(members.T)
    targets = positions[order]
    members = members[order]
    starts = np.flatnonzero(np.diff(members, axis=0, prepend=-1).any(axis=1))
    weights = members[starts].astype(float)
    for rows, to_alike in _iter_batch_distance_sums(
        probes, PointBlock(targets, starts)
    ):
        sums[rows] += to_alike @ weights


class Split(NamedTuple):
    """A node of a k-d tree. A child is another split or the number of a leaf."""

    axis: int
    value: float
    below: "Split | int"
    above: "Split | int"


def build_kd_tree(
    points: np.ndarray, leaf_points: int, numbers: Iterator[int] | None = None
) -> Split | int:
    """Halve the points along their widest axis until a leaf is small or holds only copies of one point."""
    numbers = numbers or itertools.count()
    if len(points) <= leaf_points or not np.ptp(points, axis=0).any():
        return next(numbers)
    axis = int(np.ptp(points, axis=0).argmax())
    values = np.unique(points[:, axis])
    above = max(1, np.searchsorted(values, np.median(points[:, axis])))
    value = float(
        max(
            values[above - 1 : above + 1].mean(),
            np.nextafter(values[above - 1], np.inf),
        )
    )
    is_below = points[:, axis] < value
    return Split(
        axis,
        value,
        *(
            build_kd_tree(points[side], leaf_points, numbers)
            for side in (is_below, ~is_below)
        ),
    )


def find_overlapping_leaves(
    tree: Split | int, centres: np.ndarray, radii: np.ndarray | float
) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows whose ball reaches into it. A ball of radius zero lies in exactly one."""
    radii = np.broadcast_to(radii, len(centres))
    pending = [(tree, np.arange(len(centres)))]
    while pending:
        node, rows = pending.pop()
        if not len(rows):
            continue
        if isinstance(node, int):
            yield node, rows
        else:
            along = centres[rows, node.axis]
            pending.append((node.below, rows[along - radii[rows] < node.value]))
            pending.append((node.above, rows[along + radii[rows] >= node.value]))


def compute_knn_distances(
    queries: np.ndarray, points: np.ndarray, count: int, radii: np.ndarray | float
) -> np.ndarray:
    """Each query's ``count`` least distances, ascending and padded with infinity; exact up to its radius."""
    tree = build_kd_tree(points, max(_LEAF_POINTS, 4 * count))
    leaves = {
        leaf: points[rows] for leaf, rows in find_overlapping_leaves(tree, points, 0.0)
    }

    def search(within: np.ndarray | float) -> np.ndarray:
        best = np.full((len(queries), count), np.inf)
        for leaf, rows in find_overlapping_leaves(tree, queries, within):
            candidates = np.hstack(
                [best[rows], squared_distances(queries[rows], leaves[leaf])]
            )
            best[rows] = np.partition(candidates, count - 1, axis=1)[:, :count]
        return np.sqrt(np.sort(best, axis=1))

    return search(np.minimum(radii, search(0.0)[:, -1]))


def compute_knn_distances_arrow(
    queries: pa.Table,
    sites: pa.Table,
    axes: Sequence[str],
    count: int,
    radii: np.ndarray | float,
) -> pa.ListArray:
    """``nearest_distances`` between Arrow tables, where each site stands for ``copies`` points."""
    points = to_coordinate_matrix(sites, axes).repeat(
        sites["copies"].to_numpy(), axis=0
    )
    found = compute_knn_distances(
        to_coordinate_matrix(queries, axes), points, count, radii
    )
    return pa.ListArray.from_arrays(np.arange(len(found) + 1) * count, found.ravel())
