"""Centre initialization for seeded K-Means fits.

As in k-means|| (Bahmani et al. 2012), Spark reduces the points to a small weighted summary from which the
initial centres are chosen. Here the summary is a grid rather than a sample, so every point contributes and the
initial centres are independent of partitioning. Cells that are coarse relative to the clusters are subdivided.
"""

import json
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import col, count, expr

from tillroll.operators.clustering.kernels import (
    to_coordinate_matrix,
    squared_distances,
)

# Grid limits: maximum cells, maximum axes, and the extent in standard deviations on either side of the mean.
_MAX_GRID_CELLS = 64_000
_MAX_GRID_AXES = 10
_GRID_EXTENT = 4.0

# Each refinement pass slices the coarsest cells, as long as the total within-cell inertia exceeds the maximum
# share of a fit's inertia.
_CELLS_TO_REFINE = 32
_SLICES_PER_CELL = 32
_MAX_WITHIN_CELL_SHARE = 0.05
_MAX_REFINEMENT_PASSES = 6

_NUM_RESTARTS = 4
_ITERATIONS_PER_RESTART = 100


class Outline(NamedTuple):
    """A grid summary: disjoint cells with their mean ``positions``, point counts (``weights``) and bounds."""

    positions: np.ndarray
    weights: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @property
    def hidden(self) -> np.ndarray:
        """The estimated inertia within each cell, assuming its points are uniformly distributed."""
        return self.weights * np.square(self.highs - self.lows).sum(axis=1) / 12

    def take(self, indices: np.ndarray) -> "Outline":
        return Outline(*(values[indices] for values in self))


def build_grid_summaries(
    df: DataFrame, axes: tuple[str, ...], k: int
) -> dict[int, Outline]:
    """Build a grid summary per ``population`` with more than ``k`` cells, or else one cell per distinct point."""
    grid_axes = axes[:_MAX_GRID_AXES]
    num_inner_buckets = int(_MAX_GRID_CELLS ** (1 / len(grid_axes))) - 2
    bucket_cols = [
        expr(
            f"width_bucket({axis}, -{_GRID_EXTENT}, {_GRID_EXTENT}, {num_inner_buckets})"
        )
        for axis in grid_axes
    ]
    cell_stats = _collect_cell_stats(df.groupBy("population", *bucket_cols), axes)
    return {
        population: _refine_summary(
            _to_grid_summary(
                cell_stats.filter(pc.field("population") == population), axes
            ),
            df.filter(col("population") == population),
            axes,
            k,
        )
        for population in cell_stats["population"].unique().to_pylist()
    }


def choose_initial_centres(summary: Outline, k: int, seed: int) -> np.ndarray:
    """Fit the grid summary with several restarts and return the best fit's centres, sorted by coordinates."""
    if len(summary.weights) <= k:
        return summary.positions
    rng = np.random.default_rng([seed % 2**64, k])
    _, centres = min(
        (
            _fit_weighted_kmeans(summary, _init_kmeans_plus_plus(summary, k, rng))
            for _ in range(_NUM_RESTARTS)
        ),
        key=lambda fit: fit[0],
    )
    return centres[np.lexsort(centres.T)]


def _refine_summary(
    summary: Outline, df: DataFrame, axes: tuple[str, ...], k: int
) -> Outline:
    while len(summary.weights) <= k and summary.hidden.any():
        summary = _split_coarsest_cells(summary, df, axes)
    for _ in range(_MAX_REFINEMENT_PASSES):
        within_cell_inertia = summary.hidden.sum()
        if (
            not within_cell_inertia
            or within_cell_inertia
            <= _MAX_WITHIN_CELL_SHARE
            * _fit_weighted_kmeans(
                summary, _init_kmeans_plus_plus(summary, k, np.random.default_rng(0))
            )[0]
        ):
            break
        summary = _split_coarsest_cells(summary, df, axes)
    return summary


def _split_coarsest_cells(
    summary: Outline, df: DataFrame, axes: tuple[str, ...]
) -> Outline:
    """Split the cells with the highest within-cell inertia into slices along their widest axis."""
    sorted_indices = np.argsort(-summary.hidden, kind="stable")
    coarse_cells, fine_cells = map(
        summary.take,
        np.split(
            sorted_indices, [min(_CELLS_TO_REFINE, np.count_nonzero(summary.hidden))]
        ),
    )
    cells_json = json.dumps(
        [
            {
                "_box": cell_id,
                "_low": low.tolist(),
                "_high": high.tolist(),
                "_side": int((high - low).argmax()),
            }
            for cell_id, (low, high) in enumerate(
                zip(coarse_cells.lows, coarse_cells.highs)
            )
        ]
    )
    schema = "array<struct<_box: int, _low: array<double>, _high: array<double>, _side: int>>"
    is_in_cell = " AND ".join(
        f"{axis} BETWEEN _low[{axis_index}] AND _high[{axis_index}]"
        for axis_index, axis in enumerate(axes)
    )
    cell_points_df = df.selectExpr(
        *axes, f"inline(from_json('{cells_json}', '{schema}'))"
    ).filter(is_in_cell)
    slice_col = expr(
        f"width_bucket(array({', '.join(axes)})[_side], _low[_side], _high[_side], {_SLICES_PER_CELL})"
    )
    split_cells = _to_grid_summary(
        _collect_cell_stats(cell_points_df.groupBy("_box", slice_col), axes), axes
    )
    return Outline(*map(np.concatenate, zip(fine_cells, split_cells)))


def _collect_cell_stats(grouped: GroupedData, axes: tuple[str, ...]) -> pa.Table:
    agg_exprs = [
        expr(f"{agg_name}({axis}) AS {agg_name}_{axis}")
        for agg_name in ("avg", "min", "max")
        for axis in axes
    ]
    return grouped.agg(*agg_exprs, count("*").alias("count")).toArrow()


def _to_grid_summary(cell_stats: pa.Table, axes: tuple[str, ...]) -> Outline:
    means, lows, highs = (
        to_coordinate_matrix(cell_stats, [f"{agg_name}_{axis}" for axis in axes])
        for agg_name in ("avg", "min", "max")
    )
    # Round the means because their last digits depend on the order in which partial sums were merged.
    positions = means.round(9).clip(lows, highs)
    return Outline(
        positions, cell_stats["count"].to_numpy().astype(float), lows, highs
    ).take(np.lexsort(lows.T))


def _init_kmeans_plus_plus(
    summary: Outline, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample centres with k-means++ (Arthur and Vassilvitskii 2007), favouring positions far from those chosen."""
    centres = np.empty((0, summary.positions.shape[1]))
    sampling_weights = summary.weights
    for _ in range(k):
        centres = np.vstack(
            [
                centres,
                rng.choice(
                    summary.positions, p=sampling_weights / sampling_weights.sum()
                ),
            ]
        )
        sampling_weights = summary.weights * squared_distances(
            centres, summary.positions
        ).min(axis=0)
    return centres


def _fit_weighted_kmeans(
    summary: Outline, centres: np.ndarray
) -> tuple[float, np.ndarray]:
    positions = np.asfortranarray(summary.positions)
    weighted_terms = np.vstack([summary.weights, positions.T * summary.weights])
    for _ in range(_ITERATIONS_PER_RESTART):
        distances = squared_distances(centres, positions)
        assignments = distances.argmin(axis=0)
        sums = np.column_stack(
            [np.bincount(assignments, term, len(centres)) for term in weighted_terms]
        )
        new_centres = np.divide(
            sums[:, 1:], sums[:, :1], out=centres.copy(), where=sums[:, :1] > 0
        )
        if np.array_equal(new_centres, centres):
            break
        centres = new_centres
    return float(summary.weights @ distances.min(axis=0)), centres
