"""Cache points as packed binary blocks for the repeated passes of Lloyd's algorithm."""

import math
import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillroll.operators.clustering.kernels import (
    to_coordinate_matrix,
    squared_distances,
)
from tillroll.operators.clustering.points import Points
from tillroll.runtime import limits

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PackedPoints(NamedTuple):
    """Points and their ``blocks``: one row per Arrow batch and ``population``, holding the packed ``positions``.

    ``blocks`` is None when the points fit in a single task, because the Python worker startup cost on each
    pass would outweigh the savings.
    """

    points: Points
    blocks: DataFrame | None


@contextmanager
def packed(points: Points) -> Iterator[PackedPoints]:
    """Persist the packed blocks for the duration of the context, or the points themselves if they fit in one task."""
    axes = points.axes

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            populations = batch["population"].to_numpy()
            positions = to_coordinate_matrix(batch, axes).astype(float)
            for population in np.unique(populations).tolist():
                positions_by_axis = positions[populations == population].T
                yield pa.record_batch(
                    {
                        "population": [population],
                        "positions": [positions_by_axis.tobytes()],
                    }
                )

    num_partitions = math.ceil(
        max(1, points.rows) / limits.ITERATION_POINTS.of(points.table.sparkSession)
    )
    projected_df = points.table.select("population", *axes).coalesce(num_partitions)
    blocks_df = (
        projected_df.mapInArrow(pack_batches, "population bigint, positions binary")
        if num_partitions > 1
        else None
    )
    cached_df = (projected_df if blocks_df is None else blocks_df).persist()
    try:
        yield PackedPoints(points._replace(table=projected_df), blocks_df)
    finally:
        cached_df.unpersist()


def compute_cluster_totals(
    packed_points: PackedPoints, models: Mapping[int, Mapping[int, np.ndarray]]
) -> DataFrame:
    """Compute the point count, inertia and per-axis coordinate sums for each ``model`` and ``cluster_id``.

    ``models`` holds the centres keyed by population and then model id. Each point is assigned to its nearest
    centre, with ties going to the lowest id. Each task emits only its partial aggregates.
    """
    num_dimensions = len(packed_points.points.axes)
    total_cols = [
        "size",
        "inertia",
        *(f"total_{axis_index}" for axis_index in range(num_dimensions)),
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for population, block in zip(
                batch["population"].to_pylist(), batch["positions"]
            ):
                positions = (
                    np.frombuffer(block.as_buffer()).reshape(num_dimensions, -1).T
                )
                for model_id, centres in models[population].items():
                    totals[model_id] = totals.get(model_id, 0) + _compute_block_totals(
                        positions, centres
                    )
        if totals:
            keys = [
                (model_id, cluster_id)
                for model_id, sums in totals.items()
                for cluster_id in range(sums.shape[1])
            ]
            columns = [*np.array(keys, np.int64).T, *np.hstack(list(totals.values()))]
            yield pa.record_batch(columns, names=["model", "cluster_id", *total_cols])

    schema = ", ".join(
        [
            "model bigint",
            "cluster_id bigint",
            *(f"{name} double" for name in total_cols),
        ]
    )
    partial_totals_df = packed_points.blocks.filter(
        col("population").isin(*models)
    ).mapInArrow(aggregate_partition, schema)
    return partial_totals_df.groupBy("model", "cluster_id").sum(*total_cols)


def _compute_block_totals(positions: np.ndarray, centres: np.ndarray) -> np.ndarray:
    min_distances = squared_distances(centres[:1], positions)[0]
    assignments = np.zeros(len(positions), np.min_scalar_type(len(centres)))
    for cluster_id in range(1, len(centres)):
        distances = squared_distances(centres[cluster_id : cluster_id + 1], positions)[
            0
        ]
        np.maximum(
            assignments,
            (distances < min_distances) * assignments.dtype.type(cluster_id),
            out=assignments,
        )
        np.minimum(min_distances, distances, out=min_distances)
    assignments = assignments.astype(np.intp)
    return np.array(
        [
            np.bincount(assignments, weights, len(centres))
            for weights in (None, min_distances, *positions.T)
        ]
    )
