"""Tests for the optimizations used when comparing many model fits across populations."""

import numpy as np
import pytest
from tests.helpers import make_points_df, get_physical_plan
from tillroll.operators import order_statistics
from tillroll.operators.clustering import kmeans
from tillroll.operators.ranking import VALUE_SORT_COLUMNS, to_sortable_values, with_rank
from tillroll.runtime import limits


def test_lloyd_iteration_matches_for_packed_and_unpacked_points(spark, configure):
    coordinates = np.random.default_rng(6).integers(-3, 4, (900, 3))
    points = make_points_df(
        spark, coordinates, population=np.arange(900, dtype=np.int32) % 3
    )
    centroids = {
        0: np.eye(3),
        1: np.zeros((2, 3)),
        2: np.array([[1.0, 1, 1], [-1, -1, -1], [99, 0, 0]]),
    }
    results = []
    for points_per_task in (900, 300):
        configure(limits.ITERATION_POINTS.key, points_per_task)
        with kmeans.packed(points) as cached_points:
            assert (cached_points.blocks is None) == (points_per_task == 900)
            fits = kmeans._run_lloyd_iteration(cached_points, centroids, [0, 0, 2])
        results.append(
            {key: [array.tolist() for array in fit] for key, fit in fits.items()}
        )
    assert results[0] == results[1]


def test_range_id_lookup_uses_few_comparisons_for_many_boundaries(spark):
    points_df = make_points_df(spark, np.arange(400) // 3).table
    values_df = to_sortable_values(points_df, ["x0"])
    sample_df = with_rank(values_df, VALUE_SORT_COLUMNS, ["measure"], 400)
    target_ranks = range(50, 320, 5)
    actual_df = order_statistics._with_range_id(
        values_df, sample_df, ["measure"], list(map(str, target_ranks))
    )
    boundaries = sorted(
        {rank + margin for rank in target_ranks for margin in (-40, 40)}
    )
    assert get_physical_plan(actual_df).count("< place") <= 7
    assert dict(actual_df["customer_id", "stretch"].collect()) == dict(
        enumerate(np.searchsorted(boundaries, range(400)))
    )
