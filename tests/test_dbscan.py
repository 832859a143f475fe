from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.helpers import make_points_df, collect_column, make_skewed_points
from tillroll.errors import SettingsError
from tillroll.operators.clustering import cells, dbscan, kernels
from tillroll.operators.clustering.components import connected_components
from tillroll.operators.clustering.dbscan import DbscanParams
from tillroll.operators.clustering.neighbours import compute_core_distances
from tillroll.operators.clustering.placement import CoreModel
from tillroll.operators.clustering.points import Scaler
from tillroll.runtime import limits
from tillroll.sources.tables import create_small_table


def assert_matches_brute_force(spark, positions, param_grid):
    model = dbscan.fit(make_points_df(spark, positions), param_grid)
    labels_pdf = (
        model.labels(range(len(param_grid))).toPandas().sort_values("customer_id")
    )
    sizes = {row.setting: row[1:] for row in model.sizes().collect()}
    for param_index, params in enumerate(param_grid):
        expected_labels, neighbour_counts = brute_force.dbscan(positions, *params)
        actual = labels_pdf[labels_pdf.setting == param_index]
        assert actual.cluster_id.tolist() == expected_labels.tolist(), params
        assert (
            actual.is_core.tolist() == (neighbour_counts >= params.min_samples).tolist()
        ), params
        assert (
            actual.neighbours.dropna().tolist()
            == neighbour_counts[neighbour_counts < params.min_samples].tolist()
        )
        assert sizes[param_index] == (
            expected_labels.max() + 1,
            (expected_labels == -1).sum(),
        )
    return sizes


@pytest.mark.parametrize("dimensions", [2, 3, 4])
def test_param_grid_matches_brute_force_on_skewed_points(spark, dimensions):
    param_grid = [
        DbscanParams(eps, min_samples)
        for eps in (0.2, 0.5, 1.3)
        for min_samples in (1, 4, 15)
    ]
    assert_matches_brute_force(spark, make_skewed_points(dimensions), param_grid)


def test_handles_duplicate_lattice_points_with_distances_equal_to_eps(spark):
    rng = np.random.default_rng(8)
    lattice_points = rng.integers(-7, 8, (260, 3)) / 4
    positions = rng.permutation(
        lattice_points.repeat(
            rng.choice([1, 1, 1, 2, 6, 40], len(lattice_points)), axis=0
        )
    )
    param_grid = [
        DbscanParams(eps, min_samples)
        for eps in (0.25, 0.5, 0.75)
        for min_samples in (2, 7, 45)
    ]
    assert_matches_brute_force(spark, positions, param_grid)


def test_large_table_code_paths_match_brute_force(spark, as_if_huge):
    assert_matches_brute_force(
        spark, make_skewed_points(), [DbscanParams(0.5, 4), DbscanParams(0.3, 40)]
    )


def test_eps_is_inclusive_and_border_points_do_not_merge_clusters(spark):
    positions = [12, 11.75, 11.5, 11, 10, 9, 8.5, 8.25, 8, 30]
    labels_df = dbscan.fit(
        make_points_df(spark, positions), [DbscanParams(1, 4)]
    ).labels()
    assert collect_column(labels_df, "cluster_id") == [0, 0, 0, 0, 0, 1, 1, 1, 1, -1]


@pytest.mark.parametrize(("bridge", "clusters"), [(False, 2), (True, 1)])
def test_dense_cells_merge_only_when_points_are_within_eps(
    spark, monkeypatch, bridge, clusters
):
    monkeypatch.setattr(dbscan, "settle_pairs", Mock(wraps=dbscan.settle_pairs))
    # Two diagonal lines slightly more than eps apart, whose bounding boxes are well within eps.
    line = np.linspace(0.05, 0.65, 900)[:, None] * np.array([1.0, 1.0])
    unit_normal = np.array([1.0, -1.0]) / np.sqrt(2)
    offset_line = line + 1.002 * unit_normal
    if bridge:
        offset_line[444] = line[444] + 0.9999999 * unit_normal
    assert assert_matches_brute_force(
        spark, np.vstack([line, offset_line]), [DbscanParams(1.0, 5)]
    )[0] == (clusters, 0)
    dbscan.settle_pairs.assert_called_once()


def test_rejects_eps_too_small_for_cell_grid(spark):
    with pytest.raises(SettingsError, match="too small"):
        dbscan.fit(make_points_df(spark, make_skewed_points()), [DbscanParams(1e-9, 5)])


def test_connected_components_contracts_long_chains_to_fit_one_task(spark, configure):
    configure(limits.MAX_GRAPH_EDGES.key, 150)
    edges = [
        (graph, node, node + 1)
        for graph in (0, 1)
        for node in range(300)
        if graph == 0 or node % 100 != 99
    ]
    edges_df = create_small_table(
        spark, [*edges, (1, 900, 901)], "graph int, source bigint, target bigint"
    )
    component_sizes_df = (
        connected_components(edges_df).groupBy("graph", "component").count()
    )
    assert sorted(component_sizes_df.select("graph", "count").collect()) == [
        (0, 301),
        (1, 2),
        (1, 100),
        (1, 100),
        (1, 100),
    ]


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1))
def test_component_root_is_smallest_reachable_node(edges):
    expected_roots = {node: node for edge in edges for node in edge}
    for _ in expected_roots:
        for a, b in edges:
            expected_roots[a] = expected_roots[b] = min(
                expected_roots[a], expected_roots[b]
            )
    assert (
        dict(zip(*kernels.find_component_roots(*np.array(edges).T))) == expected_roots
    )


def test_core_distances_are_exact_across_regions(spark, as_if_huge):
    positions = make_skewed_points()
    actual = (
        compute_core_distances(make_points_df(spark, positions))
        .orderBy("customer_id")
        .toPandas()
    )
    expected = np.sort(brute_force.pairwise_distances(positions, positions))[
        :, [2, 4, 9, 14]
    ]
    assert actual.iloc[:, 1:].to_numpy() == pytest.approx(expected, abs=1e-12)


def test_core_distances_are_null_without_enough_points(spark):
    actual = sorted(
        compute_core_distances(make_points_df(spark, [0, 0, 3, 7])).collect()
    )
    assert [row[1:] for row in actual] == [
        (distance, None, None, None) for distance in (3, 3, 3, 7)
    ]


@settings(deadline=None, max_examples=25)
@given(st.integers(0, 1000), st.integers(15, 900), st.integers(0, 3))
def test_knn_distances_handle_ties(seed, size, decimals):
    positions = np.random.default_rng(seed).standard_cauchy((size, 3)).round(decimals)
    expected = np.sort(brute_force.pairwise_distances(positions, positions))[:, :15]
    np.testing.assert_allclose(
        kernels.compute_knn_distances(positions, positions, 15, np.inf), expected
    )


def test_place_returns_lowest_cluster_id_within_eps_and_unbounded_nearest_core_distance(
    spark, as_if_huge
):
    rng = np.random.default_rng(4)
    core_points = rng.normal(0, 1, (200, 2))
    cluster_ids = rng.integers(0, 30, 200)
    new_points = np.vstack(
        [
            rng.normal(0, 2, (60, 2)),
            rng.normal(1, 0.01, (120, 2)),
            core_points[:5],
            [[90.0, 90.0]],
        ]
    )
    cores_df = make_points_df(spark, core_points, cluster_id=cluster_ids).table.toDF(
        "customer_id", "x0_z", "x1_z", "cluster_id"
    )
    model = CoreModel(
        Scaler(("x0", "x1"), (0.0, 0.0), (1.0, 1.0)), 0.4, cores_df.drop("customer_id")
    )
    customers_df = make_points_df(spark, new_points).table

    assignments = sorted(
        model.place(customers_df).collect(), key=lambda row: row.customer_id
    )
    distances = brute_force.pairwise_distances(new_points, core_points)
    assert [row.cluster_id for row in assignments] == [
        min(cluster_ids[row <= 0.4], default=-1) for row in distances
    ]
    assert [row.core_distance for row in assignments] == pytest.approx(
        distances.min(axis=1)
    )

    unassigned_df = CoreModel(model.scaler, 0.4, model.cores.limit(0)).place(
        customers_df
    )
    assert set(unassigned_df["cluster_id", "core_distance"].collect()) == {(-1, None)}


def test_cell_pairs_unresolved_after_max_subdivisions_fall_back_to_pairwise_comparison(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "_MAX_HALVINGS", 1)
    # Two short parallel segments, 1.018 apart, whose bounding boxes come within 0.9 of each other.
    segment = np.linspace([0.1, 0.2], [0.2, 0.1], 20)
    points = make_points_df(spark, np.vstack([segment, segment + 0.72]))
    for eps, expected_count in ((1.0, 0), (1.0183, 1)):
        grid = cells.CellGrid.covering(points, [eps], witnesses=1)
        cell_points_df = grid.with_cell(points.table.selectExpr("*", f"{eps}D AS eps"))
        candidate_pairs_df = cell_points_df.selectExpr(
            "min(eps) AS eps", "min(cell) AS cell", "max(cell) AS other_cell"
        )
        assert (
            cells.settle_pairs(grid, cell_points_df, candidate_pairs_df).count()
            == expected_count
        )
