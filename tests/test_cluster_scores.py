import numpy as np
import pytest

from tests import brute_force
from tests.helpers import make_points_df, collect_column, make_skewed_points
from tillroll.operators.clustering import kernels, profiles, selection, validity
from tillroll.sources.tables import create_small_table


def collect_cluster_scores(spark, positions, **labels):
    points = make_points_df(spark, positions, **labels)
    labellings = validity.Labellings.of(
        points, points.table, **{name: name for name in labels}
    )
    score_rows = selection.compute_quality_scores(labellings).collect()
    return {
        row.labelling: (
            row.inertia,
            row.calinski_harabasz,
            row.davies_bouldin,
            row.silhouette,
        )
        for row in score_rows
    }


def test_scores_match_hand_computed_values(spark):
    scores = collect_cluster_scores(
        spark,
        [0, 2, 6, 10],
        pairs=[0, 0, 1, 1],
        together=[0, 0, 0, 0],
        apart=[0, 1, 2, 3],
    )
    assert scores["pairs"] == pytest.approx((10, 9.8, 3 / 7, 0.543056))
    assert scores["together"] == pytest.approx((59, None, None, None))
    assert scores["apart"] == (0, None, None, None)


def test_scores_handle_duplicate_points_and_coincident_clusters(spark):
    scores = collect_cluster_scores(
        spark,
        [0.1] * 3 + [0.7] * 3 + [0.7],
        copies=[0, 0, 0, 1, 1, 1, 1],
        split=[0, 0, 0, 1, 1, 1, 2],
    )
    assert scores["copies"] == (0, 1, 0, 1)
    assert scores["split"] == pytest.approx((0, 1, 0, 3 / 7))


def test_distance_sums_limit_direct_computation_and_preserve_precision(monkeypatch):
    rng = np.random.default_rng(8)
    direct_pair_counts = []
    original_squared_distances = kernels.squared_distances
    clusters = [
        rng.normal(size=(3000, 3)),
        rng.normal(900, 1e-7, (300, 3)),
        np.full((300, 3), 0.1),
    ]
    block = kernels.PointBlock(np.vstack(clusters), np.array([0, 3000, 3300]))
    distance_rows = (
        np.linalg.norm(block.positions - point, axis=1) for point in block.positions
    )
    expected = [np.add.reduceat(distances, block.starts) for distances in distance_rows]

    def spy_squared_distances(left, right):
        direct_pair_counts.append(len(left) * len(right))
        return original_squared_distances(left, right)

    monkeypatch.setattr(kernels, "squared_distances", spy_squared_distances)
    for sums in kernels.compute_distance_sums(block, block):
        np.testing.assert_allclose(sums, expected, rtol=1e-13, atol=0)
    assert sum(direct_pair_counts) < len(block.positions) ** 2 / 2


def test_mean_silhouette_is_accurate_across_cluster_shapes(spark):
    rng = np.random.default_rng(2)
    positions = np.vstack(
        [
            rng.normal(0, 1, (2000, 3)) * (1, 0, 1),
            rng.normal(2, 0.01, (600, 3)),
            rng.standard_t(2, (600, 3)),
            np.full((1600, 3), 0.5),
        ]
    )
    labels = {
        "kmeans": brute_force.lloyd_kmeans(positions, positions[:6])[1],
        "density": brute_force.dbscan(positions, 0.15, 4)[0],
        "chance": rng.integers(0, 5, len(positions)),
        "halves": (positions[:, 0] > 0).astype(int),
        "lopsided": (np.arange(len(positions)) < 3).astype(int),
    }
    for name, (*_, estimate) in collect_cluster_scores(
        spark, positions, **labels
    ).items():
        assert estimate == pytest.approx(
            brute_force.silhouettes(positions, labels[name]).mean(), abs=0.003
        ), name


def test_mean_silhouette_aggregates_split_batched_and_singleton_clusters(
    spark, as_if_huge
):
    positions = make_skewed_points()
    labels = {
        "density": brute_force.dbscan(positions, 0.9, 1)[0],
        "tens": np.arange(len(positions)) // 10,
    }
    for name, (*_, mean) in collect_cluster_scores(spark, positions, **labels).items():
        assert mean == pytest.approx(
            brute_force.silhouettes(positions, labels[name]).mean(), abs=1e-8
        ), name


def reference_silhouette_1d(values, labels):
    """Return the exact mean silhouette for two 1-D clusters, using prefix sums instead of a distance matrix."""

    def sum_distances(sorted_members):
        num_below = np.searchsorted(sorted_members, values)
        prefix_sums = np.append(0, sorted_members.cumsum())
        return (
            values * (2 * num_below - len(sorted_members))
            + prefix_sums[-1]
            - 2 * prefix_sums[num_below]
        )

    sums = np.array(
        [sum_distances(np.sort(values[labels == label])) for label in (0, 1)]
    )
    sizes = np.bincount(labels)
    intra_dist = labels.choose(sums) / (sizes[labels] - 1)
    inter_dist = (1 - labels).choose(sums) / sizes[1 - labels]
    return ((inter_dist - intra_dist) / np.maximum(intra_dist, inter_dist)).mean()


def test_sampled_mean_silhouette_stays_within_error_bound_with_outliers(spark):
    rng = np.random.default_rng(1)
    blob_labels = rng.integers(0, 2, 40_000)
    values = np.append(rng.normal(2.0 * blob_labels[:-2], 0.5), [1e4, -1e4])
    labels = {
        "blobs": blob_labels,
        "mixed": blob_labels ^ (rng.random(len(blob_labels)) < 0.1),
    }
    assert reference_silhouette_1d(values[:99], blob_labels[:99]) == pytest.approx(
        brute_force.silhouettes(values[:99, None], blob_labels[:99]).mean()
    )
    for name, (*_, mean) in collect_cluster_scores(spark, values, **labels).items():
        assert mean == pytest.approx(
            reference_silhouette_1d(values, labels[name]), abs=0.01
        ), name


def test_cluster_names_are_distributed_by_score_rank(spark):
    rows = [(0, 7, 1, 1, 1), (1, -1, 5, 5, 5), (2, 3, 1, 1, 1), (3, 3, 1, 1, 1)]
    df = create_small_table(
        spark,
        rows,
        "customer_id bigint, cluster_id int, r_score int, f_score int, m_score int",
    )
    named_df = profiles.with_cluster_names(df)
    assert collect_column(named_df, "cluster_label") == [
        "Hibernating",
        "Champions",
        "Need Attention",
        "Need Attention",
    ]


@pytest.mark.parametrize(
    "rows", [[("a", 0)], [("a", 0)] * 7, [("a", 1), ("a", 1), ("b", 0)]]
)
def test_adjusted_rand_index_is_one_for_identical_clusterings(spark, rows):
    agreement_df = validity.compute_cluster_agreement(
        create_small_table(spark, rows, "segment string, cluster_id int")
    )
    assert {row.adjusted_rand for row in agreement_df.collect()} == {1.0}
