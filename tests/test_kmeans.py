import numpy as np
import pytest

from tests import brute_force
from tests.helpers import make_points_df, collect_column
from tillroll.operators.clustering import kmeans, selection
from tillroll.operators.clustering.model import ClusterModel
from tillroll.operators.clustering.points import Points, Scaler, standardize
from tillroll.plans.clustering import load_model, save_model
from tillroll.settings import ClusteringSettings
from tillroll.sources.tables import create_small_table


def make_blobs(points_per_blob=60):
    rng = np.random.default_rng(3)
    return np.vstack(
        [
            rng.normal(centre, 0.15, (points_per_blob, 3))
            for centre in ((-2, 0, 0), (0, 2, 1), (2, -1, 0))
        ]
    )


def test_standardize_uses_population_stddev_and_excludes_rows_with_missing_values(
    spark,
):
    rows = [
        (0, 0.0, 0.1),
        (1, 2.0, 0.1),
        (2, 6.0, 0.1),
        (3, 10.0, 0.1),
        (4, None, 9.0),
        (5, 99.0, float("nan")),
    ]
    scaler, points, excluded_df = standardize(
        create_small_table(spark, rows, "customer_id bigint, a double, b double"), "ab"
    )
    assert scaler.means + scaler.scales == pytest.approx((4.5, 0.1, 3.840573, 1.0))
    assert collect_column(points.table, "b_z") == [0.0] * 4
    assert [row.customer_id for row in excluded_df.collect()] == [4, 5]


def test_fit_from_centres_matches_lloyds_algorithm(spark, as_if_huge):
    positions = np.random.default_rng(1).normal(size=(300, 3))
    points = make_points_df(spark, positions, monetary=positions[:, 2].round(1))
    initial_centres = kmeans.init_quantile_centres(points, 4)
    assert (
        initial_centres.tolist()
        == brute_force.initial_centroids(
            positions, positions[:, 2].round(1), 4
        ).tolist()
    )
    assert kmeans.fit_from_centres(points, initial_centres) == pytest.approx(
        brute_force.lloyd_kmeans(positions, initial_centres)[0]
    )


def test_ties_use_lowest_cluster_id_and_empty_cluster_keeps_its_centre(spark):
    points = make_points_df(spark, [0, 0, 4, 4])
    centres = kmeans.fit_from_centres(points, np.array([[0.0], [0.0], [3.0], [9.0]]))
    assert centres.ravel().tolist() == [0, 0, 4, 9]
    assert collect_column(
        kmeans.assign(points.table, points.axes, centres), "cluster_id"
    ) == [0, 0, 2, 2]


def test_handles_fewer_points_than_centres(spark):
    points = make_points_df(spark, [1 / 3, 2 / 7], monetary=[1, 2])
    centres = kmeans.fit_from_centres(points, kmeans.init_quantile_centres(points, 4))
    assert collect_column(
        kmeans.assign(points.table, points.axes, centres), "cluster_id"
    ) == [0, 2]


def test_fit_models_reinitializes_empty_cluster(spark):
    fit = kmeans.fit_models(
        make_points_df(spark, [0, 1, 10, 11]), {2: np.array([[5.0], [99.0]])}
    )[2]
    assert sorted(fit.centres.ravel()) == [0.5, 10.5]


def test_sweep_recovers_separated_blobs_regardless_of_partitioning(spark):
    points = make_points_df(spark, make_blobs())
    settings = ClusteringSettings(k_values=(2, 3, 4, 5))
    sweep = selection.sweep_kmeans(points, settings)
    assert sweep.best_k == 3
    assert sweep.fits[3].sizes.tolist() == [60, 60, 60]
    repartitioned_sweep = selection.sweep_kmeans(
        Points.of(points.table.repartition(7), points.axes), settings
    )
    assert all(
        (repartitioned_sweep.fits[k].centres == fit.centres).all()
        for k, fit in sweep.fits.items()
    )
    assert repartitioned_sweep.silhouettes == sweep.silhouettes


def test_k_is_limited_by_distinct_point_count(spark):
    points = make_points_df(spark, [0, 0, 0, 1e-6, 1e-6, 5])
    assert sorted(kmeans.fit(points, 4).ravel()) == [0, 1e-6, 5]
    assert list(selection.sweep_kmeans(points).fits) == [2]


@pytest.mark.parametrize(
    "centres", [np.array([[0.0, 0.0], [1.0, 2.0], [1 / 3, 5.0]]), np.empty((0, 2))]
)
def test_model_save_load_round_trip_preserves_assignments(spark, tmp_path, centres):
    model = ClusterModel(Scaler(("b", "a"), (1.0, 0.1), (2.0, 1.0)), centres)
    loaded_model = load_model(spark, save_model(spark, model, str(tmp_path)))
    assert loaded_model.scaler == model.scaler and np.array_equal(
        loaded_model.centres, centres
    )
    customers_df = create_small_table(
        spark, [(1, 2.1, 3.0), (2, None, 1.0)], "customer_id bigint, a double, b double"
    )
    assert collect_column(loaded_model.assign(customers_df), "cluster_id") == [
        1 if len(centres) else None,
        None,
    ]
