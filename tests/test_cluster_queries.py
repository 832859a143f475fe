"""Test clustering queries against brute-force results on features DuckDB computes from the same tables."""

import itertools
from datetime import datetime, timedelta
from functools import cached_property

import numpy as np
import pandas as pd
import pytest

from tests import brute_force
from tests.helpers import assert_same_rows
from tests.shops import make_invoice_line, run_reference_query, write_dataset
from tillroll.settings import ClusteringSettings

MEASURES = ["recency", "frequency", "monetary"]
FEATURE_COLUMNS = [f"{measure}_z" for measure in MEASURES]


class BruteForceReference:
    """Brute-force clustering results for a dataset, ordered by customer ID."""

    def __init__(self, folder):
        self.folder = folder
        self.everyone = self.table("segment_customers")
        self.dated = self.everyone.dropna(subset="recency")
        self.ids, self.segments = (
            self.dated.customer_id.tolist(),
            self.dated.segment.to_numpy(str),
        )
        self.points = self.scale(self.dated)
        self.centres, self.kmeans = self.fixed_start(4)
        self.dbscan, self.neighbours = brute_force.dbscan(self.points, 0.7, 5)

    def table(self, query_name):
        return (
            run_reference_query(query_name, self.folder)
            .to_pandas()
            .sort_values("customer_id")
        )

    def scale(self, customers):
        train_features, features = (
            np.log1p(pdf[MEASURES].to_numpy(float)) for pdf in (self.dated, customers)
        )
        return (features - train_features.mean(axis=0)) / np.where(
            np.ptp(train_features, axis=0), train_features.std(axis=0), 1
        )

    def fixed_start(self, k):
        return brute_force.lloyd_kmeans(
            self.points,
            brute_force.initial_centroids(
                self.points, self.dated.monetary.to_numpy(), k
            ),
        )

    def silhouette(self, labels):
        return float(brute_force.silhouettes(self.points, labels).mean())

    @cached_property
    def grid(self):
        param_grid = itertools.product(
            ClusteringSettings.eps_values, ClusteringSettings.min_samples_values
        )
        labels_by_params = {
            params: brute_force.dbscan(self.points, *params)[0] for params in param_grid
        }
        return [
            (
                *params,
                int(labels.max()) + 1,
                int((labels == -1).sum()),
                round(self.silhouette(labels), 9),
            )
            for params, labels in labels_by_params.items()
            if labels.max() >= 1
        ]

    @property
    def best_setting(self):
        return max(self.grid, key=lambda entry: entry[-1])

    def assert_sound(self, labels, k):
        assert sorted(set(labels)) == list(range(k))
        centroids = brute_force.compute_centroids(self.points, labels)
        nearest_centroid = brute_force.pairwise_distances(
            self.points, centroids
        ).argmin(axis=1)
        assert (nearest_centroid == labels).mean() >= 0.99
        assert brute_force.inertia(self.points, labels) <= 1.2 * brute_force.inertia(
            self.points, self.fixed_start(k)[1]
        )


@pytest.fixture(scope="module")
def sample(sample_shop):
    return BruteForceReference(sample_shop)


@pytest.fixture(scope="module")
def larger(larger_shop):
    return BruteForceReference(larger_shop)


@pytest.fixture(scope="module")
def odd(odd_shop):
    return BruteForceReference(odd_shop)


@pytest.fixture(scope="module")
def tiered_shop(tmp_path_factory):
    """Dataset with three compact tiers of 1,200 customers each, with spend in 0.001 steps within a tier."""
    lines = [
        make_invoice_line(
            1200 * tier + customer_index,
            f"{order}",
            str(datetime(2024, 12, 1) - timedelta(days_ago)),
            price=price + 0.001 * customer_index * (order == 0),
        )
        for tier, (days_ago, num_orders, price) in enumerate(
            [(0, 12, 500), (60, 2, 100), (300, 1, 50)]
        )
        for customer_index in range(1200)
        for order in range(num_orders)
    ]
    return write_dataset(tmp_path_factory.mktemp("tiered"), invoice_lines=lines)


@pytest.fixture(scope="module")
def outlier_shop(tmp_path_factory):
    """Dataset of 2,400 customers, most with identical spend, including five extreme outliers."""
    rng = np.random.default_rng(1)
    prices = np.where(
        rng.random(2400) < 0.8, 100.0, np.round(100 + rng.normal(0, 1, 2400), 2)
    )
    prices[::480] = 1e9
    lines = [
        make_invoice_line(customer_id, price=price)
        for customer_id, price in enumerate(prices.tolist(), 1)
    ]
    return write_dataset(tmp_path_factory.mktemp("outliers"), invoice_lines=lines)


def rows(*columns):
    return zip(*(np.asarray(values).tolist() for values in columns), strict=True)


def to_nullable_rows(pdf):
    return pdf.astype(object).where(pdf.notna(), None).itertuples(index=False)


@pytest.mark.query("kmeans_clusters", "tiered_shop")
def test_kmeans_clusters_recovers_compact_tiers(answer):
    assert [row["count"] for row in answer.groupBy("cluster_id").count().collect()] == [
        1200
    ] * 3


@pytest.mark.parametrize(
    "expected",
    [
        pytest.param(
            expected, marks=pytest.mark.query(query_name, "empty_shop"), id=query_name
        )
        for query_name, expected in {
            "cluster_validity_indices": [
                ("segments", 0, None, None),
                ("kmeans", 0, None, None),
            ],
            "silhouette_estimate": [
                (name, 0, 0, None) for name in ("segments", "kmeans", "dbscan")
            ],
            "cluster_stability": [],
            "dbscan_assignment": [],
            "group_report": [],
            "kmeans_clusters": [],
            "kmeans_warm_refresh": [],
            "neighbour_distances": [],
            "silhouette_exact": [],
        }.items()
    ],
)
def test_queries_handle_empty_input(answer, expected):
    assert_same_rows(answer, expected)
