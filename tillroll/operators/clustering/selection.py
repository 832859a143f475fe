"""Model selection for K-Means and DBSCAN by silhouette score."""

import itertools
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillroll.operators.clustering import dbscan, kmeans, validity
from tillroll.operators.clustering.mean_silhouette import mean_silhouettes
from tillroll.operators.clustering.points import Points
from tillroll.runtime.concurrency import run_concurrently
from tillroll.settings import ClusteringSettings
from tillroll.sources.tables import create_small_table


@dataclass(frozen=True)
class KMeansSweep:
    """Fitted K-Means models and their scores, keyed by k."""

    points: Points
    fits: Mapping[int, kmeans.KMeansFit]
    silhouettes: Mapping[int, float]
    variance_ratios: Mapping[int, float]

    @property
    def best_k(self) -> int | None:
        """The k with the highest silhouette score (lowest k on ties), or None if no model was fitted."""
        return max(sorted(self.fits), key=self.silhouettes.get, default=None)

    @property
    def best_centres(self) -> np.ndarray:
        return (
            self.fits[self.best_k].centres
            if self.fits
            else np.empty((0, len(self.points.axes)))
        )

    def with_best_labels(self, df: DataFrame) -> DataFrame:
        """Add ``kmeans_cluster``, which is null for rows without features or if no model was fitted."""
        assigned_df = kmeans.assign(df, self.points.axes, self.best_centres)
        return assigned_df.withColumnRenamed("cluster_id", "kmeans_cluster").drop(
            "centre_distance"
        )

    def best_quality(self) -> DataFrame:
        """Return the quality scores of the best model, or an empty DataFrame if no model was fitted."""
        labelled_df = self.with_best_labels(
            self.points.table if self.fits else self.points.table.limit(0)
        )
        indices_df = validity.compute_validity_indices(
            validity.Labellings.of(self.points, labelled_df, kmeans="kmeans_cluster")
        )
        return indices_df.withColumn(
            "silhouette", lit(self.silhouettes.get(self.best_k)).cast("double")
        )

    def to_table(self) -> DataFrame:
        """Return one row per k and cluster with its size, centroid and the elbow chart metrics."""
        rows = []
        for k, fit in sorted(self.fits.items()):
            metrics = (
                fit.inertia,
                self.silhouettes[k],
                self.variance_ratios[k],
                k == self.best_k,
            )
            for cluster_id, centroid in enumerate(fit.centres.tolist()):
                rows.append(
                    (k, cluster_id, int(fit.sizes[cluster_id]), *centroid, *metrics)
                )
        centroid_ddl = ", ".join(f"{feature} double" for feature in self.points.axes)
        schema = (
            f"k int, cluster_id int, customers bigint, {centroid_ddl}, "
            "inertia double, silhouette double, calinski_harabasz double, is_best boolean"
        )
        return create_small_table(self.points.table.sparkSession, rows, schema)


def sweep_kmeans(
    points: Points, settings: ClusteringSettings = ClusteringSettings()
) -> KMeansSweep:
    """Fit each configured k below the number of distinct points, sharing passes over the data."""
    trials = [kmeans.KMeansTrial(k, settings.seed) for k in settings.k_values]
    fits = {
        trials[idx].k: fit
        for idx, fit in kmeans.fit_trials(
            kmeans.as_single_population(points), trials
        ).items()
    }
    if not fits:
        return KMeansSweep(points, {}, {}, {})

    assigned_df = kmeans.assign_for_models(
        points.table, points.axes, {k: fit.centres for k, fit in fits.items()}
    )
    labellings = validity.Labellings(
        assigned_df.withColumnRenamed("model", "labelling"), points
    )
    variance_ratios_df = validity.calinski_harabasz(labellings).select(
        "labelling", "calinski_harabasz"
    )
    scores = run_concurrently(
        lambda: mean_silhouettes(labellings).collect(), variance_ratios_df.collect
    )
    return KMeansSweep(points, fits, *map(dict, scores))


class GridEntry(NamedTuple):
    """One DBSCAN parameter set and its results. ``number`` is its index in the model's settings."""

    number: int
    eps: float
    min_samples: int
    n_clusters: int
    n_noise: int
    silhouette: float | None


@dataclass(frozen=True)
class DbscanGrid:
    """Grid search results with at least two clusters, sorted by eps and then min_samples."""

    model: dbscan.DbscanModel
    entries: Sequence[GridEntry]

    @property
    def best(self) -> GridEntry | None:
        """The entry with the highest silhouette score (first on ties), or None if the grid is empty."""
        scored_entries = [
            entry for entry in self.entries if entry.silhouette is not None
        ]
        return max(
            scored_entries,
            key=lambda entry: entry.silhouette,
            default=next(iter(self.entries), None),
        )

    def labels(self) -> DataFrame:
        """Return each customer's ``cluster_id`` for every grid entry."""
        setting_ids = [entry.number for entry in self.entries]
        labelled_df = (
            self.model.labels(setting_ids)
            if setting_ids
            else self.model.labels().limit(0)
        )
        return labelled_df.select("eps", "min_samples", "customer_id", "cluster_id")

    def with_best_labels(self, customers_df: DataFrame) -> DataFrame:
        """Add ``dbscan_cluster``, which is null for customers not in the clustering input."""
        if self.best is None:
            return customers_df.withColumn("dbscan_cluster", lit(None).cast("int"))
        labels_df = self.model.labels([self.best.number]).select(
            "customer_id", "cluster_id"
        )
        return customers_df.join(
            labels_df.toDF("customer_id", "dbscan_cluster"), "customer_id", "left"
        )

    def to_table(self) -> DataFrame:
        """Return one row per grid entry."""
        rows = [(*entry[1:], entry == self.best) for entry in self.entries]
        schema = (
            "eps double, min_samples int, n_clusters bigint, n_noise bigint, "
            "silhouette double, is_best boolean"
        )
        return create_small_table(self.model.points.table.sparkSession, rows, schema)


def search_dbscan(
    points: Points, settings: ClusteringSettings = ClusteringSettings()
) -> DbscanGrid:
    """Run the grid search and score results with at least two clusters, treating noise as an extra cluster."""
    param_grid = itertools.product(
        sorted(set(settings.eps_values)), sorted(set(settings.min_samples_values))
    )
    model = dbscan.fit(
        points,
        [
            dbscan.DbscanParams(float(eps), min_samples)
            for eps, min_samples in param_grid
        ],
    )
    candidates = sorted(model.sizes().filter(col("n_clusters") >= 2).collect())
    if not candidates:
        return DbscanGrid(model, [])

    labelled_df = model.labels([row.setting for row in candidates]).withColumnRenamed(
        "setting", "labelling"
    )
    scores = dict(mean_silhouettes(validity.Labellings(labelled_df, points)).collect())
    entries = [
        GridEntry(idx, *model.settings[idx], *counts, scores[idx])
        for idx, *counts in candidates
    ]
    return DbscanGrid(model, entries)


def search_kmeans_and_dbscan(
    points: Points, settings: ClusteringSettings = ClusteringSettings()
) -> tuple[KMeansSweep, DbscanGrid]:
    """Run the K-Means sweep and the DBSCAN grid search concurrently."""
    sweep, grid = run_concurrently(
        lambda: sweep_kmeans(points, settings), lambda: search_dbscan(points, settings)
    )
    return sweep, grid


def compare_methods(sweep: KMeansSweep, grid: DbscanGrid) -> DataFrame:
    """Return one row for each method's best model, omitting methods without one."""
    rows = []
    if sweep.best_k is not None:
        rows.append(("K-Means", sweep.best_k, 0, sweep.silhouettes[sweep.best_k]))
    if grid.best is not None:
        rows.append(
            ("DBSCAN", grid.best.n_clusters, grid.best.n_noise, grid.best.silhouette)
        )
    schema = "method_name string, n_clusters bigint, n_noise bigint, silhouette double"
    return create_small_table(sweep.points.table.sparkSession, rows, schema)


def compute_quality_scores(labellings: validity.Labellings) -> DataFrame:
    """Compute inertia and the Calinski-Harabasz, Davies-Bouldin and silhouette scores per labelling."""
    return labellings.report(
        validity.compute_validity_indices(labellings), mean_silhouettes(labellings)
    )
