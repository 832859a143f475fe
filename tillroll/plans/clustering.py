"""Clustering jobs on a customer table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from tillroll.operators.clustering import dbscan, kmeans, profiles, selection, validity
from tillroll.operators.clustering.model import ClusterModel
from tillroll.operators.clustering.placement import CoreModel
from tillroll.operators.clustering.points import (
    Points,
    Scaler,
    StandardizationResult,
    standardize,
)
from tillroll.plans.outputs import JobResult, publish_reports
from tillroll.runtime.concurrency import run_concurrently
from tillroll.settings import ClusteringSettings
from tillroll.sources.customer_table import get_feature_columns
from tillroll.sources.schemas import require_columns
from tillroll.sources.tables import read_table, create_small_table, write_table

_DBSCAN_SCALING_SCHEMA = (
    "eps double, features array<string>, means array<double>, scales array<double>"
)


def save_model(spark: SparkSession, model: ClusterModel, folder: str) -> str:
    """Write the scaler parameters and cluster centres to ``kmeans_model`` and return its location."""
    location = f"{folder}/kmeans_model"
    write_table(model.to_table(spark).coalesce(1), location)
    return location


def load_model(spark: SparkSession, location: str) -> ClusterModel:
    """Load a model written by ``save_model``, raising a descriptive error if it is missing."""
    return ClusterModel.from_table(read_table(spark, location, "K-Means model"))


def report_scaling(
    standardized: StandardizationResult, folder: str
) -> dict[str, DataFrame]:
    """Write customers with missing features to ``set_aside``, and report their count and the scaler parameters."""
    excluded_df = write_table(standardized.set_aside, f"{folder}/set_aside")
    return publish_reports(
        folder,
        feature_scaling=standardized.scaler.to_table(excluded_df.sparkSession),
        set_aside=excluded_df.agg(count("*").alias("customers")),
    )


def run_kmeans(
    standardized: StandardizationResult,
    folder: str,
    k: int,
    seed: int = ClusteringSettings.seed,
) -> JobResult:
    """Fit and save a K-Means model, write ``kmeans_labels``, and report the centres and quality scores."""
    points = standardized.points
    spark = points.table.sparkSession
    model = ClusterModel(standardized.scaler, kmeans.fit(points, k, seed))
    assigned_df = kmeans.assign(points.table, points.axes, model.centres)
    labellings = validity.Labellings(
        assigned_df.withColumn("labelling", lit("kmeans")), points
    )
    labels_df = labellings.with_centroid_distance().select(
        "customer_id", "cluster_id", "centre_distance"
    )
    centres_df = kmeans.centres_to_dataframe(spark, model.centres, points.axes)
    saved_df, reports, _ = run_concurrently(
        lambda: write_table(labels_df, f"{folder}/kmeans_labels"),
        lambda: publish_reports(
            folder,
            kmeans_centres=centres_df,
            kmeans_quality=selection.compute_quality_scores(labellings),
        ),
        lambda: save_model(spark, model, folder),
    )
    return JobResult(saved_df, reports)


def run_dbscan_grid(
    points: Points, folder: str, settings: ClusteringSettings = ClusteringSettings()
) -> JobResult:
    """Run the DBSCAN grid search and write the labels for each retained parameter set to ``dbscan_labels``."""
    grid = selection.search_dbscan(points, settings)
    labels_df = write_table(grid.labels(), f"{folder}/dbscan_labels")
    return JobResult(labels_df, publish_reports(folder, dbscan_grid=grid.to_table()))


def save_dbscan_model(
    standardized: StandardizationResult,
    folder: str,
    params: dbscan.DbscanParams = dbscan.DbscanParams(),
) -> str:
    """Fit DBSCAN, write ``dbscan_model`` (labels, core points and scaler parameters), and return its location."""
    location = f"{folder}/dbscan_model"
    spark = standardized.points.table.sparkSession
    labelled_df = dbscan.fit(standardized.points, [params]).labels()
    labels_df = labelled_df.select(
        "customer_id", *standardized.points.axes, "cluster_id", "is_core"
    )
    model = CoreModel.of(
        standardized, write_table(labels_df, f"{location}/labels"), params.eps
    )
    write_table(model.cores, f"{location}/cores")
    scaling_rows = [
        (model.eps, model.scaler.features, model.scaler.means, model.scaler.scales)
    ]
    write_table(
        create_small_table(spark, scaling_rows, _DBSCAN_SCALING_SCHEMA).coalesce(1),
        f"{location}/scaling",
    )
    return location


def assign_dbscan_clusters(customers: DataFrame, model_location: str) -> DataFrame:
    """Assign customers to a saved DBSCAN model's clusters by their current features, alongside their previous label."""
    scaling_df, core_points_df, labels_df = (
        read_table(
            customers.sparkSession, f"{model_location}/{table_name}", "DBSCAN model"
        )
        for table_name in ("scaling", "cores", "labels")
    )
    eps, *scaler_params = scaling_df.first()
    model = CoreModel(Scaler(*map(tuple, scaler_params)), eps, core_points_df)
    require_columns(customers, model.scaler.features, "the customers to place")
    assigned_df = model.place(customers.select("customer_id", *model.scaler.features))
    previous_df = labels_df.select(
        "customer_id", col("cluster_id").alias("previous_cluster_id")
    )
    return assigned_df.join(previous_df, "customer_id", "left").select(
        *previous_df.columns, "cluster_id", "core_distance"
    )


def run_clustering(
    customers: DataFrame,
    folder: str,
    settings: ClusteringSettings = ClusteringSettings(),
) -> JobResult:
    """Select the best K-Means and DBSCAN models, label customers, compare the models and profile their clusters.

    Writes ``clustered_customers``, the customer table with both labels and the selected hyperparameters.
    """
    standardized = standardize(customers, get_feature_columns(customers.columns))
    (sweep, kmeans_reports), grid, scaling_reports = run_concurrently(
        lambda: _select_kmeans_model(standardized, folder, settings),
        lambda: selection.search_dbscan(standardized.points, settings),
        lambda: report_scaling(standardized, folder),
    )
    labelled_df = _with_best_model_labels(customers, standardized.scaler, sweep, grid)
    saved_df = write_table(labelled_df, f"{folder}/clustered_customers")
    reports = publish_reports(
        folder,
        dbscan_grid=grid.to_table(),
        method_comparison=selection.compare_methods(sweep, grid),
        cluster_profiles=profiles.compute_cluster_profiles(
            saved_df, kmeans="kmeans_cluster", dbscan="dbscan_cluster"
        ),
    )
    return JobResult(saved_df, scaling_reports | kmeans_reports | reports)


def refresh_clusters(
    customers: DataFrame,
    previous_labels: DataFrame,
    previous_model_location: str,
    folder: str,
) -> DataFrame:
    """Refit a saved model on updated customers, save it, and return each customer's previous and current cluster."""
    spark = customers.sparkSession
    model = load_model(spark, previous_model_location).refit(customers)
    save_model(spark, model, folder)
    assignable_df = (
        customers.dropna(subset=model.scaler.features)
        if len(model.centres)
        else customers.limit(0)
    )
    previous_df = previous_labels.select(
        "customer_id", col("cluster_id").alias("previous_cluster_id")
    )
    joined_df = model.assign(assignable_df).join(previous_df, "customer_id", "left")
    return joined_df.select("customer_id", "previous_cluster_id", "cluster_id")


def _select_kmeans_model(
    standardized: StandardizationResult, folder: str, settings: ClusteringSettings
) -> tuple[selection.KMeansSweep, dict[str, DataFrame]]:
    scaler, points, _ = standardized
    sweep = selection.sweep_kmeans(points, settings)
    save_model(
        points.table.sparkSession, ClusterModel(scaler, sweep.best_centres), folder
    )
    return sweep, publish_reports(
        folder, kmeans_sweep=sweep.to_table(), kmeans_quality=sweep.best_quality()
    )


def _with_best_model_labels(
    customers: DataFrame,
    scaler: Scaler,
    sweep: selection.KMeansSweep,
    grid: selection.DbscanGrid,
) -> DataFrame:
    best_param_cols = {
        "best_k": lit(sweep.best_k).cast("int"),
        "eps": lit(grid.best and grid.best.eps).cast("double"),
        "min_samples": lit(grid.best and grid.best.min_samples).cast("int"),
    }
    kmeans_labelled_df = sweep.with_best_labels(scaler.transform(customers)).drop(
        *scaler.axes
    )
    return grid.with_best_labels(kmeans_labelled_df).withColumns(best_param_cols)
