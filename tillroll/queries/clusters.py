"""Queries that cluster customers on standardized log features and evaluate the clusters.

K-Means reports use four clusters with deterministic initialization; DBSCAN reports use eps=0.7 and min_samples=5.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillroll.operators import cleaning, history, rfm, segments, variants
from tillroll.operators.clustering import (
    dbscan,
    kmeans,
    neighbours,
    profiles,
    selection,
    silhouette,
    stability,
    validity,
)
from tillroll.operators.clustering.mean_silhouette import mean_silhouettes
from tillroll.operators.clustering.model import ClusterModel
from tillroll.operators.clustering.points import StandardizationResult, standardize
from tillroll.plans import clustering
from tillroll.queries.common import (
    cast_decimals_to_double,
    load_metrics,
    load_metrics_before_and_after_feed,
    load_purchases,
    load_scored_customers,
)
from tillroll.runtime.checkpoints import materialize, new_scratch_folder
from tillroll.runtime.concurrency import run_concurrently
from tillroll.sources.schemas import RFM_METRICS
from tillroll.sources.shop import ShopTables


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three log features, centred and scaled."""
    standardized = _standardize_unscored_customers(spark, data_dir)
    clustering.report_scaling(standardized, new_scratch_folder(spark, "scaling"))
    return standardized.points.table.select("customer_id", *standardized.points.axes)


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to three clusters using K-Means with a fixed random seed."""
    return clustering.run_kmeans(
        _standardize_unscored_customers(spark, data_dir),
        new_scratch_folder(spark, "kmeans"),
        k=3,
    ).table


def kmeans_fixed_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign customers to four clusters using K-Means with deterministic initialization."""
    standardized = _standardize_unscored_customers(spark, data_dir)
    model = ClusterModel.from_fixed_start(standardized)
    clustering.save_model(spark, model, new_scratch_folder(spark, "kmeans"))
    return model.assign(standardized.points.table).select(
        "customer_id", "cluster_id", "centre_distance"
    )


def kmeans_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centres and elbow-method metrics for k from 2 to 10, with the best k flagged."""
    return selection.sweep_kmeans(
        _standardize_unscored_customers(spark, data_dir).points
    ).to_table()


def kmeans_warm_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster before and after a warm-start refit on the combined history and feed."""
    previous_metrics, latest_metrics = load_metrics_before_and_after_feed(
        spark, data_dir
    )
    standardized = standardize(rfm.with_log_features(previous_metrics.table))
    model = ClusterModel.from_fixed_start(standardized)
    model_location = clustering.save_model(
        spark, model, new_scratch_folder(spark, "kmeans")
    )
    customers = rfm.with_log_features(latest_metrics.table)
    previous_labels = model.assign(standardized.points.table)
    return clustering.refresh_clusters(
        customers, previous_labels, model_location, new_scratch_folder(spark, "refresh")
    )


def cluster_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the K-Means sweep with five seeds and at each month end, and measure agreement between the runs."""
    orders = materialize(
        segments.compute_monthly_orders(load_purchases(spark, data_dir))
    )
    standardized, timeline = run_concurrently(
        lambda: standardize(
            rfm.with_log_features(rfm.compute_customer_metrics(orders).table)
        ),
        lambda: history.build_monthly_timeline(orders),
    )
    return stability.cluster_stability(standardized.points, timeline)


def dbscan_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers with DBSCAN. Noise points are assigned cluster -1."""
    return (
        dbscan.fit(_standardize_unscored_customers(spark, data_dir).points)
        .labels()
        .select("customer_id", "cluster_id", "is_core")
    )


def dbscan_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search twenty DBSCAN parameter sets and return those that yield at least two clusters, with the best flagged."""
    result = clustering.run_dbscan_grid(
        _standardize_unscored_customers(spark, data_dir).points,
        new_scratch_folder(spark, "dbscan"),
    )
    return result.reports["dbscan_grid"]


def dbscan_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute metrics for customers in the feed and assign them to DBSCAN clusters fitted on historical data."""
    previous_metrics, latest_metrics = load_metrics_before_and_after_feed(
        spark, data_dir
    )
    standardized = standardize(rfm.with_log_features(previous_metrics.table))
    model_location = clustering.save_dbscan_model(
        standardized, new_scratch_folder(spark, "dbscan")
    )
    feed_customer_ids = (
        cleaning.clean_lines(ShopTables(spark, data_dir).line_feed)
        .select("customer_id")
        .distinct()
    )
    updated_customers = rfm.with_log_features(
        latest_metrics.table.join(feed_customer_ids, "customer_id", "semi")
    )
    return clustering.assign_dbscan_clusters(
        materialize(updated_customers), model_location
    )


def neighbour_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's core distance (the smallest eps that makes it a core point) per min_samples in the grid."""
    return neighbours.compute_core_distances(
        _standardize_unscored_customers(spark, data_dir).points
    )


def outlier_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that DBSCAN labels as noise, each with their most extreme metric."""
    points = _standardize_scored_customers(spark, data_dir).points
    return cast_decimals_to_double(
        profiles.get_outliers(dbscan.fit(points).labels(), points.axes)
    )


def method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the best K-Means model with the best DBSCAN model."""
    return selection.compare_methods(
        *selection.search_kmeans_and_dbscan(
            _standardize_unscored_customers(spark, data_dir).points
        )
    )


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and mean metrics of each K-Means and DBSCAN cluster."""
    labelled_df = _with_kmeans_and_dbscan_labels(
        _standardize_unscored_customers(spark, data_dir)
    )
    return profiles.compute_cluster_profiles(
        labelled_df, kmeans="cluster_id", dbscan="dbscan_cluster"
    )


def group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size, revenue, means, z-scores and recommendation per cluster, per cluster name and per country."""
    standardized = _standardize_scored_customers(spark, data_dir)
    named_df = profiles.with_cluster_names(_with_kmeans_and_dbscan_labels(standardized))
    all_customers_df = named_df.unionByName(
        standardized.set_aside, allowMissingColumns=True
    )
    with_country_df = all_customers_df.join(
        variants.get_primary_countries(load_purchases(spark, data_dir)),
        "customer_id",
        "left",
    )
    group_cols = ["kmeans_cluster", "dbscan_cluster", "cluster_label", "country"]
    customers = materialize(
        with_country_df.withColumnRenamed("cluster_id", "kmeans_cluster").select(
            *group_cols, *RFM_METRICS
        )
    )
    return cast_decimals_to_double(
        segments.group_report(
            customers, ShopTables(spark, data_dir).segment_catalog, group_cols
        )
    )


def name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's K-Means cluster with a business-friendly name."""
    named_df = profiles.with_cluster_names(
        _with_kmeans_labels(_standardize_scored_customers(spark, data_dir))
    )
    return named_df.select(
        "customer_id", "cluster_id", "composite_score", "cluster_label"
    )


def cluster_inertia(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the centroid, size and within-cluster sum of squares of each K-Means cluster."""
    standardized = _standardize_unscored_customers(spark, data_dir)
    return validity.compute_cluster_inertia(
        _with_kmeans_labels(standardized), standardized.points.axes
    )


def cluster_validity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Calinski-Harabasz and Davies-Bouldin indices for the segments and the K-Means clusters."""
    standardized = _standardize_scored_customers(spark, data_dir)
    labelled_df = _with_kmeans_labels(standardized)
    labellings = validity.Labellings.of(
        standardized.points, labelled_df, segments="segment", kmeans="cluster_id"
    )
    return validity.compute_validity_indices(labellings).select(
        "labelling", "n_clusters", "calinski_harabasz", "davies_bouldin"
    )


def silhouette_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's exact silhouette coefficient for their segment, using all pairwise distances."""
    return silhouette.point_silhouettes(
        _standardize_scored_customers(spark, data_dir).points, "segment"
    )


def silhouette_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean silhouette coefficient for segments, K-Means and DBSCAN to within 0.01."""
    standardized = _standardize_scored_customers(spark, data_dir)
    label_cols = {
        "segments": "segment",
        "kmeans": "cluster_id",
        "dbscan": "dbscan_cluster",
    }
    labellings = validity.Labellings.of(
        standardized.points, _with_kmeans_and_dbscan_labels(standardized), **label_cols
    )
    scores_df = labellings.report(
        validity.calinski_harabasz(labellings), mean_silhouettes(labellings)
    )
    return scores_df.select(
        "labelling", "n_points", col("n_clusters").alias("n_groups"), "silhouette"
    )


def segment_cluster_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate segments against K-Means clusters and measure their agreement."""
    return validity.compute_cluster_agreement(
        _with_kmeans_labels(_standardize_scored_customers(spark, data_dir))
    )


def rfm_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics, tagged with segment and K-Means cluster, for scatter plots."""
    tag_cols = [
        col("segment").alias("segment_tag"),
        col("cluster_id").cast("string").alias("cluster_tag"),
    ]
    return cast_decimals_to_double(
        _label_all_customers_with_kmeans(spark, data_dir).select(
            "customer_id", *RFM_METRICS, *tag_cols
        )
    )


def profile_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean of each RFM metric per segment and per K-Means cluster, for radar charts."""
    group_cols = [
        col("segment").alias("segments"),
        col("cluster_id").cast("string").alias("kmeans"),
    ]
    unpivoted_df = _label_all_customers_with_kmeans(spark, data_dir).unpivot(
        list(RFM_METRICS), group_cols, "labelling", "group_name"
    )
    profiles_df = segments.compute_group_profiles(
        unpivoted_df.dropna(subset="group_name"), "group_name", "labelling"
    )
    return segments.unpivot_profiles(profiles_df, "labelling", "group_name")


def _standardize_unscored_customers(
    spark: SparkSession, data_dir: str
) -> StandardizationResult:
    return standardize(rfm.with_log_features(load_metrics(spark, data_dir).table))


def _standardize_scored_customers(
    spark: SparkSession, data_dir: str
) -> StandardizationResult:
    return standardize(rfm.with_log_features(load_scored_customers(spark, data_dir)))


def _with_kmeans_labels(standardized: StandardizationResult) -> DataFrame:
    points = standardized.points
    return kmeans.assign(
        points.table, points.axes, ClusterModel.from_fixed_start(standardized).centres
    )


def _with_kmeans_and_dbscan_labels(standardized: StandardizationResult) -> DataFrame:
    points = standardized.points
    kmeans_model, dbscan_result = run_concurrently(
        lambda: ClusterModel.from_fixed_start(standardized), lambda: dbscan.fit(points)
    )
    labelled_df = dbscan_result.labels().withColumnRenamed(
        "cluster_id", "dbscan_cluster"
    )
    return kmeans.assign(labelled_df, points.axes, kmeans_model.centres)


def _label_all_customers_with_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    customers = rfm.with_log_features(load_scored_customers(spark, data_dir))
    return ClusterModel.from_fixed_start(standardize(customers)).assign(customers)
