"""Business-facing cluster profiles, cluster labels and outlier reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    desc,
    lit,
    row_number,
    struct,
)

from tillroll.functions.arithmetic import ratio
from tillroll.operators.clustering.dbscan import NOISE
from tillroll.operators.joins import join_lookup
from tillroll.operators.segments import compute_group_profiles
from tillroll.sources.schemas import RFM_METRICS

# Cluster names, from the highest-scoring cluster to the lowest.
CLUSTER_NAMES = (
    "Champions",
    "Loyal Customers",
    "Need Attention",
    "At Risk",
    "Hibernating",
    "Lost",
)

# Coordinates equal to this many decimals differ only by rounding error and are treated as ties.
_TIE_DECIMALS = 9


def compute_cluster_profiles(
    customers_df: DataFrame, **label_columns: str
) -> DataFrame:
    """Compute the size, share and mean unscaled RFM metrics per labelling and cluster. Noise counts as a cluster."""
    aliased_labels = [col(column).alias(name) for name, column in label_columns.items()]
    missing_metrics = {
        metric: lit(None).cast("double")
        for metric in RFM_METRICS
        if metric not in customers_df.columns
    }
    unpivoted_df = customers_df.withColumns(missing_metrics).unpivot(
        list(RFM_METRICS), aliased_labels, "labelling", "cluster_id"
    )
    return compute_group_profiles(
        unpivoted_df.filter(col("cluster_id").isNotNull()), "cluster_id", "labelling"
    )


def with_cluster_names(scored_df: DataFrame) -> DataFrame:
    """Add ``composite_score``, the cluster's mean total RFM score, and a ``cluster_label`` based on its rank.

    Ranks are mapped evenly onto ``CLUSTER_NAMES``, regardless of the number of clusters.
    """
    total_score = col("r_score") + col("f_score") + col("m_score")
    cluster_scores_df = scored_df.groupBy("cluster_id").agg(
        ratio(F.sum(total_score), count(total_score)).alias("composite_score")
    )
    rank = row_number().over(Window.orderBy(desc("composite_score"), "cluster_id")) - 1
    name_index = (
        rank * len(CLUSTER_NAMES) / count("*").over(Window.partitionBy())
    ).cast("int")
    cluster_labels_df = cluster_scores_df.withColumn(
        "cluster_label", lit(list(CLUSTER_NAMES))[name_index]
    )
    return join_lookup(scored_df, cluster_labels_df, "cluster_id", "left")


def get_outliers(labelled_df: DataFrame, axes: tuple[str, ...]) -> DataFrame:
    """Return the DBSCAN noise points, each with the metric that has the largest absolute z-score."""
    metric_structs = [
        struct(
            F.round(F.abs(axis), _TIE_DECIMALS).alias("size"),
            lit(-axis_index).alias("precedence"),
            lit(axis.removesuffix("_z")).alias("extreme_metric"),
            col(axis).alias("extreme_z"),
        )
        for axis_index, axis in enumerate(axes)
    ]
    noise_df = labelled_df.filter(col("cluster_id") == NOISE).withColumn(
        "extreme", array_max(array(*metric_structs))
    )
    return noise_df.select(
        "customer_id",
        *RFM_METRICS,
        "segment",
        "neighbours",
        "extreme.extreme_metric",
        "extreme.extreme_z"
    )
