"""Cluster validity indices (cohesion and separation) for multiple labellings of the same points."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    collect_list,
    count,
    expr,
    lit,
    size,
    struct,
    when,
)

from tillroll.errors import SettingsError
from tillroll.functions import geometry
from tillroll.functions.arithmetic import percent_of_total, ratio
from tillroll.operators.clustering.points import Points
from tillroll.operators.joins import LookupTable
from tillroll.sources.tables import create_small_table

_MAX_COMPARED_CLUSTERS = 10_000


@dataclass(frozen=True)
class Labellings:
    """Cluster assignments in long format: one row per point and ``labelling``, with its ``cluster_id``.

    ``is_dealt`` indicates that points are evenly partitioned and each point's rows are adjacent, which lets the
    silhouette computation skip a shuffle. It does not affect results.
    """

    table: DataFrame
    points: Points
    names: tuple[str, ...] = ()
    is_dealt: bool = False

    @classmethod
    def of(
        cls, points: Points, labelled_df: DataFrame, /, **label_columns: str
    ) -> "Labellings":
        """Unpivot label columns of the points in ``labelled_df`` into named labellings, cast to string."""
        labels = [
            F.col(column).cast("string").alias(name)
            for name, column in label_columns.items()
        ]
        unpivoted_df = labelled_df.unpivot(
            ["customer_id", *points.axes], labels, "labelling", "cluster_id"
        )
        return cls(unpivoted_df, points, tuple(label_columns))

    def report(self, *score_dfs: DataFrame) -> DataFrame:
        """Merge scores into one row per labelling, including named labellings that have no points."""
        union_df = create_small_table(
            self.table.sparkSession,
            [(name,) for name in self.names],
            "labelling string",
        )
        for score_df in score_dfs:
            union_df = union_df.unionByName(score_df, allowMissingColumns=True)
        merged_df = union_df.groupBy("labelling").agg(
            *(F.max(name).alias(name) for name in union_df.columns[1:])
        )
        return merged_df.fillna({"n_points": 0, "n_clusters": 0})

    @cached_property
    def moments(self) -> LookupTable:
        """Per-cluster ``customers``, ``centroid`` and ``inertia``, computed once and shared by all scores."""
        return LookupTable(
            compute_cluster_moments(self.table, self.points.axes, "labelling")
        )

    def with_moments(self) -> DataFrame:
        """Join each labelled point to its cluster's moments."""
        labelled_df = self.table.select(
            "labelling", "cluster_id", "customer_id", *self.points.axes
        )
        # Every point has a match, but an inner join would recompute each label for its null check.
        return self.moments.join_to(labelled_df, ["labelling", "cluster_id"], "left")

    def with_centroid_distance(self) -> DataFrame:
        """Add ``centre_distance``, the distance from each labelled point to its cluster's centroid."""
        distance_sql = geometry.euclidean_distance(
            self.points.axes, geometry.coordinate_fields("centroid", self.points.axes)
        )
        return self.with_moments().withColumn("centre_distance", expr(distance_sql))


def compute_cluster_moments(
    labelled_df: DataFrame, feature_cols: tuple[str, ...], *group_cols: str
) -> DataFrame:
    """Compute each cluster's size, ``centroid`` struct and sum of squared distances to the centroid."""
    # Running moments accumulate floating-point error even on equal values, and the scores test for exact zeros.
    # Means are rounded because their last digits depend on the merge order of the partial sums.
    centroid_sql = ", ".join(
        f"if(min({col}) = max({col}), min({col}), round(avg({col}), 12)) AS {col}"
        for col in feature_cols
    )
    variance_sql = " + ".join(
        f"if(min({col}) = max({col}), 0, var_pop({col}))" for col in feature_cols
    )
    return labelled_df.groupBy(*group_cols, "cluster_id").agg(
        count("*").alias("customers"),
        expr(f"struct({centroid_sql})").alias("centroid"),
        expr(f"count(*) * ({variance_sql})").alias("inertia"),
    )


def compute_cluster_inertia(
    labelled_df: DataFrame, feature_cols: tuple[str, ...]
) -> DataFrame:
    """Compute each cluster's size, centroid and contribution to the within-cluster sum of squares."""
    total_inertia = F.sum("inertia").over(Window.partitionBy()).alias("total_inertia")
    return compute_cluster_moments(labelled_df, feature_cols).select(
        "cluster_id", "customers", "centroid.*", "inertia", total_inertia
    )


def is_scorable(n_clusters: Column, n_points: Column) -> Column:
    """Check for 2 to n - 1 clusters, which scores need to compare between- and within-cluster dispersion."""
    return n_clusters.between(2, n_points - 1)


def calinski_harabasz(labellings: Labellings) -> DataFrame:
    """Compute counts, ``inertia`` and the Calinski-Harabasz (1974) variance ratio per labelling."""
    between_ss_sql = " + ".join(
        f"sum(customers * pow({field}, 2)) - pow(sum(customers * {field}), 2) / sum(customers)"
        for field in geometry.coordinate_fields("centroid", labellings.points.axes)
    )
    n = F.sum("customers")
    k = count("*")
    within_ss = F.sum("inertia")
    score = when(within_ss == 0, 1.0).otherwise(
        ratio(expr(between_ss_sql) * (n - k), within_ss * (k - 1))
    )
    return labellings.moments.table.groupBy("labelling").agg(
        n.alias("n_points"),
        k.alias("n_clusters"),
        within_ss.alias("inertia"),
        when(is_scorable(k, n), score).alias("calinski_harabasz"),
    )


def davies_bouldin(labellings: Labellings) -> DataFrame:
    """Compute the Davies-Bouldin (1979) index per labelling: the mean of each cluster's maximum similarity.

    A labelling's centroids are collected into one row, so this suits segments and K-Means, which have few clusters.
    """
    if labellings.moments.rows > _MAX_COMPARED_CLUSTERS:
        raise SettingsError(
            f"The Davies-Bouldin index compares at most {_MAX_COMPARED_CLUSTERS} clusters."
        )
    feature_cols = labellings.points.axes
    clusters_df = (
        labellings.with_centroid_distance()
        .groupBy("labelling", "cluster_id", "customers", "centroid")
        .agg(avg("centre_distance").alias("scatter"))
        .groupBy("labelling")
        .agg(
            collect_list(struct("scatter", "centroid")).alias("clusters"),
            F.sum("customers").alias("n"),
        )
    )
    # A cluster's distance to itself is zero, so self-pairs score 0 like any pair with identical centroids.
    distance_sql = geometry.euclidean_distance(
        geometry.coordinate_fields("a.centroid", feature_cols),
        geometry.coordinate_fields("b.centroid", feature_cols),
    )
    max_similarity_sql = f"array_max(transform(clusters, b -> coalesce(try_divide(a.scatter + b.scatter, {distance_sql}), 0)))"
    score = expr(
        f"aggregate(clusters, 0D, (total, a) -> total + {max_similarity_sql}) / size(clusters)"
    )
    return clusters_df.select(
        "labelling",
        when(is_scorable(size("clusters"), F.col("n")), score).alias("davies_bouldin"),
    )


def compute_validity_indices(labellings: Labellings) -> DataFrame:
    """Compute counts, inertia and the Calinski-Harabasz and Davies-Bouldin indices per labelling."""
    return labellings.report(calinski_harabasz(labellings), davies_bouldin(labellings))


def compute_cluster_agreement(
    labelled_df: DataFrame, group_col: str = "segment", *partition_cols: str
) -> DataFrame:
    """Build the group-by-cluster contingency table with the adjusted Rand index (Hubert and Arabie 1985)."""
    contingency_df = labelled_df.groupBy(*partition_cols, group_col, "cluster_id").agg(
        count("*").alias("customers")
    )
    cell_count = F.col("customers").cast("double")
    with_totals_df = contingency_df.withColumns(
        {
            f"pct_of_{group_col}": percent_of_total(
                "customers", *partition_cols, group_col
            ),
            "in_group": F.sum(cell_count).over(
                Window.partitionBy(*partition_cols, group_col)
            ),
            "in_cluster": F.sum(cell_count).over(
                Window.partitionBy(*partition_cols, "cluster_id")
            ),
            "in_all": F.sum(cell_count).over(Window.partitionBy(*partition_cols)),
        }
    )
    # Summing over the cells of a set of x customers gives its pair count, x * (x - 1) / 2.
    cell_pairs, group_pairs, cluster_pairs, total_pairs = (
        F.sum(cell_count * (F.col(count_col) - 1) / 2).over(
            Window.partitionBy(*partition_cols)
        )
        for count_col in ("customers", "in_group", "in_cluster", "in_all")
    )
    expected = group_pairs * ratio(cluster_pairs, total_pairs)
    adjusted_rand = coalesce(
        ratio(cell_pairs - expected, (group_pairs + cluster_pairs) / 2 - expected),
        lit(1.0),
    )
    return with_totals_df.select(
        *contingency_df.columns,
        f"pct_of_{group_col}",
        adjusted_rand.alias("adjusted_rand"),
    )
