"""Exact k-nearest-neighbour distances, robust to skewed point density.

The space is partitioned into regions with similar point counts, using boundaries estimated from a sample as in
range partitioning. Each point is first searched within its own region, which gives an upper bound on the
distance to its neighbours. Only points whose bound crosses a boundary are replicated to other regions.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    element_at,
    explode,
    flatten,
    least,
    lit,
    nullif,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from tillroll.operators.clustering.kernels import (
    Split,
    to_coordinate_matrix,
    find_overlapping_leaves,
    compute_knn_distances_arrow,
    build_kd_tree,
)
from tillroll.operators.clustering.points import Points
from tillroll.operators.joins import join_lookup
from tillroll.runtime import limits
from tillroll.runtime.checkpoints import materialize, materialize_with_count

_SAMPLES_PER_REGION = 32
_MAX_REGIONS = 2**16


def compute_core_distances(
    points: Points, k_values: Sequence[int] = (3, 5, 10, 15)
) -> DataFrame:
    """Compute ``eps_<k>`` per customer: the smallest eps at which it has k neighbours, including itself."""
    axes, max_k = list(points.axes), max(k_values)
    customers_df = points.table.select("customer_id", *axes)

    # Deduplicate points into sites so each is searched once. Duplicates beyond ``max_k`` cannot affect any result.
    capped_count = least(count("*"), lit(max_k)).alias("copies")
    sites_df, site_count = materialize_with_count(
        customers_df.groupBy(axes).agg(capped_count)
    )
    tree, num_regions = _build_region_tree(sites_df, site_count, axes)

    partitioned_df = _replicate_to_regions(
        sites_df.withColumn("radius", lit(0.0)), axes, tree
    ).repartition(num_regions, "region")
    own_region_df = materialize(_search_own_region(partitioned_df, axes, max_k))
    bounded_df = own_region_df.selectExpr(
        *axes, "region AS home", "array_max(nearest) AS radius"
    )
    boundary_queries_df = _replicate_to_regions(bounded_df, axes, tree).filter(
        "region != home"
    )
    cross_region_df = _search_other_region(
        boundary_queries_df,
        own_region_df.select("region", "copies", *axes),
        axes,
        max_k,
    )

    # Each site has one bounded-length list of distances per region searched.
    distance_lists_df = own_region_df.select(cross_region_df.columns).unionByName(
        cross_region_df
    )
    merged_df = distance_lists_df.groupBy(axes).agg(
        sort_array(flatten(collect_list("nearest"))).alias("nearest")
    )
    eps_cols = {
        f"eps_{k}": nullif(element_at("nearest", k), lit(math.inf)) for k in k_values
    }
    return join_lookup(
        customers_df, merged_df.withColumns(eps_cols).drop("nearest"), axes
    ).drop(*axes)


def with_nearest_site_distance(
    queries_df: DataFrame, sites_df: DataFrame, axes: list[str]
) -> DataFrame:
    """Return the distinct query rows with the ``distance`` to the nearest site, or no rows if there are no sites."""
    sites_df, site_count = materialize_with_count(sites_df.select(axes).distinct())
    if not site_count:
        return queries_df.limit(0).withColumn("distance", lit(0.0))
    tree, _ = _build_region_tree(sites_df, site_count, axes)
    region_sites_df = materialize(
        _replicate_to_regions(
            sites_df.withColumns({"radius": lit(0.0), "copies": lit(1)}), axes, tree
        )
    )

    # Every region contains a sampled site, so searching a query's own region always gives a finite bound.
    region_queries_df = _replicate_to_regions(
        queries_df.withColumn("radius", lit(0.0)), axes, tree
    )
    own_region_df = materialize(
        _with_nearest_distance_in_region(
            region_queries_df.withColumn("radius", lit(math.inf)), region_sites_df, axes
        )
    )
    bounded_df = own_region_df.select(
        *queries_df.columns,
        col("region").alias("home"),
        col("distance").alias("radius"),
    )
    cross_region_df = _with_nearest_distance_in_region(
        _replicate_to_regions(bounded_df, axes, tree)
        .filter("region != home")
        .drop("home"),
        region_sites_df,
        axes,
    )
    return (
        own_region_df.unionByName(cross_region_df)
        .groupBy(queries_df.columns)
        .agg(F.min("distance").alias("distance"))
    )


def _with_nearest_distance_in_region(
    queries_df: DataFrame, sites_df: DataFrame, axes: list[str]
) -> DataFrame:
    """Add the ``distance`` to the nearest site in each query's region. Skewed regions are salted by ``party``."""

    def search_group(queries: pa.Table, sites: pa.Table) -> pa.Table:
        distances = compute_knn_distances_arrow(
            queries, sites, axes, 1, queries["radius"].to_numpy()
        )
        return queries.drop_columns("party").append_column(
            "distance", distances.flatten()
        )

    queries_df = materialize(queries_df)
    num_salts = ceil(count("*") / limits.REGION_POINTS.of(queries_df.sparkSession))
    salt_counts_df = broadcast(
        queries_df.groupBy("region").agg(num_salts.alias("parties"))
    )
    salt = pmod(xxhash64(*axes), col("parties")).alias("party")
    salted_queries_df = queries_df.join(salt_counts_df, "region").select(
        *queries_df.columns, salt
    )
    all_salts = explode(sequence(lit(0), col("parties") - 1)).alias("party")
    replicated_sites_df = sites_df.join(salt_counts_df, "region").select(
        "region", "copies", *axes, all_salts
    )
    cogrouped = salted_queries_df.groupBy("region", "party").cogroup(
        replicated_sites_df.groupBy("region", "party")
    )
    return cogrouped.applyInArrow(
        search_group, f"{queries_df.schema.toDDL()}, distance double"
    )


def _build_region_tree(
    sites_df: DataFrame, site_count: int, axes: list[str]
) -> tuple[Split | int, int]:
    """Return a k-d tree of region boundaries and its approximate region count. Tree and sample sizes are bounded."""
    spark = sites_df.sparkSession
    required_regions = math.ceil(site_count / limits.REGION_POINTS.of(spark))
    num_regions = min(
        _MAX_REGIONS, max(required_regions, spark.sparkContext.defaultParallelism)
    )
    sample_df = sites_df.sample(
        min(1.0, num_regions * _SAMPLES_PER_REGION / max(1, site_count)), seed=0
    )
    return (
        build_kd_tree(
            to_coordinate_matrix(sample_df.toArrow(), axes), _SAMPLES_PER_REGION
        ),
        num_regions,
    )


def _replicate_to_regions(
    df: DataFrame, axes: list[str], tree: Split | int
) -> DataFrame:
    """Replicate each row to every ``region`` within its ``radius``."""

    def replicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region_ids, row_indices = zip(
                *find_overlapping_leaves(
                    tree, to_coordinate_matrix(batch, axes), batch["radius"].to_numpy()
                )
            )
            region_array = pa.array(
                np.repeat(region_ids, list(map(len, row_indices))), pa.int32()
            )
            yield batch.take(np.concatenate(row_indices)).append_column(
                "region", region_array
            )

    return df.mapInArrow(replicate_batches, f"{df.schema.toDDL()}, region int")


def _search_own_region(sites_df: DataFrame, axes: list[str], k: int) -> DataFrame:
    def search_group(sites: pa.Table) -> pa.Table:
        return sites.append_column(
            "nearest", compute_knn_distances_arrow(sites, sites, axes, k, np.inf)
        )

    return sites_df.groupBy("region").applyInArrow(
        search_group, f"{sites_df.schema.toDDL()}, nearest array<double>"
    )


def _search_other_region(
    queries_df: DataFrame, sites_df: DataFrame, axes: list[str], k: int
) -> DataFrame:
    def search_group(queries: pa.Table, sites: pa.Table) -> pa.Table:
        distances = compute_knn_distances_arrow(
            queries, sites, axes, k, queries["radius"].to_numpy()
        )
        return queries.select(axes).append_column("nearest", distances)

    schema = f"{queries_df.select(axes).schema.toDDL()}, nearest array<double>"
    return (
        queries_df.groupBy("region")
        .cogroup(sites_df.groupBy("region"))
        .applyInArrow(search_group, schema)
    )
