"""Connected components by distributed union-find."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, pmod, xxhash64

from tillroll.llm.core.sequences import splitmix64
from tillroll.llm.core.stages import UNION_FIND_EDGES, settle, materialize_with_count
from tillroll.operators.clustering.kernels import find_component_roots
from tillroll.runtime.checkpoints import new_scratch_folder
from tillroll.sources.tables import write_table


def connected_components(links: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from ``(source, target)`` edges. A component's ID is one of its node IDs.

    Edges are hash-partitioned evenly into partitions of bounded size, regardless of node degree, and each task
    reduces its partition to trees of height one. A node assigned to several roots adds edges between them,
    which form the smaller graph for the next iteration. Roots are chosen in hash order, so even a long chain
    shrinks by a constant factor per iteration.
    """
    spark = links.sparkSession
    links, edge_count = materialize_with_count(links.distinct())
    levels = []
    while (num_partitions := math.ceil(edge_count / UNION_FIND_EDGES.of(spark))) > 1:
        roots = settle(_find_local_roots(links, num_partitions))
        parents = settle(
            roots.groupBy("node").agg(min_by("root", "rank").alias("parent"))
        )
        levels.append(parents)
        conflicting_roots = roots.join(parents, "node").filter(
            col("root") != col("parent")
        )
        # Write a table: a checkpoint would keep the planner's size estimate, which the join squares at every level.
        root_edges = conflicting_roots.select(
            col("root").alias("source"), col("parent").alias("target")
        )
        links = write_table(root_edges.distinct(), new_scratch_folder(spark, "links"))
        edge_count = links.count()

    components = settle(
        _find_local_roots(links, 1).select("node", col("root").alias("component"))
    )
    for parents in reversed(levels):
        parent_components = parents.join(
            components.withColumnRenamed("node", "parent"), "parent", "left"
        )
        components = settle(
            parent_components.select(
                "node", coalesce("component", "parent").alias("component")
            )
        )
    return components


def with_representative(members: DataFrame) -> DataFrame:
    """Add ``keeper``, the minimum ``first`` per ``component``, without collecting a component into one task."""
    members = settle(members)
    representatives = settle(
        members.groupBy("component").agg(F.min("first").alias("keeper"))
    )
    return settle(members.join(representatives, "component").drop("component", "first"))


def _find_local_roots(links: DataFrame, num_partitions: int) -> DataFrame:
    partition_id = pmod(xxhash64("source", "target"), lit(num_partitions))
    partitioned = links.withColumn("part", partition_id).groupBy("part")
    return partitioned.applyInArrow(
        _run_union_find, "node bigint, root bigint, rank bigint"
    )


def _run_union_find(links: pa.Table) -> pa.Table:
    endpoints = np.concatenate([links["source"].to_numpy(), links["target"].to_numpy()])
    ranks, first_indices, node_indices = np.unique(
        splitmix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    _, roots = find_component_roots(*node_indices.reshape(2, -1))
    return pa.table(
        {
            "node": endpoints[first_indices],
            "root": endpoints[first_indices][roots],
            "rank": ranks[roots],
        }
    )
