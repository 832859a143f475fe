"""Connected components of several graphs at once, by local contraction (Łącki et al. 2018)."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tillroll.operators.clustering.kernels import find_component_roots
from tillroll.operators.joins import LookupTable, join_lookup
from tillroll.runtime import limits
from tillroll.runtime.checkpoints import new_scratch_folder
from tillroll.sources.tables import write_table


def connected_components(
    edges: DataFrame, max_edge_count: int | None = None
) -> DataFrame:
    """Compute ``(graph, node, component)`` from ``(graph, source, target)`` edges. Component ids are node ids.

    While there are too many edges for one task, every node merges into the neighbour (or itself) with the
    lowest hash, which shrinks even a long chain by a constant factor. ``max_edge_count`` is a known upper
    bound on the number of edges; passing it skips the initial count.
    """
    spark = edges.sparkSession
    edge_count = edges.count() if max_edge_count is None else max_edge_count
    merge_history: list[DataFrame] = []
    while edge_count > limits.MAX_GRAPH_EDGES.of(spark):
        merge_lookup = LookupTable(_choose_merge_targets(edges, len(merge_history)))
        merge_history.append(merge_lookup.table)
        # Write to a table: a checkpoint would keep the planner's size estimate, which the joins cube each iteration.
        edges = write_table(
            _contract_edges(edges, merge_lookup), new_scratch_folder(spark, "edges")
        )
        edge_count = edges.count()

    components = _label_components_locally(edges)
    for merge_targets in reversed(merge_history):
        joined = join_lookup(
            merge_targets,
            components.withColumnRenamed("node", "into"),
            ["graph", "into"],
            "left",
        )
        components = joined.select(
            "graph", "node", coalesce("component", "into").alias("component")
        )
    return components


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    endpoints = array("source", "target")
    candidates = edges.withColumn("node", explode(endpoints)).withColumn(
        "choice", explode(endpoints)
    )
    merge_target = min_by("choice", xxhash64(lit(iteration), "choice"))
    return candidates.groupBy("graph", "node").agg(merge_target.alias("into"))


def _contract_edges(edges: DataFrame, merge_lookup: LookupTable) -> DataFrame:
    for endpoint in ("source", "target"):
        joined = merge_lookup.join_to(
            edges.withColumnRenamed(endpoint, "node"), ["graph", "node"]
        )
        edges = joined.drop("node").withColumnRenamed("into", endpoint)
    sorted_endpoints = {
        "source": least("source", "target"),
        "target": greatest("source", "target"),
    }
    return (
        edges.filter(col("source") != col("target"))
        .withColumns(sorted_endpoints)
        .distinct()
    )


def _label_components_locally(edges: DataFrame) -> DataFrame:
    def label_graph(graph: pa.Table) -> pa.Table:
        nodes, roots = find_component_roots(
            graph["source"].to_numpy(), graph["target"].to_numpy()
        )
        return pa.table(
            {
                "graph": pa.repeat(graph["graph"][0], len(nodes)),
                "node": nodes,
                "component": roots,
            }
        )

    return edges.groupBy("graph").applyInArrow(
        label_graph, "graph int, node bigint, component bigint"
    )
