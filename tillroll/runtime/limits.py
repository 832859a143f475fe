"""Size limits that control how work is distributed across tasks.

Each is a Spark config, so it can be tuned per cluster with ``--conf``. None of them drops rows:
above a limit, an operator switches to a strategy that needs fewer resources per machine.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class ConfigLimit:
    """A Spark config key and the default to use when the session does not set it."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Lookup tables up to this measured size are broadcast; larger ones are joined with salted hot keys.
MAX_BROADCAST_BYTES = ConfigLimit("spark.tillroll.broadcastBytes", 48 * 1024 * 1024)

# Groups up to this row count are ranked in a single window; larger ones are range-partitioned first.
MAX_WINDOW_ROWS = ConfigLimit("spark.tillroll.windowRows", 500_000)

# Graphs are contracted with joins until they have at most this many edges.
MAX_GRAPH_EDGES = ConfigLimit("spark.tillroll.graphEdges", 2_000_000)

# Maximum points per side of a distance matrix tile when computing silhouette scores.
MAX_TILE_POINTS = ConfigLimit("spark.tillroll.tilePoints", 32_768)

# Clusterings share one distance computation up to this many sums (one per sampled point and cluster).
MAX_DISTANCE_SUMS = ConfigLimit("spark.tillroll.distanceSums", 8_000_000)

# Target number of points per task in the nearest-neighbour search.
REGION_POINTS = ConfigLimit("spark.tillroll.regionPoints", 50_000)

# Points per task in a K-Means iteration before an additional task is worth the overhead.
ITERATION_POINTS = ConfigLimit("spark.tillroll.iterationPoints", 50_000)
