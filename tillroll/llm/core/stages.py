"""Helpers for checkpointing pipeline stages to shared storage, and per-task size limits.

The limits are Spark settings. They control how work is partitioned across tasks and never affect results.
"""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import count, lit

from tillroll.runtime.checkpoints import materialize, materialize_observing
from tillroll.runtime.limits import ConfigLimit
from tillroll.runtime.session import configured

# Number of hash keys a task sorts at a time during collision detection.
SHARD_KEYS = ConfigLimit("spark.tillroll.llm.shardKeys", 500_000)

# Size in bytes of one side of a comparison tile. Larger candidate buckets are split into blocks.
BLOCK_BYTES = ConfigLimit("spark.tillroll.llm.blockBytes", 256 * 1024)

# Number of edges per union-find task.
UNION_FIND_EDGES = ConfigLimit("spark.tillroll.llm.forestLinks", 250_000)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and let Spark clean up its upstream shuffle files.

    Also use this on the lookup side of a join on a hot key: adaptive query execution splits a skewed
    partition only if neither side of the join is an aggregate on that key.
    """
    with shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df.select("*"))


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, Row]:
    """Checkpoint ``df`` like ``settle`` and compute ``aggregates`` in the same pass."""
    with shuffle_cleanup_enabled(df.sparkSession):
        return materialize_observing(df, **aggregates)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` like ``settle`` and count its rows in the same pass."""
    materialized, metrics = materialize_with_metrics(df, rows=count(lit(1)))
    return materialized, metrics.rows


def shuffle_cleanup_enabled(spark: SparkSession) -> AbstractContextManager[None]:
    """Enable shuffle file cleanup unless already configured, so corpus-sized shuffles don't accumulate on disk."""
    return configured(
        spark, {_SHUFFLE_CLEANUP_KEY: spark.conf.get(_SHUFFLE_CLEANUP_KEY, "true")}
    )


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size unless already configured, since each text batch has several off-heap copies."""
    return configured(
        spark, {_ARROW_BATCH_BYTES_KEY: spark.conf.get(_ARROW_BATCH_BYTES_KEY, "4m")}
    )
