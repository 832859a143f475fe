"""Helpers that increase parallelism for small tables and actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_WORKERS = 6


def run_concurrently(*actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, in the caller's job group, and return their results in order."""
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        spark = SparkSession.active()
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_across_cores(df: DataFrame, partition_key: str) -> DataFrame:
    """Repartition a materialized DataFrame by ``partition_key`` if it has fewer partitions than cores.

    Use before expensive per-row work: Spark sizes partitions by bytes and cannot anticipate row fan-out.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= num_cores
        else df.repartition(num_cores, partition_key)
    )
