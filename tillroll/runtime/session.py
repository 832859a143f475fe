"""Spark session setup for the CLI. The library supports any classic session, but not Spark Connect."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    # Delete checkpoints once they are no longer referenced; long-running streams depend on this.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Invoice lines compress to about ten bytes each, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": str(512 * 1024),
    # A job runs hundreds of small plans, so cache their generated code and reduce explain and debug overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_INPUT_BYTES_PER_PARTITION = 128 * 1024 * 1024

# Above this partition count, tracking shuffle blocks costs more than spilling does.
_MAX_PARTITIONS = 50_000


def build_session(app_name: str) -> SparkSession:
    """Get or create a session; the master, resources and checkpoint folder come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


def configure_shuffle_partitions(spark: SparkSession, input_bytes: int) -> None:
    """Increase the initial shuffle partition count for large inputs, unless it is already set.

    Adaptive query execution coalesces small partitions but does not add new ones.
    """
    target_partitions = min(_MAX_PARTITIONS, input_bytes // _INPUT_BYTES_PER_PARTITION)
    is_unset = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None
    if is_unset and target_partitions > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, target_partitions)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial shuffle partition count."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark configs, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in settings}
    changed_keys = [
        key for key, value in settings.items() if str(value) != original_values[key]
    ]
    try:
        for key in changed_keys:
            spark.conf.set(key, str(settings[key]))
        yield
    finally:
        for key in changed_keys:
            if original_values[key] is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, original_values[key])
