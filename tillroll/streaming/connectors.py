"""Streaming sources and sinks."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillroll.errors import SettingsError
from tillroll.runtime.session import configured, get_shuffle_partitions
from tillroll.sources import files
from tillroll.sources.keyed_table import KeyedTable

# State can exceed the JVM heap, so use RocksDB unless the session config overrides it.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

# About one million messages. A state store can handle 100 times that, which leaves headroom for input growth.
_INPUT_BYTES_PER_STATE_PARTITION = 32 * 1024 * 1024
_STATE_PARTITION_RANGE = (8, 50_000)

_MAX_BYTES_PER_BATCH = 64 * 1024**3


class SinkConfig(NamedTuple):
    """A job's output directory and trigger interval. Without an interval, it processes available input and stops.

    ``input_bytes`` is the expected input size. It determines the number of state partitions on the first run.
    """

    folder: str
    interval: str | None = None
    input_bytes: int | None = None

    @property
    def table(self) -> str:
        return f"{self.folder}/table"


class RunningJob(NamedTuple):
    """A started streaming query and a function that reads the current snapshot of its output table."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def result(self) -> DataFrame:
        """Wait for the query to terminate, then read its output table."""
        self.query.awaitTermination()
        return self.read()


def await_all(jobs: Sequence[RunningJob]) -> None:
    """Wait for all jobs to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([job.query.awaitTermination(1) for job in jobs]):
            pass
    finally:
        for job in jobs:
            job.query.stop()


def read_stream(
    spark: SparkSession,
    location: str,
    schema: StructType,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = _MAX_BYTES_PER_BATCH,
) -> DataFrame:
    """Read a directory of Parquet files, or a single file, as a stream.

    Micro-batch size is limited by ``files_per_batch`` if set, otherwise by ``bytes_per_batch``.
    """
    # By default, the file source ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    elif bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    if files.is_file(spark, location):
        # The file source rejects a path to a single file, but accepts a glob that matches only that file.
        folder, separator, file_name = location.rpartition("/")
        location = f"{folder}{separator}{{{file_name}}}"
    return reader.parquet(location)


def append_rows(stream_df: DataFrame, destination: SinkConfig) -> RunningJob:
    """Append a stream to a Parquet table. The file sink's metadata log hides partial output from failed batches."""
    spark = stream_df.sparkSession
    query = _start_query(
        spark,
        stream_df.writeStream.format("parquet").option("path", destination.table),
        destination,
    )
    return RunningJob(
        query, lambda: spark.read.schema(stream_df.schema).parquet(destination.table)
    )


def upsert_rows(
    changes_df: DataFrame, key_columns: Sequence[str], destination: SinkConfig
) -> RunningJob:
    """Upsert each micro-batch's changed rows into a keyed table."""
    table = KeyedTable(
        changes_df.sparkSession, destination.table, changes_df.schema, key_columns
    )
    return upsert_batches(changes_df, lambda batch_df: batch_df, table, destination)


def upsert_batches(
    stream_df: DataFrame,
    compute_changes: Callable[[DataFrame], DataFrame],
    table: KeyedTable,
    destination: SinkConfig,
) -> RunningJob:
    """Upsert ``compute_changes(batch_df)`` with the batch ID as the version, so that replays are idempotent."""

    @table.listed_once()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_version = table.latest_version()
        if latest_version is not None and latest_version > batch_id:
            raise SettingsError(
                f"{table.folder} is ahead of its checkpoint; start the job in a new folder."
            )
        if latest_version == batch_id:
            # The rows are already written, but Spark commits a batch's state only if the batch is evaluated.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            table.upsert(compute_changes(batch_df), batch_id)
        table.compact()

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return RunningJob(
        _start_query(stream_df.sparkSession, writer, destination), table.read
    )


def compute_state_partitions(spark: SparkSession, input_bytes: int | None) -> int:
    """Return the number of state partitions for a job. It cannot change once the checkpoint exists.

    The count scales with ``input_bytes`` and is never below an explicitly set ``spark.sql.shuffle.partitions``.
    If the input size is unknown, the session's shuffle partition count is used.
    """
    if input_bytes is None:
        return get_shuffle_partitions(spark)
    min_partitions, max_partitions = _STATE_PARTITION_RANGE
    required_partitions = min(
        max_partitions, math.ceil(input_bytes / _INPUT_BYTES_PER_STATE_PARTITION)
    )
    return max(
        required_partitions,
        int(spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) or min_partitions),
    )


def _start_query(
    spark: SparkSession, writer: DataStreamWriter, destination: SinkConfig
) -> StreamingQuery:
    """Start a query with temporary config overrides, which it keeps because it copies the session config on start."""
    trigger = (
        {"processingTime": destination.interval}
        if destination.interval
        else {"availableNow": True}
    )
    settings = {
        key: spark.conf.get(key, default)
        for key, default in _STATE_STORE_DEFAULTS.items()
    }
    settings[_SHUFFLE_PARTITIONS_KEY] = compute_state_partitions(
        spark, destination.input_bytes
    )
    with configured(spark, settings):
        return writer.trigger(**trigger).start(
            checkpointLocation=f"{destination.folder}/checkpoint"
        )
