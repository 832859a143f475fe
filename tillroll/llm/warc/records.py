"""Read normalised archives in parallel using their index."""

import io
import itertools
import math
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tillroll.llm.warc.streams import open_file, read_header
from tillroll.sources import files

_READ_RANGE_BYTES = 4 * 1024 * 1024
_TASK_BYTES = 32 * 1024 * 1024
_BATCH_BYTES = 8 * 1024 * 1024
_RECORD_SCHEMA = pa.schema(
    {"headers": pa.map_(pa.string(), pa.string()), "block": pa.binary()}
)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the ``headers`` (keyed by lowercase name) and content ``block`` of each record in ``index``.

    Filter the index first to fetch a subset of records. Work is partitioned into byte ranges of a few
    megabytes, so a single large archive is read by many tasks.
    """
    spark = index.sparkSession
    folder = files.qualify_path(spark, folder)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_entries = itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        )
        buffer, buffered_bytes = [], 0
        for (archive_name, _), entries in itertools.groupby(
            index_entries, lambda entry: (entry["archive"], entry["stretch"])
        ):
            for record in _read_contiguous_records(
                f"{folder}/{archive_name}", list(entries)
            ):
                buffer.append(record)
                buffered_bytes += len(record["block"]) + sum(
                    map(len, record["headers"].values())
                )
                if buffered_bytes > _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(files.get_total_bytes(spark, folder) / _TASK_BYTES),
    )
    locations = index.select(
        "archive",
        "offset",
        "length",
        floor(col("offset") / _READ_RANGE_BYTES).alias("stretch"),
    )
    sorted_locations = locations.repartition(
        num_partitions, "archive", "stretch"
    ).sortWithinPartitions("archive", "offset")
    return sorted_locations.mapInArrow(
        read_partition, "headers map<string, string>, block binary"
    )


def _read_contiguous_records(archive_path: str, entries: list[dict]) -> Iterator[dict]:
    """Fetch neighbouring gzip members in a single range read, then decompress each one separately."""
    start = entries[0]["offset"]
    with open_file(archive_path) as archive:
        range_data = memoryview(
            archive.read_at(
                entries[-1]["offset"] + entries[-1]["length"] - start, start
            )
        )
    for entry in entries:
        member = range_data[entry["offset"] - start :][: entry["length"]]
        record = io.BytesIO(zlib.decompress(member, zlib.MAX_WBITS | 16))
        _, fields = read_header(record)
        yield {"headers": fields, "block": record.read(int(fields["content-length"]))}
