"""Recompress single-stream gzip archives so that records support random access."""

import gzip
import hashlib
import json
import zlib
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.warc.streams import RECORD_END, open_file, publishing, read_header
from tillroll.sources import files

_INDEX_SCHEMA = "archive string, offset bigint, length bigint, record_id string, record_type string, url string"
_INDEX_SUFFIX = ".index.jsonl"
_CHUNK_BYTES = 1024 * 1024
_GZIP_WBITS = zlib.MAX_WBITS | 16


def normalise_archives(
    spark: SparkSession, source: str, destination: str, compression_level: int = 4
) -> DataFrame:
    """Rewrite the ``.gz`` archives under ``source`` with one gzip member per record, and return their index.

    Gzip streams are not splittable, so each file is processed by a single task. It is decompressed once, in
    chunks, and its records are preserved byte for byte. Each output archive gets a sidecar index with one JSON
    line per record. Output names are derived from the source paths, so reruns are idempotent.

    Multi-member archives are supported, and an empty archive produces an empty archive. A corrupt archive
    fails the job with an error that includes its path.
    """
    output_dir = files.ensure_directory(spark, destination)

    def rewrite_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                try:
                    _rewrite_archive(path, output_dir, compression_level)
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(
                        f"{path} is not a sound gzipped WARC file: {error}"
                    ) from error
            yield batch

    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.gz", recursiveFileLookup=True
    )
    paths = reader.load(source).select("path")
    paths.mapInArrow(rewrite_partition, paths.schema).write.format("noop").mode(
        "append"
    ).save()
    files.mark_complete(spark, output_dir)
    return read_index(spark, output_dir)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's sidecar indexes: each record's ``archive``, ``offset``, ``length``, id, type and ``url``."""
    return spark.read.schema(_INDEX_SCHEMA).json(
        folder, pathGlobFilter=f"*{_INDEX_SUFFIX}", mode="FAILFAST"
    )


def _rewrite_archive(path: str, output_dir: str, compression_level: int) -> None:
    archive_name = f"{hashlib.sha1(path.encode()).hexdigest()[:20]}.warc.gz"
    # The archive is committed before its sidecar, so an index never references a missing file.
    with (
        open_file(path) as compressed_file,
        gzip.GzipFile(fileobj=compressed_file, mode="rb") as stream,
        publishing(output_dir, archive_name + _INDEX_SUFFIX) as sidecar,
        publishing(output_dir, archive_name) as archive,
    ):
        offset = 0
        while parsed_header := read_header(stream):
            header, fields = parsed_header
            length = sum(
                map(
                    archive.write,
                    _compress_record(
                        header, stream, int(fields["content-length"]), compression_level
                    ),
                )
            )
            index_entry = {
                "archive": archive_name,
                "offset": offset,
                "length": length,
                "record_id": fields.get("warc-record-id"),
                "record_type": fields.get("warc-type"),
                "url": fields.get("warc-target-uri"),
            }
            sidecar.write(json.dumps(index_entry).encode() + b"\n")
            offset += length


def _compress_record(
    header: bytes, stream: BinaryIO, block_bytes: int, compression_level: int
) -> Iterator[bytes]:
    """Yield one record as a gzip member, in chunks, reading its content block from ``stream``."""
    compressor = zlib.compressobj(compression_level, wbits=_GZIP_WBITS)
    yield compressor.compress(header)
    while block_bytes:
        chunk = stream.read(min(block_bytes, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("it ends inside a record")
        block_bytes -= len(chunk)
        yield compressor.compress(chunk)
    yield compressor.compress(RECORD_END) + compressor.flush()
