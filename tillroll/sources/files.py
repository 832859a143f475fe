"""Non-deleting file utilities for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from tillroll.errors import UnreadableInputError

_COMPLETION_MARKER = "_SUCCESS"
_HIDDEN_PREFIXES = ("_", ".")
_PARQUET_MAGIC = b"PAR1"


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether a file, directory or glob contains any file that Spark would read."""
    return any(_walk_files(spark, location))


def list_data_files(spark: SparkSession, location: str) -> list[str]:
    """Recursively list the files that Spark would read from a file, directory or glob."""
    return sorted(_walk_files(spark, location))


def holds_parquet(spark: SparkSession, location: str) -> bool:
    """Return whether the first data file at a location starts with the Parquet magic bytes."""
    first_file = next(_walk_files(spark, location), None)
    return (
        first_file is not None
        and read_first_bytes(spark, first_file, len(_PARQUET_MAGIC)) == _PARQUET_MAGIC
    )


def read_first_bytes(spark: SparkSession, file: str, count: int) -> bytes:
    """Read the first ``count`` bytes of a file, decompressing it if its extension matches a codec."""
    file_system, path = _resolve_path(spark, file)
    codec = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        file_system.getConf()
    ).getCodec(path)
    try:
        stream = file_system.open(path)
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(count)
            )
        finally:
            stream.close()
    except Py4JJavaError as error:
        raise UnreadableInputError(
            f"Cannot read {file}: {error.java_exception.getMessage()}"
        ) from error


def escape_glob(file: str) -> str:
    """Escape glob metacharacters in a file path, since Spark's readers treat every path as a glob."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)


def get_total_bytes(spark: SparkSession, location: str) -> int:
    """Return the total size in bytes of a file, directory or glob."""
    file_system, path = _resolve_path(spark, location)
    statuses = file_system.globStatus(path) or ()
    return sum(
        file_system.getContentSummary(status.getPath()).getLength()
        for status in statuses
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a location, so that it resolves the same way on every node."""
    file_system, path = _resolve_path(spark, location)
    return file_system.makeQualified(path).toString()


def ensure_directory(spark: SparkSession, folder: str) -> str:
    """Create a directory if it does not exist, and return its fully qualified URI."""
    file_system, path = _resolve_path(spark, folder)
    file_system.mkdirs(path)
    return qualify_path(spark, folder)


def is_file(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve_path(spark, location)
    return file_system.isFile(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a directory has the ``_SUCCESS`` marker of a committed write."""
    file_system, marker_path = _resolve_path(spark, f"{folder}/{_COMPLETION_MARKER}")
    return file_system.exists(marker_path)


def has_uncommitted_write(spark: SparkSession, folder: str) -> bool:
    """Return whether a write to a directory was started but has not been committed."""
    file_system, staging_path = _resolve_path(spark, f"{folder}/_temporary")
    return file_system.exists(staging_path) and not is_complete(spark, folder)


def mark_complete(spark: SparkSession, folder: str) -> None:
    """Write a ``_SUCCESS`` marker to a partition directory. Spark writes one only at the table root."""
    file_system, marker_path = _resolve_path(spark, f"{folder}/{_COMPLETION_MARKER}")
    file_system.create(marker_path).close()


def children(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, excluding those that Spark treats as hidden."""
    file_system, pattern = _resolve_path(spark, f"{folder}/*")
    apache = spark._jvm.org.apache
    paths = apache.hadoop.fs.FileUtil.stat2Paths(file_system.globStatus(pattern))
    # Concatenate the paths in the JVM to avoid one Py4J call per path.
    path_iterator = apache.commons.collections4.IteratorUtils.getIterator(paths)
    listing = apache.commons.lang3.StringUtils.join(path_iterator, "\n")
    names = (line.rpartition("/")[2] for line in listing.splitlines())
    return sorted(name for name in names if not name.startswith(_HIDDEN_PREFIXES))


def list_complete_subdirs(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the immediate subdirectories that have a ``_SUCCESS`` marker."""
    return [
        name
        for name in children(spark, folder)
        if is_complete(spark, f"{folder}/{name}")
    ]


def _walk_files(spark: SparkSession, location: str) -> Iterator[str]:
    file_system, pattern = _resolve_path(spark, location)
    for status in file_system.globStatus(pattern) or ():
        root = status.getPath().toString()
        file_iterator = file_system.listFiles(status.getPath(), True)
        while file_iterator.hasNext():
            file = file_iterator.next().getPath().toString()
            components = file.removeprefix(root).split("/")[1:] or file.split("/")[-1:]
            if not any(
                component.startswith(_HIDDEN_PREFIXES) for component in components
            ):
                yield file


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
