"""Executor-side file I/O on shared storage, and WARC record framing."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import NativeFile, fs

RECORD_END = b"\r\n\r\n"

_MAX_HEADER_BYTES = 16 * 1024 * 1024
_LOCATION = re.compile(
    r"(?:(?P<scheme>[a-z][a-z0-9+.-]*):(?P<host>//[^/]*)?)?(?P<path>.*)", re.DOTALL
)

# Map Hadoop URI schemes to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def open_file(location: str) -> NativeFile:
    filesystem, path = _resolve(location)
    return filesystem.open_input_file(path)


@contextmanager
def publishing(folder: str, name: str) -> Iterator[NativeFile]:
    """Write to a temporary file and rename it on success, so failed or retried tasks never expose partial output."""
    filesystem, path = _resolve(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1024 * 1024
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def read_header(stream: BinaryIO) -> tuple[bytes, dict[str, str]] | None:
    """Return the next record's raw header and its fields keyed by lowercase name, or None at end of stream."""
    line = stream.readline(_MAX_HEADER_BYTES)
    while line.isspace():
        line = stream.readline(_MAX_HEADER_BYTES)
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {line[:40]!r}")

    header = bytearray(line)
    while line not in (b"\r\n", b"\n"):
        line = stream.readline(_MAX_HEADER_BYTES)
        header += line
        if not line or len(header) > _MAX_HEADER_BYTES:
            raise ValueError("a record's header does not end")
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    split_lines = (line.partition(":") for line in unfolded.split("\n")[1:])
    fields = {
        name.lower(): value.strip(" \t\r")
        for name, colon, value in split_lines
        if colon
    }
    if not fields.get("content-length", "").isdecimal():
        raise ValueError("a record has no Content-Length")
    return bytes(header), fields


def _resolve(location: str) -> tuple[fs.FileSystem, str]:
    scheme, host, path = _LOCATION.fullmatch(location).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{host or '//'}{quote(path)}"
    )
