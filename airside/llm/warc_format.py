"""Serialize WARC 1.1 records, and read and write multi-member gzip files with random access to each member.

Tasks access files through Arrow, so a directory may be a shared path or a ``file``, ``hdfs``, ``s3`` or ``gs`` URI.
"""

import base64
import gzip
import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack
from itertools import groupby
from typing import NamedTuple
from uuid import uuid4

from pyarrow import fs

WARC_VERSION = "WARC/1.1"
HEADER_END = b"\r\n\r\n"

_COMPRESSION_LEVEL = 5


class MemberLocation(NamedTuple):
    """The file name and byte range of a gzip member within a directory."""

    filename: str
    offset: int
    length: int


def sha1_digest(data: bytes) -> str:
    """Return the SHA-1 digest in uppercase Base32, the convention in web archives."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def pack_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block's digest and length and omitting headers set to ``None``."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{sha1_digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        WARC_VERSION,
        *(
            f"{name}: {value}"
            for name, value in all_headers.items()
            if value is not None
        ),
    ]
    return b"".join(("\r\n".join(lines).encode(), HEADER_END, block, HEADER_END))


def unpack_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and block. Raises ``ValueError`` on a version, length or digest mismatch."""
    header_bytes, _, body = record.partition(HEADER_END)
    version, *lines = header_bytes.decode().split("\r\n")
    headers = dict(line.split(": ", 1) for line in lines)
    block = body.removesuffix(HEADER_END)
    declared = version, headers.get("Content-Length"), headers.get("WARC-Block-Digest")
    if declared != (WARC_VERSION, str(len(block)), f"sha1:{sha1_digest(block)}"):
        raise ValueError(f"the record {headers.get('WARC-Record-ID')} is damaged")
    return headers, block


class MemberWriter(ExitStack):
    """Writes gzip members to a new file whose name is unique across tasks and attempts.

    The file has an ``.open`` suffix until it is complete. A failed task leaves at most an unreferenced file.
    """

    def __init__(self, directory: str, suffix: str) -> None:
        super().__init__()
        self.filename = f"{uuid4().hex}{suffix}"
        self.size = 0
        self._system, path = _resolve_filesystem(directory)
        self._system.create_dir(path)
        self._path = f"{path}/{self.filename}"
        self.push(self._publish)
        self._stream = self.enter_context(
            self._system.open_output_stream(f"{self._path}.open", compression=None)
        )

    def add(self, data: bytes) -> MemberLocation:
        """Append the data as a new gzip member and return its location."""
        location = MemberLocation(
            self.filename,
            self.size,
            self._stream.write(gzip.compress(data, _COMPRESSION_LEVEL, mtime=0)),
        )
        self.size += location.length
        return location

    def _publish(self, exc_type: type | None, *_: object) -> None:
        if exc_type is None:
            self._system.move(f"{self._path}.open", self._path)


def read_members(
    directory: str, locations: Iterable[MemberLocation]
) -> Iterator[bytes]:
    """Yield the decompressed data of each member, using one range read per member.

    Consecutive locations in the same file share a file handle, and consecutive duplicates share a read.
    """
    filesystem, path = _resolve_filesystem(directory)
    for filename, file_locations in groupby(
        locations, key=lambda location: location.filename
    ):
        with filesystem.open_input_file(f"{path}/{filename}") as file:
            for location, duplicates in groupby(file_locations):
                data = gzip.decompress(file.read_at(location.length, location.offset))
                yield from (data for _ in duplicates)


def _resolve_filesystem(directory: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style directory URI to an Arrow filesystem and path."""
    if directory.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", directory)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", directory))
