"""Files that tasks write and read themselves, on a shared mount, HDFS or an object store."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def mounted_path(address: str) -> str | None:
    """The plain path of a full address on a mounted file system, or None if it lies in another store."""
    return (
        "/" + address.removeprefix("file:").lstrip("/")
        if address.startswith("file:")
        else None
    )


def _resolve_filesystem(address: str) -> tuple[FileSystem, str]:
    if path := mounted_path(address):
        return LocalFileSystem(), path
    return FileSystem.from_uri(address.replace("s3a://", "s3://", 1))


def open_file(address: str) -> pa.NativeFile:
    """A stream of a file's bytes as they are stored."""
    file_system, path = _resolve_filesystem(address)
    return file_system.open_input_stream(path, compression=None)


@contextmanager
def publish_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file that gets its name only when it is whole, so a lost or repeated task leaves no half of one."""
    file_system, path = _resolve_filesystem(address)
    draft = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(
        draft, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    file_system.move(draft, path)
