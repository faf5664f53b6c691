"""Task-side helpers for atomic writes and range reads of binary files in shared storage."""

import posixpath
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    # Spark formats local paths as "file:/a b", without URI escaping.
    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return (
        fs.FileSystem.from_uri(path)
        if "://" in path
        else (fs.LocalFileSystem(), posixpath.abspath(path))
    )


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access through ``size()`` and ``read_at(length, offset)``."""
    filesystem, resolved_path = _resolve_filesystem(path)
    return filesystem.open_input_file(resolved_path)


@contextmanager
def atomic_output(path: str) -> Iterator[pa.NativeFile]:
    """Yield a stream to a temp file that is moved to ``path`` on success, so a failed task leaves no partial output."""
    filesystem, resolved_path = _resolve_filesystem(path)
    parent_dir = posixpath.dirname(resolved_path)
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.attempt-{uuid4().hex}"
    stream = filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    )
    try:
        with stream:
            yield stream
    except BaseException:
        filesystem.delete_file(temp_path)
        raise
    filesystem.move(temp_path, resolved_path)
