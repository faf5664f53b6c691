"""File and directory helpers built on the Hadoop FileSystem API, so they work on any storage Spark uses."""

import posixpath
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

SUPERSEDED_DIR = ".superseded"


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, as Spark reports it for input files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def _iter_visible_entries(spark: SparkSession, path: str) -> Iterator[tuple[str, Any]]:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name, status


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names in ``folder``, except those Spark treats as hidden, or ``[]`` if it does not exist."""
    return sorted(name for name, _ in _iter_visible_entries(spark, folder))


def contains_file(spark: SparkSession, path: str, suffix: str) -> bool:
    """Return whether ``path`` is, or recursively contains, a non-hidden file ending in ``suffix``."""
    return any(
        (
            contains_file(spark, f"{path}/{name}", suffix)
            if status.isDirectory()
            else name.endswith(suffix)
        )
        for name, status in _iter_visible_entries(spark, path)
    )


def rename_part_files(spark: SparkSession, folder: str) -> None:
    """Rename newly written Spark part files to sequential names (``part-000000``, etc.), preserving their order."""
    fs, _ = _get_fs_and_path(spark, folder)
    parts = []
    for name, status in _iter_visible_entries(spark, folder):
        if status.isDirectory():
            rename_part_files(spark, f"{folder}/{name}")
        else:
            task_id, file_index, suffix = re.fullmatch(
                r"part-(\d+)-.*[-.]c(\d+)(\..*)", name
            ).groups()
            parts.append((int(task_id), int(file_index), suffix, status.getPath()))
    for index, (_, _, suffix, source) in enumerate(
        sorted(parts, key=lambda part: part[:2])
    ):
        if not fs.rename(
            source, _get_fs_and_path(spark, f"{folder}/part-{index:06d}{suffix}")[1]
        ):
            raise OSError(f"Could not rename {source}")


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Move a fully written file or directory to ``target`` with a single rename. Fail if ``target`` exists."""
    fs, source = _get_fs_and_path(spark, finished)
    _, destination = _get_fs_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} is already published")
    if not fs.rename(source, destination):
        raise OSError(f"Could not publish {finished} as {target}")


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new hidden staging path in ``folder``, deleting any unpublished output on exit."""
    staging_path = f"{folder}/.staging-{uuid4().hex}"
    try:
        yield staging_path
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        fs.delete(hadoop_path, True)


@contextmanager
def published_as(spark: SparkSession, folder: str, name: str) -> Iterator[str]:
    """Yield a staging path and publish it as ``folder/name`` only if the block succeeds."""
    with staged(spark, folder) as staging_path:
        yield staging_path
        publish(spark, staging_path, f"{folder}/{name}")


class DirectoryPublisher:
    """Publishes directories and tracks them, so that cleanup only deletes its own output."""

    def __init__(self) -> None:
        self._made: set[str] = set()

    @contextmanager
    def published_as(
        self, spark: SparkSession, folder: str, name: str
    ) -> Iterator[str]:
        """Delegate to the module-level ``published_as`` and track the published path."""
        with published_as(spark, folder, name) as staging_path:
            yield staging_path
        self._made.add(f"{folder}/{name}")

    def discard(self, spark: SparkSession, paths: Iterable[str]) -> None:
        """Delete the given directories, skipping any that this instance did not publish."""
        for path in self._made.intersection(paths):
            fs, hadoop_path = _get_fs_and_path(spark, path)
            fs.delete(hadoop_path, True)
            self._made.remove(path)


def replace_directory(spark: SparkSession, finished: str, target: str) -> None:
    """Publish a directory as ``target``, backing up any previous version to the sibling ``SUPERSEDED_DIR``."""
    if not exists(spark, target):
        publish(spark, finished, target)
        return
    parent_dir, name = posixpath.split(target)
    fs, backup_dir = _get_fs_and_path(spark, f"{parent_dir}/{SUPERSEDED_DIR}")
    fs.mkdirs(backup_dir)
    backup_path = (
        f"{parent_dir}/{SUPERSEDED_DIR}/{name}-{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    )
    publish(spark, target, backup_path)
    try:
        publish(spark, finished, target)
    except BaseException:
        publish(spark, backup_path, target)
        raise


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging path that replaces ``target`` only if the block succeeds."""
    target = qualify_path(spark, target)
    with staged(spark, posixpath.dirname(target)) as staging_path:
        yield staging_path
        replace_directory(spark, staging_path, target)


def write_text(spark: SparkSession, folder: str, name: str, text: str) -> None:
    """Write and publish a small text file."""
    with published_as(spark, folder, name) as staging_path:
        fs, hadoop_path = _get_fs_and_path(spark, staging_path)
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
