"""Utilities for any Hadoop filesystem configured on the cluster. This module does not handle row data."""

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Object stores have high per-request latency but handle many concurrent requests.
MAX_CONCURRENT_CALLS = 16


def _hadoop_path_class(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path_class(spark)(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def join(folder: str, *names: str) -> str:
    """Join path segments onto ``folder``, ignoring its trailing slashes."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat a path such as ``export[1].csv`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with its scheme and no trailing slash."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(
        spark, join(escape_glob(folder), pattern)
    )
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def rebase_path(folder: str, file: str) -> str:
    """Return the path under ``folder`` with the same base name as ``file``."""
    return join(folder, posixpath.basename(file))


def create_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def move_files(spark: SparkSession, targets: Mapping[str, str]) -> None:
    """Move each file to its target within one filesystem, skipping files that were already moved."""
    if not targets:
        return
    fs, _ = _get_filesystem_and_path(spark, next(iter(targets)))
    path_class = _hadoop_path_class(spark)
    for folder in set(map(posixpath.dirname, targets.values())):
        fs.mkdirs(path_class(folder))

    def move(source: str, target: str) -> None:
        source_path = path_class(source)
        target_path = path_class(target)
        moved = (
            fs.rename(source_path, target_path)
            if fs.exists(source_path)
            else fs.exists(target_path)
        )
        if not moved:
            raise OSError(f"Could not move {source} to {target}")

    with ThreadPoolExecutor(MAX_CONCURRENT_CALLS) as pool:
        list(pool.map(move, targets, targets.values()))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically by writing a temporary file and renaming it."""
    temp_path = f"{path}.{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move_files(spark, {temp_path: path})


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove_own_files(spark: SparkSession, files: Iterable[str]) -> None:
    """Delete individual files. Use only for files that the caller wrote during the current run."""
    for file in files:
        fs, hadoop_path = _get_filesystem_and_path(spark, file)
        fs.delete(hadoop_path, False)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a staging directory that is deleted on success and left in place on failure."""
    path = join(parent, f"staging-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    yield path
    fs.delete(hadoop_path, True)
