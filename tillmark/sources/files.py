"""File utilities for any Hadoop-compatible file system."""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Renaming onto an existing file fails on HDFS but overwrites it on a local file system.
_publish_lock = threading.Lock()


def join(folder: str, *segments: str) -> str:
    """Append path segments to a folder path or URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, so later jobs resolve it to the same location."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or []
    )


def last_glob_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last matching path in name order, without fetching the others from the JVM."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def size(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of all files and folders that match a pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path) or []
    return sum(fs.getContentSummary(status.getPath()).getLength() for status in matches)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_file_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file atomically. Return ``False`` if the path already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        return False
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    with _publish_lock:
        if not fs.exists(hadoop_path) and fs.rename(temp_path, hadoop_path):
            return True
    if not fs.exists(hadoop_path):
        raise OSError(f"Could not publish {path}")
    return False


def make_application_folder(spark: SparkSession, parent: str) -> str:
    """Create a uniquely named folder in ``parent`` that is deleted on application exit."""
    fs, folder = _make_unique_folder(spark, parent)
    fs.deleteOnExit(folder)
    return folder.toString()


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named folder in ``parent`` that is deleted when the block exits."""
    fs, folder = _make_unique_folder(spark, parent)
    try:
        yield folder.toString()
    finally:
        fs.delete(folder, True)


def _make_unique_folder(spark: SparkSession, parent: str):
    fs, hadoop_path = _resolve_hadoop_path(
        spark, join(parent, f"tillmark-{uuid.uuid4().hex}")
    )
    fs.mkdirs(hadoop_path)
    return fs, hadoop_path
