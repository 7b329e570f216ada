"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import uuid
from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def _matches(spark: SparkSession, pattern: str) -> Iterator:
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return (
        (file_system, status.getPath()) for status in file_system.globStatus(path) or ()
    )


def get_size_bytes(spark: SparkSession, pattern: str) -> int:
    """Return the total size in bytes of the files and directories matching a glob pattern."""
    return sum(
        fs.getContentSummary(path).getLength() for fs, path in _matches(spark, pattern)
    )


def iter_file_names(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Yield the names of non-hidden files matching a glob pattern, recursing into directories."""
    for file_system, path in _matches(spark, pattern):
        files = file_system.listFiles(path, True)
        while files.hasNext():
            if not (name := files.next().getPath().getName()).startswith(("_", ".")):
                yield name


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file into a string."""
    file_system, path = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Write a small file atomically by renaming a temporary file. ``location`` must not exist."""
    parent_dir, _, name = location.rpartition("/")
    temp_location = f"{parent_dir}/_{name}-{uuid.uuid4().hex}"
    file_system, path = _resolve_hadoop_path(spark, temp_location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_location, location)


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file and its parent directories if they do not exist."""
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.createNewFile(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory within a file system. ``target`` must not exist."""
    (file_system, path), (_, new_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    file_system.mkdirs(new_path.getParent())
    if file_system.exists(new_path) or not file_system.rename(path, new_path):
        raise OSError(f"could not move {source} to {target}")
