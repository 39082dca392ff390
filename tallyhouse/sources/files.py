"""Hadoop FileSystem helpers for operations that Spark's readers and writers don't provide."""

from collections.abc import Callable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def walk(spark: SparkSession, directory: str) -> Iterator[tuple[list[str], int]]:
    """Recursively yield the relative path components and size of each file in a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)

    def walk_dir(path, parent_parts: list[str]) -> Iterator[tuple[list[str], int]]:
        for status in fs.listStatus(path):
            parts = [*parent_parts, status.getPath().getName()]
            if status.isDirectory():
                yield from walk_dir(status.getPath(), parts)
            else:
                yield parts, status.getLen()

    return walk_dir(hadoop_path, [])


def ensure_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they don't exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {directory}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or directory."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, destination_path = _get_fs_and_path(spark, destination)
    if not fs.rename(source_path, destination_path):
        raise OSError(f"Could not move {source} to {destination}")


def make_temp_folder(
    spark: SparkSession, parent: str, prefix: str, until_exit: bool = False
) -> tuple[str, Callable[[], None]]:
    """Create a uniquely named directory and return its path and a cleanup callback.

    The callback is the only delete operation exposed, so a job can only delete what it created.
    With ``until_exit``, the directory is deleted on Spark application exit if it still exists.
    """
    temp_dir = f"{parent}/{prefix}-{uuid4().hex}"
    ensure_folder(spark, temp_dir)
    fs, hadoop_path = _get_fs_and_path(spark, temp_dir)
    if until_exit:
        fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.delete(hadoop_path, True)
        fs.cancelDeleteOnExit(hadoop_path)

    return temp_dir, cleanup
