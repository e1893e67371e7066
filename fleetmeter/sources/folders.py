"""File system operations missing from the DataFrame API. They work on any Hadoop-compatible file system."""

import re
from typing import Any

from pyspark.sql import SparkSession


def subfolder(folder: str, *parts: str) -> str:
    """Join path components onto a folder. Also supports URLs such as ``hdfs://``."""
    return "/".join([folder.rstrip("/"), *parts])


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or folder. Raise ``OSError`` if the target exists or the rename fails."""
    (fs, source), (_, target) = _get_fs_and_path(spark, path), _get_fs_and_path(
        spark, new_path
    )
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Could not rename {path} to {new_path}")


def is_same_path(spark: SparkSession, first_path: str, second_path: str) -> bool:
    """Return whether two paths are equal once fully qualified."""
    resolved = (_get_fs_and_path(spark, path) for path in (first_path, second_path))
    return (
        len({fs.makeQualified(hadoop_path).toString() for fs, hadoop_path in resolved})
        == 1
    )


def list_numeric_suffixes(
    spark: SparkSession, folder: str, prefix: str = "", depth: int = 1
) -> list[int]:
    """Return the sorted, distinct ``n`` of any entries named ``<prefix><n>`` at ``depth`` levels below a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = [hadoop_path] if fs.exists(hadoop_path) else []
    for _ in range(depth):
        entries = [
            status.getPath() for parent in entries for status in fs.listStatus(parent)
        ]
    matches = (
        re.fullmatch(rf"{re.escape(prefix)}(-?\d+)", entry.getName())
        for entry in entries
    )
    return sorted({int(match[1]) for match in matches if match})
