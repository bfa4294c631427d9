"""File utilities for any Hadoop-compatible file system that Spark is configured to use."""

from __future__ import annotations

import hashlib
import json
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Return whether the path is on the local file system rather than HDFS or an object store."""
    return _resolve_hadoop_path(spark, path)[0].getUri().getScheme() == "file"


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int, int]]:
    """List files recursively as sorted (relative path, size, modification time) tuples."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    root = fs.makeQualified(hadoop_path).toString()
    statuses = fs.listFiles(hadoop_path, True)
    entries = []
    while statuses.hasNext():
        status = statuses.next()
        entries.append(
            (
                status.getPath().toString()[len(root) + 1 :],
                status.getLen(),
                status.getModificationTime(),
            )
        )
    return sorted(entries)


def fingerprint(spark: SparkSession, path: str) -> str:
    """Return a hash that changes whenever a file at or under the path is added, removed or modified."""
    return hashlib.sha256(json.dumps(list_files(spark, path)).encode()).hexdigest()[:16]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size of the files at or under a path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a directory to ``target``, which must not already exist."""
    fs, target_path = _resolve_hadoop_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _resolve_hadoop_path(spark, source)[1], target_path
    ):
        raise OSError(f"cannot move {source} to {target}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a new file, creating parent directories. Fail if the file already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a document to a new JSON file."""
    write_bytes(spark, path, json.dumps(document).encode())


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, or return ``None`` if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()
