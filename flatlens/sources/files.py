"""Marker file and directory listing helpers for any Hadoop-compatible file system: local, HDFS or object store."""

import json
import posixpath
from collections.abc import Collection
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

join = posixpath.join


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_entry_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    return (
        [entry.getPath().getName() for entry in fs.listStatus(hadoop_path)]
        if fs.exists(hadoop_path)
        else []
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def get_file_versions(spark: SparkSession, paths: Collection[str]) -> dict[str, str]:
    """Map each data file at or under ``paths`` to a version string built from its size and modification time."""
    listing = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return dict(
        listing.selectExpr(
            "_metadata.file_path", "length || '@' || unix_millis(modificationTime)"
        ).collect()
    )


def exclude_files(scan: DataFrame, file_paths: Collection[str]) -> DataFrame:
    """Prune files from a file scan so they are never opened. Paths must match the keys of ``get_file_versions``."""
    return (
        scan.filter(~col("_metadata.file_path").isin(list(file_paths)))
        if file_paths
        else scan
    )


def copy(spark: SparkSession, source: str, target: str) -> None:
    """Copy a file or directory to a path that does not exist yet."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    file_util.copy(
        *resolve_hadoop_path(spark, source),
        *resolve_hadoop_path(spark, target),
        False,
        False,
        hadoop_conf,
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically create a small JSON file. An existing file is never overwritten."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    _, temp_path = resolve_hadoop_path(
        spark, join(posixpath.dirname(path), f".{uuid4().hex}.draft")
    )
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(
            f"{path} already exists; is another job writing to the same folder?"
        )


def claim_output_path(spark: SparkSession, path: str) -> str:
    """Claim and return an output path, raising ``FileExistsError`` if it exists and no earlier run claimed it.

    Ownership is recorded in a marker file next to the path, so it survives a partial write. This prevents a mistyped
    output directory from overwriting unrelated data.
    """
    parent_dir, name = posixpath.split(path.rstrip("/"))
    fs, marker = resolve_hadoop_path(spark, join(parent_dir, f".{name}.flatlens"))
    if not fs.exists(marker):
        if exists(spark, path):
            raise FileExistsError(
                f"{path} was not written by flatlens and is left alone; choose another output folder."
            )
        fs.create(marker).close()
    return path
