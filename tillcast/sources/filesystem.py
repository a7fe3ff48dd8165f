"""Thin wrappers around the Hadoop FileSystem API, which supports every URI scheme Spark can write to."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names directly under ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Write a single line of text to a file."""
    fs, hadoop_path = _resolve_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(line.encode())


def read_line(spark: SparkSession, path: str) -> str | None:
    """Return the first line of a file, or ``None`` if the file is missing or empty."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    java_io = spark._jvm.java.io
    with closing(
        java_io.BufferedReader(java_io.InputStreamReader(fs.open(hadoop_path), "UTF-8"))
    ) as reader:
        return reader.readLine()
