"""Hadoop file-system helpers, so jobs work on any URI the cluster can read."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path`` (empty when it does not exist)."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file, replacing an older one."""
    fs, hpath = _fs(spark, path)
    out = fs.create(hpath, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    stream.close()
    return str(data)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has made."""
    fs, hpath = _fs(spark, path)
    fs.delete(hpath, True)
