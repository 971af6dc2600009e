"""Folder checks through Hadoop's FileSystem API.

Jobs keep models, standing tables and stream sinks under the session's
checkpoint folder, which on a cluster is a shared file system or object store
(``hdfs://``, ``s3a://``, ...), not a local disk.  These helpers ask the
file system Spark itself uses, so the same code works for local paths and
cluster URIs.  They run on the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    p = sc._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(sc._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def signature(spark: SparkSession, path: str) -> str:
    """Identity of the files under ``path``: each one's name, length and change time."""
    fs, p = _fs(spark, path)
    parts = []
    it = fs.listFiles(p, True)
    while it.hasNext():
        st = it.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return "|".join(sorted(parts))


def read_text(spark: SparkSession, path: str) -> str:
    """The whole of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def remove(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for folders that the caller made itself in the same run."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file; an existing one is an error."""
    fs, p = _fs(spark, path)
    stream = fs.create(p, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
