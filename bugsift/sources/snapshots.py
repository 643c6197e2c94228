"""Tables stored as a sequence of immutable snapshots.

A job that replaces a table writes a complete new snapshot folder
``<table>/snapshot=<time>-<random>``; Spark's commit writes ``_SUCCESS`` last.
Readers take the newest snapshot that has ``_SUCCESS``, so a reader sees the
old table or the new one, never a half-written one, and a failed or
repeated job leaves the published table unchanged. Old snapshots are kept;
pruning them is left to the table's owner.

A job that only adds rows writes them to ``<table>/snapshot=<time>-<random>-added``. Readers take the newest snapshot
and all complete additions made after it, so a small addition doesn't rewrite the table.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PREFIX = "snapshot="
ADDED = "-added"


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def publish(df: DataFrame, table_dir: str, partition_by: list[str] | None = None, suffix: str = "") -> str:
    """Write ``df`` as a new snapshot of the table and return the snapshot's path."""
    name = f"{PREFIX}{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:12]}{suffix}"
    path = f"{table_dir.rstrip('/')}/{name}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def add(df: DataFrame, table_dir: str, partition_by: list[str] | None = None) -> str:
    """Add the rows of ``df`` to the newest snapshot of the table and return the path of the addition."""
    return publish(df, table_dir, partition_by, ADDED)


def _committed(spark: SparkSession, table_dir: str) -> list[str]:
    """Names of the table's complete folders, newest first."""
    fs, root = _filesystem(spark, table_dir)
    if not fs.exists(root):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    return sorted((n for n in names if n.startswith(PREFIX) and fs.exists(path(f"{table_dir.rstrip('/')}/{n}/_SUCCESS"))), reverse=True)


def latest(spark: SparkSession, table_dir: str) -> str | None:
    """Path of the newest committed snapshot, or None when the table has none."""
    return next((f"{table_dir.rstrip('/')}/{n}" for n in _committed(spark, table_dir) if not n.endswith(ADDED)), None)


def read_latest(spark: SparkSession, table_dir: str, schema: str | None = None) -> DataFrame:
    """The newest snapshot with the additions made after it. A partitioned table that may be empty needs its ``schema``."""
    path = latest(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no committed snapshot in {table_dir}")
    root = table_dir.rstrip("/")
    additions = [f"{root}/{n}" for n in _committed(spark, table_dir) if n.endswith(ADDED) and f"{root}/{n}" > path]
    reader = spark.read.schema(schema) if schema else spark.read
    # Below the table's folder, the names of the snapshots read as one more partition column.
    return reader.option("basePath", root).parquet(path, *additions).drop(PREFIX.rstrip("="))
