"""Reading the tracker tables from a folder of Parquet files."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "bug_reports",
    "bug_history",
    "word_lists",
    "report_feed",
    "tracker_files",
    "export_lines",
    "templates",
    "later_reports",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one tracker table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def fingerprint(spark: SparkSession, tables_dir: str, names: tuple[str, ...]) -> str:
    """A short digest of the files behind some tables: their paths, sizes and times of change."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(conf).listFiles(path, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bug_reports")


def history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bug_history")


def word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "word_lists")


def templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "templates")


def export_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_lines")


def tracker_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracker_files")


def later_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports of the feed as the tracker shows them later: status and first attribute values."""
    return read_table(spark, tables_dir, "later_reports")
