"""Ingest jobs: exports and dumps into typed tables, each written to an output folder.

Every job validates its input, writes the quarantine of rejected lines or
files next to the result, and returns the written result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from bugsift.session import fresh_folder
from bugsift.sources import exports as E
from bugsift.sources import snapshots
from bugsift.sources import tables
from bugsift.sources import tracker_dumps as D


def ingest_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed report headers of the export's reports.json; bad lines go to ``quarantine``."""
    out_dir = out_dir or fresh_folder(spark, "ingest-reports")
    result = E.ingest_reports(tables.export_lines(spark, tables_dir))
    result.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    result.rows.write.mode("errorifexists").parquet(f"{out_dir}/reports")
    return spark.read.parquet(f"{out_dir}/reports")


def ingest_history(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The export's eleven change logs as one history table stored by attribute."""
    out_dir = out_dir or fresh_folder(spark, "ingest-history")
    result = E.ingest_history(tables.export_lines(spark, tables_dir))
    result.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    result.rows.write.mode("errorifexists").partitionBy("attribute").parquet(f"{out_dir}/history")
    cols = ["attribute", "id", "changed_at", "what", "who", "file", "line_no"]
    return spark.read.schema(result.rows.schema).parquet(f"{out_dir}/history").select(*cols)


def ingest_reports_inferred(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report headers taken by name from any JSON object line, with safe conversion."""
    return E.ingest_reports_inferred(tables.export_lines(spark, tables_dir))


def merge_export_reports(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Upsert the export's headers into the reports table and publish it as a new snapshot.

    Continues from the newest snapshot in ``table_dir``, or from the reports of ``tables_dir`` if there is none.
    ``lines`` (file, line_no, line) holds the export, by default the table ``export_lines``.
    """
    table_dir = table_dir or fresh_folder(spark, "reports-table")
    incoming = E.ingest_reports(lines if lines is not None else tables.export_lines(spark, tables_dir))
    incoming.quarantine.write.mode("errorifexists").parquet(f"{table_dir}/_quarantine/{uuid.uuid4().hex}")
    current = snapshots.read_latest(spark, table_dir) if snapshots.latest(spark, table_dir) else tables.reports(spark, tables_dir)
    merged = E.merge_reports(current, incoming.rows)
    snapshots.publish(merged, table_dir)
    return snapshots.read_latest(spark, table_dir)


def append_export_history(
    spark: SparkSession, tables_dir: str, table_dir: str | None = None, lines: DataFrame | None = None
) -> DataFrame:
    """Append the export's change rows to the history table without repeated rows; stored by attribute.

    Continues the table in ``table_dir``. If there is none, it starts with the distinct rows of the history of ``tables_dir``. Only rows that
    the table doesn't hold yet are written. ``lines`` (file, line_no, line) holds the export, by default the table ``export_lines``.
    """
    table_dir = table_dir or fresh_folder(spark, "history-table")
    incoming = E.ingest_history(lines if lines is not None else tables.export_lines(spark, tables_dir))
    incoming.quarantine.write.mode("errorifexists").parquet(f"{table_dir}/_quarantine/{uuid.uuid4().hex}")
    schema = "attribute string, id bigint, changed_at bigint, what string, who string"
    if snapshots.latest(spark, table_dir) is None:
        start = tables.history(spark, tables_dir).select(*E.HISTORY_COLUMNS).distinct()
        snapshots.publish(start, table_dir, partition_by=["attribute"])
    current = snapshots.read_latest(spark, table_dir, schema)
    snapshots.add(E.unseen_changes(current, incoming.rows), table_dir, partition_by=["attribute"])
    return snapshots.read_latest(spark, table_dir, schema).select(*E.HISTORY_COLUMNS)


def ingest_tracker_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top-level members of every valid dump file; invalid files go to ``quarantine``."""
    out_dir = out_dir or fresh_folder(spark, "tracker-files")
    dumps = D.ingest_tracker_files(tables.tracker_files(spark, tables_dir))
    dumps.quarantine.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    dumps.members.write.mode("errorifexists").parquet(f"{out_dir}/members")
    return spark.read.parquet(f"{out_dir}/members")


def tracker_file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dumps flattened into typed change rows shaped like the history table."""
    return D.tracker_file_changes(D.ingest_tracker_files(tables.tracker_files(spark, tables_dir)).members)
