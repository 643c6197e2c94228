"""Jobs on the work behind the reports: each takes a session and the folder of tracker tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugsift.operators import workload
from bugsift.sources import tables


def assignment_handoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who in the end takes the reports that were given to each person or team inbox."""
    return workload.assignment_handoffs(tables.reports(spark, tables_dir), tables.history(spark, tables_dir))


def monthly_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many reports of each product were opened each month and stood open at its end."""
    return workload.monthly_backlog(tables.reports(spark, tables_dir), tables.history(spark, tables_dir))
