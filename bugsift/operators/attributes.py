"""Report headers and their attribute change logs.

A report is one header row in ``bug_reports`` plus change rows in the long
``bug_history`` table (attribute, id, changed_at, what, who). The jobs here
pick one value per report and attribute (the first or the latest logged one)
and lay the values out as one wide row per report.

Scale notes: one report may own a large share of all change rows. Values are
picked with ``min``/``max`` over ``struct(changed_at, what)``, which Spark
aggregates partially on the map side, so a hot report contributes one row per
input partition to the shuffle, not all of its rows. The attribute filter is
pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RESOLVED = "RESOLVED"

# The eleven attribute logs of a report.
ATTRIBUTES = (
    "assigned_to",
    "cc",
    "bug_status",
    "priority",
    "severity",
    "product",
    "component",
    "op_sys",
    "version",
    "short_desc",
    "resolution",
)

# Attributes attached to each resolved report for scoring and coordinates.
SCORED_ATTRIBUTES = (
    "short_desc",
    "resolution",
    "priority",
    "severity",
    "product",
    "component",
    "op_sys",
    "version",
)

# Attributes with one current value (cc is a list of watchers, so it is left out).
SINGLE_VALUED_ATTRIBUTES = (
    "assigned_to",
    "bug_status",
    "priority",
    "severity",
    "product",
    "component",
    "op_sys",
    "version",
    "short_desc",
    "resolution",
)

HEADER_COLUMNS = ("id", "opening", "reporter", "current_status", "current_resolution")


def resolved_reports(reports: DataFrame, status: str = RESOLVED) -> DataFrame:
    """Headers whose current status is exactly ``status`` (case and blanks matter), one per id.

    Header rows that share an id are identical copies, so dropping repeated
    rows leaves one per id; as a plain ``distinct`` it runs as a hash aggregation.
    """
    return reports.where(F.col("current_status") == status).select(*HEADER_COLUMNS).distinct()


def _pick(attribute: str, pick: str) -> Column:
    # A change without a time comes last when the first one is sought, and never counts as the latest.
    changed_at = F.coalesce("changed_at", F.lit(2**63 - 1)).alias("changed_at") if pick == "first" else F.col("changed_at")
    value = F.when(F.col("attribute") == attribute, F.struct(changed_at, "what"))
    chosen = F.min(value) if pick == "first" else F.max(value)
    return chosen.getField("what").alias(attribute)


def attribute_values(
    history: DataFrame, attributes: tuple[str, ...] | list[str], pick: str = "first"
) -> DataFrame:
    """One row per report id with one column per attribute.

    ``pick="first"``: the value with the earliest ``changed_at``, ties by the
    smallest value. ``pick="latest"``: the greatest ``changed_at``, ties by the
    largest value. Null values are ignored; repeated rows and row order do not
    matter. All attributes are picked in a single aggregation on id.
    """
    if pick not in ("first", "latest"):
        raise ValueError("pick must be 'first' or 'latest'")
    attributes = list(attributes)
    return (
        history.where(F.col("attribute").isin(attributes) & F.col("what").isNotNull())
        .groupBy("id")
        .agg(*[_pick(a, pick) for a in attributes])
    )


def attach_attributes(
    reports: DataFrame,
    history: DataFrame,
    attributes: tuple[str, ...] = SCORED_ATTRIBUTES,
    pick: str = "first",
) -> DataFrame:
    """Each resolved report with the first logged value of each attribute (null when none)."""
    ids = reports.where(F.col("current_status") == RESOLVED).select("id").distinct()
    values = attribute_values(history, attributes, pick)
    return ids.join(values, "id", "left").select("id", *attributes)


def latest_attributes(reports: DataFrame, history: DataFrame) -> DataFrame:
    """Current state of every report, any status: the latest value of each single-valued attribute."""
    ids = reports.select("id").distinct()
    values = attribute_values(history, SINGLE_VALUED_ATTRIBUTES, pick="latest")
    return ids.join(values, "id", "left").select("id", *SINGLE_VALUED_ATTRIBUTES)


def text_of(summary: Column, resolution: Column) -> Column:
    """Summary and resolution joined by a blank; either alone; 'no history' when both are missing."""
    return F.when(summary.isNull() & resolution.isNull(), F.lit("no history")).otherwise(
        F.concat_ws(" ", summary, resolution)
    )


def report_text(attached: DataFrame) -> DataFrame:
    """Raw text of each resolved report from its first summary and first resolution."""
    return attached.select("id", text_of(F.col("short_desc"), F.col("resolution")).alias("text"))
