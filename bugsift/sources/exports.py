"""Ingesting incremental exports: JSON lines of report headers and attribute change logs.

An export is a set of files, one JSON object per line: ``reports.json`` for
headers and ``<attribute>.json`` for each change log. Lines are validated
with Spark's VARIANT type: ``try_parse_json`` parses a line and
``schema_of_variant`` gives the exact JSON type of each member, so a string
id or a numeric summary is rejected instead of being coerced. Invalid
non-blank lines go to a quarantine output with their file and line number.
All of it is built-in expressions, evaluated line by line in parallel.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugsift.functions.json_fields import (
    JSON_INTEGER,
    JSON_STRING,
    is_integer,
    json_type,
    member,
    optional_integer,
    optional_string,
    with_parsed,
)
from bugsift.operators.attributes import ATTRIBUTES, HEADER_COLUMNS
from bugsift.session import small_side

REPORTS_FILE = "reports.json"
HISTORY_COLUMNS = ("attribute", "id", "changed_at", "what", "who")


@dataclass
class Ingested:
    rows: DataFrame
    quarantine: DataFrame


def _parsed(lines: DataFrame) -> DataFrame:
    """Non-blank lines with ``_v`` (the parsed variant) and ``_object`` (one JSON object, nothing after it)."""
    return with_parsed(lines.where(~F.col("line").rlike(r"\A\s*\z")), "line")


def file_base(file: Column) -> Column:
    """File name after the last '/'."""
    return F.regexp_extract(file, r"([^/]*)\z", 1)


def header_lines(lines: DataFrame) -> DataFrame:
    return lines.where(file_base(F.col("file")) == REPORTS_FILE)


def ingest_reports(lines: DataFrame) -> Ingested:
    """Typed report headers from ``reports.json`` lines, with a fixed five-field schema.

    Valid: one JSON object with an integer id; opening absent, null or an
    integer; the three text fields absent, null or strings. Unknown members
    are ignored. Values are kept as written; repeated ids stay separate rows.
    """
    parsed = _parsed(header_lines(lines).select("file", "line_no", "line"))
    valid = (
        F.col("_object")
        & is_integer("id")
        & optional_integer("opening")
        & optional_string("reporter")
        & optional_string("current_status")
        & optional_string("current_resolution")
    )
    flagged = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    rows = flagged.where("_valid").select(
        "file",
        "line_no",
        member("id", "bigint").alias("id"),
        member("opening", "bigint").alias("opening"),
        member("reporter", "string").alias("reporter"),
        member("current_status", "string").alias("current_status"),
        member("current_resolution", "string").alias("current_resolution"),
    )
    return Ingested(rows, flagged.where(~F.col("_valid")).select("file", "line_no", "line"))


def ingest_history(lines: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> Ingested:
    """One long history table from ``<attribute>.json`` change-log lines.

    Valid: one JSON object with an integer id; ``when`` absent, null or an
    integer; ``what`` and ``who`` absent, null or strings. No de-duplication.
    """
    base = file_base(F.col("file"))
    logs = lines.select("file", "line_no", "line", F.regexp_extract(base, r"\A(.*)\.json\z", 1).alias("attribute"))
    logs = logs.where(F.col("attribute").isin(list(attributes)))
    parsed = _parsed(logs)
    valid = (
        F.col("_object")
        & is_integer("id")
        & optional_integer("when")
        & optional_string("what")
        & optional_string("who")
    )
    flagged = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    rows = flagged.where("_valid").select(
        "attribute",
        member("id", "bigint").alias("id"),
        member("when", "bigint").alias("changed_at"),
        member("what", "string").alias("what"),
        member("who", "string").alias("who"),
        "file",
        "line_no",
    )
    return Ingested(rows, flagged.where(~F.col("_valid")).select("attribute", "file", "line_no", "line"))


def _lenient_bigint(name: str) -> Column:
    """A JSON integer, or a string of an optional sign and digits with surrounding blanks, within bigint."""
    t = json_type(name)
    digits = F.regexp_extract(member(name, "string"), r"\A\s*([+-]?[0-9]+)\s*\z", 1)
    return F.when(t == JSON_INTEGER, member(name, "bigint")).when(
        (t == JSON_STRING) & (digits != ""), digits.try_cast("bigint")
    )


def ingest_reports_inferred(lines: DataFrame) -> DataFrame:
    """Report headers taken by name from any JSON object line, converting safely.

    Lines that are blank or not one JSON object are skipped. id and opening
    accept JSON integers and digit strings; the text fields are kept when
    they are strings. Rows without a usable id are dropped.
    """
    parsed = _parsed(header_lines(lines).select("file", "line_no", "line")).where("_object")
    rows = parsed.select(
        "file",
        "line_no",
        _lenient_bigint("id").alias("id"),
        _lenient_bigint("opening").alias("opening"),
        *[F.when(json_type(c) == JSON_STRING, member(c, "string")).alias(c) for c in HEADER_COLUMNS[2:]],
    )
    return rows.where(F.col("id").isNotNull())


def merge_reports(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: one row per id; the export row with the greatest (file, line_no) wins over the table's row."""
    fields = list(HEADER_COLUMNS)
    current = existing.select(
        *fields, F.lit(0).alias("_src"), F.lit(None).cast("string").alias("_file"), F.lit(None).cast("long").alias("_line")
    )
    new = incoming.select(*fields, F.lit(1).alias("_src"), F.col("file").alias("_file"), F.col("line_no").alias("_line"))
    chosen = current.unionByName(new).groupBy("id").agg(
        F.max_by(F.struct(*fields[1:]), F.struct("_src", "_file", "_line")).alias("_row")
    )
    return chosen.select("id", *[F.col(f"_row.{c}").alias(c) for c in fields[1:]])


def unseen_changes(history: DataFrame, incoming: DataFrame) -> DataFrame:
    """The export's distinct change rows (attribute, id, changed_at, what, who) that ``history`` doesn't hold, nulls being equal.

    Of the history, only the reports of the export are compared.
    """
    new = incoming.select(*HISTORY_COLUMNS).distinct()
    seen = history.select(*HISTORY_COLUMNS).join(small_side(new.select("id").distinct()), "id", "left_semi")
    same = [new[c].eqNullSafe(seen[c]) for c in HISTORY_COLUMNS]
    return new.join(seen, same, "left_anti")
