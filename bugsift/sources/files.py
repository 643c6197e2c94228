"""Reading tracker exports straight from files.

The ingest jobs take DataFrames of lines or dump files; these readers build
those DataFrames from a folder or glob of files:

* JSON-lines exports: one row per line with its file and 1-based line number;
* whole-file JSON dumps: one row per file, with the path relative to a root;
* word lists: one word per line, line ends (CRLF too) removed, entries otherwise as written.

Large export files are read in splits by many tasks. Line numbers come from the line counts of the splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bugsift.session import durable, small_side


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file, line_no, line) for every line of every file under ``path``; a final line end adds no line."""
    lines = durable(
        spark.read.option("lineSep", "\n").text(path).select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    # One row per split; a line's number is its place in the split after the lines of earlier splits.
    splits = lines.groupBy("file", "split").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return lines.join(small_side(splits), ["file", "split"]).select("file", (F.col("place") + F.col("shift")).alias("line_no"), "line")


def read_dump_files(spark: SparkSession, root: str) -> DataFrame:
    """(file_name, content) for every file below ``root``; file_name is the path relative to root."""
    files = spark.read.option("recursiveFileLookup", "true").text(root, wholetext=True)
    prefix = root.rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    relative = F.regexp_extract(path, r"\A.*?" + _literal(prefix.split("://")[-1].lstrip("/")) + r"(.*)\z", 1)
    return files.select(relative.alias("file_name"), F.col("value").alias("content"))


def read_word_list(spark: SparkSession, path: str, list_name: str) -> DataFrame:
    """(list, word) for every line of a word-list file, kept as written apart from its line end."""
    words = spark.read.text(path).select(F.regexp_replace("value", r"\r\z", "").alias("word"))
    return words.select(F.lit(list_name).alias("list"), "word")


def _literal(text: str) -> str:
    """``text`` quoted for use inside a Java regular expression."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
