"""Reading exports, dumps and word lists from files gives the same rows as the tables."""

from __future__ import annotations

import os
import tempfile

from bugsift.sources import exports as E
from bugsift.sources import files
from bugsift.sources import tracker_dumps as D


def test_export_files_round_trip(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/export_lines.parquet").collect()
    root = tempfile.mkdtemp(prefix="export-files-")
    by_file: dict[str, list] = {}
    for r in lines:
        by_file.setdefault(r["file"], []).append((r["line_no"], r["line"]))
    for name, rows in by_file.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write("\n".join(line for _, line in sorted(rows)) + "\n")
    read = files.read_lines(spark, f"{root}/export/*/*.json")
    got = {(r["file"].split(root + "/")[-1], r["line_no"], r["line"]) for r in read.collect()}
    want = {(r["file"], r["line_no"], r["line"]) for r in lines}
    assert got == want
    assert E.ingest_reports(read).rows.count() == E.ingest_reports(spark.createDataFrame(lines)).rows.count()


def test_line_numbers_of_files_read_in_splits(spark, tmp_path):
    # Made-up lines of many lengths, some empty, with both kinds of line ends.
    written = {}
    for name, end in (("a", "\n"), ("b", "\r\n"), ("empty", "\n")):
        lines = [] if name == "empty" else ["x" * (i * 37 % 211) for i in range(500)]
        (tmp_path / f"{name}.json").write_bytes("".join(line + end for line in lines).encode())
        written |= {(f"{name}.json", i + 1): line for i, line in enumerate(lines)}
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        read = files.read_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert len(read) == 1000 and {(r["file"].split("/")[-1], r["line_no"]): r["line"] for r in read} == written


def test_dump_files_round_trip(spark, sf001):
    dumps = spark.read.parquet(f"{sf001}/tracker_files.parquet").collect()
    root = tempfile.mkdtemp(prefix="dump-files-")
    for r in dumps:
        os.makedirs(os.path.dirname(f"{root}/{r['file_name']}"), exist_ok=True)
        with open(f"{root}/{r['file_name']}", "w", encoding="utf-8", newline="") as out:
            out.write(r["content"])
    read = files.read_dump_files(spark, root)
    assert {(r["file_name"], r["content"]) for r in read.collect()} == {(r["file_name"], r["content"]) for r in dumps}
    assert D.ingest_tracker_files(read).members.count() == D.ingest_tracker_files(spark.createDataFrame(dumps)).members.count()


def test_word_list_file_keeps_entries_as_written(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="words-"), "stop.txt")
    # A made-up list with CRLF line ends, a capitalised entry and one with a stray blank.
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("a\r\nan\r\nThe\r\nfile \r\nthat")
    words = [r["word"] for r in files.read_word_list(spark, path, "stop").collect()]
    assert sorted(words) == sorted(["a", "an", "The", "file ", "that"])
