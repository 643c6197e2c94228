"""Ingest jobs against their reference SQL, plus made-up edge cases."""

from __future__ import annotations

import pytest

from bugsift.plans import ingest_jobs as I
from bugsift.plans import ingest_sql as S
from bugsift.sources import exports as E
from bugsift.sources import tracker_dumps as D

from .compare import assert_matches

CASES = [
    (I.ingest_reports, S.INGEST_REPORTS_SQL),
    (I.ingest_history, S.INGEST_HISTORY_SQL),
    (I.ingest_reports_inferred, S.INGEST_REPORTS_INFERRED_SQL),
    (I.merge_export_reports, S.MERGE_EXPORT_REPORTS_SQL),
    (I.append_export_history, S.APPEND_EXPORT_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_header_validation_and_quarantine(spark):
    # Made-up export lines: valid, string id, float id, numeric reporter, truncated, blank, array, trailing junk.
    lines = [
        ("export/1/reports.json", 1, '{"id": 1, "opening": 5, "reporter": "a", "flags": [1]}'),
        ("export/1/reports.json", 2, '{"id": "2", "opening": 5}'),
        ("export/1/reports.json", 3, '{"id": 3.0}'),
        ("export/1/reports.json", 4, '{"id": 4, "reporter": 7}'),
        ("export/1/reports.json", 5, '{"id": 5, "opening"'),
        ("export/1/reports.json", 6, "   "),
        ("export/1/reports.json", 7, '[{"id": 7}]'),
        ("export/1/reports.json", 8, '{"id": 8} junk'),
        ("export/1/reports.json", 9, '{"id": 9, "opening": null, "current_status": "RESOLVED "}'),
        ("export/1/reports.json", 10, '{"id": 11} {"id": 12}'),
        ("export/1/reports.json", 11, '{"id": 13} x}'),
        ("export/1/reports.json", 12, '{"id": 14}}'),
        ("export/1/reports.json", 13, '{"id": 15}, {"id": 16}'),
        ("export/1/cc.json", 1, '{"id": 10, "when": 1, "what": "x", "who": null}'),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    got = E.ingest_reports(df)
    assert sorted(r["id"] for r in got.rows.collect()) == [1, 9]
    assert sorted(r["line_no"] for r in got.quarantine.collect()) == [2, 3, 4, 5, 7, 8, 10, 11, 12, 13]
    status = {r["id"]: r["current_status"] for r in got.rows.collect()}
    assert status[9] == "RESOLVED "
    inferred = {r["id"] for r in E.ingest_reports_inferred(df).collect()}
    assert inferred == {1, 2, 4, 9}
    history = E.ingest_history(df).rows.collect()
    assert [(r["attribute"], r["id"], r["what"], r["who"]) for r in history] == [("cc", 10, "x", None)]


def test_exports_in_a_row_are_all_kept(spark, sf001, tmp_path):
    # Made-up exports, each with one report and one change.
    reports, history = str(tmp_path / "reports"), str(tmp_path / "history")
    sizes = []
    for n in (1, 2, 2):
        folder = str(tmp_path / f"export-{len(sizes)}")
        lines = [
            (f"export/{n}/reports.json", 1, f'{{"id": {n}000000001, "opening": 5}}'),
            (f"export/{n}/cc.json", 1, f'{{"id": {n}000000001, "when": 1, "what": "x", "who": null}}'),
        ]
        spark.createDataFrame(lines, "file string, line_no long, line string").write.parquet(f"{folder}/export_lines.parquet")
        for name in ("bug_reports", "bug_history"):
            spark.read.parquet(f"{sf001}/{name}.parquet").limit(3).write.parquet(f"{folder}/{name}.parquet")
        merged, appended = I.merge_export_reports(spark, folder, reports), I.append_export_history(spark, folder, history)
        sizes.append((merged.count(), appended.count()))
    wanted = {1000000001, 2000000001}
    assert wanted <= {r["id"] for r in merged.collect()} and wanted <= {r["id"] for r in appended.collect()}
    assert sizes[1] == sizes[2] == (sizes[0][0] + 1, sizes[0][1] + 1)


def test_append_writes_only_unseen_rows(spark, tmp_path):
    # Made-up history with a repeated row, and an export that repeats one row and adds one.
    rows = [("cc", 1, 5, "x", None), ("cc", 1, 5, "x", None), ("priority", 2, None, "P1", "a")]
    history = spark.createDataFrame(rows, "attribute string, id long, changed_at long, what string, who string")
    history.write.parquet(str(tmp_path / "bug_history.parquet"))
    lines = [("e/cc.json", 1, '{"id": 1, "when": 5, "what": "x"}'), ("e/cc.json", 2, '{"id": 1, "when": 6, "what": "x"}')]
    export = spark.createDataFrame(lines, "file string, line_no long, line string")
    table = str(tmp_path / "history")
    first = sorted(tuple(r) for r in I.append_export_history(spark, str(tmp_path), table, export).collect())
    assert first == [("cc", 1, 5, "x", None), ("cc", 1, 6, "x", None), ("priority", 2, None, "P1", "a")]
    assert sorted(tuple(r) for r in I.append_export_history(spark, str(tmp_path), table, export).collect()) == first
    # The attributes in the first version of the table and in both additions.
    added = [sum(1 for _ in f.glob("attribute=*")) for f in sorted((tmp_path / "history").glob("snapshot=*"))]
    assert added == [2, 1, 0]


def test_export_without_change_logs(spark, tmp_path):
    lines = [("export/1/reports.json", 1, '{"id": 1}')]
    spark.createDataFrame(lines, "file string, line_no long, line string").write.parquet(str(tmp_path / "export_lines.parquet"))
    assert I.ingest_history(spark, str(tmp_path)).count() == 0


def test_tracker_members_round_trip(spark):
    # Made-up dump files: pretty-printed with a byte-order mark, empty, truncated, repeated key, non-object.
    files = [
        ("dump/cc/1.json", '﻿ {\n "12": [{"when": 5, "what": "a", "who": "b"}, 3],\n "meta": "x", "12": []\n}'),
        ("dump/cc/2.json", "{}"),
        ("dump/cc/3.json", '{"1": [{"when": 1'),
        ("dump/cc/4.json", '[1, 2]'),
        ("dump/cc/5.json", '{"7": [{"when": "late", "what": 1, "who": "c"}], "99999999999999999999": [{}]}'),
    ]
    df = spark.createDataFrame(files, "file_name string, content string")
    dumps = D.ingest_tracker_files(df)
    members = sorted((r["file_name"], r["key"], r["value"]) for r in dumps.members.collect())
    assert members == [
        ("dump/cc/1.json", "12", "[]"),
        ("dump/cc/1.json", "meta", '"x"'),
        ("dump/cc/5.json", "7", '[{"when":"late","what":1,"who":"c"}]'),
        ("dump/cc/5.json", "99999999999999999999", "[{}]"),
    ]
    assert sorted(r["file_name"] for r in dumps.quarantine.collect()) == ["dump/cc/3.json", "dump/cc/4.json"]
    changes = [tuple(r) for r in D.tracker_file_changes(dumps.members).collect()]
    assert changes == [("dump/cc/5.json", "cc", 7, 0, None, None, "c")]


def test_parse_members_keeps_file_order():
    ok, members = D.parse_members('{"b": 1, "a": {"y": 2, "x": null}}')
    assert ok and members == [("b", "1"), ("a", '{"y":2,"x":null}')]


def test_dump_values_stay_as_written(spark):
    # Made-up dump files: numbers and escapes that a parser would rewrite, half a surrogate pair, deep nesting.
    content = r'{ "a" : [1.50, 1e3, -0.0, "\ud83d", "\u00e9 \" }{ ,"], "b\u0063": {"x" : 1, "y": 2, "x" :{ }}, "\ud83d": 1, "n": ' + "7" * 5000 + "}"
    nested = '{"a": ' + "[" * 100_000 + "]" * 100_000 + "}"
    df = spark.createDataFrame([("dump/cc/1.json", content), ("dump/cc/2.json", nested), ("dump/cc/3.json", None)], "file_name string, content string")
    dumps = D.ingest_tracker_files(df)
    assert {r["key"]: r["value"] for r in dumps.members.collect()} == {
        "a": r'[1.50,1e3,-0.0,"\ud83d","\u00e9 \" }{ ,"]',
        "bc": '{"x":{},"y":2}',
        "\ufffd": "1",
        "n": "7" * 5000,
    }
    assert sorted(r["file_name"] for r in dumps.quarantine.collect()) == ["dump/cc/2.json", "dump/cc/3.json"]
    assert D.tracker_file_changes(dumps.members).count() == 0


def test_inferred_headers_accept_digit_strings(spark):
    # Made-up header lines with ids and openings written in several ways.
    lines = [
        ("export/2/reports.json", 1, '{"id": " 42 ", "opening": "+7", "reporter": 5}'),
        ("export/2/reports.json", 2, '{"id": "99999999999999999999"}'),
        ("export/2/reports.json", 3, '{"id": "4x", "opening": 1}'),
        ("export/2/reports.json", 4, '{"id": -3, "opening": "12.5", "current_status": "NEW"}'),
        ("export/2/reports.json", 5, "not json"),
    ]
    df = spark.createDataFrame(lines, "file string, line_no long, line string")
    got = sorted(tuple(r)[2:] for r in E.ingest_reports_inferred(df).collect())
    assert got == [(-3, None, None, "NEW", None), (42, 7, None, None, None)]
