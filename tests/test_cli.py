"""The command line lists the jobs and writes one job's result."""

from __future__ import annotations

import tempfile

from bugsift.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "technical_term_counts" in listed and "run_batch" not in listed
    assert set(listed) == set(job_names())


def test_writes_a_job_result(spark, sf0001):
    out = f"{tempfile.mkdtemp(prefix='cli-')}/top_terms"
    assert main(["job", "technical_term_counts", sf0001, out]) == 0
    rows = spark.read.parquet(out).collect()
    assert 0 < len(rows) <= 20 and sorted(r["rank"] for r in rows) == list(range(1, len(rows) + 1))
