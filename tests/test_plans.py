"""Plan shape: cleaning and scoring stay in the JVM, filters reach the scan, no single-partition window."""

from __future__ import annotations

from bugsift.plans import model_jobs as M
from bugsift.plans import text_jobs as J


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_and_scoring_have_no_python_udf(spark, sf0001):
    for job in (J.build_corpus, J.term_counts, M.term_scores, M.priority_score):
        plan = _plan(job(spark, sf0001))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, job.__name__


def test_dump_files_reach_python_in_small_groups(spark):
    from bugsift.sources import tracker_dumps as D

    files = spark.range(3).selectExpr("'{}' AS content")
    plan = _plan(files.select(D._members_udf("content")))
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    plan = _plan(J.attach_attributes(spark, sf0001))
    assert "PushedFilters: [IsNotNull(current_status), EqualTo(current_status,RESOLVED)]" in plan
    assert "In(attribute, [" in plan
    assert "ReadSchema: struct<attribute:string,id:bigint,changed_at:bigint,what:string>" in plan


def test_vocabulary_numbering_avoids_single_partition_window(spark, sf0001):
    lines = _plan(J.build_vocabulary(spark, sf0001)).splitlines()
    # The only single-partition step is the running total over one row per range slice.
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            assert "keys=[_slice" in lines[i + 1], "\n".join(lines[i : i + 3])


def test_positional_matching_shuffles_only_for_the_summary_lines(spark, sf0001):
    from bugsift.plans import match_jobs as X

    plan = _plan(X.match_templates_positional(spark, sf0001))
    # One exchange picks each report's first summary; templates are broadcast; pairing adds none.
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastExchange" in plan or "BroadcastHashJoin" in plan
