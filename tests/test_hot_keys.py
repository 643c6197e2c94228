"""One report owning a large share of the change log: results stay exact and the shuffle stays small."""

from __future__ import annotations

from bugsift.operators import attributes as A


def test_hot_report_attributes(spark):
    # Made-up log: report 1 has 40,000 watcher rows and 400 retitles; 60 other reports have one row each.
    hot = [("cc", 1, 1000 + i, f"user{i % 97}", "w") for i in range(40000)]
    hot += [("short_desc", 1, 5000 + i, f"title {i}", "w") for i in range(400)]
    hot += [("short_desc", 1, 4999, "z first by time", "w"), ("short_desc", 1, 4999, "a first by value", "w")]
    others = [("short_desc", i, 10, f"summary {i}", "w") for i in range(2, 62)]
    history = spark.createDataFrame(hot + others, "attribute string, id long, changed_at long, what string, who string")
    reports = spark.createDataFrame(
        [(i, 0, "r", "RESOLVED", "FIXED") for i in range(1, 62)],
        "id long, opening long, reporter string, current_status string, current_resolution string",
    )
    first = {r["id"]: r["short_desc"] for r in A.attach_attributes(reports, history).collect()}
    assert first[1] == "a first by value"
    assert all(first[i] == f"summary {i}" for i in range(2, 62))
    latest = {r["id"]: r["short_desc"] for r in A.latest_attributes(reports, history).collect()}
    assert latest[1] == "title 399"

    plan = A.attribute_values(history, ["short_desc"])._jdf.queryExecution().executedPlan().toString()
    # Partial aggregation runs before the exchange, so the hot report is reduced map-side.
    assert plan.index("partial_min") > plan.index("Exchange hashpartitioning")
