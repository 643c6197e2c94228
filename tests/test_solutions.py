"""Solution suggestions against a comparison of all reports, on small tables made up for this test."""

from __future__ import annotations

import math
import random
from collections import Counter

from bugsift.operators.solutions import suggest_solution
from bugsift.plans import match_jobs

OPEN = ["NEW", "UNCONFIRMED", "ASSIGNED", "REOPENED"]


def direct(status: dict, summary: dict, resolution: dict) -> dict:
    bags = {i: Counter((summary.get(i) or "").split()) for i in status}
    found = {}
    for i in [i for i in status if status[i] in OPEN]:
        best = None
        for j in sorted(j for j in status if status[j] == "RESOLVED"):
            dot = sum(n * bags[j][t] for t, n in bags[i].items())
            sq = sum(n * n for n in bags[j].values())
            # Fractions dot * dot / sq compared as whole numbers.
            if dot and (best is None or dot * dot * best[2] > best[1] * best[1] * sq):
                best = j, dot, sq
        own = sum(n * n for n in bags[i].values())
        found[i] = best and (best[0], round(best[1] / math.sqrt(own * best[2]), 12), resolution.get(best[0]))
    return found


def test_equals_a_comparison_of_all_reports(spark):
    rng = random.Random(8)
    terms = ["npe", "gtk", "swt2", "jdk", "xul"] * 6 + [f"term{k}x" for k in range(40)]
    status, summary, resolution, log = {}, {}, {}, []
    for i in range(300):
        status[i] = rng.choice([*OPEN, "RESOLVED", "RESOLVED", "RESOLVED", "CLOSED", "resolved"])
        if i % 11:
            summary[i] = " ".join(rng.choice(terms) for _ in range(rng.randint(0, 7)))
            log += [("short_desc", i, 5, summary[i]), ("short_desc", i, 9, "later title")]
        if i % 3:
            resolution[i] = f"FIXED in {i}"
            log.append(("resolution", i, 7, resolution[i]))
    reports = spark.createDataFrame([(i, 0, "r", s, "") for i, s in status.items()] * 2, "id long, opening long, reporter string, current_status string, current_resolution string")
    history = spark.createDataFrame([(*row, None) for row in log] * 2, "attribute string, id long, changed_at long, what string, who string")
    words = spark.createDataFrame([("dictionary", "the")], "list string, word string")
    rows = suggest_solution(reports, history, words).collect()
    found = {r["id"]: r["match_id"] and (r["match_id"], round(r["similarity"], 12), r["resolution"]) for r in rows}
    assert len(rows) == len(found) and found == direct(status, summary, resolution)
    assert suggest_solution(reports.limit(0), history, words).count() == 0


def test_finds_a_long_text_by_one_of_its_lesser_terms(spark):
    many = " ".join(f"term{k}x" for k in range(11))
    summary = {1: "swt2", 2: many, 3: f"{many} {many} swt2"}
    status = {1: "NEW", 2: "NEW", 3: "RESOLVED"}
    reports = spark.createDataFrame([(i, 0, "r", s, "") for i, s in status.items()], "id long, opening long, reporter string, current_status string, current_resolution string")
    history = spark.createDataFrame([("short_desc", i, 5, s, None) for i, s in summary.items()], "attribute string, id long, changed_at long, what string, who string")
    words = spark.createDataFrame([("dictionary", "the")], "list string, word string")
    found = {r["id"]: (r["match_id"], round(r["similarity"], 12), r["resolution"]) for r in suggest_solution(reports, history, words).collect()}
    assert found == direct(status, summary, {})


def test_laws_on_odd_tables(spark, odd):
    rows = match_jobs.suggest_solution(spark, odd).collect()
    reports = spark.read.parquet(f"{odd}/bug_reports.parquet")
    expected = {r["id"] for r in reports.where(reports.current_status.isin(OPEN)).select("id").collect()}
    assert len(rows) == len(expected) and {r["id"] for r in rows} == expected
    assert all((r["similarity"] is None) == (r["match_id"] is None) for r in rows)
    assert all(0 < r["similarity"] <= 1 for r in rows if r["similarity"] is not None)
