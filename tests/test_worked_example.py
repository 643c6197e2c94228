"""Small hand-built cases with known answers: single tokens, and five reports end to end."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from bugsift.operators import clusters as K
from bugsift.operators import cleaning as C
from bugsift.operators import patterns as P
from bugsift.plans.report_model import ReportModel

# Each input goes through lower-casing, deletion, splitting, trimming, the length rule and the
# noise rules, with an empty dictionary; None means the token is dropped.
GOLDEN_TOKENS = [
    ("NullPointerException", "nullpointerexception"),
    ("foo(bar)", "foobar"),
    ("C++", None),
    ("npe:.", "npe"),
    ("npe.:", "npe."),
    ("--flag", "-flag"),
    ("....", ".."),
    (".....", None),
    ("1234-5678-9012", None),
    ("bob@x.org", None),
    ("first.last@x.org", "first.last@x.org"),
    ("a-b@x.org", "a-b@x.org"),
    ("555-123-4567", None),
    ("555$123%4567", None),
    ("1234567890", None),
    ("12345678901", "12345678901"),
    ("12/31/2015", None),
    ("2015-12-31", "2015-12-31"),
    ("12:30:45", None),
    ("00:30:45", "00:30:45"),
    ("9:05", None),
    ("12:30:45.123", None),
    ("<b>x</b>", None),
    ("crashed", None),
    ("éted", "éted"),
    ("assembly", None),
    ("string", None),
    ("httpclient", None),
]


def test_golden_tokens(spark):
    texts = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(GOLDEN_TOKENS)], "id long, text string")
    no_words = spark.createDataFrame([], "list string, word string")
    corpus = {r["id"]: r["tokens"] for r in C.build_corpus(texts, no_words).collect()}
    for i, (text, expected) in enumerate(GOLDEN_TOKENS):
        assert corpus[i] == ([expected] if expected else []), text


# Five made-up reports, one log row per attribute value; blank cells have no log row.
REPORTS = [
    (1, "RESOLVED", "npe in JDT npe npe npe classloader", "FIXED classloader", "P1", "critical", "JDT", "Core", "Linux", "3.0"),
    (2, "RESOLVED", "swt crashed on gtk, see http://x.org", "FIXED", "P4", "major", "Platform", "SWT", "Linux", "3.1"),
    (3, "NEW", "npe in swt", None, "P3", "normal", "PDE", "UI", "All", "3.0"),
    (4, "RESOLVED", "npe in swt editor", "WONTFIX", "P3", "normal", "Platform", "SWT", "Windows", "3.1"),
    (5, "RESOLVED", "the editor", "FIXED", "P5", "blocker", "JDT", "UI", "All", None),
]
COLUMNS = ["short_desc", "resolution", "priority", "severity", "product", "component", "op_sys", "version"]


@pytest.fixture(scope="module")
def example_dir(spark):
    folder = tempfile.mkdtemp(prefix="worked-example-")
    headers = [(r[0], 1704067200 + r[0], "u1", r[1], "FIXED" if r[1] == "RESOLVED" else "") for r in REPORTS]
    spark.createDataFrame(headers, "id long, opening long, reporter string, current_status string, current_resolution string") \
        .write.parquet(f"{folder}/bug_reports.parquet")
    logs = [
        (attr, r[0], 1704067260, value, "u2")
        for r in REPORTS
        for attr, value in zip(COLUMNS, r[2:])
        if value is not None
    ]
    spark.createDataFrame(logs, "attribute string, id long, changed_at long, what string, who string") \
        .write.parquet(f"{folder}/bug_history.parquet")
    words = [("dictionary", w) for w in ("in", "on", "the", "see", "editor")]
    spark.createDataFrame(words, "list string, word string").write.parquet(f"{folder}/word_lists.parquet")
    return folder


def test_corpus_scores_and_coordinates(spark, example_dir):
    m = ReportModel(spark, example_dir, min_support=0.5)
    corpus = {r["id"]: r["tokens"] for r in m.corpus.collect()}
    assert corpus == {
        1: ["npe", "jdt", "npe", "npe", "npe", "classloader", "classloader"],
        2: ["swt", "gtk"],
        4: ["npe", "swt", "wontfix"],
        5: [],
    }
    scores = {(r["id"], r["term"]): r["score"] for r in m.scores.collect()}
    assert scores == {
        (1, "classloader"): 11100.0, (1, "jdt"): 0.0, (1, "npe"): 1010.0,
        (2, "gtk"): 0.0, (2, "swt"): 1000.0,
        (4, "npe"): 1000.0, (4, "swt"): 1000.0, (4, "wontfix"): 0.0,
    }
    vocabulary = sorted((r["term_id"], r["term"], r["n"]) for r in m.vocabulary.collect())
    assert vocabulary == [(0, "classloader", 2), (1, "gtk", 1), (2, "jdt", 1), (3, "npe", 5), (4, "swt", 2), (5, "wontfix", 1)]
    assert {r["term"] for r in m.frequent.collect()} == {"npe", "swt"}
    assert {r["id"]: r["x"] for r in m.given.collect()} == {1: 1.0, 2: 5.0, 4: 6.0, 5: 2.0}

    topic_terms = spark.createDataFrame([("classloader",), ("swt",)], "term string")
    evidence = K.term_evidence(m.corpus, topic_terms, m.frequent)
    computed = K.computed_value(m.attached, m.priority, m.severity, evidence)
    assert {r["id"]: r["y"] for r in computed.collect()} == {1: 260.0, 2: 120.0, 4: 130.0, 5: 0.0}

    points = K.report_points(m.given, computed)
    history, model = K.search_k(points, start=3)
    assert history[0][0] == 3 and history[0][1] == pytest.approx(50.5)
    report = K.cluster_report(K.assign_clusters(points, K.model_centres(model)))
    assert sorted((r["id"], r["x"], r["y"]) for r in report.collect()) == [(2, 5.0, 120.0), (4, 6.0, 130.0)]


def test_frequent_itemsets_include_empty_reports_in_support(spark, example_dir):
    m = ReportModel(spark, example_dir, persist=False)
    sets = {tuple(r["items"]): r["freq"] for r in P.frequent_itemsets(m.corpus, 0.5).collect()}
    # Four reports (one empty): support 0.5 needs two reports.
    assert sets == {("npe",): 2, ("swt",): 2}
    assert m.corpus.where(F.size("tokens") == 0).count() == 1


def test_search_k_stops_once_the_cost_is_low_enough(spark):
    # The four report points of the worked example: no 2-clustering costs under 60, the best 3-clustering 50.5.
    points = spark.createDataFrame([(1, 1.0, 260.0), (2, 5.0, 120.0), (4, 6.0, 130.0), (5, 2.0, 0.0)], "id long, x double, y double")
    history, model = K.search_k(points, start=2, step=1, threshold=60.0, max_k=4)
    assert [k for k, _ in history] == [2, 3]
    assert history[0][1] >= 60.0 and history[1][1] == pytest.approx(50.5)
    assert len(model.clusterCenters()) == 3
