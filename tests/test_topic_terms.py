"""The terms of fitted topics."""

from __future__ import annotations

import tempfile

import numpy as np
from pyspark.sql import functions as F

from bugsift.operators import topics
from bugsift.plans import model_jobs
from bugsift.plans.report_model import ReportModel


def test_weights_equal_those_of_the_model(spark, sf0001):
    m = ReportModel(spark, sf0001)
    model = topics.fit_topics(m.vectors, m.n_terms, max_iter=3)
    expected = np.array(model.topicsMatrix().toArray())
    expected = expected / expected.sum(axis=0)
    for r in topics.topic_term_weights(model, spark).collect():
        assert np.isclose(r["weight"], expected[r["term_id"], r["topic"]])


def test_top_fifth_of_each_topic(spark, sf0001):
    rows = model_jobs.describe_topics(spark, sf0001).collect()
    top = ReportModel(spark, sf0001).n_terms // 5
    for topic in range(5):
        own = sorted((r["rank"], r["weight"], r["term"]) for r in rows if r["topic"] == topic)
        weights = [w for _, w, _ in own]
        assert [rank for rank, _, _ in own] == list(range(1, top + 1))
        assert weights == sorted(weights, reverse=True) and sum(weights) <= 1 + 1e-9
        assert len({term for _, _, term in own}) == top


def test_tables_without_reports_have_no_topics(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("bug_reports", "bug_history", "word_lists"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{folder}/{name}.parquet")
    assert model_jobs.describe_topics(spark, folder).count() == 0


def test_topics_are_fitted_from_vectors_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(score):
        made.add(1)
        return score

    score = F.udf(counted, "double")(F.col("id") + 1.0)
    indices = F.array(F.lit(0), (F.col("id") % 2 + 1).cast("int"))
    vectors = spark.range(20).select("id", F.lit(3).alias("size"), indices.alias("indices"), F.array(score, F.lit(2.0)).alias("values"))
    topics.fit_topics(vectors, 3, k=2, max_iter=2)
    assert made.value == 20


def test_topics_fitted_online_are_a_table_that_parts_unrelated_terms(spark):
    # Half of the reports hold terms 0 and 1, the others 2 and 3; no report holds term 4.
    first = (F.col("id") % 2 * 2).cast("int")
    scores = F.array(F.lit(1000.0), F.lit(100.0))
    vectors = spark.range(40).select("id", F.lit(5).alias("size"), F.array(first, first + 1).alias("indices"), scores.alias("values"))
    fitted = topics.fit_topics_online(vectors, k=2, max_iter=10)
    counts = {r["term_id"]: np.array([r["topic_0"], r["topic_1"]]) for r in fitted.collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4]
    main = {term: int(c.argmax()) for term, c in counts.items()}
    assert main[0] == main[1] != main[2] == main[3]
    assert all(counts[term].max() > 0.9 * counts[term].sum() for term in range(4))
    # Batches draw about as many reports as there are, so the counts add up to about all scores.
    assert 0.7 < sum(counts[term].sum() for term in range(4)) / (40 * 1100) < 1.3
    assert 0 < counts[4].min() and np.isclose(*counts[4], rtol=0.01)
