"""Scoring, coordinate, cluster and classifier jobs against their reference SQL, plus model laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from bugsift.operators import clusters as K
from bugsift.plans import model_jobs as M
from bugsift.plans import model_sql as S
from bugsift.plans import match_jobs as X
from bugsift.plans import text_jobs as J
from bugsift.plans.report_model import ReportModel

from .compare import assert_matches

CASES = [
    (M.term_rules, S.TERM_RULES_SQL),
    (M.term_scores, S.TERM_SCORES_SQL),
    (M.document_vectors, S.DOCUMENT_VECTORS_SQL),
    (M.priority_score, S.PRIORITY_SCORE_SQL),
    (M.severity_score, S.SEVERITY_SCORE_SQL),
    (M.category_codes, S.CATEGORY_CODES_SQL),
    (M.encode_categories, S.ENCODE_CATEGORIES_SQL),
    (M.given_value, S.GIVEN_VALUE_SQL),
    (M.lda_priors, S.LDA_PRIORS_SQL),
    (M.frequent_terms, S.FREQUENT_TERMS_SQL),
    (M.keep_frequent_terms, S.KEEP_FREQUENT_TERMS_SQL),
    (M.keep_topic_terms, S.KEEP_TOPIC_TERMS_SQL),
    (M.term_evidence, S.TERM_EVIDENCE_SQL),
    (M.computed_value, S.COMPUTED_VALUE_SQL),
    (M.report_points, S.REPORT_POINTS_SQL),
    (M.assign_clusters, S.ASSIGN_CLUSTERS_SQL),
    (M.cluster_cost, S.CLUSTER_COST_SQL),
    (M.cluster_members, S.CLUSTER_MEMBERS_SQL),
    (M.cluster_report, S.CLUSTER_REPORT_SQL),
    (M.cluster_profile, S.CLUSTER_PROFILE_SQL),
    (X.train_classifier, S.TRAIN_CLASSIFIER_SQL),
    (X.predict_cluster, S.PREDICT_CLUSTER_SQL),
    (X.classifier_accuracy, S.CLASSIFIER_ACCURACY_SQL),
    (X.suggest_assignee, S.SUGGEST_ASSIGNEE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(M.report_points, S.REPORT_POINTS_SQL), (M.category_codes, S.CATEGORY_CODES_SQL),
     (M.cluster_profile, S.CLUSTER_PROFILE_SQL), (X.predict_cluster, S.PREDICT_CLUSTER_SQL)],
    ids=["report_points", "category_codes", "cluster_profile", "predict_cluster"],
)
def test_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_frequent_itemsets_laws(spark, sf001):
    from bugsift.operators import patterns as P
    from bugsift.plans.report_model import ReportModel

    m = ReportModel(spark, sf001, persist=False)
    support = 0.1
    sets = {tuple(r["items"]): r["freq"] for r in P.frequent_itemsets(m.corpus, support).collect()}
    n_docs = m.corpus.count()
    threshold = P.min_count(n_docs, support)
    assert sets and min(sets.values()) >= threshold
    for items, freq in sets.items():
        assert list(items) == sorted(set(items))
        for i in range(len(items)):
            sub = items[:i] + items[i + 1:]
            if sub:
                assert sets[sub] >= freq
    terms = {r["term"] for r in P.frequent_terms(m.corpus, support).collect()}
    assert terms == {t for items in sets for t in items}
    # Exact support counts, checked by brute force over the corpus.
    baskets = [set(r["tokens"]) for r in m.corpus.collect()]
    for items, freq in list(sets.items())[:20]:
        assert freq == sum(1 for b in baskets if set(items) <= b)


def test_fit_topics_invariants(spark, sf001):
    rows = M.fit_topics(spark, sf001).collect()
    assert sorted(r["topic"] for r in rows) == [0, 1, 2, 3, 4]
    for r in rows:
        weights = r["term_weights"]
        assert weights == sorted(weights, reverse=True)
        assert all(w >= 0 for w in weights)


def test_fit_clusters_is_nearest_centre_assignment(spark, sf001):
    centres = M.fit_clusters(spark, sf001).collect()
    points = M.report_points(spark, sf001).collect()
    cs = [(c["x"], c["y"]) for c in centres]
    cost = sum(min((p["x"] - x) ** 2 + (p["y"] - y) ** 2 for x, y in cs) for p in points)
    assert centres[0]["cost"] == pytest.approx(cost, rel=1e-6)
    assert sum(c["size"] for c in centres) == len(points)


def test_search_k_history(spark, sf001):
    rows = M.search_k(spark, sf001, threshold=0.0, max_k=30).collect()
    assert [r["k"] for r in rows] == [25, 30]
    assert all(r["cost"] >= 0 for r in rows)


def test_corpus_laws(spark, sf001):
    from bugsift.functions.text import DELETED_CHARACTERS

    words = {r["word"] for r in J.load_word_lists(spark, sf001).collect() if r["list"] == "dictionary"}
    for r in J.build_corpus(spark, sf001).collect():
        for t in r["tokens"]:
            assert len(t) >= 2
            assert not any(c in t for c in DELETED_CHARACTERS + " \n\t\r")
            assert t not in words
            assert not any("A" <= c <= "Z" for c in t)


def test_fitted_report_is_repeatable_and_beats_the_fixed_centres(spark, sf001):
    m = ReportModel(spark, sf001)
    # The same points in other partitions and another order.
    shuffled = m.points.repartition(13, "id").sortWithinPartitions(F.col("y").desc())
    centres = K.fit_clusters_repeatably(m.points)
    assert centres == K.fit_clusters_repeatably(shuffled)
    assigned = K.assign_clusters(m.points, centres)
    assert K.cluster_cost(assigned, 25).first()["cost"] <= M.cluster_cost(spark, sf001).first()["cost"]
    rows = sorted(tuple(r) for r in M.cluster_report_fitted(spark, sf001).collect())
    assert rows == sorted(tuple(r) for r in K.cluster_report(assigned).collect())
    assert len({r[0] for r in rows}) + m.points.count() - len(rows) <= 25
    by_point = {}
    for cluster, _, x, y in rows:
        assert by_point.setdefault((x, y), cluster) == cluster


def test_fit_without_points_has_no_centres(spark):
    assert K.fit_clusters_repeatably(spark.createDataFrame([], "id long, x double, y double")) == []


def test_online_topics_cover_the_vocabulary(spark, sf001, tmp_path):
    rows = M.fit_topics_online(spark, sf001, str(tmp_path / "model")).toPandas()
    m = ReportModel(spark, sf001)
    assert len(rows) == 5 * m.n_terms and rows.groupby("topic")["term"].nunique().eq(m.n_terms).all()
    assert (rows["weight"] > 0).all() and (rows.groupby("topic")["weight"].sum() - 1).abs().max() < 1e-6
    assert (tmp_path / "model" / "data").exists()
    scores = m.scores.where("score != 0").toPandas()
    share = scores.groupby("term")["score"].sum() / scores["score"].sum()
    documents = scores.groupby("term")["id"].nunique()
    common = documents[documents >= scores["id"].nunique() / 10].index
    best = rows.groupby("term")["weight"].max()
    assert len(common) and all(best[t] >= share[t] / 2 for t in common)
