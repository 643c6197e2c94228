"""Template-matching jobs against their reference SQL and by brute force."""

from __future__ import annotations

import hashlib
import math

import pytest

from pyspark.sql import functions as F

from bugsift.operators import templates as TM
from bugsift.plans import match_jobs as X
from bugsift.plans import match_sql as S

from .compare import assert_matches

CASES = [
    (X.hash_lines, S.HASH_LINES_SQL),
    (X.pair_products, S.PAIR_PRODUCTS_SQL),
    (X.pair_norms, S.PAIR_NORMS_SQL),
    (X.match_templates_positional, S.MATCH_TEMPLATES_POSITIONAL_SQL),
    (X.match_templates, S.MATCH_TEMPLATES_SQL),
    (X.best_template, S.BEST_TEMPLATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


def _words(line):
    return [] if line and not line.strip(" ") else line.rstrip(" ").split(" ")


def _hash(word):
    return int(hashlib.md5(word.encode("utf-8")).hexdigest()[:8], 16)


def test_small_lines_by_brute_force(spark):
    # Made-up lines and templates, with repeated words, double blanks, a trailing blank, an empty line and one of blanks.
    lines = [(1, "npe in swt"), (2, "npe  npe swt "), (3, ""), (6, "  "), (4, "Gtk crash"), (5, "swt in npe")]
    templates = [(10, "npe in swt"), (11, "swt in npe"), (12, "gtk crash"), (13, "npe in swt")]
    ldf = spark.createDataFrame(lines, "id long, line string")
    tdf = spark.createDataFrame(templates, "template_id long, line string")

    cos = {(r["id"], r["template_id"]): r["similarity"] for r in TM.match_templates(ldf, tdf).collect()}
    for i, lt in lines:
        for j, tt in templates:
            a = [w for w in _words(lt) if w]
            b = [w for w in _words(tt) if w]
            dot = sum(a.count(w) * b.count(w) for w in set(a))
            if dot:
                want = dot / (math.sqrt(sum(a.count(w) ** 2 for w in set(a))) * math.sqrt(sum(b.count(w) ** 2 for w in set(b))))
                assert cos[(i, j)] == pytest.approx(want)
            else:
                assert (i, j) not in cos
    best = {r["id"]: r["template_id"] for r in TM.best_template(TM.match_cosine(ldf, tdf)).collect()}
    # "Gtk crash" shares only "crash" with "gtk crash"; the empty line matches nothing.
    assert best == {1: 10, 2: 10, 4: 12, 5: 10}

    pos = {(r["id"], r["template_id"]): r["similarity"] for r in TM.match_templates(ldf, tdf, "positional").collect()}
    for i, lt in lines:
        for j, tt in templates:
            a, b = _words(lt), _words(tt)
            if a and len(a) == len(b):
                ha, hb = [_hash(w) for w in a], [_hash(w) for w in b]
                want = sum(x * y for x, y in zip(ha, hb)) / math.sqrt(sum(x * x for x in ha) + sum(y * y for y in hb))
                assert pos[(i, j)] == pytest.approx(want)
            else:
                assert (i, j) not in pos


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_equal_word_bags_have_similarity_one(spark):
    lines = spark.createDataFrame([(1, "npe in swt"), (2, "a b"), (3, "c")], "id long, line string")
    templates = spark.createDataFrame([(9, "swt in npe"), (8, "b a"), (7, "a b"), (6, "c")], "template_id long, line string")
    matches = TM.match_templates(lines, templates)
    assert {r["similarity"] for r in matches.collect()} == {1.0}
    assert {r["id"]: r["template_id"] for r in TM.best_template(matches).collect()} == {1: 9, 2: 7, 3: 6}


def _many_lines(spark):
    lines = spark.range(200).selectExpr("id", "concat('npe in part', id) AS line")
    return lines, spark.createDataFrame([(1, "npe in swt"), (2, "npe")], "template_id long, line string")


def test_a_task_pairs_few_lines_with_templates(spark, monkeypatch):
    monkeypatch.setattr(TM, "LINES_PER_TASK", 10)
    matches = TM.match_cosine(*_many_lines(spark))
    assert matches.count() == 400
    per_task = matches.groupBy(F.spark_partition_id()).agg(F.count_distinct("id").alias("n")).collect()
    assert max(r["n"] for r in per_task) <= 40


def test_a_task_ranks_the_matches_of_few_lines(spark, monkeypatch):
    monkeypatch.setattr(TM, "LINES_PER_TASK", 10)
    best = TM.best_template(TM.match_cosine(*_many_lines(spark)))
    assert {r["template_id"] for r in best.collect()} == {1}
    assert max(r["count"] for r in best.groupBy(F.spark_partition_id()).count().collect()) <= 40


def test_many_templates_leave_fewer_lines_to_a_task(spark, monkeypatch):
    monkeypatch.setattr(TM, "PAIRS_PER_TASK", 20, raising=False)
    matches = TM.match_cosine(*_many_lines(spark))
    assert matches.count() == 400
    assert max(r["count"] for r in matches.groupBy(F.spark_partition_id()).count().collect()) <= 80
