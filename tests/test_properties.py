"""Property tests: cleaning equals a plain-Python statement of the rules; dense indices are dense."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from bugsift.functions.ranking import dense_index
from bugsift.functions.text import DELETED_CHARACTERS, NOISE_RULES, URL_PREFIXES
from bugsift.operators import cleaning as C

ALPHABET = "abcdeglnpstxyzAEJZ0123456789.:,~-@<>/ \t\n\r()+;!=?|`\"*#[]{}éöİ_"
DICTIONARY = ["the", "in", "Editor", "see ", ""]


def python_clean(text: str, dictionary: set[str]) -> list[str]:
    """The cleaning rules written directly in Python, one token at a time."""
    lowered = "".join(c for c in text.lower() if c not in DELETED_CHARACTERS)
    pieces = [""] if lowered == "" else re.split(r"[ \n\t\r]", lowered)
    out = []
    for token in pieces:
        for mark in ".:,~-":
            if token.endswith(mark):
                token = token[:-1]
        for mark in ".:,~-":
            if token.startswith(mark):
                token = token[1:]
        if token in dictionary or len(token) < 2:
            continue
        if any(re.fullmatch(p, token, re.ASCII | re.DOTALL) for p in NOISE_RULES.values()):
            continue
        if token.startswith(URL_PREFIXES):
            continue
        out.append(token)
    return out


texts = st.lists(st.text(alphabet=ALPHABET, max_size=40), min_size=1, max_size=60)


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=texts)
def test_cleaning_matches_python_rules_and_partitioning(spark, texts):
    rows = [(i, t) for i, t in enumerate(texts)]
    words = spark.createDataFrame([("dictionary", w) for w in DICTIONARY], "list string, word string")
    expected = {i: python_clean(t, set(DICTIONARY)) for i, t in rows}
    for partitions in (1, 7):
        df = spark.createDataFrame(rows, "id long, text string").repartition(partitions)
        got = {r["id"]: r["tokens"] for r in C.build_corpus(df, words).collect()}
        assert got == expected


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.sets(st.text(alphabet="aAbé日z.-_0", max_size=6), max_size=80), partitions=st.integers(1, 9))
def test_dense_index_is_dense_and_ordered(spark, values, partitions):
    df = spark.createDataFrame([(v,) for v in values], "term string")
    indexed = dense_index(df, [F.col("term")], name="term_id", partitions=partitions).collect()
    by_id = sorted((r["term_id"], r["term"]) for r in indexed)
    assert [i for i, _ in by_id] == list(range(len(values)))
    assert [t for _, t in by_id] == sorted(values, key=lambda s: s.encode("utf-8"))
