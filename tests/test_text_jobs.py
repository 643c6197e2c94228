"""Text jobs against their reference SQL, on the regular tables and on the odd ones."""

from __future__ import annotations

import pytest

from bugsift.plans import text_jobs as J
from bugsift.plans import text_sql as S

from .compare import assert_matches

CASES = [
    (J.load_word_lists, S.LOAD_WORD_LISTS_SQL),
    (J.resolved_reports, S.RESOLVED_REPORTS_SQL),
    (J.attach_attributes, S.ATTACH_ATTRIBUTES_SQL),
    (J.latest_attributes, S.LATEST_ATTRIBUTES_SQL),
    (J.report_text, S.REPORT_TEXT_SQL),
    (J.normalize_text, S.NORMALIZE_TEXT_SQL),
    (J.tokenize, S.TOKENIZE_SQL),
    (J.trim_tokens, S.TRIM_TOKENS_SQL),
    (J.drop_dictionary_words, S.DROP_DICTIONARY_WORDS_SQL),
    (J.drop_stop_words, S.DROP_STOP_WORDS_SQL),
    (J.drop_short_tokens, S.DROP_SHORT_TOKENS_SQL),
    (J.drop_noise, S.DROP_NOISE_SQL),
    (J.noise_rule_hits, S.NOISE_RULE_HITS_SQL),
    (J.build_corpus, S.BUILD_CORPUS_SQL),
    (J.term_counts, S.TERM_COUNTS_SQL),
    (J.build_vocabulary, S.BUILD_VOCABULARY_SQL),
    (J.corpus_size, S.CORPUS_SIZE_SQL),
    (J.term_frequencies, S.TERM_FREQUENCIES_SQL),
    (J.encode_terms, S.ENCODE_TERMS_SQL),
    (J.technical_term_counts, S.TECHNICAL_TERM_COUNTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, job, sql):
    assert_matches(job(spark, sf001), sf001, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(J.attach_attributes, S.ATTACH_ATTRIBUTES_SQL), (J.build_corpus, S.BUILD_CORPUS_SQL),
     (J.latest_attributes, S.LATEST_ATTRIBUTES_SQL), (J.build_vocabulary, S.BUILD_VOCABULARY_SQL)],
    ids=["attach_attributes", "build_corpus", "latest_attributes", "build_vocabulary"],
)
def test_odd_tables(spark, odd, job, sql):
    assert_matches(job(spark, odd), odd, sql)


def test_approx_distinct_terms_within_five_percent(spark, sf001):
    exact = J.corpus_size(spark, sf001).first()["n_terms"]
    estimate = J.approx_distinct_terms(spark, sf001).first()["estimate"]
    assert abs(estimate - exact) <= 0.05 * exact


def test_approx_top_terms_bounds(spark, sf001):
    counts = {r["term"]: r["n"] for r in J.term_counts(spark, sf001).collect()}
    total = sum(counts.values())
    eps = 0.001 * total
    got = {r["term"]: r["estimate"] for r in J.approx_top_terms(spark, sf001).collect()}
    assert len(got) <= 20
    ranked = sorted(counts.values(), reverse=True)
    c20 = ranked[19] if len(ranked) >= 20 else 0
    for term, n in counts.items():
        if n > total / 20 + eps:
            assert term in got
    for term, est in got.items():
        assert counts[term] >= c20 - eps
        assert abs(est - counts[term]) <= eps
