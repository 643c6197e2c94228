"""Jobs over report text: each takes a session and the folder of tracker tables.

These compose the operators into the steps of the batch job, from report
headers and change logs to the cleaned corpus and its term statistics.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugsift.operators import attributes as A
from bugsift.operators import cleaning as C
from bugsift.operators import vocabulary as V
from bugsift.sources import tables


def load_word_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dictionary and stop-word lists as distinct words, exactly as written."""
    return C.load_word_lists(tables.word_lists(spark, tables_dir))


def resolved_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report headers whose status is exactly RESOLVED."""
    return A.resolved_reports(tables.reports(spark, tables_dir))


def attach_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved report with the first logged value of eight attributes."""
    return A.attach_attributes(tables.reports(spark, tables_dir), tables.history(spark, tables_dir))


def latest_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report's current state: the latest value of each single-valued attribute."""
    return A.latest_attributes(tables.reports(spark, tables_dir), tables.history(spark, tables_dir))


def report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw text of each resolved report: first summary and first resolution."""
    return A.report_text(attach_attributes(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved report's text lower-cased, with the seventeen punctuation characters deleted."""
    return C.normalize_text(report_text(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised texts split into positioned pieces at blanks, tabs, line feeds and carriage returns."""
    return C.tokenize(normalize_text(spark, tables_dir))


def trim_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece with at most one each of . : , ~ - stripped from its end, then its start."""
    return C.trim_tokens(tokenize(spark, tables_dir))


def drop_stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed tokens without the stop-list words (an optional cleaning step)."""
    return C.drop_stop_words(trim_tokens(spark, tables_dir), tables.word_lists(spark, tables_dir))


def drop_dictionary_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed tokens without ordinary dictionary words, so technical vocabulary remains."""
    return C.drop_dictionary_words(trim_tokens(spark, tables_dir), tables.word_lists(spark, tables_dir))


def drop_short_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed tokens of at least two characters."""
    return C.drop_short_tokens(trim_tokens(spark, tables_dir))


def drop_noise(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trimmed tokens that match no noise rule as a whole."""
    return C.drop_noise(trim_tokens(spark, tables_dir))


def noise_rule_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trimmed token with every noise rule that matches all of it."""
    return C.noise_rule_hits(trim_tokens(spark, tables_dir))


def build_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every resolved report reduced to its ordered list of cleaned technical tokens."""
    return C.build_corpus(report_text(spark, tables_dir), tables.word_lists(spark, tables_dir))


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each cleaned term over the whole corpus."""
    return V.term_counts(build_corpus(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus term with a dense 0-based index in binary order and its count."""
    return V.build_vocabulary(term_counts(spark, tables_dir))


def corpus_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports in the corpus and its distinct terms."""
    return V.corpus_size(build_corpus(spark, tables_dir))


def term_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms of each report with their counts in it."""
    return V.term_frequencies(build_corpus(spark, tables_dir))


def encode_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every corpus token replaced by its vocabulary index."""
    corpus = build_corpus(spark, tables_dir)
    return V.encode_terms(corpus, V.build_vocabulary(V.term_counts(corpus)))


def technical_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent cleaned terms of resolved reports, ranked."""
    return V.top_terms(term_counts(spark, tables_dir), 20)


def approx_distinct_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """An estimate of the number of distinct corpus terms (HyperLogLog++)."""
    return V.approx_distinct_terms(build_corpus(spark, tables_dir))


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent corpus terms with approximate counts, from a bounded sketch."""
    return V.approx_top_terms(build_corpus(spark, tables_dir))
