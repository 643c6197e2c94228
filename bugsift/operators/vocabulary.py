"""Term counts, the vocabulary and corpus statistics.

All counts are hash aggregations with map-side partial aggregation; the
vocabulary numbering is a range-partitioned dense index (no single-partition
window), and the approximate jobs use mergeable sketches of bounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bugsift.functions.ranking import dense_index
from bugsift.operators.cleaning import corpus_tokens


def term_counts(corpus: DataFrame) -> DataFrame:
    """Occurrences of each term over the whole corpus (repeats within a report count)."""
    return corpus_tokens(corpus).groupBy("term").agg(F.count(F.lit(1)).alias("n"))


def build_vocabulary(counts: DataFrame) -> DataFrame:
    """Each term with a dense 0-based index in binary (UTF-8 byte) term order and its count."""
    indexed = dense_index(counts.select("term", "n"), [F.col("term")], name="term_id")
    return indexed.select("term", "term_id", F.col("n").cast("long").alias("n"))


def corpus_size(corpus: DataFrame, counts: DataFrame | None = None) -> DataFrame:
    """One row: reports in the corpus (empty ones included) and distinct terms (V)."""
    counts = counts if counts is not None else term_counts(corpus)
    docs = corpus.select(F.lit(None).cast("string").alias("term"), F.lit(1).alias("doc"))
    terms = counts.select("term", F.lit(0).alias("doc"))
    return docs.unionByName(terms).agg(
        F.coalesce(F.sum("doc"), F.lit(0)).cast("long").alias("n_docs"),
        F.count("term").cast("long").alias("n_terms"),
    )


def term_frequencies(corpus: DataFrame) -> DataFrame:
    """Distinct terms of each report with their number of occurrences in it."""
    return corpus_tokens(corpus).groupBy("id", "term").agg(F.count(F.lit(1)).alias("tf"))


def encode_terms(corpus: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every token occurrence replaced by its vocabulary index."""
    return corpus_tokens(corpus).join(vocabulary.select("term", "term_id"), "term").select("id", "pos", "term_id")


def decode_terms(indexed: DataFrame, vocabulary: DataFrame, index_col: str = "term_id") -> DataFrame:
    """Attach the term of each vocabulary index."""
    vocab = vocabulary.select(F.col("term_id").alias(index_col), "term")
    return indexed.join(vocab, index_col)


def top_terms(counts: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent terms, ties by term in binary order, ranked from 1.

    A top-k report: Spark plans ``orderBy(...).limit(k)`` as a bounded
    per-partition top-k followed by a merge of k rows per partition.
    """
    top = counts.orderBy(F.col("n").desc(), F.col("term").asc()).limit(k)
    # At most k rows remain, so this window is tiny.
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("term").asc()))
    return top.select("term", F.col("n").cast("long").alias("n"), rank.cast("int").alias("rank"))


def approx_distinct_terms(corpus: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct corpus terms."""
    return corpus_tokens(corpus).agg(
        F.approx_count_distinct("term", rsd=relative_error).cast("long").alias("estimate")
    )


def approx_top_terms(corpus: DataFrame, k: int = 20, max_items_tracked: int = 10000) -> DataFrame:
    """Most frequent terms with approximate counts from a frequent-items sketch.

    The sketch has a fixed size (``max_items_tracked``), merges across
    partitions, and bounds each count's error by about 3.5 / max_items_tracked
    of all tokens.
    """
    top = corpus_tokens(corpus).agg(F.expr(f"approx_top_k(term, {int(k)}, {int(max_items_tracked)})").alias("top"))
    return top.select(F.inline("top")).select(
        F.col("item").alias("term"), F.col("count").cast("long").alias("estimate")
    )
