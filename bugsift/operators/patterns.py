"""Frequent terms and frequent term sets of resolved reports.

Each report counts as the set of its distinct tokens, and reports with no
tokens still count in the number of reports N. A set is frequent when it is
contained in at least m = ceil(min_support * N) reports.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.operators.cleaning import corpus_tokens
from bugsift.session import small_side

DEFAULT_MIN_SUPPORT = 0.25


def min_count(n_docs: int, min_support: float) -> int:
    return int(math.ceil(min_support * n_docs))


def frequent_itemsets(corpus: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT) -> DataFrame:
    """All frequent sets of terms with the number of reports containing them (FP-growth).

    Uses ``pyspark.ml.fpm.FPGrowth`` (parallel FP-growth); items are sorted in
    binary order for a stable result.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = corpus.select(F.array_distinct(F.coalesce("tokens", F.array().cast("array<string>"))).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("long").alias("freq"))


def document_frequencies(corpus: DataFrame) -> DataFrame:
    """Number of reports whose tokens contain each term at least once."""
    terms = corpus.select(F.explode(F.array_distinct("tokens")).alias("term"))
    return terms.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def frequent_terms(
    corpus: DataFrame, min_support: float = DEFAULT_MIN_SUPPORT, n_docs: int | None = None
) -> DataFrame:
    """Every term in some frequent itemset, found without mining: document frequency >= m.

    A term is in a frequent set exactly when the single-term set is frequent,
    so this equals the union of the items of ``frequent_itemsets``. ``n_docs``
    may carry the number of corpus rows when it is already known.
    """
    n_docs = corpus.count() if n_docs is None else n_docs
    m = min_count(n_docs, min_support)
    return document_frequencies(corpus).where(F.col("df") >= m).select(
        "term", F.col("df").cast("long").alias("df")
    )


def keep_terms(corpus: DataFrame, terms: DataFrame, vocabulary_size: int | None = None) -> DataFrame:
    """Corpus token occurrences (id, pos, term) whose term is in ``terms``; repeats stay.

    ``terms`` is a subset of the vocabulary, so a known ``vocabulary_size`` bounds its size.
    """
    wanted = small_side(terms.select("term").distinct(), upper_bound=vocabulary_size)
    return corpus_tokens(corpus).join(wanted, "term", "left_semi").select(
        "id", "pos", "term"
    )
