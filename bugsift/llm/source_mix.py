"""Mixing sources to target weights by a temperature.

Each source's share of all tokens is raised to an exponent between 0 (all sources alike)
and 1 (as they are). Bisection finds the smallest exponent that keeps the repetition of small
sources within a limit and, if asked for, the largest one that reaches a target entropy. The
weights are then realised exactly: every source is read in passes, each a new permutation of
its blocks, until its token budget is used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bugsift.llm.corpus import read_corpus, words_of, written

STEPS = 50


def _bisect(too_flat) -> Column:
    """The exponent in [0, 1] at which the condition ``too_flat(exponent)`` turns false."""
    start = F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))

    def halve(span: Column, _: Column) -> Column:
        middle = (span["low"] + span["high"]) / 2
        flat = too_flat(middle)
        return F.struct(
            F.when(flat, middle).otherwise(span["low"]).alias("low"),
            F.when(flat, span["high"]).otherwise(middle).alias("high"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, halve, lambda span: span["high"])


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def source_weights(
    tokens: DataFrame, max_repeats: float = 2.0, target_entropy: float | None = None
) -> DataFrame:
    """Weights and token budgets from the rows (source, tokens) of ``tokens``, one per source.

    The largest source is read once, so no source loses a document. With exponent a, a source
    of share p is then read (p_max / p) ** (1 - a) times; a is the smallest exponent at which
    this is at most ``max_repeats`` for all. ``target_entropy`` (in bits) raises a further, as long as
    the entropy of the weights stays at or above it. Returns source, tokens, exponent, weight, repeats, budget.
    Sources without tokens have weight 0 and are read once.
    """
    shares = F.transform("sources", lambda s: s["tokens"] / F.col("total"))
    positive = F.filter(shares, lambda p: p > 0)
    repeats_too_high = lambda a: F.pow(F.array_max("p") / F.array_min("p"), 1 - a) > max_repeats

    def entropy(a: Column) -> Column:
        mass = _total(F.transform("p", lambda p: F.pow(p, a)))
        return _total(F.transform("p", lambda p: -(F.pow(p, a) / mass) * F.log2(F.pow(p, a) / mass)))

    exponent = _bisect(repeats_too_high)
    if target_entropy is not None:
        exponent = F.greatest(exponent, _bisect(lambda a: entropy(a) > target_entropy))
    one_row = (
        tokens.agg(F.collect_list(F.struct("source", "tokens")).alias("sources"), F.sum("tokens").alias("total"))
        .withColumn("p", positive)
        .withColumn("exponent", F.when(F.size("p") > 0, exponent).otherwise(F.lit(1.0)))
        .withColumn("mass", _total(F.transform("p", lambda p: F.pow(p, F.col("exponent")))))
    )
    share = F.col("tokens") / F.col("total")
    repeats = F.when(F.col("tokens") > 0, F.pow(F.array_max("p") / share, 1 - F.col("exponent"))).otherwise(F.lit(1.0))
    return (
        one_row.select("total", "p", "exponent", "mass", F.inline("sources"))
        .withColumn("weight", F.when(F.col("tokens") > 0, F.pow(share, F.col("exponent")) / F.col("mass")).otherwise(0.0))
        .withColumn("repeats", repeats)
        .withColumn("budget", F.round(F.col("tokens") * repeats).cast("long"))
        .select("source", "tokens", "exponent", "weight", "repeats", "budget")
    )


def mix_sources(
    docs: DataFrame,
    max_repeats: float = 2.0,
    target_entropy: float | None = None,
    block_tokens: int = 1_000_000,
    seed: int = 7,
) -> DataFrame:
    """Which documents the mixture takes, how often and in which order.

    Tokens are words between ASCII white space. A source's documents are dealt by hash into blocks
    of about ``block_tokens`` tokens. Pass 0 takes every document. A later pass permutes the blocks
    anew and takes documents until the source's budget is used up; the document that reaches the
    budget is the last. So only the sizes of blocks are added up across a source, and documents
    only within one block. Returns doc_id, source, n_tokens, pass, block_rank, doc_rank, weight;
    reading by (pass, block_rank, doc_rank) gives the mixture. A null source is a source of its own;
    a null text has no tokens; repeated rows count each.
    """
    rows = docs.select(
        "doc_id",
        F.struct("source").alias("of"),
        F.size(words_of(F.col("text"))).cast("long").alias("n_tokens"),
        F.xxhash64("doc_id", "text", F.lit(seed)).alias("deal"),
    )
    return _realise(written(rows, "source-tokens"), max_repeats, target_entropy, block_tokens, seed).drop("deal")


def _realise(rows: DataFrame, max_repeats, target_entropy, block_tokens, seed) -> DataFrame:
    per_source = rows.groupBy("of").agg(F.sum("n_tokens").alias("tokens")).withColumnRenamed("of", "source")
    passes = F.sequence(F.lit(0), F.greatest(F.ceil("repeats").cast("int") - 1, F.lit(0)))
    plan = written(
        source_weights(per_source, max_repeats, target_entropy)
        .withColumn("n_blocks", F.ceil((F.col("tokens") + 1) / block_tokens))
        .withColumnRenamed("source", "of"),
        "source-plan",
    )
    # One row per source: at most as many as the list of sources that was gathered in one row above.
    dealt = rows.join(F.broadcast(plan), rows["of"] == plan["of"]).select(
        rows["of"], "doc_id", "n_tokens", "deal", F.pmod("deal", "n_blocks").alias("block"), "tokens", "budget", "weight",
        F.explode(passes).alias("pass"),
    )
    return _cut_to_budget(dealt, seed)


def _cut_to_budget(dealt: DataFrame, seed: int) -> DataFrame:
    blocks = dealt.groupBy("of", "pass", "block").agg(F.sum("n_tokens").alias("size"))
    in_turn = Window.partitionBy("of", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    ranked = blocks.select(
        "of", "pass", "block",
        F.row_number().over(in_turn).cast("long").alias("block_rank"),
        (F.sum("size").over(in_turn) - F.col("size")).alias("before"),
    )
    within = Window.partitionBy("of", "pass", "block").orderBy(F.xxhash64("deal", "pass"), "doc_id")
    return (
        dealt.join(ranked, ["of", "pass", "block"])
        .withColumn("doc_rank", F.row_number().over(within).cast("long"))
        .withColumn("used", F.col("pass") * F.col("tokens") + F.col("before") + F.sum("n_tokens").over(within) - F.col("n_tokens"))
        .where((F.col("pass") == 0) | (F.col("used") < F.col("budget")))
        .select("doc_id", F.col("of.source").alias("source"), "n_tokens", "pass", "block_rank", "doc_rank", "weight", "deal")
    )


def repeat_to_weights(docs: DataFrame, max_repeats: float = 2.0, block_tokens: int = 1_000_000, seed: int = 7) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture reads it, with their columns unchanged.

    Rows that are equal in id, text and source are repeated alike.
    """
    key = F.xxhash64("doc_id", "text", F.lit(seed))
    rows = docs.select(
        "doc_id", F.struct("source").alias("of"), F.size(words_of(F.col("text"))).cast("long").alias("n_tokens"), key.alias("deal")
    )
    mixed = _realise(written(rows, "source-tokens"), max_repeats, None, block_tokens, seed)
    passes = mixed.groupBy("deal").agg(F.collect_set("pass").alias("passes"))
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), key.alias("deal"))
    return packed.join(passes, "deal").select("doc", F.explode("passes")).select("doc.*")


def mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of all sources, mixed so that small ones are read at most twice."""
    return mix_sources(read_corpus(spark, tables_dir, "documents"))
