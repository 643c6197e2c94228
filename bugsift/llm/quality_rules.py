"""Document quality rules kept as a ledger of failure bits.

``rule_ledger`` measures each document and evaluates every rule once. It stores the
measurements and one integer whose bit ``i`` says that rule ``i`` failed. A policy is a
named, versioned set of rules; applying another policy or asking what a rule alone
removes (``ablations``) only looks at the stored bits, never at the texts again.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import read_corpus, words_of


def _rules() -> dict[str, Column]:
    """Each rule's failure condition over the measurements; its place is its bit."""
    n_words = F.col("n_words")
    return {
        "few_words": n_words < 50,
        "repeated_words": 100 * F.col("n_repeat_words") > 50 * n_words,
        "symbols": 10 * F.col("n_symbols") > n_words,
        "duplicate_lines": 10 * F.col("n_dup_lines") > 6 * F.col("n_lines"),
        "short_words": F.col("word_chars") < 2 * n_words,
        "long_words": F.col("word_chars") > 20 * n_words,
    }


RULES = ("few_words", "repeated_words", "symbols", "duplicate_lines", "short_words", "long_words")


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << RULES.index(rule) for rule in self.rules)


BASE_POLICY = Policy("base-1", ("few_words", "repeated_words"))
FULL_POLICY = Policy("full-1", RULES)


def _repeated_starts(packed: Column, hashes: Column, bits: Column) -> Column:
    """The sorted starts of the three-word windows that occur at least twice.

    ``packed`` holds each window's hash and start, sorted, so equal windows are neighbours.
    Where the packed part of the hash agrees, the hashes of all three words must agree too.
    """
    low = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
    start = lambda x: x.bitwiseAND(low).cast("int")
    alike = F.filter(
        F.transform(packed, lambda x, k: F.struct(x.alias("x"), F.get(packed, k + 1).alias("y"))),
        lambda p: F.call_function("shiftright", p["x"].bitwiseXOR(p["y"]), bits) == 0,
    )
    equal = F.filter(
        F.transform(alike, lambda p: F.array(start(p["x"]), start(p["y"]))),
        lambda p: F.slice(hashes, p[0] + 1, 3) == F.slice(hashes, p[1] + 1, 3),
    )
    return F.sort_array(F.array_distinct(F.flatten(equal)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """The measurements of every document, as long columns beside its other columns but the text.

    n_words, word_chars (code points in words), n_symbols, n_lines (lines with a word),
    n_dup_lines (those equal to an earlier line) and n_repeat_words (words inside three-word
    windows that occur at least twice). A null or empty text measures 0 everywhere. Columns
    of ``docs`` with these names are replaced.

    Words are compared by their 64-bit hash. To sort plain longs, each window's hash is packed
    with its start: the start fills the lowest ``bits``, the hash the rest.
    """
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (*names, text)]
    body = F.coalesce(F.col(text), F.lit(""))
    hashes, bits, starts = F.col("hashes"), F.col("bits"), F.col("starts")
    windows = F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - 2, F.lit(0))),
        lambda h, i: F.call_function(
            "shiftleft", F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)), bits
        ).bitwiseOR(i.cast("long")),
    )
    new_words = F.transform(starts, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - x, F.lit(3))))
    return (
        docs.select(
            F.struct(F.lit(0).alias("_"), *others).alias("doc"),
            words_of(body).alias("words"),
            F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
            (F.length(body) - F.length(F.regexp_replace(body, r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
        )
        .select(
            "doc",
            "n_symbols",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
            F.ceil(F.log2(F.size("words") + 1)).cast("int").alias("bits"),
        )
        .withColumn("packed", F.sort_array(windows))
        .withColumn("starts", _repeated_starts(F.col("packed"), hashes, bits))
        .withColumn("n_repeat_words", F.aggregate(new_words, F.lit(0).cast("long"), lambda total, x: total + x))
        .select("doc.*", *names)
        .drop("_")
    )


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``measure(docs)`` plus ``failures``, the bits of the rules that each document fails."""
    bits = [F.when(failed, F.lit(1 << i)).otherwise(F.lit(0)) for i, failed in enumerate(_rules().values())]
    total = bits[0]
    for bit in bits[1:]:
        total = total.bitwiseOR(bit)
    # Always true, but not known in advance. It keeps Spark from copying the nested measurements into
    # filters on the failures, where they would be computed again for every use.
    stored = F.monotonically_increasing_id() >= 0
    return measure(docs, text).withColumn("failures", F.when(stored, total.cast("long")))


def passes(policy: Policy) -> Column:
    """True for ledger rows that fail no rule of ``policy``."""
    return F.col("failures").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of ``policy``: documents that fail it, and those that only it rejects.

    Returns version, rule, n_failed, n_only (what dropping the rule would let back in);
    one row per rule, also for an empty ledger.
    """
    failed = F.col("failures").bitwiseAND(F.lit(policy.mask))
    counts = []
    for rule in policy.rules:
        bit = 1 << RULES.index(rule)
        counts.append(
            F.struct(
                F.lit(policy.version).alias("version"),
                F.lit(rule).alias("rule"),
                F.count_if(failed.bitwiseAND(F.lit(bit)) != 0).alias("n_failed"),
                F.count_if(failed == bit).alias("n_only"),
            )
        )
    return ledger.agg(F.array(*counts).alias("r")).select(F.inline("r"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document: its measurements, failure bits, and whether each policy keeps it."""
    ledger = rule_ledger(read_corpus(spark, tables_dir, "documents").select("doc_id", "text"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        passes(FULL_POLICY).alias("kept"),
        "failures",
    )


def keep_good(docs: DataFrame, policy: Policy = FULL_POLICY) -> DataFrame:
    """The rows of ``docs`` that ``policy`` keeps, with their columns unchanged."""
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), F.col("text"))
    return rule_ledger(packed).where(passes(policy)).select("doc.*")
