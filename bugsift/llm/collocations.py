"""Collocations: word sequences that occur far more often than chance, mined level by level.

A phrase can only be frequent if both phrases that lack its last and its first word are. So the candidates
of each length are extensions of the frequent phrases one word shorter. These form a trie that is sent to
all workers. Every text position holds a state, the phrase that starts there; numpy advances all positions of a
batch at once and counts the extensions, and Spark sums these counts.

The trie holds only phrases that occur ``min_count`` times or more, so it never has more than
(words of the corpus) / ``min_count`` states of each length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bugsift.llm.corpus import Workspace, read_corpus

MIN_COUNT = 30
LONGEST = 4
TOP = 2000
COVERED_PERCENT = 80
SCALE = 1_000_000
# The words that one task counts before it passes them on.
DISTINCT_WORDS = 300_000
# The text positions that one task advances at a time.
POSITIONS = 2**20
UNKNOWN_LANGUAGE = "und"
# Marks that end a piece become line feeds, tabs become blanks.
MARKS = bytes.maketrans(b".,;:!?\x0b\x0c\r\t", b"\n\n\n\n\n\n\n\n\n ")


def split_words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased, with a line feed wherever a piece ends."""
    marked = (text or "").encode().lower().translate(MARKS).replace(b"\n", b" \n ")
    return [word for word in marked.split(b" ") if word]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each language has each word: lang, word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            found = [(lang, word.decode(), n) for lang, words in counts.items() for word, n in words.items() if word != b"\n"]
            langs, words, numbers = zip(*found) if found else ((), (), ())
            arrays = [pa.array(langs, pa.string()), pa.array(words, pa.string()), pa.array(numbers, pa.int64())]
            counts.clear()
            return pa.RecordBatch.from_arrays(arrays, ["lang", "word", "n"])

        counts: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts.setdefault(lang.as_py(), Counter()).update(split_words(text.as_py()))
                if sum(map(len, counts.values())) > DISTINCT_WORDS:
                    yield rows()
        yield rows()

    counted = docs.mapInArrow(count, "lang string, word string, n long")
    return counted.groupBy("lang", "word").agg(F.sum("n").alias("n"))


def encoded(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Every text as the numbers of its frequent ``words`` (lang, word, id); -1 for others and between pieces."""
    table = words.select("lang", "word", "id").toArrow()
    numbers = docs.sparkSession.sparkContext.broadcast(table)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: dict[str, dict[bytes, int]] = {}
        for lang, word, i in zip(*[numbers.value[c].to_pylist() for c in ("lang", "word", "id")]):
            ids.setdefault(lang, {})[word.encode()] = i
        for batch in batches:
            texts = []
            for lang, text in zip(batch["lang"], batch["text"]):
                known = ids.get(lang.as_py(), {})
                texts.append(np.fromiter((known.get(w, -1) for w in split_words(text.as_py())), np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.list_(pa.int32()))], ["ids"])

    return docs.mapInArrow(encode, "ids array<int>")


class Trie:
    """Frequent phrases as sorted transitions: (state of the shorter phrase, next word) to a state.

    The state of a single word is its number.
    """

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add_level(self, state: np.ndarray, word: np.ndarray) -> None:
        """Add the phrases one word longer, which come in the order of (state, word)."""
        self.levels.append(self.key(state, word))

    @staticmethod
    def key(state: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (state.astype(np.int64) << 32) | word.astype(np.int64)

    def extensions(self, words: np.ndarray) -> np.ndarray:
        """The key of each place where a frequent phrase and the one a word further on overlap: a candidate."""
        states = words
        for depth, level in enumerate([*self.levels, None], 1):
            after = words[depth:]
            both = np.flatnonzero((states[:-1] >= 0) & (states[1:] >= 0) & (after >= 0))
            keys = self.key(states[both], after[both])
            if level is None:
                return keys
            advanced = np.full(len(after), -1, dtype=np.int64)
            if len(level):
                at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
                advanced[both] = np.where(level[at] == keys, at, -1)
            states = advanced


def extension_counts(texts: DataFrame, trie: Trie) -> DataFrame:
    """How often each candidate one word longer than the phrases of ``trie`` occurs: state, next, n."""
    sent = texts.sparkSession.sparkContext.broadcast(trie)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["ids"]
            words = np.asarray(texts.flatten())
            # A gap after each text, so that no phrase runs on into the next one.
            words = np.insert(words, np.cumsum(np.asarray(texts.value_lengths().fill_null(0))), -1)
            for start in range(0, len(words), POSITIONS):
                # Candidates that start in this part may end a few words after it.
                part = words[start : start + POSITIONS + len(sent.value.levels) + 1]
                found, times = np.unique(sent.value.extensions(part), return_counts=True)
                arrays = [(found >> 32).astype(np.int32), (found & 0xFFFFFFFF).astype(np.int32), times.astype(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], ["state", "next", "n"])

    return texts.mapInArrow(count, "state int, next int, n long").groupBy("state", "next").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, work: Workspace, min_count: int = MIN_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """All phrases of up to ``longest`` words with their counts (lang, words, f), and lang, n: its words in all."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), "text")
    counts = work.write(word_counts(texts), "word-counts")
    totals = work.write(counts.groupBy("lang").agg(F.sum("n").alias("n")), "language-sizes")
    frequent = counts.where(F.col("n") >= min_count).toArrow().sort_by([("lang", "ascending"), ("word", "ascending")])
    frequent = frequent.append_column("id", pa.array(np.arange(len(frequent), dtype=np.int32)))
    schema = "lang string, word string, n long, id int"
    words = work.write(spark.createDataFrame(frequent, schema), "frequent-words")
    ids = work.write(encoded(texts, words), "word-numbers")
    work.remove(counts)

    trie = Trie()
    level = words.select("id", "lang", F.array("word").alias("words"), F.col("n").alias("f"))
    levels = [level.drop("id")]
    for _ in range(longest - 1):
        counted = work.write(extension_counts(ids, trie).where(F.col("n") >= min_count), "phrase-counts")
        found = counted.toArrow().sort_by([("state", "ascending"), ("next", "ascending")])
        trie.add_level(found["state"].to_numpy(), found["next"].to_numpy())
        found = found.append_column("id", pa.array(np.arange(len(found), dtype=np.int32)))
        longer = spark.createDataFrame(found, "state int, next int, n long, id int")
        longer = longer.join(level.select(F.col("id").alias("state"), "lang", "words"), "state").join(
            words.select(F.col("id").alias("next"), "word"), "next"
        )
        level = work.write(
            longer.select("id", "lang", F.concat("words", F.array("word")).alias("words"), F.col("n").alias("f")), "phrases"
        )
        levels.append(level.drop("id"))
    phrases = levels[0]
    for longer in levels[1:]:
        phrases = phrases.union(longer)
    return phrases, totals


def collocations(
    docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, covered_percent: int = COVERED_PERCENT
) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, and the score is a million times the
    Dice coefficient of these parts. A phrase that mostly occurs inside a longer candidate is left
    out. Texts without a language count as ``und``; null and empty texts hold no words; repeated rows count again.
    """
    work = Workspace(docs.sparkSession)
    phrases, totals = frequent_phrases(docs, work, min_count, longest)
    size = F.size("words")
    several = phrases.where(size > 1)
    parts = phrases.where(size < longest).select(F.col("lang"), F.col("words").alias("part"), "f")

    cuts = several.select("lang", "words", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.slice("words", F.lit(1), F.col("k"))).withColumn(
        "rest", F.slice("words", F.col("k") + 1, F.size("words") - F.col("k"))
    )
    cuts = cuts.join(parts.select("lang", F.col("part").alias("first"), F.col("f").alias("l")), ["lang", "first"]).join(
        parts.select("lang", F.col("part").alias("rest"), F.col("f").alias("r")), ["lang", "rest"]
    )
    exact = F.expr(f"cast({2 * SCALE} as decimal(10, 0)) * cast(a as decimal(19, 0)) div (l + r)").cast("long")
    weakest = F.min(F.struct(exact.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "words", "a").agg(weakest)

    spans = [(start, length) for length in range(2, longest) for start in range(1, longest - length + 2)]
    inner = F.array(*[F.when(size >= start + length - 1, F.when(size > length, F.slice("words", start, length))) for start, length in spans])
    covering = several.select("lang", F.col("f").alias("covered"), F.explode(F.array_distinct(inner)).alias("words"))
    covering = covering.where(F.col("words").isNotNull()).groupBy("lang", "words").agg(F.max("covered").alias("covered"))
    inside = 100 * F.coalesce("covered", F.lit(0)) >= covered_percent * F.col("a")

    phrase = F.concat_ws(" ", "words").alias("phrase")
    kept = scored.join(covering, ["lang", "words"], "left").where(~inside).select("lang", phrase, "a", "cut.l", "cut.r", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    result = ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
    return work.finish(result, "collocations")


def language_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language of the documents."""
    return collocations(read_corpus(spark, tables_dir, "documents"))
