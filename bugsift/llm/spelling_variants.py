"""Spelling variants: words one inserted, deleted or replaced character apart, and the form each one goes back to.

A single edit leaves all of a word intact but one quarter. So a word gives two disjoint chunks for each of its quarters,
what stands before and after it. The other word gives the grams at the same places, or one place
further on if it is longer. Equal chunks bring the two words together, and their edit distance is checked in the
join itself, so that only true pairs are written. Words of one group agree in three
quarters of their characters, which keeps groups small, however common a beginning or ending is.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import Workspace, read_corpus

SHORTEST = 7
MIN_COUNT = 2
# A variant's form is at least this many times as frequent.
RATIO = 10
# One in so many words of a text counts without one of its characters, as if it was mistyped.
MISTYPED = 31
QUARTERS = 4
# The distinct words that one task counts before it passes them on.
DISTINCT_WORDS = 500_000
UPPER_TO_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def text_words(doc_id: str, text: str | None, shortest: int = SHORTEST) -> Counter:
    """How often each word of at least ``shortest`` characters occurs in a text.

    Words are maximal runs of Latin letters, A-Z lower-cased. A hash of the text's id and the word decides which words
    lose a character, always the same one for the same text.
    """
    runs = Counter(re.findall("[A-Za-zÀ-ÿ]{%d,}" % shortest, (text or "").translate(UPPER_TO_LOWER)))
    found: Counter = Counter()
    for run, n in runs.items():
        code = zlib.crc32(f"{doc_id}:{run}".encode())
        if code % MISTYPED == 0:
            at = code % len(run)
            run = run[:at] + run[at + 1 :]
        if len(run) >= shortest:
            found[run] += n
    return found


def vocabulary(docs: DataFrame, shortest: int = SHORTEST, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts and how often they occur: word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                counts.update(text_words(doc_id.as_py(), text.as_py(), shortest))
                if len(counts) > DISTINCT_WORDS:
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])
                    counts = Counter()
        yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"), "text")
    counted = texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counted.where(F.col("n") >= min_count)


def _chunks(words: DataFrame, shift: int) -> DataFrame:
    """The chunks around each quarter of a word that is ``shift`` characters longer than its partner."""
    size = F.length("word") - shift
    quarters = F.explode(F.array(*[F.lit(i) for i in range(QUARTERS)])).alias("quarter")
    start, end = F.floor(F.col("quarter") * F.col("size") / QUARTERS), F.floor((F.col("quarter") + 1) * F.col("size") / QUARTERS)
    cut = words.select("word", "n", size.cast("int").alias("size"), quarters)
    cut = cut.select("word", "n", "size", "quarter", start.cast("int").alias("start"), end.cast("int").alias("end"))
    before, after = F.expr("substring(word, 1, start)"), F.expr(f"substring(word, end + 1 + {shift})")
    return cut.select(F.xxhash64("size", "quarter", before, after).alias("chunks"), "quarter", "start", "end", "word", "n", F.lit(shift).alias("shift"))


def near_words(words: DataFrame) -> DataFrame:
    """Each pair of ``words`` (word, n) that one edit sets apart, once: word, n, other, m."""
    own = _chunks(words, 0)
    others = own.union(_chunks(words, 1)).select(
        "chunks", F.col("quarter").alias("q"), F.col("word").alias("other"), F.col("n").alias("m"), "shift"
    )
    one_edit = F.levenshtein("word", "other", 1) == 1
    ordered = (F.col("shift") == 1) | (F.col("word") < F.col("other"))
    # An inserted character may fit several quarters; the pair counts in the one where the words begin to differ.
    same = lambda end: F.expr(f"substring(word, 1, {end}) = substring(other, 1, {end})")
    first = same("start") & ((F.col("quarter") == QUARTERS - 1) | ~same("end"))
    pairs = own.drop("shift").join(others, "chunks").where((F.col("quarter") == F.col("q")) & ordered & one_edit & first)
    return pairs.select("word", "n", "other", "m")


def spelling_variants(docs: DataFrame, shortest: int = SHORTEST, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Every word with its form and root: word, form, root, n, n_near, form_n.

    The form is the most frequent near word (of equally frequent ones the first in code-point order) if it occurs at least
    ``ratio`` times as often, else null. The root is where following forms ends. Null and empty texts hold no words;
    repeated rows count again; a null doc_id counts as an empty one.
    """
    work = Workspace(docs.sparkSession)
    words = work.write(vocabulary(docs, shortest, min_count), "vocabulary")
    pairs = near_words(words)
    both = F.explode(
        F.array(
            F.struct(F.col("word").alias("word"), F.col("other").alias("other"), F.col("m").alias("m")),
            F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("m")),
        )
    )
    nearest = (
        pairs.select(both.alias("p"))
        .select("p.*")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "other")).alias("most"))
    )
    frequent = -F.col("most.m") >= ratio * F.col("n")
    formed = work.write(
        words.join(nearest, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("most.other")).alias("form"),
            F.when(frequent, -F.col("most.m")).alias("form_n"),
        ),
        "word-forms",
    )

    # Forms grow more frequent by ``ratio`` each time, so chains are short, and each turn halves them.
    links = formed.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        turned = links.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), "beyond")
        turned = work.write(turned, "word-roots")
        links = turned.select("word", "root")
        if turned.where("beyond is not null").isEmpty():
            break
    result = formed.join(links, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
    return work.finish(result, "spelling-variants")


def document_word_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The spelling variants among the words of the documents."""
    return spelling_variants(read_corpus(spark, tables_dir, "documents"))
