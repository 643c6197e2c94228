"""Removing passages that several documents share, found as overlapping chunks of lines.

A passage is a run of whole lines. From each line with words, the shortest run that is long enough to
be removed is a chunk, and so is the shortest one up to that line. These chunks depend on their own
lines only, and together they cover all lines with words of any longer passage. So a passage is found
whole, whatever stands around it. Chunks with equal hashes are compared by the SHA-256 of their bytes
before all but the first are removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import read_corpus, written

LONG_LINE = 50
MIN_WORDS = 20


def line_chunks(text: str) -> list[tuple[int, int, int]]:
    """The removable chunks of ``text``: (hash, first character, end), the last line end excluded.

    Removable are lines of at least ``LONG_LINE`` words, and runs of two or more lines with
    at least ``MIN_WORDS`` words. Empty lines count as lines, but no chunk is sought from one.
    """
    lines = text.split("\n")
    words = [len(line.split()) for line in lines]
    starts = [0, *accumulate(len(line) + 1 for line in lines)]
    runs = {(i, i + 1) for i, n in enumerate(words) if n >= LONG_LINE}
    end = held = 0
    for start, n in enumerate(words):
        while end < len(words) and (end - start < 2 or held < MIN_WORDS):
            held, end = held + words[end], end + 1
        if n and end - start > 1 and held >= MIN_WORDS:
            runs.add((start, end))
        held -= n
    start = held = 0
    for end, n in enumerate(words, 1):
        held += n
        while end - start > 2 and held - words[start] >= MIN_WORDS:
            held, start = held - words[start], start + 1
        if n and end - start > 1 and held >= MIN_WORDS:
            runs.add((start, end))
    spans = [(starts[i], starts[j] - 1) for i, j in sorted(runs)]
    return [(xxhash.xxh64_intdigest(text[s:e]) - 2**63, s, e) for s, e in spans]


def joined_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """``spans`` in order, those that overlap or follow each other line by line as one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if joined and start <= joined[-1][1] + 1:
            start, end = joined[-1][0], max(end, joined.pop()[1])
        joined.append((start, end))
    return joined


def without_spans(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the characters of ``spans``, which are in order and apart, and the line end after each."""
    kept, place = [], 0
    for start, end in spans:
        kept.append(text[place:start])
        place = end + 1
    return "".join([*kept, text[place:]])


def _row_key() -> Column:
    return F.xxhash64("doc_id", F.coalesce("text", F.lit(""))).alias("key")


def _found_chunks(docs: DataFrame) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [line_chunks(t.as_py() or "") for t in batch["text"]]
            chunks = [[{"hash": h, "start": s, "end": e} for h, s, e in row] for row in found]
            kind = pa.list_(pa.struct([("hash", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], pa.array(chunks, kind)], ["doc_id", "key", "chunks"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key long, chunks array<struct<hash: long, start: int, end: int>>"
    rows = docs.select("doc_id", "text", _row_key()).mapInArrow(find, schema)
    return written(rows.select("doc_id", "key", F.inline("chunks")), "line-chunks")


def _repeated_chunks(chunks: DataFrame) -> DataFrame:
    """The places of chunks whose hash occurs at several places, with the first of them."""
    place = F.struct("doc_id", "key", "start")
    repeated = (
        chunks.groupBy("hash").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    )
    return written(chunks.join(repeated, "hash"), "repeated-chunks")


def _equal_bytes(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The hashes of ``repeated`` whose chunks all consist of the same bytes."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, at in zip(batch["text"], batch["at"]):
                text, at = text.as_py(), at.as_py()
                digests = [sha256(text[c["start"] : c["end"]].encode()).digest() for c in at]
                hashes = pa.array([c["hash"] for c in at], pa.int64())
                yield pa.RecordBatch.from_arrays([hashes, pa.array(digests, pa.binary())], ["hash", "digest"])

    places = repeated.select("key", "hash", "start", "end")
    texts = docs.select(_row_key(), "text").join(places.groupBy("key").agg(F.collect_set(F.struct("hash", "start", "end")).alias("at")), "key")
    cut = texts.select("text", "at").mapInArrow(digest, "hash long, digest binary")
    return cut.groupBy("hash").agg(F.min("digest").alias("a"), F.max("digest").alias("b")).where("a = b").select("hash")


def remove_repeated_chunks(docs: DataFrame) -> DataFrame:
    """Each row's text without the passages that stand earlier in the corpus.

    Of equal chunks the one with the smallest doc_id, then the first in the text, stays; one that overlaps
    the first in the same text stays too. Returns doc_id, text, n_chunks_removed (chunks that touch
    count as one), n_chars_removed and copied_from (the sorted ids of the documents in which removed chunks
    stand first). A null text stays null. Rows equal in id and text are treated alike. If
    different chunks ever share a hash, all of them stay.
    """
    repeated = _repeated_chunks(_found_chunks(docs))
    same = written(_equal_bytes(docs, repeated), "equal-chunks")
    apart = (F.col("first.key") != F.col("key")) | (F.col("first.start") + F.col("end") - F.col("start") < F.col("start"))
    later = repeated.join(same, "hash").where((F.struct("doc_id", "key", "start") != F.col("first")) & apart)
    removals = later.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"), F.sort_array(F.collect_set("first.doc_id")).alias("copied_from")
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts, sizes = [], [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                text, spans = text.as_py(), joined_spans([(s["start"], s["end"]) for s in spans.as_py() or ()])
                texts.append(without_spans(text, spans) if spans else text)
                counts.append(len(spans))
                sizes.append(sum(end - start for start, end in spans))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(sizes, pa.int64()), batch["copied_from"]],
                ["doc_id", "text", "n_chunks_removed", "n_chars_removed", "copied_from"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    joined = docs.select("doc_id", "text", _row_key()).join(removals, "key", "left").drop("key")
    return joined.mapInArrow(cut, f"doc_id {kind}, text string, n_chunks_removed long, n_chars_removed long, copied_from array<{kind}>")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document holds."""
    return remove_repeated_chunks(read_corpus(spark, tables_dir, "documents"))
