"""Scoring texts with a weighted backoff automaton over words and their letters.

A text is read word by word, from left to right. Its state is the preceding word, with the words that followed
it in training. Any other word takes the failure arc to the state without context, which knows all
training words, and a new word takes the next one to a small automaton that spells it byte by byte.
Each arc costs a backoff weight, so that the probabilities of every state sum to one.

No pair of words is left out, so the automaton grows with the corpus and is never held in one place. The texts are dealt
into blocks of about ``BLOCK`` bytes. Each block reports its words and pairs, these are summed over all blocks
in ranges of their hashes, and each block gets back the counts that it cannot know by itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import Workspace, read_corpus

CONTEXT = 4
# A spelling context needs this share of all letters of the training words to become a state.
MIN_SHARE = 2e-5
END = b"\n"  # white space, so it can't be part of a word
# How many times the wider state counts beside the words seen after a word.
WIDER = 200.0
SEGMENT = 1024
PART = 2**21
BLOCK = 2**24
# Occurrences in held-out texts are counted above those in training texts, in the same number.
HELD_OUT = 2**40
SPELLING = -1


def words_in(text: str | None) -> list[bytes]:
    """The words of ``text`` between ASCII white space in UTF-8, A-Z lower-cased."""
    return (text or "").encode().lower().split()


def padded(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """The texts as one run of bytes, each after ``CONTEXT`` end marks, and where each text's own bytes end."""
    parts = [END * CONTEXT + b" ".join(words) + END for words in texts]
    ends = np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)))
    return np.frombuffer(b"".join(parts), dtype=np.uint8), ends


def in_parts(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """The words of the texts, in parts of at most ``PART`` bytes or one text, which bounds a worker's memory."""
    part, size = [], 0
    for text in texts:
        words = words_in(text.as_py())
        room = sum(map(len, words)) + len(words) + CONTEXT
        if part and size + room > PART:
            yield part
            part, size = [], 0
        part.append(words)
        size += room
    if part:
        yield part


def count_grams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct (context, byte) grams of ``padded`` texts as integers, and how often each occurs."""
    grams = np.zeros(max(0, len(data) - CONTEXT), dtype=np.int64)
    for i in range(CONTEXT + 1):
        grams = (grams << 8) | data[i : i + len(grams)]
    own = np.ones(len(data), dtype=bool)
    for i in range(CONTEXT):
        own[np.r_[0, ends[:-1]][: len(ends)] + i] = False
    grams = grams[own[CONTEXT:]]
    return merged_counts(grams, np.ones(len(grams), dtype=np.int64))


def merged_counts(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys`` in order, with the sum of the ``times`` of each."""
    order = np.argsort(keys, kind="stable")  # fast on sorted runs
    keys, times = keys[order], times[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(times, first) if len(first) else times


class Tokens:
    """The words of some texts, each text closed by an end, with the keys of words and pairs."""

    def __init__(self, texts: list[list[bytes]]):
        number = {END: 0}
        for word in chain.from_iterable(texts):
            number.setdefault(word, len(number))
        self.distinct = list(number)
        self.sizes = np.fromiter((len(t) + 1 for t in texts), dtype=np.int64, count=len(texts))
        closed = chain.from_iterable(chain(t, (END,)) for t in texts)
        self.at = np.fromiter(map(number.__getitem__, closed), dtype=np.int64, count=int(self.sizes.sum()))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.distinct), dtype=np.uint64, count=len(number))
        # The last bit tells words from pairs.
        self.word_keys = (hashes | np.uint64(1)).view(np.int64)
        # Before a text's first word stands the end of another text.
        self.before = np.r_[0, self.at[:-1]]
        mixed = (hashes[self.before] ^ (hashes[self.before] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + hashes[self.at]
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        self.pair_keys = (mixed & ~np.uint64(1)).view(np.int64)


def _ranges(places: np.ndarray, n: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted 64-bit ``places`` into ``n`` equal ranges of their values; empty ones are left out."""
    edges = np.searchsorted(places, np.array([-(2**63) + i * 2**64 // n for i in range(1, n)], dtype=np.int64))
    edges = np.r_[0, edges, len(places)]
    for i in np.flatnonzero(np.diff(edges)).tolist():
        yield i, slice(int(edges[i]), int(edges[i + 1]))


def block_counts(blocked: DataFrame, n_ranges: int) -> DataFrame:
    """What each block of texts holds: range, block, and packed keys and counts.

    Ranges from 0 on hold words and pairs, those below 0 the spelling of the block's distinct training words.
    """

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, list[list[bytes]]]]:
        for batch in batches:
            # Rows come sorted, so each run of equal values is one slice.
            runs, start = zip(batch["block"].to_pylist(), batch["held_out"].to_pylist()), 0
            for (block, held_out), run in groupby(runs):
                size = sum(1 for _ in run)
                for texts in in_parts(batch["text"].slice(start, size)):
                    yield block, held_out, texts
                start += size

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, of_block in groupby(parts(batches), key=lambda p: p[0]):
            keys = times = np.empty(0, dtype=np.int64)
            spelled: set[bytes] = set()
            for _, held_out, texts in of_block:
                tokens = Tokens(texts)
                found, n = merged_counts(*_with_ones(np.r_[tokens.word_keys[tokens.at], tokens.pair_keys]))
                keys, times = merged_counts(np.r_[keys, found], np.r_[times, n * HELD_OUT if held_out else n])
                if not held_out:
                    spelled.update(tokens.distinct)
            rows = [(i, block, packed_keys(keys[s]), packed(times[s])) for i, s in _ranges(keys, n_ranges)]
            grams, n = count_grams(*padded([[w] if w != END else [] for w in sorted(spelled)]))
            spread = grams * np.int64(-7046029254386353131)
            order = np.argsort(spread)
            grams, n = grams[order], n[order]
            rows += [(-1 - i, block, packed_keys(grams[s]), packed(n[s])) for i, s in _ranges(spread[order], n_ranges)]
            yield _batch(rows, [pa.int64(), pa.int64(), pa.binary(), pa.binary()], ["range", "block", "keys", "counts"])

    return blocked.select("block", "held_out", "text").mapInArrow(count, "range long, block long, keys binary, counts binary")


def _with_ones(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return keys, np.ones(len(keys), dtype=np.int64)


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def packed(numbers: np.ndarray) -> bytes:
    """64-bit ``numbers`` with their first bytes together, then their second ones: small numbers then compress well."""
    return numbers.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    """The numbers of each ``packed`` value of ``column``."""
    bytes_ = (np.frombuffer(v.as_py(), dtype=np.uint8).reshape(8, -1) for v in column)
    return [np.ascontiguousarray(b.T).view(np.int64).ravel() for b in bytes_]


def packed_keys(keys: np.ndarray) -> bytes:
    """Keys in order, ``packed`` as the steps between them."""
    return packed(np.diff(keys, prepend=np.int64(0)))


def unpacked_keys(column: pa.ChunkedArray | pa.Array) -> list[np.ndarray]:
    return [np.cumsum(steps) for steps in unpacked(column)]


def corpus_counts(counts: DataFrame) -> DataFrame:
    """Sum the ``block_counts`` of all blocks and return to each block what it lacks: block, keys, counts.

    A key that a block does not get back occurs once in training if a training text of the block holds it, and
    never otherwise. Block ``SPELLING`` gets the counts for the spelling automaton. The columns n_distinct and n_all
    add up to the numbers of distinct training tokens and of all.
    """

    def merge(group: pa.Table) -> pa.Table:
        keys, times = unpacked_keys(group["keys"]), unpacked(group["counts"])
        sizes = list(map(len, keys))
        if group["range"][0].as_py() < 0:
            found, n = merged_counts(np.concatenate(keys), np.concatenate(times))
            rows = [(SPELLING, packed_keys(found), packed(n), 0, 0)]
        else:
            every, own = np.concatenate(keys), np.concatenate(times)
            order = np.argsort(every, kind="stable")
            in_order = every[order]
            first = np.flatnonzero(np.r_[True, in_order[1:] != in_order[:-1]])
            sums = np.add.reduceat(own[order] % HELD_OUT, first)
            total = np.empty(len(every), dtype=np.int64)
            total[order] = np.repeat(sums, np.diff(np.r_[first, len(every)]))
            lacking = (total > 1) | ((total == 1) & (own >= HELD_OUT))
            words = (in_order[first] & 1 == 1) & (sums > 0)
            rows = [(SPELLING, b"", b"", int(words.sum()), int(sums[words].sum()))]
            ends = np.cumsum(sizes)
            for block, start, end in zip(group["block"].to_pylist(), (ends - sizes).tolist(), ends.tolist()):
                sent = lacking[start:end]
                if sent.any():
                    rows.append((block, packed_keys(every[start:end][sent]), packed(total[start:end][sent]), 0, 0))
        types, names = [pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.int64()], ["block", "keys", "counts", "n_distinct", "n_all"]
        return pa.Table.from_batches([_batch(rows, types, names)])

    return counts.groupBy("range").applyInArrow(merge, "block long, keys binary, counts binary, n_distinct long, n_all long")


def successor_counts(grams: DataFrame, work: Workspace) -> DataFrame:
    """For the spelling contexts that become states, how often each byte follows: size, context, byte, n."""
    levels = []
    for size in range(CONTEXT, -1, -1):
        if size < CONTEXT:
            shorter = F.col("gram").bitwiseAND(F.lit(2 ** (8 * size + 8) - 1)).alias("gram")
            grams = grams.groupBy(shorter).agg(F.sum("n").alias("n"))
        context, byte = F.shiftright("gram", 8).alias("context"), F.expr("cast(gram & 255 as int)").alias("byte")
        levels.append(grams.select(F.lit(size).alias("size"), context, byte, "n"))
    follows = work.write(reduce(DataFrame.union, levels), "byte-successors")
    total = follows.where("size = 0").agg(F.sum("n")).first()[0] or 0
    states = follows.groupBy("size", "context").agg(F.sum("n").alias("total")).where(F.col("total") >= MIN_SHARE * total)
    # There are at most 1 / MIN_SHARE states of each size.
    return follows.join(F.broadcast(states.drop("total")), ["size", "context"])


class Automaton:
    """The states' log10 probabilities and next states for every byte."""

    def __init__(self, follows: Iterable[tuple[int, int, int, int]]):
        """``follows``: rows (size, context, byte, n) of ``successor_counts``."""
        by_state: dict[tuple[int, int], list[tuple[int, int]]] = {(0, 0): []}
        for size, context, byte, n in sorted(follows):
            by_state.setdefault((size, context), []).append((byte, n))
        state_of = {state: i for i, state in enumerate(by_state)}
        extended: dict[tuple[int, int], list[tuple[int, int]]] = {}
        for (size, context), state in state_of.items():
            if size:
                extended.setdefault((size - 1, context >> 8), []).append((context & 255, state))
        chances = np.full((len(by_state), 256), 1 / 256)
        self.next = np.zeros((len(by_state), 256), dtype=np.int32)
        for (size, context), successors in by_state.items():
            state = state_of[size, context]
            shorter = next(
                (state_of[s, context & ((1 << 8 * s) - 1)] for s in range(size - 1, -1, -1)
                 if (s, context & ((1 << 8 * s) - 1)) in state_of), state
            )
            bytes_, times = np.array(successors, dtype=np.int64).reshape(-1, 2).T
            # Failure arc: what the shorter context does, times the backoff weight.
            kinds, total = len(bytes_), times.sum()
            chances[state] = chances[shorter] * (kinds / (kinds + total) if total else 1.0)
            chances[state, bytes_] += times / (kinds + total)
            self.next[state] = self.next[shorter]
            for byte, longer in extended.get((size, context), ()):
                self.next[state, byte] = longer
        self.log = np.log10(chances).astype(np.float32)

    def score(self, texts: list[list[bytes]]) -> np.ndarray:
        """The log10 probability of each text, its end mark included.

        The texts are read in segments side by side; each starts ``CONTEXT`` bytes early, which
        is enough to arrive in the right state.
        """
        data, ends = padded(texts)
        own = len(data) - CONTEXT
        n_segments = -(-own // SEGMENT)
        room = np.zeros(n_segments * SEGMENT + CONTEXT, dtype=np.uint8)
        room[: len(data)] = data
        windows = np.lib.stride_tricks.sliding_window_view(room, SEGMENT + CONTEXT)[::SEGMENT]
        steps = np.ascontiguousarray(windows.T)
        state = np.zeros(n_segments, dtype=np.int32)
        logs = np.empty((SEGMENT, n_segments), dtype=np.float32)
        step_to, step_log = self.next.ravel(), self.log.ravel()
        for i, byte in enumerate(steps):
            arc = state * 256 + byte
            if i >= CONTEXT:
                logs[i - CONTEXT] = step_log[arc]
            state = step_to[arc]
        sums = np.r_[0.0, np.cumsum(logs.T.ravel()[:own], dtype=np.float64)]
        starts = np.r_[0, ends[:-1]][: len(ends)]
        return sums[ends - CONTEXT] - sums[starts]


def in_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in seven by the checksum of its id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 7 == 2


def _spelling_grams(merged: DataFrame) -> DataFrame:
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, n in zip(unpacked_keys(batch["keys"]), unpacked(batch["counts"])):
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return merged.where(F.col("block") == SPELLING).select("keys", "counts").mapInArrow(unpack, "gram long, n long")


class KnownCounts:
    """How often words and pairs occur in training, as far as one block of texts needs to know."""

    def __init__(self, keys: list[np.ndarray], counts: list[np.ndarray]):
        order = sorted(range(len(keys)), key=lambda i: keys[i][0])  # the ranges don't overlap
        self.keys = np.concatenate([*(keys[i] for i in order), np.array([2**63 - 1])])
        self.counts = np.concatenate([*(counts[i] for i in order), np.array([0])])

    def of(self, keys: np.ndarray, held_out: bool) -> np.ndarray:
        places = np.searchsorted(self.keys, keys)
        return np.where(self.keys[places] == keys, self.counts[places], 0 if held_out else 1)


def score_tokens(
    tokens: Tokens, known: KnownCounts, held_out: bool, spelling: Automaton, n_distinct: int, n_all: int, wider: float = WIDER
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text: its known tokens, its score by token counts alone, and its score by the automaton."""
    n_word = known.of(tokens.word_keys, held_out)
    n_pair = known.of(tokens.pair_keys, held_out)
    spelled = 10.0 ** spelling.score([[w] if w != END else [] for w in tokens.distinct])
    alone = (n_word + max(n_distinct, 1) * spelled) / (n_all + max(n_distinct, 1))
    chance = (n_pair + wider * alone[tokens.at]) / (n_word[tokens.before] + wider)
    base = np.log10((n_word + 1) / (n_all + n_distinct + 1))
    starts = np.cumsum(tokens.sizes) - tokens.sizes
    per_token = ((n_word > 0)[tokens.at].astype(np.int64), base[tokens.at], np.log10(chance))
    return tuple(np.add.reduceat(values, starts) for values in per_token)


def score_documents(docs: DataFrame, wider: float = WIDER) -> DataFrame:
    """Train on the documents that are not held out and score all of them.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens seen in training), train_tokens,
    base_score (log10 probability by add-one smoothed token counts) and score (by the automaton).
    A null or empty text consists of its end alone. Rows with the same id are scored each. ``wider`` is the weight
    of the state without context beside the words seen after a word.
    """
    spark, work = docs.sparkSession, Workspace(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK + 1
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).alias("block")
    texts = docs.select(block, in_held_out(F.col("doc_id")).alias("held_out"), "doc_id", "text")
    blocked = texts.drop("doc_id").repartition("block").sortWithinPartitions("block", "held_out")
    merged = work.write(corpus_counts(block_counts(blocked, n_blocks)), "word-counts")

    n_distinct, n_all = merged.agg(F.coalesce(F.sum("n_distinct"), F.lit(0)), F.coalesce(F.sum("n_all"), F.lit(0))).first()
    successors = successor_counts(_spelling_grams(merged), work).toPandas()
    model = spark.sparkContext.broadcast(Automaton(successors.itertuples(index=False, name=None)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, keys, counts, known = None, [], [], None
        for batch in batches:
            runs = zip(batch["block"].to_pylist(), batch["is_text"].to_pylist(), batch["held_out"].to_pylist())
            start = 0
            for (block, is_text, held_out), run in groupby(runs):
                end = start + sum(1 for _ in run)
                if block != current:
                    current, keys, counts, known = block, [], [], None
                if not is_text:
                    keys += unpacked_keys(batch["keys"][start:end])
                    counts += unpacked(batch["counts"][start:end])
                    start = end
                    continue
                if known is None:
                    known, keys, counts = KnownCounts(keys, counts), [], []
                for texts in in_parts(batch["text"][start:end]):
                    tokens = Tokens(texts)
                    found = score_tokens(tokens, known, held_out, model.value, n_distinct, n_all, wider)
                    ids = batch["doc_id"].slice(start, len(texts))
                    start += len(texts)
                    yield pa.RecordBatch.from_arrays(
                        [ids, pa.array([held_out] * len(texts), pa.bool_()), *map(pa.array, (tokens.sizes, *found))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"],
                    )

    kind = docs.schema["doc_id"].dataType.simpleString()
    lookups = merged.where("block >= 0").select("block", F.lit(False).alias("is_text"), "keys", "counts")
    rows = lookups.unionByName(texts.withColumn("is_text", F.lit(True)), allowMissingColumns=True)
    rows = rows.repartition("block").sortWithinPartitions("block", "is_text", "held_out")
    schema = f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double"
    scored = rows.mapInArrow(score, schema)
    return work.finish(
        scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(n_all).cast("long").alias("train_tokens"), "base_score", "score"),
        "scored-texts",
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the documents themselves."""
    return score_documents(read_corpus(spark, tables_dir, "documents"))
