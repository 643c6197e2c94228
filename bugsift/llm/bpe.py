"""Byte-pair encoding by speculation and verification, and decoding.

For a word, greedy longest match proposes tokens. The proposal is the true encoding exactly when
no merge would ever cross the border between two neighbouring tokens, which is tested for all
neighbours of a batch of words at once. Only the words that fail are merged pair by pair.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import cached_property, lru_cache
from heapq import heappop, heappush
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import read_corpus

WORD_END = "</w>"
NEVER = np.int64(2**62)
SPACE = regex.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
CONTROLS = regex.compile(r"[\x1c-\x1f]")
# Chunks whose encoding a worker remembers before it starts anew.
REMEMBERED_CHUNKS = 600_000
# Longer words (in bytes) are merged one by one, since each turn of the joint merging reads the whole word.
LONG_WORD = 500


def _byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the rest from 256 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class MergeTable:
    """The merges of a vocabulary: which two tokens form a third, and how early."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        size = max(vocabulary.values(), default=0) + 1
        self.size = size
        self.rank = np.full(size, -1, dtype=np.int64)
        self.left = np.arange(size, dtype=np.int64)
        self.right = np.arange(size, dtype=np.int64)
        self.wholes = np.array([vocabulary[a + b] for a, b in merges] or [0], dtype=np.int64)
        pairs = np.array([vocabulary[a] * size + vocabulary[b] for a, b in merges] or [-1], dtype=np.int64)
        first, ranks = np.unique(self.wholes, return_index=True)
        if merges:
            self.rank[first] = ranks
            self.left[first], self.right[first] = pairs[ranks] // size, pairs[ranks] % size
        self.pair_ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.pair_ranks]

    def _merge_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * self.size + b
        places = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[places] == keys, self.pair_ranks[places], NEVER)

    def compatible(self, first: np.ndarray, second: np.ndarray, joined: bool = False) -> np.ndarray:
        """Whether no merge crosses the border while ``first`` and ``second`` are built.

        Follows the parts at the border back in time, always taking the later merge apart. Two parts
        merge across it if that comes before the left one merges to its left and not after the right
        one merges to its right. With ``joined``, the merge of the two whole tokens is allowed.
        """
        a, b = first.astype(np.int64), second.astype(np.int64)
        a_until, b_until = np.full(len(a), NEVER), np.full(len(a), NEVER)
        fits = np.ones(len(a), dtype=bool)
        open_ = np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            crossing = self._merge_rank(x, y)
            crosses = (crossing < a_until[open_]) & (crossing <= b_until[open_]) & (crossing < NEVER)
            if joined:
                crosses[:], joined = False, False
            fits[open_[crosses]] = False
            undo_a = self.rank[x] > self.rank[y]
            more = ~crosses & ((self.rank[x] >= 0) | (self.rank[y] >= 0))
            on_a, on_b = open_[more & undo_a], open_[more & ~undo_a]
            a_until[on_a] = self.rank[a[on_a]]
            a[on_a] = self.right[a[on_a]]
            b_until[on_b] = self.rank[b[on_b]]
            b[on_b] = self.left[b[on_b]]
            open_ = open_[more]
        return fits

    def reachable(self) -> np.ndarray:
        """Whether encoding a token's own text gives that token."""
        fits = self.compatible(self.left, self.right, joined=True) | (self.rank < 0)
        while True:
            again = fits & fits[self.left] & fits[self.right]
            if (again == fits).all():
                return fits
            fits = again

    def merge(self, ids: np.ndarray, word_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact encoding of many words at once: ``ids`` are their letters, ``word_of`` their sorted numbers.

        In each turn every word merges its earliest pair wherever it occurs, from the left; overlapping
        occurrences (as in ``aaa``) take turns. Returns the merged ids and their words.
        """
        done = [(ids[:0], word_of[:0])]
        while len(ids):
            starts = np.flatnonzero(np.r_[True, word_of[1:] != word_of[:-1]])
            ranks = np.full(len(ids), NEVER)
            inner = np.flatnonzero(word_of[1:] == word_of[:-1])
            ranks[inner] = self._merge_rank(ids[inner], ids[inner + 1])
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(np.r_[starts, len(ids)]))
            over = best == NEVER
            done.append((ids[over], word_of[over]))
            ids, word_of, ranks, best = ids[~over], word_of[~over], ranks[~over], best[~over]
            hit = ranks == best
            place = np.arange(len(ids))
            run = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], place, 0))
            take = np.flatnonzero(hit & ((place - run) % 2 == 0))
            ids[take] = self.wholes[ranks[take]]
            ids, word_of = np.delete(ids, take + 1), np.delete(word_of, take + 1)
        ids, word_of = np.concatenate([d[0] for d in done]), np.concatenate([d[1] for d in done])
        order = np.argsort(word_of, kind="stable")
        return ids[order], word_of[order]

    @cached_property
    def rank_of(self) -> dict[int, int]:
        """The rank of each pair that merges."""
        return dict(zip(self.pairs[::-1].tolist(), self.pair_ranks[::-1].tolist()))

    def merge_long(self, letters: np.ndarray) -> np.ndarray:
        """Exact encoding of one word, from a queue of its pairs: the earliest merge first, then the leftmost."""
        ranks = self._merge_rank(letters[:-1], letters[1:])
        places = np.flatnonzero(ranks < NEVER)
        queue = sorted(zip(ranks[places].tolist(), places.tolist()))
        ids, wholes, rank_of, size = [*letters.tolist(), -1], self.wholes.tolist(), self.rank_of, self.size
        before, after = list(range(-1, len(letters))), list(range(1, len(letters) + 2))
        while queue:
            rank, i = heappop(queue)
            j = after[i]
            if ids[i] < 0 or ids[j] < 0 or rank_of.get(ids[i] * size + ids[j]) != rank:
                continue  # one of the two has merged with another token
            ids[i], ids[j] = wholes[rank], -1
            after[i] = after[j]
            before[after[j]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and ids[b] >= 0:
                    new = rank_of.get(ids[a] * size + ids[b])
                    if new is not None:
                        heappush(queue, (new, a))
        return np.array([i for i in ids if i >= 0], dtype=np.int64)


class TokenTree:
    """A prefix tree over the bytes of tokens, walked for many places of a text at once."""

    def __init__(self, tokens: dict[bytes, int], last_tokens: dict[bytes, int]):
        """``tokens`` may stand anywhere but at the end of a word, ``last_tokens`` only there."""
        children: dict[int, int] = {}
        ids = {False: {0: -1}, True: {0: -1}}
        for last, named in ((False, tokens), (True, last_tokens)):
            for token, i in named.items():
                node = 0
                for byte in token:
                    node = children.setdefault(node * 256 + byte, len(children) + 1)
                ids[last][node] = i
        self.edges = np.array(sorted(children), dtype=np.int64)
        self.targets = np.array([children[e] for e in self.edges.tolist()], dtype=np.int64)
        self.inner = np.full(len(children) + 1, -1, dtype=np.int64)
        self.last = self.inner.copy()
        for array, found in ((self.inner, ids[False]), (self.last, ids[True])):
            array[list(found)] = list(found.values())

    def longest_match(self, data: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each byte, the longest token that starts there and its length; ``left`` is the rest of the word."""
        token, length = np.full(len(data), -1, dtype=np.int64), np.ones(len(data), dtype=np.int64)
        place, node, depth = np.arange(len(data)), np.zeros(len(data), dtype=np.int64), 0
        while len(place):
            edge = node * 256 + data[place + depth]
            at = np.minimum(np.searchsorted(self.edges, edge), len(self.edges) - 1)
            there = self.edges[at] == edge
            place, node, depth = place[there], self.targets[at[there]], depth + 1
            ends = left[place] == depth
            found = np.where(ends, self.last[node], self.inner[node])
            hit = found >= 0
            token[place[hit]], length[place[hit]] = found[hit], depth
            place, node = place[~ends], node[~ends]
        return token, length


class Encoder:
    """Encodes and decodes texts with a lower-casing BPE vocabulary whose words carry an end mark."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        vocabulary: dict[str, int] = data["model"]["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in data["model"]["merges"]]
        self.table = MergeTable(vocabulary, merges)
        letters = _byte_letters()
        byte_of = {ord(letter): byte for byte, letter in enumerate(letters)}
        inner, last = {}, {}
        for token in compress(vocabulary, self.table.reachable()[list(vocabulary.values())]):
            text = token.removesuffix(WORD_END)
            (last if text != token else inner)[text.translate(byte_of).encode("latin-1")] = vocabulary[token]
        self.tree = TokenTree(inner, last)
        self.letter_ids = np.array([vocabulary[c] for c in letters], dtype=np.int64)
        self.last_letter_ids = np.array([vocabulary[c + WORD_END] for c in letters], dtype=np.int64)
        self.special = {token["content"]: token["id"] for token in data["added_tokens"]}
        self.tokens = {i: token for token, i in (vocabulary | self.special).items()}
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._forget()

    def _forget(self) -> None:
        self.ids_of = {token: np.uint32(i).tobytes() for token, i in self.special.items()}
        self.text_of = {token: token for token in self.special}

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all ``words`` (none empty) and the number of the word each belongs to."""
        data = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.int64)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        ends = np.cumsum(sizes)
        word_of = np.repeat(np.arange(len(words)), sizes)
        token, length = self.tree.longest_match(data, ends[word_of] - np.arange(len(data)))
        starts, place = [], ends - sizes
        while len(place):  # the next token of every word that has one left
            starts.append(place)
            place = (place + length[place])[place + length[place] < ends[word_of[place]]]
        starts = np.sort(np.concatenate([*starts, place]))
        ids, of = token[starts], word_of[starts]
        inner = np.flatnonzero(of[1:] == of[:-1])
        failed = np.zeros(len(words), dtype=bool)
        failed[of[inner[~self.table.compatible(ids[inner], ids[inner + 1])]]] = True
        single = self.letter_ids[data]
        single[ends - 1] = self.last_letter_ids[data[ends - 1]]
        again = (failed & (sizes <= LONG_WORD))[word_of]
        merged, merged_of = self.table.merge(single[again], word_of[again])
        long_words = np.flatnonzero(failed & (sizes > LONG_WORD)).tolist()
        long_ids = [self.table.merge_long(single[ends[w] - sizes[w] : ends[w]]) for w in long_words]
        long_of = np.repeat(np.array(long_words, dtype=np.int64), list(map(len, long_ids)))
        ids, of = np.concatenate([ids[~failed[of]], merged, *long_ids]), np.concatenate([of[~failed[of]], merged_of, long_of])
        order = np.argsort(of, kind="stable")
        return ids[order], of[order]

    def _chunks(self, text: str) -> list[str]:
        """The parts of ``text`` between white space and special tokens, in order."""
        if any(token in text for token in self.special):
            parts = self.specials.split(text)
            return [c for part in parts for c in ([part] if part in self.special else plain_chunks(part))]
        return plain_chunks(text)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, and their decoded text."""
        chunks = [self._chunks(text) for text in texts]
        if len(self.ids_of) > REMEMBERED_CHUNKS:
            self._forget()
        self._remember(list(set(chain.from_iterable(chunks)).difference(self.ids_of)))
        for parts in chunks:
            ids = b"".join(map(self.ids_of.__getitem__, parts))
            yield ids, " ".join(filter(None, map(self.text_of.__getitem__, parts)))

    def _remember(self, chunks: list[str]) -> None:
        words = [[c] if c.isalpha() else self.words.findall(c) for c in chunks]
        if not any(words):
            self.ids_of.update(dict.fromkeys(chunks, b""))
            self.text_of.update(dict.fromkeys(chunks, ""))
            return
        ids, of = self.encode_words([w.encode() for w in chain.from_iterable(words)])
        last_word = np.cumsum([len(w) for w in words])
        ends = np.searchsorted(of, last_word).tolist()
        packed, texts, start = ids.astype("<u4").tobytes(), [self.tokens[i] for i in ids.tolist()], 0
        for chunk, end in zip(chunks, ends):
            self.ids_of[chunk] = packed[4 * start : 4 * end]
            self.text_of[chunk] = " ".join(texts[start:end])
            start = end

    def decode(self, ids: bytes) -> str:
        """The tokens of packed ``ids``, joined by blanks; the end marks show where words end."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def plain_chunks(text: str) -> list[str]:
    """The normalised text, cut at white space."""
    # str.split also cuts at four control characters that are no white space to the vocabulary.
    text = lower(unicodedata.normalize("NFC", text))
    return SPACE.split(text) if CONTROLS.search(text) else text.split()


def lower(text: str) -> str:
    """Lower case letter by letter: a final sigma is treated like any other."""
    return text.lower() if "Σ" not in text else text.replace("Σ", "σ").lower()


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a vocabulary file, loaded once per worker."""
    return Encoder(path)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode and decode the text of every row (null: empty).

    ``vocabulary`` is the path of a tokenizer file that every worker can open. Returns doc_id, ids
    (little-endian 32-bit integers as binary) and decoded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(vocabulary)
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch.slice(start, 500)
                ids, texts = zip(*coder.encode([t or "" for t in part["text"].to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(ids, pa.binary()), pa.array(texts, pa.string())], ["doc_id", "ids", "decoded"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids binary, decoded string")


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_tokens and the SHA-256 of each document's ids and of its decoded text."""
    return encode_documents(docs, vocabulary).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def vocabulary_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    return token_digests(read_corpus(spark, tables_dir, "documents"), vocabulary_path())
