"""Finding licence notices by an exact set-similarity join with templates.

A text block matches a template if it holds at least a given share of the template's distinct
words, and those that tell licences apart in any case. Blocks are the lines and, since notices are often
wrapped, all stretches of words about as long as the template, over line ends. The words of templates are ordered by how many documents use them, rarest first. A
block can only match if it has one of a template's first words in this order (prefix filter), enough
words at all (length filter), and enough words left from the first shared one on (positional filter);
the few pairs that remain are compared in full. A text is compared as one block first, since none of
its blocks can match if it doesn't. No matching pair is lost.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import read_corpus

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")

# Opening sentences of common licence notices.
TEMPLATES = (
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it under the terms of the GNU General Public License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
)
PHRASES = (
    ("mit", (b"mit", b"license")),
    ("apache", (b"apache", b"license")),
    ("gpl", (b"general", b"public", b"license")),
)
THRESHOLD = 0.8
# Words that tell licences apart: a block needs those of a template, however many others it holds.
TELLING = frozenset({b"apache", b"mit", b"general", b"nc"})


def words_in(text: str) -> list[bytes]:
    """The words of ``text`` in UTF-8, A-Z lower-cased: letters, digits and all non-ASCII characters."""
    return WORD.findall(text.encode().lower())


class TemplateIndex:
    """Templates under the words of their prefixes."""

    def __init__(self, templates, frequencies: dict[bytes, int], threshold: float = THRESHOLD):
        self.sets = [(label, frozenset(words_in(text))) for label, text in templates]
        self.room = [math.ceil(len(words_in(text)) / threshold) for _, text in templates]
        words = {w for _, words in self.sets for w in words}
        self.order = {w: i for i, w in enumerate(sorted(words, key=lambda w: (frequencies.get(w, 0), w)))}
        self.prefixes: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = [math.ceil(threshold * len(words) - 1e-9) for _, words in self.sets]
        for i, (_, words) in enumerate(self.sets):
            ordered = sorted(words, key=self.order.__getitem__)
            for place, word in enumerate(ordered[: len(ordered) - self.needed[i] + 1]):
                self.prefixes[word].append((i, place))

    def match(self, block: set[bytes]) -> dict[int, float]:
        """The templates that the words of ``block`` match, with the share held of each."""
        known = sorted(block & self.order.keys(), key=self.order.__getitem__)
        found: dict[int, float] = {}
        tried = set()
        for block_place, word in enumerate(known):
            for i, place in self.prefixes.get(word, ()):
                words = self.sets[i][1]
                left = min(len(words) - place, len(known) - block_place)
                if i in tried or len(block) < self.needed[i]:
                    continue
                tried.add(i)
                if left >= self.needed[i] and words & TELLING <= block and len(shared := words.intersection(known)) >= self.needed[i]:
                    found[i] = len(shared) / len(words)
        return found

    def match_stretches(self, i: int, words: list[bytes]) -> float:
        """The largest share of template ``i`` that a stretch of ``words`` holds, 0 if none matches."""
        template = self.sets[i][1]
        places = [place for place, word in enumerate(words) if word in template]
        held: Counter[bytes] = Counter()
        first = most = 0
        for place in places:
            held[words[place]] += 1
            while place - places[first] >= self.room[i]:
                held[words[places[first]]] -= 1
                first += 1
            kinds = {word for word, n in held.items() if n}
            if len(kinds) >= self.needed[i] and template & TELLING <= kinds:
                most = max(most, len(kinds))
        return most / len(template)

    def labels(self, text: str, words: list[bytes]) -> dict[str, float]:
        """The labels whose templates a block of ``text`` matches, with the largest share held."""
        found: dict[str, float] = {}
        if possible := self.match(set(words)):
            shares = [(i, self.match_stretches(i, words)) for i in possible]
            for i, share in chain(shares, *(self.match(set(words_in(line))).items() for line in text.split("\n"))):
                if share:
                    label = self.sets[i][0]
                    found[label] = max(found.get(label, 0.0), share)
        return found


def word_frequencies(docs: DataFrame, words: frozenset[bytes]) -> dict[bytes, int]:
    """How many texts hold each of ``words``. The result has one entry per word at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(words.intersection(words_in(text.as_py() or "")))
        yield pa.RecordBatch.from_pydict({"word": pa.array(total.keys(), pa.binary()), "n": pa.array(total.values(), pa.int64())})

    counts = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(row["word"]): row["n"] for row in counts.collect()}


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Where the words of a phrase stand one after the other: (place of the first, label)."""
    places = []
    for end, word in enumerate(words):
        if word == b"license":
            for label, phrase in PHRASES:
                start = end + 1 - len(phrase)
                if start >= 0 and tuple(words[start : end + 1]) == phrase:
                    places.append((start, label))
    return places


def scan_licenses(docs: DataFrame, templates=TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """Licences named in each row's whole text (null: empty).

    Returns doc_id, n_words, n_base, first_word and last_word (number of named-licence phrases and
    the smallest and largest place of one, null without any), base_labels (from phrases), labels (also
    from templates), both sorted and comma-joined, and score (the largest share of a template
    held by a block; 1 for a phrase).
    """
    universe = frozenset(w for _, text in templates for w in words_in(text))
    index = TemplateIndex(templates, word_frequencies(docs, universe), threshold)
    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    names = [f.split()[0] for f in fields.split(", ")]

    def scan_text(text: str) -> tuple:
        words = words_in(text)
        found = index.labels(text, words)
        places = phrase_places(words) if b"license" in words else []
        base = {label for _, label in places}
        starts = [start for start, _ in places]
        return (
            len(words), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted(base)), ",".join(sorted(base | found.keys())), 1.0 if base else max(found.values(), default=0.0),
        )

    types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(zip(*(scan_text(t.as_py() or "") for t in batch["text"]))) or [()] * len(types)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *arrays], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, {fields}")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence notices of every document."""
    return scan_licenses(read_corpus(spark, tables_dir, "documents"))
