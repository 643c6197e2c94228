"""Collocations against a direct count, on random texts made up for this test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from bugsift.llm.collocations import Trie, collocations


def direct(rows, min_count, top):
    """(lang, rank) -> (phrase, a, l, r, n, score), counting every phrase in memory."""
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", lowered):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in range(1, 5):
                counts[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    result = {}
    for lang, f in counts.items():
        candidates = [p for p in f if len(p) > 1 and f[p] >= min_count]
        kept = []
        for p in candidates:
            within = [q for q in candidates if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if not any(100 * f[q] >= 80 * f[p] for q in within):
                cuts = [(2_000_000 * f[p] // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                kept.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, total[lang], -score)
    return result


def test_equals_a_direct_count(spark):
    rng = random.Random(3)
    words = ["New", "york", "CITY", "été", "a", "b", "c", "a", "a", "\n", ". ", ", ", "\t", "of the", "x y"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choice(words) for _ in range(rng.randint(0, 60)))) for _ in range(120)]
    rows += [("en", None), ("de", ""), ("en", "in the city of new york. " * 9), ("en", "in the city of new york"), ("en", "in the city of new york")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(3)
    found = collocations(docs, min_count=5, top=40).collect()
    assert {(r["lang"], r["rank"]): tuple(r)[2:] for r in found} == direct(rows, 5, 40)
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("text is null")).count() == 0


def test_parts_of_a_text_give_the_candidates_of_the_whole():
    trie = Trie()
    trie.add_level(np.array([0, 1, 2]), np.array([1, 2, 0]))
    words = np.random.default_rng(1).integers(-1, 4, 5000)
    parts = [trie.extensions(words[i : i + 100 + 2]) for i in range(0, len(words), 100)]
    assert np.array_equal(np.concatenate(parts), trie.extensions(words))
