"""Spelling variants against a comparison of all words, on texts made up for this test."""

import random
import re
import zlib
from collections import Counter

from bugsift.llm.spelling_variants import spelling_variants


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def direct(rows):
    n = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            code = zlib.crc32(f"{doc_id}:{run}".encode())
            if code % 31 == 0:
                run = run[: code % len(run)] + run[code % len(run) + 1 :]
            n[run] += 1
    n = {w: k for w, k in n.items() if len(w) >= 7 and k >= 2}
    near = {w: [v for v in n if one_edit(v, w)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= 10 * n[w] else None
    result = {}
    for w in n:
        root = w
        while form[root]:
            root = form[root]
        result[w] = (form[w], root, n[w], len(near[w]), form[w] and n[form[w]])
    return result


def test_equals_a_comparison_of_all_words(spark):
    rng = random.Random(11)
    roots = ["aaaaaaaa", "abababab", "Überraschung", "correction", "éééaaaé", "corrections"]
    rows = []
    for i in range(150):
        words = []
        for _ in range(40):
            word = rng.choice(roots[: rng.randint(1, 6)])
            for _ in range(rng.choice([0, 0, 0, 0, 0, 1, 2])):
                at = rng.randint(0, len(word))
                word = word[:at] + rng.choice(["", "a", "b", "é"]) + word[at + rng.randint(0, 1) :]
            words.append(word)
        rows.append((i, rng.choice([" ", "-", "\n"]).join(words)))
    rows += [(900, None), (901, ""), (902, "correktion " * 3), (903, "x" * 50_000 + " short")]
    # A chain of forms, each ten times as frequent as the one before.
    rows += [(1000 + i, " ".join(["chainword"] * 15 + ["chainwerd"])) for i in range(40)] + [(2000, "chaanwerd chaanwerd " + "qqqqqqqq " * 3)]
    docs = spark.createDataFrame([(*r, "w", 5) for r in rows], "doc_id long, text string, word string, n int").repartition(3)
    found = {r["word"]: tuple(r)[1:] for r in spelling_variants(docs).collect()}
    assert found == direct(rows)
    assert found["chaanwerd"][1] == "chainword"
    assert spelling_variants(docs.limit(0)).count() == 0
