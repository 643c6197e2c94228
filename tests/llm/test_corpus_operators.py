"""Corpus operators against plain Python versions on small rows made up for these tests."""

import hashlib
import random
import re
from collections import Counter
from itertools import combinations
from math import log10
from zlib import crc32

import numpy as np
import pytest

from bugsift.llm import (
    bpe, exact_dedup, language_model, license_scan, line_dedup, near_duplicates, quality_rules, secret_scan, source_mix, url_filter,
)
from bugsift.llm.components import components

SCHEMA = "doc_id long, text string, source string, pass string, n_words string"
SPACE = r"[\x20\x09-\x0D]+"


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with exact and near copies, repeated rows, nulls, odd white space and clashing column names."""
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice(["ab", "the", "of", "Zoé", "x" * rng.randint(1, 9)]) + rng.choice(" \n\t ") for _ in range(n))
    rows = [(i, text(rng.randint(0, 90)), f"s{i % 3}") for i in range(60)]
    base = [f"w{k}" for k in range(200)]
    for i in range(60, 80):
        copy = list(base)
        for k in rng.sample(range(200), rng.randint(0, 9)):
            copy[k] = f"new{i}"
        rows.append((i, " ".join(copy), "s0"))
    rows += [(80, rows[3][1] + "\n", "s1"), (81, None, None), (82, "", "s1"), (83, " \n", None), (84, "long " * 30_000, "s2")]
    return spark.createDataFrame([(*r, "p", None) for r in rows], SCHEMA).cache()


@pytest.fixture(scope="module")
def texts(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


ROW_OPERATORS = [
    line_dedup.remove_repeated_chunks, license_scan.scan_licenses, language_model.score_documents, secret_scan.scan_secrets,
    quality_rules.rule_ledger, near_duplicates.near_duplicate_components, exact_dedup.keep_one, source_mix.mix_sources,
    source_mix.repeat_to_weights, quality_rules.keep_good, near_duplicates.keep_one_of_each,
]


@pytest.mark.parametrize("operator", ROW_OPERATORS, ids=lambda f: f.__name__)
def test_null_and_empty_tables(spark, operator):
    rows = spark.createDataFrame([(None, None, None, None, None), (1, "a b", "s", "p", "q"), (1, "a b", "s", "p", "q")], SCHEMA)
    assert operator(rows).count() <= 3
    assert operator(rows.limit(0)).count() == 0


def test_quality_measurements(docs, texts):
    for row in quality_rules.rule_ledger(docs).collect():
        text = texts[row["doc_id"]]
        found = words(text)
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i in range(len(found) - 2) if windows[tuple(found[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if words(line)]
        measured = (row["n_words"], row["word_chars"], row["n_dup_lines"], row["n_repeat_words"])
        assert measured == (len(found), sum(map(len, found)), len(lines) - len(set(lines)), len(repeated))


def test_ablations_count_single_failures(docs):
    ledger = quality_rules.rule_ledger(docs)
    failures = [r["failures"] & quality_rules.BASE_POLICY.mask for r in ledger.collect()]
    result = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality_rules.ablations(ledger, quality_rules.BASE_POLICY).collect()}
    assert result["few_words"] == (sum(f & 1 for f in failures), failures.count(1))


def test_exact_copies(docs, texts):
    groups = {}
    for i, text in texts.items():
        groups.setdefault(re.sub(SPACE, "", text), []).append((-len(text), i))
    index = exact_dedup.new_index(docs.sparkSession)
    for row in exact_dedup.deduplicate(exact_dedup.digests(docs), index).collect():
        same = groups[re.sub(SPACE, "", texts[row["doc_id"]])]
        assert (row["keep_id"], row["group_size"]) == (min(same)[1], len(same))
    later = docs.selectExpr("doc_id + 1000 as doc_id", "text")
    assert {r["kept"] for r in exact_dedup.deduplicate(exact_dedup.digests(later), index).collect()} == {False}


def test_near_copies(docs, texts):
    sets = {i: set(tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))) if (w := t.lower().split()) else set() for i, t in texts.items()}
    component = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((component[a], component[b]))
            component = {i: low if c == high else c for i, c in component.items()}
    result = near_duplicates.near_duplicate_components(docs).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in result} == {i: (len(sets[i]), component[i]) for i in texts}


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51)], "a long, b long")
    found = {r["node"]: r["component"] for r in components(links).collect()}
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_mixture_keeps_all_and_meets_budgets(docs, texts):
    rows = source_mix.mix_sources(docs, block_tokens=100).collect()
    assert {r["doc_id"] for r in rows if r["pass"] == 0} == set(texts)
    assert max(Counter(r["doc_id"] for r in rows).values()) <= 2
    assert source_mix.repeat_to_weights(docs, block_tokens=100).count() == len(rows)


def test_encoding_equals_the_tokenizers_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = bpe.vocabulary_path()
    library = tokenizers.Tokenizer.from_file(path)
    rng = random.Random(1)
    texts = ["", " ", "It's ΣΑΣ İx <|endoftext|>a ½ 漢字 \x85 \x1c don't", "a" * 500]
    texts += ["".join(rng.choice("abinthero .é'1") for _ in range(200)) for _ in range(200)]
    texts += ["".join(rng.choices("abcdefghinorstu", k=k)) for k in (600, 5_000, 200_000)]
    for text, (ids, decoded) in zip(texts, bpe.encoder(path).encode(texts)):
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == expected
        assert decoded == library.decode(expected, skip_special_tokens=False)


def test_token_digests(docs, texts):
    row = bpe.token_digests(docs, bpe.vocabulary_path()).where("doc_id = 81").first()
    assert (row["n_tokens"], row["ids_sha256"]) == (0, hashlib.sha256(b"").hexdigest())


def test_language_model(docs, texts):
    held_out = {i for i in texts if crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, t in texts.items() if i not in held_out for w in [*words(t.lower()), "\n"])
    total = sum(counts.values())
    for row in language_model.score_documents(docs).collect():
        tokens = [*words(texts[row["doc_id"]].lower()), "\n"]
        base = sum(log10((counts[w] + 1) / (total + len(counts) + 1)) for w in tokens)
        assert row["base_score"] == pytest.approx(base) and row["n_known"] == sum(w in counts for w in tokens)
        assert row["score"] < 0 and row["held_out"] == (row["doc_id"] in held_out)


def test_scores_do_not_depend_on_the_blocks(spark, monkeypatch):
    """Pairs are counted over all blocks: the score lies within the bounds that plain counts give."""
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=rng.randint(0, 40)))) for i in range(80)]
    held_out = {i for i, _ in rows if crc32(str(i).encode()) % 7 == 2}
    tokens = {i: [*t.encode().split(), language_model.END] for i, t in rows}
    seen = Counter(w for i, ts in tokens.items() if i not in held_out for w in ts)
    pairs = Counter(p for i, ts in tokens.items() if i not in held_out for p in zip([language_model.END, *ts], ts))
    monkeypatch.setattr(language_model, "BLOCK", 300)
    scored = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(scored) == len(rows)
    wider, n_all, kinds = language_model.WIDER, sum(seen.values()), len(seen)
    for row in scored:
        low = high = 0.0
        for before, word in zip([language_model.END, *tokens[row["doc_id"]]], tokens[row["doc_id"]]):
            for chance, bound in ((0.0, "low"), (1.0, "high")):  # a word's spelling has a chance between these
                alone = (seen[word] + kinds * chance) / (n_all + kinds)
                log = log10((pairs[before, word] + wider * alone) / (seen[before] + wider))
                low, high = (low + log, high) if bound == "low" else (low, high + log)
        assert low - 1e-6 <= row["score"] <= high + 1e-6


def test_automaton_is_a_probability():
    texts = [b"the cat sat on the mat".split(), b"the dog".split()]
    grams, times = language_model.count_grams(*language_model.padded(texts))
    follows = Counter()
    for gram, n in zip(grams.tolist(), times.tolist()):
        for size in range(language_model.CONTEXT + 1):
            follows[size, (gram >> 8) & ((1 << 8 * size) - 1), gram & 255] += n
    automaton = language_model.Automaton([(*key, n) for key, n in follows.items()])
    assert np.allclose((10.0 ** automaton.log).sum(axis=1), 1, atol=1e-4)
    assert automaton.score(texts * 400)[::2] == pytest.approx([automaton.score(texts)[0]] * 400, rel=1e-4)


def test_license_phrases_and_templates(spark):
    rows = [(1, "x Released under the MIT License."), (2, "Licensed under CC BY-NC 4.0"), (3, "admit license"), (4, "A general PUBLIC license, mit-license")]
    result = {r[0]: tuple(r[1:8]) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert result[1] == (6, 1, 4, 4, "mit", "mit", 1.0) and result[2][4:6] == ("", "cc-by-nc")
    assert result[3][1:6] == (0, None, None, "", "") and result[4][:6] == (6, 2, 1, 4, "gpl,mit", "gpl,mit")


def test_url_rules(spark):
    urls = ["http://WWW.Example.com/en/a?b", "http://b.example.com/en/", "x://a.net/es", "x://a.net/es/", "http://a.com", "nope", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    result = [(r["rule"], r["verdict"]) for r in url_filter.filter_urls(pages).orderBy("page_id").collect()]
    expected = [("www.example.com/en/", "allow"), ("example.com/en/", "block"), (None, "allow"), ("net/es/", "block")]
    assert result == [*expected, (None, "allow"), (None, "allow"), (None, "allow")]


def test_shared_passages_are_cut_once(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    rows = [(1, f"one\n{passage}\nend"), (2, f"{passage}\nother"), (3, "one\nend")]
    result = {r["doc_id"]: r for r in line_dedup.remove_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [result[i]["text"] for i in (1, 2, 3)] == [rows[0][1], "other", "one\nend"]
    assert result[2]["copied_from"] == [1]


def test_secrets_are_told_from_long_words(spark):
    """Credentials here are random and made up for the test."""
    rng = random.Random(2)
    rows = []
    for i in range(200):
        value = "".join(rng.choice("0123456789abcdef") for _ in range(40))
        rows.append((i, f'settings token = "{value}" end' if i % 2 else "an extraordinarilylongword here", "app"))
    result = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(len(r["secrets"]) == r["doc_id"] % 2 for r in result)


def test_secrets_by_their_value_and_name(spark):
    # Made-up credentials, placeholders and other random values.
    draw = random.Random(3)

    def value(n: int) -> str:
        return "".join(draw.choices("abcdefghijklmnopqrstuvwxyz0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", k=n))

    def digest() -> str:
        return "".join(draw.choices("0123456789abcdef", k=40))

    kinds = {
        "quoted": (lambda: f'token = "{value(40)}"', True),
        "unquoted": (lambda: f"export API_KEY={value(32)}", True),
        "member": (lambda: f'{{"clientSecret": "{digest()}"}}', True),
        "short": (lambda: f"password: {value(12)}", True),
        "long name": (lambda: f"MY_SERVICE_ACCOUNT_SECRET_KEY={value(24)}", True),
        "placeholder": (lambda: 'api_key = "your_api_key_goes_here"', False),
        "filler": (lambda: "API_KEY=" + "x" * draw.randint(16, 40), False),
        "digest": (lambda: f"see commit {digest()} for more", False),
        "number": (lambda: f"call {draw.randrange(10**15, 10**16)} now", False),
    }
    rows = [(f"{kind} {i}", make(), None) for kind, (make, _) in kinds.items() for i in range(100)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, "doc_id string, text string, source string")).collect()
    texts = {doc_id: text for doc_id, text, _ in rows}
    hits = Counter(r["doc_id"].rsplit(" ", 1)[0] for r in found if r["secrets"])
    for kind, (_, secret) in kinds.items():
        assert hits[kind] >= 97 if secret else hits[kind] <= 3, (kind, hits)
    for r in found:
        if r["doc_id"].startswith(("unquoted", "long name")) and r["secrets"]:
            assert [texts[r["doc_id"]][s["start"] : s["end"]] for s in r["secrets"]] == [texts[r["doc_id"]].split("=")[1]]
