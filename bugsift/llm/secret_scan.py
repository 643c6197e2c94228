"""Finding secrets in texts, with a random forest that removes false findings.

Every long run of key characters is a candidate, and so is a shorter one that something is set to. A forest trained on
labelled findings judges it by its length, the transitions between kinds of characters, how much of it dictionary words
cover, the path of its text and the words beside it.

Without reviewed findings, it learns from generated ones. Their labels say how a value was made: drawn at random as the value of a
credential, or a placeholder, digest, number or name. The forest sees only the features.
"""

from __future__ import annotations

import random
import re
import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import read_corpus, written

# Runs of at least 16 key characters, or of 6 after "=" or ":"; "=" belongs to a run only as padding at its end.
CANDIDATE = re.compile(
    r"""(?<=[=:])[ \t]{0,3}["']?(?P<set>[A-Za-z0-9_+/-]{6,}(?:={1,2}(?![\w+/=-]))?)|(?P<long>[A-Za-z0-9_+/-]{16,}(?:==(?![\w+/=-])|=(?![ \t]*["'\w+/=-]))?)"""
)
WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Names that often stand before a secret.
SECRET_NAMES = frozenset({"token", "key", "apikey", "secret", "password", "passwd", "pwd", "credential", "auth", "bearer"})
# Names that often stand before other values that look random.
OTHER_NAMES = frozenset({"sha", "md", "hash", "digest", "checksum", "commit", "revision", "id", "uuid", "guid", "etag", "card", "phone"})
# Words of placeholders, which ordinary texts may lack.
PLACEHOLDER_WORDS = frozenset(
    {"your", "api", "key", "token", "secret", "password", "here", "goes", "insert", "replace", "change", "with", "example", "sample",
     "dummy", "test", "placeholder", "value", "enter", "access", "the", "this", "xxx"}
)
# Parts of paths that hold examples rather than secrets in use.
EXAMPLE_PATHS = re.compile(r"test|example|sample|fixture|mock|doc", re.IGNORECASE)
FEATURES = ("length", "switches", "digits", "distinct", "longest_letters", "coverage", "example_path", "named", "other_name", "assigned", "quoted")
# A word counts as known if it makes up this share of all words, so at most 100,000 do. One seen once may itself be a secret.
DICTIONARY_SHARE = 1e-5
# The forest is fitted on a sample of about so many labelled findings.
TRAINING_ROWS = 10_000


def coverage(value: str, dictionary: frozenset[str]) -> float:
    """The share of the characters of ``value`` that known words of three to twelve letters cover, from the left."""
    text, place, covered = value.lower(), 0, 0
    while place < len(text):
        step = next((n for n in range(12, 2, -1) if text[place : place + n] in dictionary), 0)
        covered, place = covered + step, place + max(step, 1)
    return covered / max(1, len(text))


def _kind(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3


def describe(value: str, before: str, after: str, path: str, dictionary: frozenset[str]) -> tuple[float, ...]:
    """The ``FEATURES`` of a candidate between the texts ``before`` and ``after``."""
    kinds = [_kind(c) for c in value]
    names = [name.lower() for name in WORD.findall(before)[-2:]]
    return (
        float(len(value)),
        sum(a != b for a, b in zip(kinds, kinds[1:])) / max(1, len(value) - 1),
        kinds.count(0) / len(value),
        len(set(value)) / len(value),
        float(max(map(len, WORD.findall(value)), default=0)),
        coverage(value, dictionary),
        float(bool(EXAMPLE_PATHS.search(path))),
        float(not SECRET_NAMES.isdisjoint(names)),
        float(not OTHER_NAMES.isdisjoint(names)),
        float(before.rstrip(" \"'").endswith(("=", ":"))),
        float(before[-1:] in "\"'" and before[-1:] == after[:1] != ""),
    )


def known_words(docs: DataFrame) -> frozenset[str]:
    """The frequent words of three to twelve letters in the texts of ``docs``, A-Z lower-cased."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = Counter(w for t in batch["text"] for w in (t.as_py() or "").lower().split())
            yield pa.RecordBatch.from_pydict({"word": pa.array(words.keys(), pa.string()), "n": pa.array(words.values(), pa.int64())})

    counts = written(docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.where((F.col("n") >= max(2, DICTIONARY_SHARE * total)) & F.col("word").rlike("^[a-z]{3,12}$"))
    return PLACEHOLDER_WORDS | {row["word"] for row in frequent.select("word").collect()}


def find_candidates(docs: DataFrame, dictionary: frozenset[str], path: str = "source") -> DataFrame:
    """All candidates of each row's whole text: doc_id, start, end and their features.

    ``start`` and ``end`` are characters from 0. A null text has none; a null path is empty.
    """
    known = docs.sparkSession.sparkContext.broadcast(dictionary)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, at = [], []
            for i, (text, where) in enumerate(zip(batch["text"], batch["path"])):
                text, where = text.as_py() or "", where.as_py() or ""
                for m in CANDIDATE.finditer(text):
                    s, e = m.span(m.lastgroup)
                    at.append(i)
                    rows.append((s, e, *describe(m.group(), text[max(0, s - 40) : s], text[e : e + 1], where, known.value)))
            columns = list(zip(*rows)) or [()] * (2 + len(FEATURES))
            types = [pa.int64()] * 2 + [pa.float64()] * len(FEATURES)
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(at, pa.int64())), *arrays], ["doc_id", "start", "end", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, start long, end long, " + ", ".join(f"{f} double" for f in FEATURES)
    return docs.select("doc_id", "text", F.col(path).cast("string").alias("path")).mapInArrow(find, schema)


def train_forest(findings: DataFrame, rows: int = TRAINING_ROWS, seed: int = 7) -> RandomForestClassificationModel:
    """Fit a forest on rows with the ``FEATURES`` and a ``label`` (1: a secret).

    Uses a sample of about ``rows`` findings, half of each label where there are enough.
    """
    sizes = {r["label"]: r["count"] for r in findings.groupBy("label").count().collect()}
    sample = findings.sampleBy("label", {label: min(1.0, rows / 2 / n) for label, n in sizes.items()}, seed)
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(sample)
    return RandomForestClassifier(numTrees=30, maxDepth=10, seed=seed).fit(inputs)


def judge(candidates: DataFrame, forest: RandomForestClassificationModel) -> DataFrame:
    """``candidates`` with ``chance``, the forest's probability that each is a secret."""
    inputs = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates)
    return forest.transform(inputs).withColumn("chance", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction"
    )


def generated_findings(rows: int, dictionary: frozenset[str], seed: int = 7) -> list[tuple[float, ...]]:
    """``rows`` made-up findings: their ``FEATURES`` and label, which is 1 for a random value set as a credential.

    The others are placeholders, names and numbers in any place, and random values named as something else or by nothing.
    """
    draw = random.Random(seed)
    words = sorted(PLACEHOLDER_WORDS) + sorted(dictionary)[:: 1 + len(dictionary) // 1000]
    alphabets = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")
    credentials = ("token", "TOKEN", "api_key", "API_KEY", "apiKey", "client_secret", "password", "auth_token", "SECRET_KEY", "db.passwd")
    others = ("sha1", "commit", "checksum", "md5", "id", "request_uuid", "etag", "hash", "revision", "card")
    plain = ("see", "name", "file", "text", "value", "in", "the", "title")
    settings = ("{} = \"", "{}=", "{}: ", "\"{}\": \"", "{}='", "export {}=", "{}:\"")

    def random_value() -> str:
        return "".join(draw.choices(draw.choice(alphabets), k=draw.choice((10, 12, 14, 16, 20, 24, 32, 40, 48, 64))))

    def harmless_value() -> str:
        joined = draw.choice(("_", "-", "", "/")).join(draw.choices(words, k=draw.randint(2, 6)))
        number = "".join(draw.choices("0123456789", k=draw.randint(8, 20)))
        return draw.choice((joined, joined.upper(), joined.title(), number, draw.choice("xX0*a") * draw.randint(8, 40), joined + number[:3]))

    findings = []
    for i in range(rows):
        setting, place = draw.choice(settings), draw.choice(("", "", "src/app", "docs/example", "web"))
        if i % 2:
            value, before, label = random_value(), setting.format(draw.choice(credentials)), 1.0
        elif i % 4:
            value, before, label = harmless_value(), setting.format(draw.choice(credentials + others + plain)), 0.0
        else:
            value = draw.choice((random_value(), str(uuid.UUID(int=draw.getrandbits(128)))))
            before, label = draw.choice((setting, "{} ")).format(draw.choice(others + plain)), 0.0
        after = before[-1] if before[-1] in "\"'" else draw.choice(" \n.")
        before = " ".join(draw.choices(words, k=3)) + " " + before
        findings.append((*describe(value, before[-40:], after, place, dictionary), label))
    return findings


def scan_secrets(docs: DataFrame, findings: DataFrame | None = None, path: str = "source", chance: float = 0.5) -> DataFrame:
    """The secrets of each row of ``docs``: doc_id, n_candidates, secrets (start, end, chance).

    ``findings`` are reviewed findings with the ``FEATURES`` and a ``label``, which must take both values; without them the forest learns from
    ``generated_findings``. A row without candidates or with a null text has an empty list. Rows with the same id are
    reported as one.
    """
    dictionary = known_words(docs)
    found = find_candidates(docs, dictionary, path)
    if findings is None:
        schema = ", ".join(f"{name} double" for name in (*FEATURES, "label"))
        findings = docs.sparkSession.createDataFrame(generated_findings(TRAINING_ROWS, dictionary), schema)
    judged = judge(found, train_forest(findings))
    is_secret = F.col("chance") >= chance
    per_doc = judged.groupBy("doc_id").agg(
        F.count("*").alias("n_candidates"),
        F.sort_array(F.collect_list(F.when(is_secret, F.struct("start", "end", "chance")))).alias("secrets"),
    )
    ids = docs.select("doc_id").distinct()
    none = F.expr("cast(array() as array<struct<start: long, end: long, chance: double>>)")
    return ids.join(per_doc, ids["doc_id"].eqNullSafe(per_doc["doc_id"]), "left").select(
        ids["doc_id"], F.coalesce("n_candidates", F.lit(0)).alias("n_candidates"), F.coalesce("secrets", none).alias("secrets")
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The secrets that each document contains."""
    return scan_secrets(read_corpus(spark, tables_dir, "documents"))
