"""URL rules looked up in a sorted array of 64-bit digests.

Each rule (host, path, verdict) is stored under its text ``host + path``. The file that workers map
into memory holds the sorted xxhash64 digests, then the full texts. For a URL, every host suffix and
path prefix that has the shape of some rule is looked up by binary search over a whole batch, and
a hit counts only if the stored text is the same, so a digest collision can't decide.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import read_corpus

ALLOW, BLOCK = "allow", "block"
SITE_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)
# A rule list is sent to every executor, so its size is checked against this bound.
MAX_LIST_BYTES = 512 * 2**20


def _digests(texts: Iterable[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(t) for t in texts), dtype=np.uint64)


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The digest array of ``rules`` as bytes: count, digests, text ends, verdicts, texts.

    Of rules with the same host and path, a blocking one wins.
    """
    verdicts: dict[bytes, bool] = {}
    for host, path, verdict in rules:
        key = (host + path).encode()
        verdicts[key] = verdicts.get(key, False) or verdict == BLOCK
    texts = list(verdicts)
    digests = _digests(texts)
    order = np.argsort(digests, kind="stable")
    texts = [texts[i] for i in order]
    ends = np.cumsum([len(t) for t in texts], dtype=np.uint64)
    blocks = np.array([verdicts[t] for t in texts], dtype=np.uint8)
    packed = b"".join(
        [np.uint64(len(texts)).tobytes(), digests[order].tobytes(), ends.tobytes(), blocks.tobytes(), *texts]
    )
    if len(packed) > MAX_LIST_BYTES:
        raise ValueError(f"the rule list takes {len(packed)} bytes; at most {MAX_LIST_BYTES} can be sent to workers")
    return packed


class DigestArray:
    """A packed rule list, mapped into memory from an unnamed temporary file."""

    def __init__(self, packed: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(packed)
            file.flush()
            data = np.memmap(file, dtype=np.uint8, mode="r")
        n = int(data[:8].view(np.uint64)[0])
        self.digests = data[8 : 8 + 8 * n].view(np.uint64)
        self.ends = data[8 + 8 * n : 8 + 16 * n].view(np.uint64)
        self.blocks = data[8 + 16 * n : 8 + 17 * n]
        self.texts = data[8 + 17 * n :]

    def find(self, texts: list[bytes]) -> np.ndarray:
        """The place of each text in the array, or -1."""
        found = np.full(len(texts), -1, dtype=np.int64)
        wanted = _digests(texts)
        places = np.searchsorted(self.digests, wanted)
        inside = np.flatnonzero(places < len(self.digests))
        for i in inside[self.digests[places[inside]] == wanted[inside]]:
            place = int(places[i])
            while place < len(self.digests) and self.digests[place] == wanted[i]:
                start = int(self.ends[place - 1]) if place else 0
                if self.texts[start : int(self.ends[place])].tobytes() == texts[i]:
                    found[i] = place
                    break
                place += 1
        return found


def _shapes(rules: Iterable[tuple[str, str, str]]) -> list[tuple[int, int]]:
    """The distinct (host labels, path characters) of the rules."""
    return sorted({(host.count(".") + 1, len(path)) for host, path, _ in rules})


def match_rules(hosts: list[str], paths: list[str], array: DigestArray, shapes: list[tuple[int, int]]):
    """For each URL the longest fitting rule (None without one) and whether it blocks."""
    rules: list[str | None] = [None] * len(hosts)
    blocked = np.zeros(len(hosts), dtype=bool)
    labels = [host.split(".") for host in hosts]
    for depth, length in shapes:
        rows = [i for i in range(len(hosts)) if len(labels[i]) >= depth and len(paths[i]) >= length]
        texts = [".".join(labels[i][-depth:]) + paths[i][:length] for i in rows]
        places = array.find([t.encode() for t in texts])
        for k in np.flatnonzero(places >= 0):
            i, text = rows[k], texts[k]
            if rules[i] is None or len(text) > len(rules[i]):
                rules[i], blocked[i] = text, bool(array.blocks[places[k]])
    return rules, blocked


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or end, A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame, rules: Iterable[tuple[str, str, str]] = SITE_RULES, otherwise: str = ALLOW
) -> DataFrame:
    """Judge the ``url`` of every row: page_id, host, path, rule, verdict.

    A rule fits its host and all subdomains if the path starts with the rule's path; the longest
    wins. ``rule`` is its host and path, null if none fits; the verdict is then ``otherwise``. A null url or
    one without ``://`` has an empty host and path and fits no rule.
    """
    rules = list(rules)
    packed, shapes = pages.sparkSession.sparkContext.broadcast(pack_rules(rules)), _shapes(rules)

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        array = DigestArray(packed.value)
        for batch in batches:
            names, blocked = match_rules(batch["host"].tolist(), batch["path"].tolist(), array, shapes)
            verdicts = [otherwise if n is None else BLOCK if b else ALLOW for n, b in zip(names, blocked)]
            yield batch.assign(rule=pd.Series(names, dtype=object, index=batch.index), verdict=verdicts)

    # Ids travel as text, since pandas turns a long column with nulls into floats.
    parts = pages.select(F.col("page_id").cast("string"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    judged = parts.mapInPandas(judge, "page_id string, host string, path string, rule string, verdict string")
    return judged.withColumn("page_id", F.col("page_id").cast(pages.schema["page_id"].dataType))


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every crawled page by the site rules."""
    return filter_urls(read_corpus(spark, tables_dir, "pages"))
