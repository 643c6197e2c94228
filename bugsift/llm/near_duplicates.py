"""Near duplicates by a grouped prefix join on five-word shingles.

Two texts link if the Jaccard similarity of their shingle sets reaches a threshold. All shingles are put
in one order, common ones last. Texts that link then share a shingle among the first few of both, their
prefixes. Texts with the same prefix and set size form a group, which takes part in the join once. Pairs of
groups that share a prefix shingle and pass the length and positional filters are expanded
to their members, and these are compared by their whole sets.

A family of thousands of copies shares its shingles, so comparing all pairs is out of the question. Each
group is first compared with the most typical group of its shingles only, which already connects
most copies. Then every remaining pair of texts that are not yet connected is compared, so that no
link between components is missed. A small parity bitmap of each set travels with it and refuses nearly
all pairs that are not similar inside the join itself, so that they are never written.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from bugsift.llm.components import components
from bugsift.llm.corpus import Workspace, read_corpus

SHINGLE = 5
PERCENT = 75
# A shingle in at least this share of all texts is common. There are at most (shingles per text) / share of them.
COMMON_SHARE = 1e-4
KEY_SLOTS = 2**20
BEFORE = 4
# Rare shingles are brought together in so many passes, because all at once take more disk than any other step.
PASSES = 2


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct 64-bit hashes of the five-word sequences of ``text``, A-Z lower-cased.

    Fewer words form one sequence; without words the result is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, dtype=np.int64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))
    width = min(SHINGLE, len(words))
    mixed = np.full(len(words) - width + 1, width, dtype=np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + len(mixed)]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return np.unique((mixed ^ (mixed >> np.uint64(32))).view(np.int64))


def parity_bitmap(held: np.ndarray) -> np.ndarray:
    """A set of shingles as longs: each bit tells whether an odd number of them falls into its bucket.

    There are as many buckets as shingles, rounded up to a power of two (64 at least). A bit in which
    two bitmaps differ stands for a shingle that only one of the sets has, so the number of such bits never
    exceeds the number of such shingles.
    """
    buckets = 1 << max(6, int(len(held) - 1).bit_length())
    odd = np.bincount(held & (buckets - 1), minlength=buckets).astype(np.uint8) & 1
    return np.packbits(odd).view(np.int64)


def may_be_similar(bits: str, n: str, other_bits: str, other_n: str, percent: int) -> Column:
    """Whether two parity bitmaps allow a similarity of ``percent``: of all shingles few enough differ."""

    def folded(own: str, other: str) -> Column:
        half = F.size(own).bitwiseAND(F.lit(-2)) / 2
        half = half.cast("int")
        shorter = F.zip_with(F.slice(own, F.lit(1), half), F.slice(own, half + 1, half), lambda x, y: x.bitwiseXOR(y))
        return F.when(F.size(own) > F.size(other), shorter).otherwise(F.col(own))

    differing = F.aggregate(
        F.zip_with(folded(bits, other_bits), folded(other_bits, bits), lambda x, y: F.bit_count(x.bitwiseXOR(y))),
        F.lit(0),
        lambda total, k: total + F.coalesce(k, F.lit(0)),
    )
    return (100 + percent) * differing <= (100 - percent) * (F.col(n) + F.col(other_n))


def common_shingles(docs: DataFrame, work: Workspace) -> tuple[np.ndarray, np.ndarray]:
    """The common shingles and how many texts hold them, by lossy counting over all texts.

    Each batch reports the shingles that it holds more than once, so a count may be a little
    low. It only sets the order of shingles; any order gives the same links.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [shingles(t.as_py()) for t in batch["text"]]
            found, times = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
            more = times > 1
            yield pa.RecordBatch.from_arrays(
                [pa.array([*found[more].tolist(), None], pa.int64()), pa.array([*times[more].tolist(), len(batch)], pa.int64())],
                ["shingle", "n"],
            )

    counted = work.write(
        docs.select("text").mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n")),
        "shingle-counts",
    )
    total = counted.where("shingle is null").agg(F.sum("n")).first()[0] or 0
    common = counted.where(F.col("shingle").isNotNull() & (F.col("n") >= COMMON_SHARE * total)).toPandas()
    work.remove(counted)
    common = common.sort_values("shingle")
    return common["shingle"].to_numpy(np.int64), common["n"].to_numpy(np.int64)


def profiles(docs: DataFrame, work: Workspace, percent: int = PERCENT) -> DataFrame:
    """What the join needs to know of each text.

    doc_id, key (hash of the text), n (set size), digest and bits (of the set), bunch (hash of prefix and size) and
    the prefix shingles with their places, apart for rare and common ones; row numbers the rows.
    """
    shingle, times = common_shingles(docs, work)
    order = docs.sparkSession.sparkContext.broadcast((shingle, times))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, counts = order.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                held = shingles(text.as_py())
                n = len(held)
                digest, bits = xxhash.xxh3_128_digest(held.tobytes()), parity_bitmap(held)
                n_common = np.zeros(n, dtype=np.int64)
                if len(common):
                    at = np.minimum(np.searchsorted(common, held), len(common) - 1)
                    n_common = np.where(common[at] == held, counts[at], 0)
                    held = held[np.argsort(n_common, kind="stable")]
                prefix = held[: n - -(-percent * n // 100) + 1]
                n_rare = min(len(prefix), int((n_common == 0).sum()))
                bunch = xxhash.xxh64_intdigest(prefix.tobytes(), n) - 2**63
                rows.append((n, digest, bits, bunch, prefix[:n_rare], prefix[n_rare:]))
            columns = list(zip(*rows)) or [()] * 6
            types = [pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            arrays = [pa.array(c, t) for c, t in zip(columns, types)]
            names = ["doc_id", "key", "n", "digest", "bits", "bunch", "rare", "common"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["key"], *arrays], names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, key long, n int, digest binary, bits array<long>, bunch long, rare array<long>, common array<long>"
    keyed = docs.select("doc_id", "text", text_key(F.col("text")))
    found = keyed.mapInArrow(profile, schema)
    return work.write(found.withColumn("row", F.monotonically_increasing_id()), "shingle-profiles")


def text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit(""))).alias("key")


def may_link(n: str, place: str, other_n: str, other_place: str, percent: int) -> Column:
    """Length and positional filter: from a shared shingle on, both sets still hold enough shingles."""
    left = F.least(F.col(n) - F.col(place), F.col(other_n) - F.col(other_place))
    return (100 + percent) * left >= percent * (F.col(n) + F.col(other_n))


def shared_prefixes(found: DataFrame, work: Workspace, percent: int = PERCENT) -> DataFrame:
    """The prefix shingles over which a group may link with another one: shingle, bunch, n, place.

    Common shingles are shared anyway. Only rare ones, whose groups are few by definition, are
    brought together to see whether a second group holds them. Then the length and positional filters are
    applied, first with the smallest set that holds the shingle, which settles most rows of large
    families, and then with each other group until one passes.
    """
    rare = found.select("bunch", "n", F.posexplode("rare").alias("place", "shingle"))
    rare = rare.select("shingle", "bunch", (F.col("n").cast("long") * 2**31 + F.col("place")).alias("at"))
    holders = Window.partitionBy("shingle")
    parts = []
    for i in range(PASSES):
        part = (
            rare.where(F.pmod("shingle", F.lit(PASSES)) == i)
            .withColumn("least", F.min("bunch").over(holders))
            .withColumn("most", F.max("bunch").over(holders))
            .where("least < most")
            .select("shingle", "bunch", F.expr("cast(at div 2147483648 as int)").alias("n"), F.expr("cast(at % 2147483648 as int)").alias("place"))
        )
        parts.append(work.write(part.distinct(), "shared-rare-shingles"))
    common = found.select("bunch", "n", F.size("rare").alias("before"), F.posexplode("common").alias("i", "shingle"))
    common = common.select("shingle", "bunch", "n", (F.col("before") + F.col("i")).alias("place"))
    parts.append(work.write(common.distinct(), "common-shingles"))
    held = reduce(DataFrame.union, parts)

    smallest = held.groupBy("shingle").agg(F.min("n").alias("m"), F.min("bunch").alias("least"), F.max("bunch").alias("most"))
    partner = F.greatest(F.col("m"), F.col("n") * percent / 100)
    linkable = work.write(
        held.join(smallest.where("least < most"), "shingle")
        .where((100 + percent) * (F.col("n") - F.col("place")) >= percent * (F.col("n") + partner))
        .select("shingle", "bunch", "n", "place"),
        "linkable-shingles",
    )
    work.remove(*parts)
    others = linkable.select(F.col("shingle").alias("_s"), F.col("bunch").alias("_b"), F.col("n").alias("_n"), F.col("place").alias("_p"))
    passes = (F.col("shingle") == F.col("_s")) & (F.col("bunch") != F.col("_b")) & may_link("n", "place", "_n", "_p", percent)
    shared = work.write(linkable.join(others, passes, "left_semi"), "shared-prefixes")
    work.remove(linkable)
    return shared


def _pairs_with_typical(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Each class with the first class of its own group and of the typical groups of its shingles.

    The typical group of a shingle has the fewest rarer shingles: an original rather than its edited copies.
    """
    heads = classes.groupBy("bunch").agg(F.min("class").alias("head"))
    typical = shared.groupBy("shingle").agg(
        F.min(F.struct((F.col("place") / F.col("n")).alias("p"), "bunch", "n", "place")).alias("t")
    )
    typical = typical.select("shingle", F.col("t.bunch").alias("other"), F.col("t.n").alias("m"), F.col("t.place").alias("at"))
    near = shared.join(typical, "shingle").where(F.col("bunch") != F.col("other")).where(may_link("n", "place", "m", "at", percent))
    most = near.groupBy("bunch", "other").count()
    best = most.groupBy("bunch").agg(F.max(F.struct("count", "other"))["other"].alias("other"))
    to_head = classes.join(heads, "bunch").select("class", F.col("head").alias("other"))
    to_typical = (
        classes.join(best, "bunch")
        .join(heads.withColumnRenamed("bunch", "other"), "other")
        .select("class", F.col("head").alias("other"))
    )
    return to_head.union(to_typical).where("class != other").distinct()


def _pairs_still_apart(
    shared: DataFrame, prefixes: DataFrame, classes: DataFrame, linked: DataFrame, work: Workspace, percent: int
) -> DataFrame:
    """All pairs of classes that pass the filters and are in different components so far.

    The classes of one group share their whole prefix, also if no other group has a part of it. So each group
    with several classes stands for a shingle of theirs, unless its sets are so small that only equal ones link.
    A pair needs to meet at the first shingle that it shares only. So it is refused wherever the two have one of
    the ``BEFORE`` preceding shingles in common.
    """
    groups = classes.groupBy("bunch", "n").count().where((F.col("count") > 1) & ((100 + percent) * (F.col("n") - 1) >= 2 * percent * F.col("n")))
    held = (
        shared.select("shingle", "bunch", "place")
        .union(groups.select("bunch", "bunch", F.lit(0)))
        .join(classes.select("class", "bunch", "n"), "bunch")
        .join(linked.withColumnRenamed("node", "class"), "class", "left")
        .withColumn("component", F.coalesce("component", "class"))
    )
    mixed = held.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    held = work.write(held.join(mixed.select("shingle"), "shingle"), "unconnected")
    # The bitmaps join last, so that they pass one shuffle only.
    start, length = F.greatest(F.col("place") - BEFORE + 1, F.lit(1)), F.least("place", F.lit(BEFORE))
    before = F.coalesce(F.slice("prefix", start, length), F.array().cast("array<long>")).alias("before")
    held = held.join(prefixes, "bunch", "left").select("shingle", "class", "component", "n", "place", before)
    held = held.join(classes.select("class", "bits"), "class")
    # Both sides have the same columns, so they share one shuffle.
    pairs = held.alias("a").join(held.alias("b"), F.col("a.shingle") == F.col("b.shingle"))
    apart = (F.col("a.component") < F.col("b.component")) & may_link("a.n", "a.place", "b.n", "b.place", percent)
    apart = apart & ~F.arrays_overlap("a.before", "b.before") & may_be_similar("a.bits", "a.n", "b.bits", "b.n", percent)
    return pairs.where(apart).select("a.class", F.col("b.class").alias("other")).distinct()


def shingle_sets(docs: DataFrame, classes: DataFrame, pairs: DataFrame, work: Workspace) -> DataFrame:
    """The whole shingle sets of the classes in ``pairs``, from one text of each.

    Few texts are needed, so the others are dropped before the shuffle: every key falls into one of
    ``KEY_SLOTS`` slots, and the slots of the wanted keys, never more than that, are sent to all workers.
    """

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([shingles(t.as_py()) for t in batch["text"]], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["class"], held], ["class", "held"])

    wanted = pairs.select("class").union(pairs.select("other")).distinct()
    keys = work.write(classes.join(wanted, "class", "left_semi").select("class", "key", F.col("doc_id").alias("_id")), "wanted-texts")
    slot = F.pmod("key", F.lit(KEY_SLOTS)).alias("slot")
    texts = docs.select("doc_id", "text", text_key(F.col("text")))
    texts = texts.join(F.broadcast(keys.select(slot).distinct()), F.pmod("key", F.lit(KEY_SLOTS)) == F.col("slot"), "left_semi")
    texts = texts.join(keys, "key").where(F.col("doc_id").eqNullSafe(F.col("_id"))).select("class", "text")
    sets = work.write(texts.mapInArrow(collect, "class long, held array<long>"), "shingle-sets")
    work.remove(keys)
    return sets


def verified(docs: DataFrame, classes: DataFrame, pairs: DataFrame, work: Workspace, percent: int = PERCENT) -> DataFrame:
    """The ``pairs`` (class, other) whose whole sets are similar enough."""
    small = classes.select("class", "n", "bits")
    others = small.select(F.col("class").alias("other"), F.col("n").alias("m"), F.col("bits").alias("their_bits"))
    # The bitmaps settle most pairs, so that whole sets are sent for few.
    near = pairs.join(small, "class").join(others, "other").where(may_be_similar("bits", "n", "their_bits", "m", percent))
    near = work.write(near.select("class", "other"), "near-pairs")

    sets = shingle_sets(docs, classes, near, work)
    both = near.join(sets, "class").join(sets.select(F.col("class").alias("other"), F.col("held").alias("theirs")), "other")
    common = F.size(F.array_intersect("held", "theirs"))
    enough = (100 + percent) * common >= percent * (F.size("held") + F.size("theirs"))
    links = work.write(both.where(enough).select("class", "other"), "links")
    work.remove(near, sets)
    return links


def near_duplicate_components(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Connected components of the texts whose similarity is at least ``percent`` / 100.

    Returns doc_id, n_shingles and component_id (the smallest doc_id that links reach), one row per
    row of ``docs``. A text without words has no shingles and stays alone. Rows with a null id link like
    others but never name a component unless no other row is in it.
    """
    work = Workspace(docs.sparkSession)
    found = profiles(docs, work, percent)
    with_words = found.where("n > 0")
    shared = shared_prefixes(with_words, work, percent)
    rows = work.write(found.select("doc_id", "key", "n", "digest", "bits", "bunch", "row"), "shingle-digests")
    prefixes = with_words.join(shared.select("bunch").distinct(), "bunch", "left_semi")
    prefixes = work.write(prefixes.groupBy("bunch").agg(F.first(F.concat("rare", "common")).alias("prefix")), "prefixes")
    work.remove(found)
    first = F.min(F.struct("row", "doc_id", "key", "bits"))
    classes = work.write(
        rows.where("n > 0")
        .groupBy("digest", "n", "bunch")
        .agg(first.alias("f"), F.min("doc_id").alias("least_id"))
        .select(F.col("f.row").alias("class"), "f.doc_id", "f.key", "f.bits", "digest", "n", "bunch", "least_id"),
        "shingle-classes",
    )
    active = classes.join(shared.select("bunch").distinct(), "bunch", "left_semi")
    crowded = classes.groupBy("bunch").agg(F.count("*").alias("k")).where("k > 1")
    active = work.write(active.union(classes.join(crowded, "bunch", "left_semi")).distinct(), "active-classes")

    links = verified(docs, active, _pairs_with_typical(shared, active, percent), work, percent)
    apart = work.write(_pairs_still_apart(shared, prefixes, active, components(links), work, percent), "pairs-apart")
    links = links.union(verified(docs, active, apart, work, percent))

    linked = classes.join(components(links), F.col("class") == F.col("node"), "left")
    linked = work.write(linked.select("digest", "least_id", F.coalesce("component", "class").alias("component")), "components")
    named = linked.groupBy("component").agg(F.min("least_id").alias("component_id"))
    ids = work.write(linked.join(named, "component").select("digest", "component_id"), "component-ids")
    result = rows.join(ids, "digest", "left").select(
        "doc_id",
        F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
    )
    return work.finish(result, "near-duplicates")


def keep_one_of_each(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` whose id names their component, with their columns unchanged.

    So the document with the smallest id of each component stays. Rows without an id stay if their
    component has no id at all.
    """
    named = near_duplicate_components(docs, percent).where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = named.select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The component of near duplicates that each document belongs to."""
    return near_duplicate_components(read_corpus(spark, tables_dir, "documents"))
