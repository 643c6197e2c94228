"""Exact deduplication against a persistent digest index.

Texts are equal when they agree after deleting all ASCII white space. The index is a
Parquet table with one row per distinct text (its SHA-256 digest and the document that
stays), bucketed and sorted by digest. A new batch is grouped by digest, anti-joined with
the index by sort-merge, and only unseen digests are appended, so earlier texts are never
read again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import read_corpus, without_spaces, written
from bugsift.session import fresh_folder


class DigestIndex:
    """The digests seen so far, kept in ``folder`` (a path that all executors share).

    The same folder and number of buckets open the same index again in a later session.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 64):
        self.spark, self.buckets = spark, buckets
        self.table = f"digest_index_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {int(buckets)} BUCKETS LOCATION '{folder}'"
        )

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def append(self, groups: DataFrame) -> None:
        """Add the rows (digest, keep_id) of ``groups`` whose digest the index lacks."""
        unseen = groups.select("digest", "keep_id").join(self.read().hint("merge"), "digest", "left_anti")
        # The rows are stored first, since a table can't be read while it is written.
        unseen = written(unseen, "unseen-digests")
        unseen.repartition(self.buckets, "digest").write.insertInto(self.table)


def digests(docs: DataFrame) -> DataFrame:
    """doc_id, n_chars (code points of the original text) and the digest of each row's text."""
    return docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
        F.unhex(F.sha2(without_spaces(F.col("text")), 256)).alias("digest"),
    )


def deduplicate(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Decide for each row of ``digests(docs)`` which document of its text stays.

    Within a batch that is the row with the longest original text, then the smallest doc_id
    (a null id only if the text has no other). A text that the index already holds keeps
    its earlier document. Returns doc_id, digest, keep_id, group_size (rows of the batch with
    this text) and kept. A null text counts as empty. When a row that stays is repeated with
    the same id, every repetition is marked as kept; ``keep_one`` leaves a single one.
    """
    best = F.max(F.struct("n_chars", (-F.col("doc_id")).alias("order")))
    groups = written(
        rows.groupBy("digest").agg((-best["order"]).alias("keep_id"), F.count("*").alias("group_size")), "digest-groups"
    )
    index.append(groups)
    # A hot digest may hold a third of all rows: both sides are shuffled here, so that Spark can
    # split such a partition, which it can't for a bucketed scan.
    kept = groups.drop("keep_id").join(index.read().hint("merge"), "digest")
    return (
        rows.join(written(kept, "kept-digests").hint("merge"), "digest")
        .select("doc_id", "digest", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
    )


def new_index(spark: SparkSession) -> DigestIndex:
    """An empty index in a new folder below the shared checkpoint folder."""
    return DigestIndex(spark, fresh_folder(spark, "digest-index"))


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the document of equal text that stays, and the size of its group."""
    rows = written(digests(read_corpus(spark, tables_dir, "documents")), "digests")
    return deduplicate(rows, new_index(spark)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256")
    )


def _row_key(doc_id: Column, digest: Column) -> Column:
    """One key for an id and a text, so that rows without an id or with a repeated one match too."""
    return F.sha2(F.concat_ws(":", doc_id.cast("string"), F.hex(digest)), 256)


def keep_one(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without exact copies, with their columns unchanged.

    Of rows that share text and doc_id, one stays.
    """
    rows = written(digests(docs), "digests")
    kept = deduplicate(rows, new_index(docs.sparkSession)).where("kept")
    kept = kept.select(_row_key(F.col("doc_id"), F.col("digest")).alias("key"))
    keyed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        _row_key(F.col("doc_id"), F.unhex(F.sha2(without_spaces(F.col("text")), 256))).alias("key"),
    )
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")
