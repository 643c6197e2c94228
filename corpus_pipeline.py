"""Preparing a text corpus for training: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Its result is written as
Parquet and read back as the next stage's ``docs``. All stages but the last keep the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bugsift.llm import bpe, exact_dedup, near_duplicates, quality_rules, source_mix
from bugsift.llm.corpus import read_corpus, written


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.keep_good(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.keep_one(docs)


def dissimilar_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each component of near duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, those of small sources up to twice."""
    return source_mix.repeat_to_weights(docs)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the text they decode to."""
    return bpe.encode_documents(docs, bpe.vocabulary_path())


STAGES = [
    ("quality rules", good_documents),
    ("exact dedup", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("source mix", mixed_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = read_corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
