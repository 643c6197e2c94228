"""Classification, case assignment and template-matching jobs over a folder of tracker tables."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.operators import classify as NB
from bugsift.operators import solutions
from bugsift.operators import templates as TM
from bugsift.operators.attributes import attribute_values, report_text
from bugsift.operators.cleaning import build_corpus
from bugsift.operators.vocabulary import term_frequencies
from bugsift.plans.report_model import ReportModel
from bugsift.session import checkpoint_root, durable, fresh_folder
from bugsift.sources import exports, snapshots, tables

# The tables that the classifier is trained on.
TRAINING_TABLES = ("bug_reports", "bug_history", "word_lists")


class ClassifierRun:
    """The naive Bayes model of the report clusters, trained once for each state of the tables.

    The fitted model and the assignee of each cluster are stored below ``model_dir``, by default a folder of
    the shared checkpoint folder that is named after the tables' files. A later run over the same files, batch or
    stream, loads them without training. Training leaves a fifth of the reports out for tests.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, model_dir: str | None = None):
        self.report_model = ReportModel(spark, tables_dir)
        base = model_dir or f"{checkpoint_root(spark)}/naive-bayes-{tables.fingerprint(spark, tables_dir, TRAINING_TABLES)}"
        # A snapshot of the assignees is written last, so it marks a complete model.
        self.trained = snapshots.latest(spark, base) is None
        if self.trained:
            folder = f"{base}/model-{uuid.uuid4().hex}"
            train_labels, _ = self._labels
            NB.train_naive_bayes(self.report_model.frequencies, train_labels).save(folder)
            # Training reports are resolved reports, whose first assigned_to is already attached.
            first = self.report_model.attached.select("id", F.col("assigned_to").alias("assignee"))
            assignees = NB.cluster_assignees(train_labels, first).withColumn("model", F.lit(folder))
            # The row without a cluster names the model even if no cluster has an assignee.
            marker = spark.createDataFrame([(None, None, folder)], assignees.schema)
            snapshots.publish(assignees.union(marker), base)
        stored = snapshots.read_latest(spark, base)
        self.model = NB.NaiveBayesModel.load(spark, stored.where("cluster is null").first()["model"])
        self.assignees = stored.where("cluster is not null").select("cluster", "assignee")

    @cached_property
    def _labels(self) -> tuple[DataFrame, DataFrame]:
        return NB.split_holdout(self.report_model.assigned.select("id", "cluster"))

    def predictions(self) -> DataFrame:
        _, test_labels = self._labels
        test_tf = self.report_model.frequencies.join(test_labels.select("id"), "id", "left_semi")
        predicted = NB.predict(test_tf, test_labels.select("id"), self.model)
        return predicted.join(test_labels, "id").select("id", F.col("cluster").cast("int").alias("label"), "prediction")


def train_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The naive Bayes model as a table: (cluster, term, log_prior, log_likelihood)."""
    return NB.model_table(ClassifierRun(spark, tables_dir).model)


def predict_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted cluster of each held-out report, with its label."""
    return ClassifierRun(spark, tables_dir).predictions()


def classifier_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of held-out reports whose predicted cluster equals their label."""
    return NB.accuracy(ClassifierRun(spark, tables_dir).predictions())


def suggest_assignee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each held-out report with its predicted cluster's most frequent assignee."""
    run = ClassifierRun(spark, tables_dir)
    return NB.suggest_assignee(run.predictions(), run.assignees)


def predict_cluster_batch(spark: SparkSession, tables_dir: str, model_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Route every report of the export to a cluster and a likely assignee with the stored classifier.

    Texts come from the first values of the history and the export together. Writes ``predictions`` and the ``quarantine`` of
    invalid lines to ``out_dir``.
    """
    out_dir = out_dir or fresh_folder(spark, "export-predictions")
    run = ClassifierRun(spark, tables_dir, model_dir)
    lines = tables.export_lines(spark, tables_dir)
    headers, changes = exports.ingest_reports(lines), exports.ingest_history(lines)
    rejected = headers.quarantine.unionByName(changes.quarantine, allowMissingColumns=True)
    rejected.write.mode("errorifexists").parquet(f"{out_dir}/quarantine")

    arrived = durable(headers.rows.select("id").distinct())
    columns = ["attribute", "id", "changed_at", "what"]
    history = tables.history(spark, tables_dir).select(columns).unionByName(changes.rows.select(columns))
    first = attribute_values(history.join(arrived, "id", "left_semi"), ["short_desc", "resolution"])
    corpus = durable(build_corpus(report_text(arrived.join(first, "id", "left")), tables.word_lists(spark, tables_dir)))
    routed = NB.suggest_assignee(NB.predict(term_frequencies(corpus), arrived, run.model), run.assignees)
    routed.write.mode("errorifexists").parquet(f"{out_dir}/predictions")
    return spark.read.schema("id bigint, cluster int, assignee string").parquet(f"{out_dir}/predictions")


def suggest_solution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each open report with the most similar resolved report and its resolution."""
    return solutions.suggest_solution(
        tables.reports(spark, tables_dir), tables.history(spark, tables_dir), tables.word_lists(spark, tables_dir)
    )


def _lines(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = TM.summary_lines(tables.history(spark, tables_dir))
    return lines, tables.templates(spark, tables_dir).select("template_id", "line")


def hash_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of summary lines and template lines with their MD5-derived numbers."""
    return TM.hash_lines(*_lines(spark, tables_dir))


def pair_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position-wise dot products of word numbers for equal-length line/template pairs."""
    return TM.pair_products(*_lines(spark, tables_dir))


def pair_norms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint norms of word numbers for equal-length line/template pairs."""
    return TM.pair_norms(*_lines(spark, tables_dir))


def match_templates_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positional hash similarity of equal-length line/template pairs."""
    return TM.match_positional(*_lines(spark, tables_dir))


def match_templates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bag-of-words cosine similarity of every line/template pair sharing a word."""
    return TM.match_cosine(*_lines(spark, tables_dir))


def best_template(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most similar template of each summary line."""
    return TM.best_template(TM.match_cosine(*_lines(spark, tables_dir)))
