"""Jobs that start from an export: clusters of the updated tables, and routing with the stored classifier."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from bugsift.operators import classify
from bugsift.plans import ingest_jobs, match_jobs, report_model


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def tables_with(spark, source, **replaced):
    """A new folder with the tables of ``source``, some replaced."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in ("bug_reports", "bug_history", "word_lists", "export_lines"):
        if name in replaced:
            replaced[name].write.parquet(f"{folder}/{name}.parquet")
        else:
            os.symlink(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    return folder


def test_export_is_routed_by_the_stored_model(spark, sf0001):
    table = match_jobs.train_classifier(spark, sf0001).collect()
    run = match_jobs.ClassifierRun(spark, sf0001)
    assert not run.trained
    found = {r["id"]: (r["cluster"], r["assignee"]) for r in match_jobs.predict_cluster_batch(spark, sf0001).collect()}

    # Texts of the reports in the updated history, scored directly with the model table.
    arrived = ingest_jobs.ingest_reports(spark, sf0001).select("id").distinct()
    reports = arrived.select("id", F.lit("RESOLVED").alias("current_status"))
    history = ingest_jobs.append_export_history(spark, sf0001)
    corpus = report_model.ReportModel(spark, sf0001, reports=reports, history=history).corpus
    prior = {r["cluster"]: r["log_prior"] for r in table}
    likelihood = {(r["cluster"], r["term"]): r["log_likelihood"] for r in table}
    assignees = {r["cluster"]: r["assignee"] for r in run.assignees.collect()}
    known = {r["term"] for r in table}
    for r in corpus.collect():
        score = {c: p + sum(likelihood[c, t] for t in r["tokens"] if t in known) for c, p in prior.items()}
        cluster, assignee = found.pop(r["id"])
        assert math.isclose(score[cluster], max(score.values()), rel_tol=1e-9)
        assert assignee == assignees.get(cluster)
    assert not found


def test_training_without_terms_predicts_the_largest_prior(spark):
    frequencies = spark.createDataFrame([], "id long, term string, tf long")
    labels = spark.createDataFrame([(1, 4), (2, 7), (3, 7)], "id long, cluster int")
    model = classify.train_naive_bayes(frequencies, labels)
    new = spark.createDataFrame([(9, "npe", 1)], "id long, term string, tf long")
    assert classify.predict(new, new.select("id"), model).first()["prediction"] == 7
