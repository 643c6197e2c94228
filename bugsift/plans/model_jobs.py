"""Jobs from the corpus to term scores, topics, frequent terms, points and clusters.

Each function takes a session and the folder of tracker tables and returns
one result of the batch job as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.operators import clusters as K
from bugsift.operators import patterns as P
from bugsift.operators import topics as TP
from bugsift.plans.report_model import ReportModel
from bugsift.session import durable, fresh_folder


def category_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense codes for the distinct values of product, component, op_sys and version."""
    return ReportModel(spark, tables_dir, persist=False).codes


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved report's first category values with their codes."""
    return ReportModel(spark, tables_dir, persist=False).encoded


def given_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved report's x coordinate: the sum of its category codes."""
    return ReportModel(spark, tables_dir, persist=False).given


def priority_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 for resolved reports whose first priority is P1, P2 or P3, else 0."""
    return ReportModel(spark, tables_dir, persist=False).priority


def severity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """100 for resolved reports whose first severity is major, critical or enhancement, else 0."""
    return ReportModel(spark, tables_dir, persist=False).severity


def term_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four weighting rules tested for each distinct term of each report."""
    return ReportModel(spark, tables_dir, persist=False).rules


def term_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summed rule weight of each distinct term of each report."""
    return ReportModel(spark, tables_dir, persist=False).scores


def document_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sparse vector of vocabulary length per report, from its non-zero term scores."""
    return ReportModel(spark, tables_dir).vectors


def lda_priors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The symmetric topic-model priors for five topics and the vocabulary size."""
    return TP.lda_priors(ReportModel(spark, tables_dir, persist=False).sizes)


def frequent_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All frequent sets of terms over the reports' distinct tokens (FP-growth)."""
    m = ReportModel(spark, tables_dir)
    return P.frequent_itemsets(m.corpus, m.min_support)


def frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Terms whose document frequency reaches the minimum support."""
    return ReportModel(spark, tables_dir).frequent


def keep_frequent_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus token occurrences that are frequent terms."""
    m = ReportModel(spark, tables_dir)
    return P.keep_terms(m.corpus, m.frequent, m.n_terms)


def keep_topic_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus token occurrences that are stand-in topic terms."""
    m = ReportModel(spark, tables_dir)
    return P.keep_terms(m.corpus, m.topic_terms, m.n_terms)


def term_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per report: 10 per token that is a topic term plus 10 per token that is a frequent term."""
    return ReportModel(spark, tables_dir).evidence


def computed_value(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved report's y coordinate: ratings plus term evidence."""
    return ReportModel(spark, tables_dir).computed


def report_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each resolved report as a point (x, y)."""
    return ReportModel(spark, tables_dir).points


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report point with its nearest stand-in centre."""
    return ReportModel(spark, tables_dir).assigned.drop("distance")


def cluster_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sum of squared distances of the points to their assigned centres."""
    m = ReportModel(spark, tables_dir)
    return K.cluster_cost(m.assigned, len(m.centres))


def cluster_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report ids of each cluster."""
    return K.cluster_members(ReportModel(spark, tables_dir).assigned)


def _written_report(report: DataFrame, out_dir: str | None) -> DataFrame:
    """Write a cluster report to ``out_dir``/cluster_report (by default below the checkpoint folder) and read it back."""
    path = f"{out_dir or fresh_folder(report.sparkSession, 'clusters')}/cluster_report"
    report.write.mode("errorifexists").parquet(path)
    return report.sparkSession.read.schema("cluster int, id bigint, x double, y double").parquet(path)


def cluster_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Members and coordinates of every cluster holding two or more reports, written to ``out_dir``."""
    return _written_report(K.cluster_report(ReportModel(spark, tables_dir).assigned), out_dir)


def cluster_report_fitted(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cluster report of a fitted k-means model that comes out the same on every run; written to ``out_dir``."""
    m = ReportModel(spark, tables_dir)
    centres = K.fit_clusters_repeatably(m.points)
    return _written_report(K.cluster_report(K.assign_clusters(m.points, centres)), out_dir)


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the reports of each cluster have in common: the number with each attribute value and each term."""
    m = ReportModel(spark, tables_dir)
    return K.cluster_profile(m.assigned, m.attached, m.corpus)


def fit_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the five-topic LDA model; one row per topic with its ten heaviest terms."""
    m = ReportModel(spark, tables_dir)
    model = TP.fit_topics(m.vectors, m.n_terms, m.topics)
    return TP.topic_summary(model, 10)


def fit_topics_online(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the five-topic model from successive batches of reports; the weight of every term in every topic.

    The model is saved as a table in ``model_dir``/data, with one row of topic counts per term. Without scored terms there
    are no rows and no model.
    """
    m = ReportModel(spark, tables_dir)
    vectors = durable(m.vectors)
    if vectors.isEmpty():
        return spark.createDataFrame([], "topic int, term string, weight double")
    data = f"{model_dir or fresh_folder(spark, 'online-topics')}/data"
    TP.fit_topics_online(vectors, m.topics).write.parquet(data)
    return TP.all_term_weights(spark.read.parquet(data), m.vocabulary)


def describe_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fitted topics' top V div 5 terms with weights, decoded to terms; no rows without scored terms."""
    m = ReportModel(spark, tables_dir)
    vectors = durable(m.vectors)
    if vectors.where(F.size("indices") > 0).isEmpty():
        return spark.createDataFrame([], "topic int, rank int, term string, weight double")
    model = TP.fit_topics(vectors, m.n_terms, m.topics)
    return TP.describe_topics(model, m.vocabulary, m.n_terms, m.topics)


def fit_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit k-means (k = 25, 20 iterations); one row per centre with its size and the training cost."""
    m = ReportModel(spark, tables_dir)
    model = K.fit_clusters(m.points, K.DEFAULT_K, K.DEFAULT_ITERATIONS)
    centres = K.model_centres(model)
    assigned = K.assign_clusters(m.points, centres)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    table = spark.createDataFrame(
        [(i, x, y) for i, (x, y) in enumerate(centres)], "cluster int, x double, y double"
    )
    cost = float(model.summary.trainingCost)
    return table.join(sizes, "cluster", "left").select(
        "cluster", "x", "y", F.coalesce("size", F.lit(0)).cast("long").alias("size"), F.lit(cost).alias("cost")
    )


def search_k(spark: SparkSession, tables_dir: str, threshold: float = 0.0, max_k: int = 35) -> DataFrame:
    """Refit k-means from k = 25 in steps of 5 while the cost stays at or above ``threshold``, up to ``max_k``."""
    m = ReportModel(spark, tables_dir)
    history, _ = K.search_k(m.points, K.DEFAULT_K, 5, threshold, max_k)
    return spark.createDataFrame(history, "k int, cost double")
