"""Topic model over rule-weighted report vectors.

LDA uses symmetric priors alpha = 50 / k + 1 and beta = 200 / V + 1 (real
division) and the expectation-maximisation optimizer, whose priors must both
exceed 1. The topic terms feed the y coordinate of each report.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.functions.ranking import dense_index
from bugsift.operators.features import to_ml_vectors
from bugsift.operators.vocabulary import decode_terms
from bugsift.session import checkpoint_root, durable, fresh_folder

# Executors need not have this package installed: its functions travel with the job.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_TOPICS = 5
DEFAULT_ITERATIONS = 30

# Scores of reports that one task handles at a time when topics are fitted online.
BLOCK_ENTRIES = 500_000

# The chance that a report is drawn at most 0, 1, 2, ... times when as many are drawn as there are, with repetition.
DRAWS = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(16)])


def priors(k: int, vocabulary_size: int) -> tuple[float, float | None]:
    alpha = 50.0 / k + 1.0
    beta = 200.0 / vocabulary_size + 1.0 if vocabulary_size else None
    return alpha, beta


def lda_priors(sizes: DataFrame, k: int = DEFAULT_TOPICS) -> DataFrame:
    """One row (k, alpha, beta) from the vocabulary size in ``sizes.n_terms``; beta is null when V = 0."""
    v = F.col("n_terms")
    return sizes.select(
        F.lit(int(k)).cast("int").alias("k"),
        F.lit(50.0 / k + 1.0).cast("double").alias("alpha"),
        F.when(v > 0, F.lit(200.0) / v + F.lit(1.0)).cast("double").alias("beta"),
    )


def fit_topics(
    vectors: DataFrame,
    vocabulary_size: int,
    k: int = DEFAULT_TOPICS,
    max_iter: int = DEFAULT_ITERATIONS,
    seed: int = 7,
    checkpoint_interval: int = 10,
):
    """Fit LDA (EM optimizer) on the sparse report vectors; all-zero vectors are left out.

    Every ``checkpoint_interval`` iterations the model state is checkpointed to
    the shared folder, which keeps the lineage of the iterations short.
    """
    from pyspark.ml.clustering import LDA

    checkpoint_root(vectors.sparkSession)
    alpha, beta = priors(k, vocabulary_size)
    # The graph of reports and terms is built in several passes over the vectors.
    data = durable(to_ml_vectors(vectors.where(F.size("indices") > 0)).select("features"))
    lda = LDA(
        k=k,
        maxIter=max_iter,
        optimizer="em",
        docConcentration=[alpha],
        topicConcentration=beta,
        seed=seed,
        checkpointInterval=checkpoint_interval,
        featuresCol="features",
    )
    return lda.fit(data)


def digamma(x: np.ndarray) -> np.ndarray:
    """The logarithmic derivative of the gamma function for positive values, to about 1e-8."""
    y = 1 / (x + 6.0)
    z = y * y
    return -np.log(y) - y / 2 - z * (1 / 12 - z * (1 / 120 - z / 252)) - sum(1 / (x + i) for i in range(6))


def topic_mixes(shares: np.ndarray, scores: np.ndarray, lengths: np.ndarray, prior: float) -> np.ndarray:
    """The weight of each topic in each report.

    ``shares`` (the weights of a term in the topics) and ``scores`` have one row per report and term, ``lengths`` the number
    of terms of each report. A report is finished when its topic counts change by at most 0.001 on average.
    """
    mixes = np.ones((len(lengths), shares.shape[1]))
    counts = np.ones_like(mixes)
    open_reports = np.arange(len(lengths))
    starts = np.cumsum(lengths) - lengths
    while len(open_reports):
        mix = mixes[open_reports]
        fit = scores / (np.einsum("ij,ij->i", shares, np.repeat(mix, lengths, axis=0)) + 1e-100)
        before, counts = counts, prior + mix * np.add.reduceat(shares * fit[:, None], starts, axis=0)
        mixes[open_reports] = np.exp(digamma(counts) - digamma(counts.sum(axis=1))[:, None])
        going = np.abs(counts - before).mean(axis=1) > 1e-3
        # Leaving finished reports out costs about as much as another step for them.
        if going.mean() < 0.8:
            rows = np.repeat(going, lengths)
            shares, scores = shares[rows], scores[rows]
            open_reports, counts, lengths = open_reports[going], counts[going], lengths[going]
            starts = np.cumsum(lengths) - lengths
    return mixes


def block_counter(totals: np.ndarray, prior: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function that splits the scores of a block of reports among the topics and adds them up per term.

    ``totals`` holds the sum of each topic's pseudo-counts; ``prior`` is the prior of the topics of a report.
    """

    def count(reports: pa.Table, terms: pa.Table) -> pa.Table:
        topics = [terms[f"topic_{t}"].to_numpy() for t in range(len(totals))]
        ids = terms["term_id"].to_numpy()
        counts = [np.zeros(len(ids))] * len(topics)
        if reports.num_rows:
            order = np.argsort(ids)
            row = order[np.searchsorted(ids, pc.list_flatten(reports["indices"]).to_numpy(), sorter=order)]
            scores = pc.list_flatten(reports["values"]).to_numpy()
            lengths = pc.list_value_length(reports["indices"]).to_numpy()
            parts = np.exp(digamma(np.column_stack(topics)) - digamma(totals))[row]
            parts *= np.repeat(topic_mixes(parts, scores, lengths, prior), lengths, axis=0)
            draws = np.searchsorted(DRAWS, reports["chance"].to_numpy(), side="right")
            parts *= (np.repeat(draws, lengths) * scores / (parts.sum(axis=1) + 1e-100))[:, None]
            counts = [np.bincount(row, part, len(ids)) for part in parts.T]
        return pa.table([ids, *counts], names=["term_id", *(f"count_{t}" for t in range(len(topics)))])

    return count


def fit_topics_online(vectors: DataFrame, k: int = DEFAULT_TOPICS, max_iter: int = DEFAULT_ITERATIONS, seed: int = 7) -> DataFrame:
    """Fit LDA from successive random batches of the report vectors (online variational Bayes).

    Returns (term_id, topic_0, topic_1, ...): the pseudo-count of every term in every topic. This table stays distributed.
    Reports are dealt into blocks, and a block gets the rows of its own terms only. The driver sees one sum per topic.

    The priors are those of ``priors`` less 1. A batch draws as many vectors as there are, with repetition, so over 30
    batches each takes part (one is missed with a chance of e^-30). Batch n has the weight (n + 1)^-0.51.
    """
    spark = vectors.sparkSession
    size = vectors.first()["size"]
    alpha, beta = priors(k, size)
    vectors = vectors.where(F.size("indices") > 0)
    entries = vectors.agg(F.sum(F.size("indices"))).first()[0] or 0
    blocks = max(2 * spark.sparkContext.defaultParallelism, -(-entries // BLOCK_ENTRIES))

    # Every batch reads the reports and the terms of each block again.
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block")
    reports = durable(vectors.select(block, "indices", "values"))
    used = durable(reports.select(F.col("block").alias("used_by"), F.explode("indices").alias("term_id")).distinct())

    # Topics start about equal; random differences let them part.
    start = [F.exp(0.1 * F.randn(seed + t)).alias(f"topic_{t}") for t in range(k)]
    topics = durable(spark.range(size).select(F.col("id").cast("int").alias("term_id"), *start))
    for batch in range(1, max_iter + 1):
        drawn = reports.withColumn("chance", F.rand(seed + batch)).where(F.col("chance") >= float(DRAWS[0]))
        # Merge joins, since a broadcast would gather the whole table on the driver.
        terms = used.join(topics.hint("merge"), "term_id")
        # The blocks are small for the time they take, so their number of tasks is given.
        drawn, terms = drawn.repartition(blocks, "block").groupBy("block"), terms.repartition(blocks, "used_by").groupBy("used_by")
        counter = block_counter(topic_totals(topics), alpha - 1.0)
        counts = drawn.cogroup(terms).applyInArrow(counter, "term_id int, " + ", ".join(f"count_{t} double" for t in range(k)))
        counts = counts.groupBy("term_id").agg(*[F.sum(f"count_{t}").alias(f"count_{t}") for t in range(k)])
        rate = (batch + 1.0) ** -0.51
        mixed = [
            (F.col(f"topic_{t}") * (1 - rate) + (F.coalesce(f"count_{t}", F.lit(0.0)) + (beta - 1.0)) * rate).alias(f"topic_{t}")
            for t in range(k)
        ]
        topics = durable(topics.join(counts.hint("merge"), "term_id", "left").select("term_id", *mixed))
    return topics


def topic_totals(topics: DataFrame) -> np.ndarray:
    """The sum of each topic's pseudo-counts over all terms."""
    return np.array(topics.agg(*[F.sum(name) for name in topics.columns if name != "term_id"]).first())


def all_term_weights(topics: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """(topic, term, weight): the probability of every term in every topic of a model fitted online."""
    weights = F.array(*[F.col(f"topic_{t}") / float(total) for t, total in enumerate(topic_totals(topics))])
    return decode_terms(topics.select("term_id", F.posexplode(weights).alias("topic", "weight")), vocabulary).select("topic", "term", "weight")


def topic_summary(model, max_terms: int = 10) -> DataFrame:
    """One row per topic: its most weighted term indices and weights."""
    return model.describeTopics(max_terms).select(
        F.col("topic").cast("int").alias("topic"),
        F.col("termIndices").alias("term_indices"),
        F.col("termWeights").alias("term_weights"),
    )


def topic_term_weights(model, spark: SparkSession) -> DataFrame:
    """(topic, term_id, weight): the probability of every term in every topic, from the saved model's files.

    The model keeps one row of topic counts per term of the reports; term t has the vertex id -1 - t.
    """
    folder = fresh_folder(spark, "topic-model")
    model.save(folder)
    data = f"{folder}/oldModel/data"
    counts = spark.read.parquet(f"{data}/topicCounts").where("id < 0")
    counts = counts.select((-1 - F.col("id")).cast("int").alias("term_id"), F.posexplode(vector_to_array("topicWeights")).alias("topic", "n"))
    totals = spark.read.parquet(f"{data}/globalTopicTotals")
    totals = totals.select(F.posexplode(vector_to_array("globalTopicTotals")).alias("topic", "total"))
    return counts.join(F.broadcast(totals), "topic").select("topic", "term_id", (F.col("n") / F.col("total")).alias("weight"))


def describe_topics(model, vocabulary: DataFrame, vocabulary_size: int, k: int = DEFAULT_TOPICS) -> DataFrame:
    """Each topic's top V div k terms with weights, decoded to terms: (topic, rank, term, weight).

    Ranks count from 1, equal weights by term. The terms are ranked as a distributed table.
    """
    weights = topic_term_weights(model, vocabulary.sparkSession)
    ranked = dense_index(weights, [F.col("topic"), F.col("weight").desc(), F.col("term_id")], name="place")
    first = F.broadcast(ranked.groupBy("topic").agg(F.min("place").alias("first")))
    ranked = ranked.join(first, "topic").withColumn("rank", F.col("place") - F.col("first") + 1)
    top = ranked.where(F.col("rank") <= vocabulary_size // k)
    return decode_terms(top, vocabulary).select("topic", F.col("rank").cast("int").alias("rank"), "term", "weight")


def fitted_topic_terms(described: DataFrame) -> DataFrame:
    """Union of all topics' top terms."""
    return described.select("term").distinct()


def standin_topic_terms(scores: DataFrame, vocabulary_size: int, k: int = DEFAULT_TOPICS) -> DataFrame:
    """A fixed stand-in for fitted topic terms: the V div k terms with the largest summed score.

    Ties go to the smaller term (binary order). The ranking is a
    range-partitioned dense index, so no single task sorts all terms.
    """
    top = vocabulary_size // k
    sums = scores.groupBy("term").agg(F.sum("score").alias("_s"))
    ranked = dense_index(sums, [F.col("_s").desc(), F.col("term").asc()], name="_r")
    return ranked.where(F.col("_r") < top).select("term")
