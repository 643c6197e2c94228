"""Multinomial naive Bayes from cleaned term counts to report clusters.

The model is kept as two tables built by aggregation, with smoothing s:

* ``classes``: one row per cluster c with log_prior = ln((n_c + s) / (n + C s))
  and log_norm = ln(K_c + |W| s), where K_c is the summed term count of c;
* ``weights``: one row per (term, cluster) seen in training, with
  log_gain = ln(k_ct + s) - ln(s).

The log-likelihood of term t in cluster c is ln(s) + log_gain - log_norm
(log_gain being 0 for unseen pairs), so a document with N known term
occurrences scores log_prior + N (ln(s) - log_norm) + sum of tf * log_gain
over its seen pairs. Prediction therefore joins document terms to the sparse
weights only; clusters are few (one model row each).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.operators.attributes import attribute_values
from bugsift.session import small_side

SMOOTHING = 1.0
HOLDOUT_MODULUS = 5


@dataclass
class NaiveBayesModel:
    classes: DataFrame  # cluster, n_c, log_prior, log_norm
    weights: DataFrame  # term, cluster, log_gain
    vocabulary: DataFrame  # term
    vocabulary_size: int
    smoothing: float = SMOOTHING

    def vocabulary_side(self) -> DataFrame:
        """The vocabulary, broadcast-hinted when its size is proven small; decided once per model."""
        if "_vocabulary_side" not in self.__dict__:
            self.__dict__["_vocabulary_side"] = small_side(self.vocabulary)
        return self.__dict__["_vocabulary_side"]

    def weights_side(self) -> DataFrame:
        """The (term, cluster) weights, broadcast-hinted when their size is proven small; decided once."""
        if "_weights_side" not in self.__dict__:
            self.__dict__["_weights_side"] = small_side(self.weights)
        return self.__dict__["_weights_side"]

    def class_rows(self) -> list[tuple[int, float, float]]:
        """(cluster, log_prior, log_norm) for every cluster: the small, dense part of the model."""
        rows = self.classes.orderBy("cluster").collect()
        return [(int(r["cluster"]), float(r["log_prior"]), float(r["log_norm"])) for r in rows]

    def save(self, path: str) -> None:
        """Write the model; the per-cluster rows also carry the vocabulary size and the smoothing."""
        classes = self.classes.withColumn("vocabulary_size", F.lit(self.vocabulary_size).cast("long"))
        classes = classes.withColumn("smoothing", F.lit(float(self.smoothing)))
        classes.write.mode("errorifexists").parquet(f"{path}/classes")
        self.weights.write.mode("errorifexists").parquet(f"{path}/weights")
        self.vocabulary.write.mode("errorifexists").parquet(f"{path}/vocabulary")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NaiveBayesModel":
        stored = spark.read.parquet(f"{path}/classes")
        first = stored.select("vocabulary_size", "smoothing").first()
        size, smoothing = (int(first[0]), float(first[1])) if first else (0, SMOOTHING)
        return cls(
            classes=stored.drop("vocabulary_size", "smoothing"),
            weights=spark.read.parquet(f"{path}/weights"),
            vocabulary=spark.read.parquet(f"{path}/vocabulary"),
            vocabulary_size=size,
            smoothing=smoothing,
        )


def split_holdout(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Training rows (id % 5 != 0) and test rows (id % 5 = 0)."""
    test = (F.col("id") % HOLDOUT_MODULUS) == 0
    return labelled.where(~test), labelled.where(test)


def train_naive_bayes(
    frequencies: DataFrame, labels: DataFrame, smoothing: float = SMOOTHING
) -> NaiveBayesModel:
    """Fit from (id, term, tf) and training labels (id, cluster); reports without tokens count in the priors."""
    train_tf = frequencies.join(labels.select("id", "cluster"), "id")
    vocabulary = train_tf.select("term").distinct()
    size = vocabulary.count()
    per_class = labels.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_c"))
    # One row per cluster: n and C come from a single small collect.
    class_sizes = [r["n_c"] for r in per_class.collect()]
    n, n_classes = sum(class_sizes), len(class_sizes)
    weights = train_tf.groupBy("term", "cluster").agg(F.sum("tf").alias("k"))
    totals = weights.groupBy("cluster").agg(F.sum("k").alias("_K"))
    classes = per_class.join(totals, "cluster", "left").select(
        F.col("cluster").cast("int").alias("cluster"),
        F.col("n_c").cast("long").alias("n_c"),
        F.log((F.col("n_c") + smoothing) / F.lit(n + n_classes * smoothing)).alias("log_prior"),
        # Without any term in training, the priors alone decide.
        F.coalesce(F.log(F.coalesce("_K", F.lit(0)) + F.lit(size * smoothing)), F.lit(0.0)).alias("log_norm"),
    )
    return NaiveBayesModel(
        classes=classes,
        weights=weights.select(
            "term",
            F.col("cluster").cast("int").alias("cluster"),
            (F.log(F.col("k") + smoothing) - F.lit(math.log(smoothing))).alias("log_gain"),
        ),
        vocabulary=vocabulary,
        vocabulary_size=size,
        smoothing=smoothing,
    )


def model_table(model: NaiveBayesModel) -> DataFrame:
    """The dense model: one row per (cluster, term in W) with log_prior and log_likelihood."""
    classes = model.class_rows()
    unseen = math.log(model.smoothing)
    per_term = model.vocabulary.select(
        "term",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("cluster"), F.lit(lp).alias("log_prior"), F.lit(ln).alias("log_norm"))
                    for c, lp, ln in classes
                ]
            )
        ).alias("_c"),
    ).select("term", "_c.*")
    joined = per_term.join(model.weights, ["term", "cluster"], "left")
    return joined.select(
        F.col("cluster").cast("int").alias("cluster"),
        "term",
        F.col("log_prior").cast("double").alias("log_prior"),
        (F.lit(unseen) + F.coalesce("log_gain", F.lit(0.0)) - F.col("log_norm")).cast("double").alias("log_likelihood"),
    )


def predict(
    frequencies: DataFrame,
    documents: DataFrame,
    model: NaiveBayesModel,
    keys: tuple[str, ...] = ("id",),
    classes: list[tuple[int, float, float]] | None = None,
) -> DataFrame:
    """Most probable cluster for each document (keys...), ties to the smaller cluster number.

    ``frequencies`` holds (keys..., term, tf); ``documents`` lists every
    document to score (keys...), including those without known terms.
    ``classes`` may carry ``model.class_rows()`` when the model is reused.
    """
    classes = classes if classes is not None else model.class_rows()
    if not classes:
        return documents.select(*keys, F.lit(None).cast("int").alias("prediction"))
    known = frequencies.join(model.vocabulary_side(), "term", "left_semi")
    seen = known.join(model.weights_side(), "term").groupBy(*keys, "cluster").agg(
        F.sum(F.col("tf") * F.col("log_gain")).alias("_s")
    )
    per_doc = seen.groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("cluster", "_s"))).alias("_m"))
    sizes = known.groupBy(*keys).agg(F.sum("tf").alias("_n"))
    docs = documents.select(*keys).join(sizes, list(keys), "left").join(per_doc, list(keys), "left")
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("double")
    unseen = math.log(model.smoothing)
    scores = F.array(
        *[
            F.lit(lp) + n * F.lit(unseen - ln) + F.coalesce(F.element_at("_m", F.lit(c)), F.lit(0.0))
            for c, lp, ln in classes
        ]
    )
    labels = F.array(*[F.lit(c) for c, _, _ in classes])
    return docs.select(
        *keys,
        F.element_at(labels, F.array_position(scores, F.array_max(scores)).cast("int")).cast("int").alias("prediction"),
    )


def first_assignees(history: DataFrame) -> DataFrame:
    """(id, assignee): the first assigned_to value of each report."""
    return attribute_values(history, ["assigned_to"], "first").select("id", F.col("assigned_to").alias("assignee"))


def cluster_assignees(train_labels: DataFrame, assignees: DataFrame) -> DataFrame:
    """Per cluster, the first assignee occurring most often among its training reports (ties: smallest)."""
    counts = (
        train_labels.join(assignees.where(F.col("assignee").isNotNull()), "id")
        .groupBy("cluster", "assignee")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return counts.groupBy("cluster").agg(
        F.min_by("assignee", F.struct((-F.col("_n")).alias("n"), F.col("assignee").alias("a"))).alias("assignee")
    )


def suggest_assignee(predictions: DataFrame, assignees_by_cluster: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Each predicted document with its cluster's assignee (null if the cluster has none)."""
    # One row per cluster.
    return predictions.join(
        F.broadcast(assignees_by_cluster.withColumnRenamed("cluster", "prediction")), "prediction", "left"
    ).select(*keys, F.col("prediction").alias("cluster"), "assignee")


def accuracy(predictions: DataFrame) -> DataFrame:
    """Number of test reports and the share whose prediction equals the label (null when none)."""
    return predictions.agg(
        F.count(F.lit(1)).cast("long").alias("n_test"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )
