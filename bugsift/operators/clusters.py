"""Report points, nearest-centre assignment and k-means.

Each resolved report becomes a point: x from its category codes, y from its
ratings and the evidence of its terms. Points are grouped by k-means; the
centres are a small model (k rows), so assignment evaluates k distance
expressions per point instead of joining points to centres.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.operators.cleaning import corpus_tokens
from bugsift.session import durable, small_side

DEFAULT_K = 25
DEFAULT_ITERATIONS = 20
TOPIC_TERM_WEIGHT = 10.0
FREQUENT_TERM_WEIGHT = 10.0
# Distinct points that one task of a repeatable fit holds.
POINTS_PER_PARTITION = 200_000
PROFILED_ATTRIBUTES = ("assigned_to", "product", "component", "op_sys", "version", "priority", "severity")


def term_evidence(
    corpus: DataFrame, topic_terms: DataFrame, frequent: DataFrame, vocabulary_size: int | None = None
) -> DataFrame:
    """Per report: 10 per token occurrence that is a topic term plus 10 per one that is a frequent term.

    Both term sets are subsets of the vocabulary, so a known ``vocabulary_size``
    bounds their size.
    """
    topic = topic_terms.select("term").distinct().withColumn("_t", F.lit(TOPIC_TERM_WEIGHT))
    freq = frequent.select("term").distinct().withColumn("_f", F.lit(FREQUENT_TERM_WEIGHT))
    tokens = corpus_tokens(corpus)
    scored = tokens.join(small_side(topic, upper_bound=vocabulary_size), "term", "left").join(
        small_side(freq, upper_bound=vocabulary_size), "term", "left"
    )
    per_report = scored.groupBy("id").agg(
        F.sum(F.coalesce("_t", F.lit(0.0)) + F.coalesce("_f", F.lit(0.0))).alias("_e")
    )
    return corpus.select("id").join(per_report, "id", "left").select(
        "id", F.coalesce("_e", F.lit(0.0)).cast("double").alias("score")
    )


def computed_value(attached: DataFrame, priority: DataFrame, severity: DataFrame, evidence: DataFrame) -> DataFrame:
    """y = priority score + severity score + term evidence, each 0 when missing."""
    return (
        attached.select("id")
        .join(priority.withColumnRenamed("score", "_p"), "id", "left")
        .join(severity.withColumnRenamed("score", "_s"), "id", "left")
        .join(evidence.withColumnRenamed("score", "_e"), "id", "left")
        .select(
            "id",
            (F.coalesce("_p", F.lit(0.0)) + F.coalesce("_s", F.lit(0.0)) + F.coalesce("_e", F.lit(0.0)))
            .cast("double")
            .alias("y"),
        )
    )


def report_points(given: DataFrame, computed: DataFrame) -> DataFrame:
    """(id, x, y) for each resolved report."""
    return given.join(computed, "id").select("id", "x", "y")


def standin_centres(points: DataFrame, k: int = DEFAULT_K) -> list[tuple[float, float]]:
    """The first k distinct points by ascending report id, as a fixed stand-in for a fitted model.

    A top-k of k rows; the result is the model, so it is returned to the caller.
    """
    firsts = points.groupBy("x", "y").agg(F.min("id").alias("_first"))
    rows = firsts.orderBy("_first").limit(k).collect()
    return [(float(r["x"]), float(r["y"])) for r in rows]


def squared_distances(centres: list[tuple[float, float]]) -> F.Column:
    dx = [F.col("x") - F.lit(cx) for cx, _ in centres]
    dy = [F.col("y") - F.lit(cy) for _, cy in centres]
    return F.array(*[a * a + b * b for a, b in zip(dx, dy)])


def assign_clusters(points: DataFrame, centres: list[tuple[float, float]]) -> DataFrame:
    """Nearest centre of each point (ties to the lower centre number) and the squared distance."""
    if not centres:
        return points.select("id", "x", "y", F.lit(None).cast("int").alias("cluster"), F.lit(None).cast("double").alias("distance"))
    d = squared_distances(centres)
    return points.select("id", "x", "y", d.alias("_d")).select(
        "id",
        "x",
        "y",
        (F.array_position("_d", F.array_min("_d")) - 1).cast("int").alias("cluster"),
        F.array_min("_d").alias("distance"),
    )


def cluster_cost(assigned: DataFrame, k: int) -> DataFrame:
    """Sum of squared distances to the assigned centres, with the number of points and centres."""
    return assigned.agg(
        F.coalesce(F.sum("distance"), F.lit(0.0)).cast("double").alias("cost"),
        F.count(F.lit(1)).cast("long").alias("n_points"),
        F.lit(int(k)).cast("int").alias("k"),
    )


def cluster_members(assigned: DataFrame) -> DataFrame:
    """Report ids of each cluster, ascending and distinct, with their number.

    The id array of a cluster grows with the cluster; ``cluster_report``
    gives the same membership in long form for very large clusters.
    """
    return assigned.groupBy("cluster").agg(
        F.array_sort(F.collect_set("id")).alias("ids"),
    ).select("cluster", "ids", F.size("ids").cast("long").alias("size"))


def cluster_report(assigned: DataFrame) -> DataFrame:
    """Members (cluster, id, x, y) of every cluster holding two or more reports."""
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    # One row per cluster: at most k rows.
    return assigned.join(F.broadcast(sizes.select("cluster")), "cluster", "left_semi").select(
        "cluster", "id", "x", "y"
    )


def fit_clusters(points: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_ITERATIONS, seed: int = 1):
    """Euclidean k-means on the unscaled (x, y) points."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(points)
    return KMeans(k=k, maxIter=max_iter, seed=seed, featuresCol="features").fit(data)


def fit_clusters_repeatably(
    points: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_ITERATIONS, seed: int = 1
) -> list[tuple[float, float]]:
    """The centres of k-means, the same for equal points however their table is partitioned or ordered.

    Fits the distinct points, weighted by their number of reports. Their partitions and the order within depend on the
    points alone. Coordinates are whole numbers, so sums don't depend on the order in which tasks finish. Without points there are no centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    distinct = durable(points.groupBy("x", "y").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    n = distinct.count()
    if n == 0:
        return []
    placed = durable(distinct.repartition(1 + n // POINTS_PER_PARTITION, "x", "y").sortWithinPartitions("x", "y"))
    data = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(placed)
    model = KMeans(k=k, maxIter=max_iter, seed=seed, weightCol="weight", solver="row").fit(data)
    return sorted(model_centres(model))


def cluster_profile(assigned: DataFrame, attached: DataFrame, corpus: DataFrame) -> DataFrame:
    """How many reports of each cluster with two or more reports have each attribute value and term.

    (cluster, attribute, value, n, n_reports). All attributes are counted in one aggregation, which sums up each input
    partition before the shuffle, so a cluster with most reports makes no hot task.
    """
    # One row per cluster: at most k rows.
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n_reports")).where(F.col("n_reports") > 1)
    reports = assigned.select("id", "cluster").join(attached, "id").join(corpus.select("id", "tokens"), "id", "left")

    def entry(attribute: str, value: F.Column) -> F.Column:
        return F.struct(F.lit(attribute).alias("attribute"), value.alias("value"))

    values = F.array(*[entry(a, F.col(a)) for a in PROFILED_ATTRIBUTES])
    terms = F.transform(F.array_distinct(F.coalesce("tokens", F.array().cast("array<string>"))), lambda t: entry("term", t))
    counted = (
        reports.select("cluster", F.inline(F.concat(values, terms)))
        .where(F.col("value").isNotNull())
        .groupBy("cluster", "attribute", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.join(F.broadcast(sizes), "cluster").select("cluster", "attribute", "value", "n", "n_reports")


def model_centres(model) -> list[tuple[float, float]]:
    return [(float(c[0]), float(c[1])) for c in model.clusterCenters()]


def search_k(
    points: DataFrame,
    start: int = DEFAULT_K,
    step: int = 5,
    threshold: float | None = None,
    max_k: int | None = None,
    max_iter: int = DEFAULT_ITERATIONS,
    seed: int = 1,
):
    """Raise k from ``start`` by ``step``, refitting while the cost is at least ``threshold`` and k <= max_k.

    Without a threshold a single model is fitted at ``start``. Returns the
    (k, cost) history and the last model. Points are persisted for the fits.
    """
    points = points.persist()
    history = []
    k = start
    model = None
    try:
        while True:
            model = fit_clusters(points, k, max_iter, seed)
            cost = float(model.summary.trainingCost)
            history.append((k, cost))
            if threshold is None or cost < threshold:
                break
            k += step
            if max_k is not None and k > max_k:
                break
    finally:
        points.unpersist()
    return history, model
