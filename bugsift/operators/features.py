"""Scoring report terms and ratings, and numbering categories.

Term scores weight each distinct term of a report by four rules; ratings
score priority and severity; category codes number the values of four
attributes so that a report gets an x coordinate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.functions.ranking import dense_index
from bugsift.session import small_side

# Rule weights for a term of a report: repeated (more than 3 times), long
# (more than 7 characters), in the raw summary, in the raw resolution.
REPEATED_WEIGHT = 10.0
LONG_WEIGHT = 100.0
PROBLEM_WEIGHT = 1000.0
SOLUTION_WEIGHT = 10000.0
REPEAT_THRESHOLD = 3
LONG_THRESHOLD = 7

# Ratings that score 100: priorities P1 to P3; severities major, critical, enhancement.
URGENT_PRIORITIES = ("P1", "P2", "P3")
SERIOUS_SEVERITIES = ("major", "critical", "enhancement")
RATING_SCORE = 100.0

# Attributes whose values are numbered to place a report on the x axis.
CATEGORY_ATTRIBUTES = ("product", "component", "op_sys", "version")


def term_rules(frequencies: DataFrame, attached: DataFrame) -> DataFrame:
    """Flags for each (report, term): repeated, long, in the raw summary, in the raw resolution.

    Terms are cleaned and the pieces of the raw summary and resolution (split
    at single blanks) are not, so matches are exact and case-sensitive.
    """
    raw = attached.select(
        "id",
        F.split("short_desc", " ", -1).alias("_d"),
        F.split("resolution", " ", -1).alias("_r"),
    )
    joined = frequencies.join(raw, "id", "left")
    return joined.select(
        "id",
        "term",
        F.col("tf").cast("long").alias("tf"),
        (F.col("tf") > REPEAT_THRESHOLD).alias("repeated"),
        (F.length("term") > LONG_THRESHOLD).alias("long"),
        F.coalesce(F.array_contains("_d", F.col("term")), F.lit(False)).alias("problem"),
        F.coalesce(F.array_contains("_r", F.col("term")), F.lit(False)).alias("solution"),
    )


def term_scores(rules: DataFrame) -> DataFrame:
    """Score = 10 if repeated + 100 if long + 1000 if in summary + 10000 if in resolution."""
    score = (
        F.when(F.col("repeated"), REPEATED_WEIGHT).otherwise(0.0)
        + F.when(F.col("long"), LONG_WEIGHT).otherwise(0.0)
        + F.when(F.col("problem"), PROBLEM_WEIGHT).otherwise(0.0)
        + F.when(F.col("solution"), SOLUTION_WEIGHT).otherwise(0.0)
    )
    return rules.select("id", "term", score.alias("score"))


def document_vectors(scores: DataFrame, vocabulary: DataFrame, size: int) -> DataFrame:
    """One sparse vector per report: sorted term indices and their non-zero scores.

    Vectors are kept as (size, indices, values) columns; ``to_ml_vectors``
    turns them into ``pyspark.ml`` vectors for model fitting.
    """
    entries = scores.where(F.col("score") != 0).join(vocabulary.select("term", "term_id"), "term")
    grouped = entries.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("term_id", "score"))).alias("_e"))
    return grouped.select(
        "id",
        F.lit(int(size)).cast("int").alias("size"),
        F.transform("_e", lambda e: e.getField("term_id")).alias("indices"),
        F.transform("_e", lambda e: e.getField("score").cast("double")).alias("values"),
    )


def to_ml_vectors(vectors: DataFrame, output: str = "features") -> DataFrame:
    """Convert (size, indices, values) columns into a ``pyspark.ml`` sparse vector column.

    A small per-report helper at the boundary to ``pyspark.ml``, which has no
    built-in expression that builds sparse vectors; rows reach it in Arrow batches.
    """
    from pyspark.ml.linalg import SparseVector, VectorUDT

    @F.udf(VectorUDT(), useArrow=True)
    def sparse(size, indices, values):
        return SparseVector(size, list(indices), list(values))

    return vectors.withColumn(output, sparse("size", "indices", "values"))


def rating_score(value_col: str, accepted: tuple[str, ...]) -> F.Column:
    return F.when(F.col(value_col).isin(list(accepted)), RATING_SCORE).otherwise(0.0)


def priority_score(attached: DataFrame) -> DataFrame:
    """100 when the first priority is exactly P1, P2 or P3, else 0."""
    return attached.select("id", rating_score("priority", URGENT_PRIORITIES).alias("score"))


def severity_score(attached: DataFrame) -> DataFrame:
    """100 when the first severity is exactly major, critical or enhancement, else 0."""
    return attached.select("id", rating_score("severity", SERIOUS_SEVERITIES).alias("score"))


def category_codes(history: DataFrame, attributes: tuple[str, ...] = CATEGORY_ATTRIBUTES) -> DataFrame:
    """Dense 0-based code of each distinct value of each category attribute, in binary order.

    All log rows count (any report, any revision). Values are numbered with
    one global range-partitioned index over (attribute, what); subtracting
    each attribute's first index (one row per attribute) restarts codes at 0.
    """
    values = (
        history.where(F.col("attribute").isin(list(attributes)) & F.col("what").isNotNull())
        .select("attribute", "what")
        .distinct()
    )
    indexed = dense_index(values, [F.col("attribute"), F.col("what")], name="_g")
    starts = indexed.groupBy("attribute").agg(F.min("_g").alias("_start"))
    return indexed.join(F.broadcast(starts), "attribute").select(
        "attribute", "what", (F.col("_g") - F.col("_start")).cast("int").alias("code")
    )


def encode_categories(attached: DataFrame, codes: DataFrame) -> DataFrame:
    """(id, attribute, what, code) for each resolved report's first value of each category."""
    stacked = attached.select(
        "id",
        F.explode(
            F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).alias("what")) for a in CATEGORY_ATTRIBUTES])
        ).alias("_a"),
    ).select("id", "_a.attribute", "_a.what")
    stacked = stacked.where(F.col("what").isNotNull())
    return stacked.join(small_side(codes), ["attribute", "what"]).select("id", "attribute", "what", "code")


def given_value(attached: DataFrame, encoded: DataFrame) -> DataFrame:
    """x = sum of the report's category codes (a missing attribute adds 0), as a double."""
    sums = encoded.groupBy("id").agg(F.sum("code").alias("_x"))
    return attached.select("id").join(sums, "id", "left").select(
        "id", F.coalesce(F.col("_x"), F.lit(0)).cast("double").alias("x")
    )
