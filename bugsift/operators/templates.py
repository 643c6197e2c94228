"""Matching report summary lines against template lines.

Lines are split into words at single blanks (after dropping trailing blanks).
Two measures compare a line with a template:

* ``positional``: word i of the line against word i of a template of the same
  word count, through MD5-derived word numbers: dot product over the joint
  norm sqrt(sum of squares of both).
* ``cosine``: bag-of-words cosine similarity of exact word counts.

Both are joins, never a product of all lines with all templates: the
positional measure joins each line to the (broadcast) templates of the same
word count and works on the two hash arrays in place, the cosine joins on
the word itself, so only pairs that share a length or a word meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.functions.text import space_words
from bugsift.operators.attributes import attribute_values
from bugsift.session import small_side

EXACT = "decimal(38,0)"

# Lines that one task compares with the templates. Each may pair with every template, so many templates leave fewer lines to a task.
LINES_PER_TASK = 5_000
PAIRS_PER_TASK = 200_000


def summary_lines(history: DataFrame) -> DataFrame:
    """(id, line): the first summary of every report with one, resolved or not."""
    firsts = attribute_values(history, ["short_desc"], "first")
    return firsts.where(F.col("short_desc").isNotNull()).select("id", F.col("short_desc").alias("line"))


def word_hash(word: F.Column) -> F.Column:
    """First 8 hex digits of the MD5 digest of the word's UTF-8 bytes, as an unsigned number."""
    return F.conv(F.substring(F.md5(word), 1, 8), 16, 10).cast("long")


def line_words(lines: DataFrame, source: str, id_col: str = "id") -> DataFrame:
    """One row per word: (source, id, pos, word, hash)."""
    return lines.select(
        F.lit(source).alias("source"),
        F.col(id_col).cast("long").alias("id"),
        F.posexplode(space_words(F.col("line"))).alias("pos", "word"),
    ).withColumn("hash", word_hash(F.col("word")))


def hash_lines(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Word hashes of summary lines (source 'line') and template lines (source 'template')."""
    return line_words(lines, "line").unionByName(line_words(templates, "template", "template_id"))


def hashed(lines: DataFrame, id_col: str = "id") -> DataFrame:
    """(id, n_words, hashes, sq): the word hashes of each line in order and their exact sum of squares."""
    words = lines.select(F.col(id_col).cast("long").alias("id"), space_words(F.col("line")).alias("_w"))
    hashes = words.select("id", F.size("_w").alias("n_words"), F.transform("_w", word_hash).alias("hashes"))
    return hashes.withColumn(
        "sq",
        F.aggregate(
            "hashes",
            F.lit(0).cast(EXACT),
            lambda acc, h: (acc + h.cast(EXACT) * h.cast(EXACT)).cast(EXACT),
        ),
    )


def _equal_length_pairs(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Every line joined to the templates with the same (non-zero) word count; templates are broadcast."""
    lh = hashed(lines).where(F.col("n_words") > 0)
    th = hashed(templates, "template_id").select(
        F.col("id").alias("template_id"), "n_words", F.col("hashes").alias("t_hashes"), F.col("sq").alias("t_sq")
    )
    return lh.join(small_side(th), "n_words")


def _dot(pairs: DataFrame) -> F.Column:
    products = F.zip_with("hashes", "t_hashes", lambda a, b: a.cast(EXACT) * b.cast(EXACT))
    return F.aggregate(products, F.lit(0).cast(EXACT), lambda acc, x: (acc + x).cast(EXACT))


def pair_products(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Exact position-wise dot product of word hashes for line/template pairs of equal word count."""
    pairs = _equal_length_pairs(lines, templates)
    return pairs.select("id", "template_id", _dot(pairs).alias("dot"))


def pair_norms(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Joint norm sqrt(sum of squared line hashes + sum of squared template hashes) per equal-length pair."""
    pairs = _equal_length_pairs(lines, templates)
    return pairs.select("id", "template_id", F.sqrt((F.col("sq") + F.col("t_sq")).cast("double")).alias("norm"))


def match_positional(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """dot / norm for each equal-length pair; null when the norm is 0."""
    pairs = _equal_length_pairs(lines, templates)
    norm = F.sqrt((F.col("sq") + F.col("t_sq")).cast("double"))
    return pairs.select(
        "id", "template_id", F.try_divide(_dot(pairs).cast("double"), norm).alias("similarity")
    )


def _spread(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """The lines in small partitions by id, because pairing them with templates multiplies them."""
    n = lines.count()
    return lines.repartition(1 + max(n // LINES_PER_TASK, n * templates.count() // PAIRS_PER_TASK), "id")


def _bag(lines: DataFrame, id_col: str) -> DataFrame:
    """(id, sq, word, c): the count of each word of a line, with the sum of the line's squared counts."""
    words = lines.select(F.col(id_col).cast("long").alias("id"), F.explode(space_words(F.col("line"))).alias("word"))
    counts = words.where(F.col("word") != "").groupBy("id", "word").agg(F.count(F.lit(1)).alias("c"))
    bags = counts.groupBy("id").agg(F.sum(F.col("c") * F.col("c")).alias("sq"), F.collect_list(F.struct("word", "c")).alias("bag"))
    return bags.select("id", "sq", F.inline("bag"))


def match_cosine(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Bag-of-words cosine similarity for every line/template pair sharing a word (similarity > 0)."""
    lb = _bag(_spread(lines, templates), "id")
    tb = _bag(templates, "template_id").select(F.col("id").alias("template_id"), F.col("sq").alias("t_sq"), "word", F.col("c").alias("tc"))
    # The sums of squares come with the words, so that a task holds its pairs in one aggregation only and never joins them.
    dots = lb.join(small_side(tb), "word").groupBy("id", "template_id", "sq", "t_sq").agg(F.sum(F.col("c") * F.col("tc")).alias("dot"))
    # One division of whole numbers: equal word bags give exactly 1, and equal similarities equal values.
    similarity = F.sqrt(F.col("dot") * F.col("dot") / (F.col("sq") * F.col("t_sq")))
    return dots.select("id", "template_id", similarity.alias("similarity")).where(F.col("similarity") > 0)


def best_template(matches: DataFrame) -> DataFrame:
    """Most similar template of each line; ties to the smallest template_id."""
    return matches.groupBy("id").agg(
        F.max_by(
            F.struct("template_id", "similarity"),
            F.struct(F.col("similarity").alias("s"), (-F.col("template_id")).alias("t")),
        ).alias("_b")
    ).select("id", "_b.template_id", "_b.similarity")


MEASURES = ("cosine", "positional")


def match_templates(lines: DataFrame, templates: DataFrame, measure: str = "cosine") -> DataFrame:
    """(id, template_id, similarity) under the chosen measure: 'cosine' (default) or 'positional'."""
    if measure == "cosine":
        return match_cosine(lines, templates)
    if measure == "positional":
        return match_positional(lines, templates)
    raise ValueError(f"measure must be one of {MEASURES}")
