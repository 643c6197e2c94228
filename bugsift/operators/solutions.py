"""Problem prediction: the resolved report most similar to an open one, by the cosine of their summary terms.

The search is exact and never pairs all reports. The terms that two summaries share are a subset of each, and summaries
have few technical terms. So the subsets of all resolved summaries are listed once, each with the shortest summary that
holds it, and an open summary looks up its own subsets. This work grows with the number of reports, not with its square.
Texts with more than ``SHORT`` terms, such as pasted stack traces, have too many subsets. They look up those of their
heaviest terms, which gives a lower bound for the best match, and then meet only the texts that can still reach it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bugsift.operators.attributes import RESOLVED, attribute_values
from bugsift.operators.cleaning import build_corpus, corpus_tokens
from bugsift.session import durable, small_side

OPEN_STATUSES = ("NEW", "UNCONFIRMED", "ASSIGNED", "REOPENED")
# Terms of a text whose subsets are all looked up: at most 2^10 subsets.
SHORT = 10
# Texts whose subsets one task lists.
TEXTS_PER_TASK = 2_500


def term_bags(summaries: DataFrame, words: DataFrame) -> DataFrame:
    """(id, bag, sq): the cleaned terms of each text with their counts in term order, and the sum of squared counts.

    Texts without terms have no row.
    """
    counts = corpus_tokens(build_corpus(summaries, words)).groupBy("id", "term").agg(F.count("*").alias("c"))
    return counts.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("term", "c"))).alias("bag"), F.sum(F.col("c") * F.col("c")).alias("sq"))


def _shared_terms(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """(term, t): the terms that both sides hold, numbered so that the most frequent come first."""
    sides = [bags.select(F.explode("bag.term").alias("term"), F.lit(own).alias("own")) for own, bags in enumerate([known, wanted])]
    counts = sides[0].union(sides[1]).groupBy("term").agg(F.sum(1 - F.col("own")).alias("n"), F.sum("own").alias("m"))
    ordered = counts.where("n > 0 and m > 0").orderBy(F.desc("n"), "term")
    return durable(ordered.select("term", F.monotonically_increasing_id().alias("t")))


def _numbered(bags: DataFrame, terms: DataFrame) -> DataFrame:
    """(id, sq, bag): each bag reduced to the numbered terms, as (t, c) with the most frequent term first."""
    entries = bags.select("id", "sq", F.inline("bag")).join(terms, "term")
    return entries.groupBy("id", "sq").agg(F.sort_array(F.collect_list(F.struct("t", "c"))).alias("bag"))


def _subsets(bags: DataFrame, *kept: str) -> DataFrame:
    """Every subset of the heaviest ``SHORT`` terms of each bag: the ``kept`` columns, terms (in order) and their counts.

    The bags are put in small partitions first, because this multiplies them.
    """
    heaviest = F.slice(F.sort_array(F.transform("bag", lambda e: F.struct(e["c"].alias("c"), e["t"].alias("t"))), asc=False), 1, SHORT)
    chosen = F.sort_array(F.transform(heaviest, lambda e: F.struct(e["t"].alias("t"), e["c"].alias("c")))).alias("chosen")
    spread = bags.repartition(1 + bags.count() // TEXTS_PER_TASK).select(*kept, chosen)
    # Bit i of the number of a subset tells whether it has term i.
    numbers = F.explode(F.expr("sequence(1, shiftleft(1, size(chosen)) - 1)")).alias("number")
    numbered = spread.select(*kept, F.col("chosen.t").alias("t"), F.col("chosen.c").alias("c"), numbers)
    terms, counts = [F.filter(part, lambda _, i: F.getbit("number", i) == 1) for part in ("t", "c")]
    return numbered.select(*kept, terms.alias("terms"), counts.alias("counts"))


def _dot(bag: str, other: str) -> Column:
    """The sum of the products of counts over the shared terms of two bags."""
    theirs = F.map_from_entries(other)
    return F.aggregate(bag, F.lit(0).cast("long"), lambda total, e: total + e["c"] * F.coalesce(F.try_element_at(theirs, e["t"]), F.lit(0)))


def _candidate() -> Column:
    """Closeness first, then the smallest id."""
    return F.struct((F.col("dot") * F.col("dot") / F.col("other_sq")).alias("s"), (-F.col("match_id")).alias("m"), "dot", "other_sq")


def _best_by_subset(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """(w, b): the best match that shares one of the subsets of each wanted bag.

    Of the known bags with equal counts for a subset, only the one with the smallest sum of squares can be the best.
    """
    # A hash comes first in the keys, because whole arrays are slow to sort by.
    key = F.xxhash64("terms").alias("h")
    offered = _subsets(known, "sq", "match_id").groupBy(key, "terms", "counts").agg(F.min(F.struct("sq", "match_id")).alias("k"))
    met = _subsets(wanted, "w").select("w", key, "terms", F.col("counts").alias("own")).join(offered, ["h", "terms"])
    dot = F.aggregate(F.zip_with("own", "counts", lambda a, c: a * c), F.lit(0).cast("long"), lambda total, x: total + x)
    met = met.select("w", dot.alias("dot"), F.col("k.sq").alias("other_sq"), F.col("k.match_id").alias("match_id"))
    return met.groupBy("w").agg(F.max(_candidate()).alias("b"))


def _best_of_long(asked: DataFrame, known: DataFrame) -> DataFrame:
    """(w, b): the best match at least as good as the one in ``asked`` (w, bag, b) among the pairs in which one bag or both are long.

    What two such bags share may be listed for neither, so ``b`` may be null.
    """

    def total(squares: Column, n: Column | int) -> Column:
        return F.aggregate(F.slice(squares, 1, n), F.lit(0).cast("long"), lambda x, y: x + y)

    # Two bags meet at the rarest term they share. By Cauchy and Schwarz, dot * dot is at most the squares of the wanted bag up
    # to this term times as many squares of the known one, so the most frequent terms alone can't reach the bound.
    squares = F.transform("bag", lambda e: e["c"] * e["c"])
    entries = asked.select("w", "bag", F.coalesce("b.s", F.lit(0.0)).alias("least"), squares.alias("squares"), F.posexplode("bag.t").alias("pos", "t"))
    reach = total(F.col("squares"), F.col("pos") + 1).alias("reach")
    entries = entries.select("w", F.col("bag").alias("own"), (F.col("least") * (1 - 1e-9)).alias("least"), reach, "pos", "t").where("reach >= least")
    heaviest = F.sort_array(squares, asc=False)
    shares = F.array(*[total(heaviest, n) / F.col("sq") for n in range(1, SHORT + 1)], F.lit(1.0))
    postings = known.select("match_id", "bag", F.col("sq").alias("other_sq"), shares.alias("shares")).select("*", F.explode("bag.t").alias("t"))

    enough = F.col("reach") * F.element_at("shares", F.least(F.col("pos") + 1, F.lit(SHORT + 1))) >= F.col("least")
    to_long = entries.where(F.size("own") <= SHORT).join(postings.where(F.size("bag") > SHORT), "t")
    pairs = to_long.union(entries.where(F.size("own") > SHORT).join(postings, "t")).where(enough)
    return pairs.withColumn("dot", _dot("own", "bag")).groupBy("w").agg(F.max(_candidate()).alias("b"))


def best_matches(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """The most similar bag of ``known`` for each bag of ``wanted`` (both id, bag, sq).

    Returns id, match_id and similarity; ties go to the smallest id. Bags that share no term with any known one have no
    row. Similarities are ranked by dot * dot / sq, whole numbers that doubles hold exactly for texts of up to some
    thousand terms, so equal ones tie and different ones don't.
    """
    terms = small_side(_shared_terms(wanted, known))
    # Terms of one side only don't change which match is the best, so bags that differ in them alone are compared once.
    known = _numbered(known, terms).groupBy("bag").agg(F.min(F.struct("sq", "id")).alias("k"))
    known = durable(known.select("bag", F.col("k.sq").alias("sq"), F.col("k.id").alias("match_id")))
    wanted = durable(_numbered(wanted, terms))
    asked = durable(wanted.groupBy("bag").agg(F.min("id").alias("w")))
    asked = durable(asked.join(_best_by_subset(asked, known), "w", "left"))
    of_long = _best_of_long(asked, known).withColumnRenamed("b", "other")
    found = asked.join(of_long, "w", "left").select("bag", F.greatest("b", "other").alias("b")).where("b is not null")

    similarity = F.sqrt(F.col("b.dot") * F.col("b.dot") / (F.col("sq") * F.col("b.other_sq")))
    return wanted.join(found, "bag").select("id", (-F.col("b.m")).alias("match_id"), similarity.alias("similarity"))


def suggest_solution(reports: DataFrame, history: DataFrame, words: DataFrame) -> DataFrame:
    """Each open report with its most similar resolved one and how that was resolved.

    Returns id, match_id, similarity and resolution. An open report whose summary shares no term with a resolved one
    keeps its row, with nulls.
    """
    first = durable(attribute_values(history, ["short_desc", "resolution"], "first"))
    compared = reports.where(F.col("current_status").isin(*OPEN_STATUSES, RESOLVED))
    compared = compared.select("id", (F.col("current_status") == RESOLVED).alias("solved")).distinct()
    summaries = first.select("id", F.col("short_desc").alias("text")).where("text is not null")
    bags = durable(term_bags(summaries, words).join(compared, "id"))
    matches = best_matches(bags.where("not solved"), bags.where("solved"))
    solved = first.select(F.col("id").alias("match_id"), "resolution")
    waiting = compared.where("not solved").select("id")
    return waiting.join(matches, "id", "left").join(solved, "match_id", "left").select("id", "match_id", "similarity", "resolution")
