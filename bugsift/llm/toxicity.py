"""Toxicity by weak supervision.

Many voters look at a text: lexicons of insults, patterns such as an insult after "you", and lexicons of words and word
stems that reviewed texts of the training part suggest. No voter is right on its own. A generative model of the
unknown true label estimates how often each voter errs on toxic and on clean texts, and how strongly
voters agree beyond that; voters that repeat each other count less. The review is one more voter, with known error rates. Its posterior labels then train a linear classifier over the words that the voters know, which scores all texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bugsift.llm.corpus import Workspace, read_corpus

# Words by which English texts insult, grouped by what they express.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool retard retarded brainless",
    "contempt": "pathetic worthless useless disgusting loser losers failure coward ugly disgrace clown clowns joke",
    "dehumanising": "scum trash garbage vermin filth filthy parasite parasites rat pig pigs subhuman animals",
    "abuse": "bastard bastards bitch asshole crap damn hell jerk shit fuck fucking slut whore",
}
LEXICON_OF = {word: name for name, words in LEXICONS.items() for word in words.split()}
STEMS = (3, 4, 5, 6)
VOTERS = [*LEXICONS, "addressed", "shouted", "repeated", "learned word", *[f"learned stem of {n}" for n in STEMS]]
# The classifier and the learned lexicons come from at most so many reviewed texts, chosen by a hash of their ids.
MAX_REVIEWED = 30_000
MAX_LEARNED = 2_000
FOLDS = 5
DISTINCT_TERMS = 500_000
# How often a reviewer takes a clean text for toxic, and a toxic one as such. Without this anchor the model may settle on
# one kind of toxic texts, such as those of the commonest language.
REVIEW_RATES = (0.005, 0.95)
# Used while no reviewed text shows what toxic texts look like.
UNTRAINED_BIAS, UNTRAINED_WEIGHT = -2.0, 3.0


def held_out(doc_id: Column) -> Column:
    """One in ``FOLDS`` texts is never learned from."""
    return F.crc32(doc_id.cast("string")) % FOLDS == 0


def distinct_words(text: str | None) -> set[str]:
    return set(re.findall(r"\w+", (text or "").lower()))


def terms_of(word: str) -> list[str]:
    """A word and its stems, which a following * marks."""
    return [word, *[word[:n] + "*" for n in STEMS if len(word) > n]]


def term_statistics(reviewed: DataFrame) -> DataFrame:
    """In how many toxic and clean texts each word and stem occurs: term, toxic, clean."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            terms = list(toxic.keys() | clean.keys())
            arrays = [pa.array(terms, pa.string()), *[pa.array([c[t] for t in terms], pa.int64()) for c in (toxic, clean)]]
            return pa.RecordBatch.from_arrays(arrays, ["term", "toxic", "clean"])

        toxic, clean = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                (toxic if label.as_py() else clean).update({t for word in distinct_words(text.as_py()) for t in terms_of(word)})
                if len(toxic) + len(clean) > DISTINCT_TERMS:
                    yield rows()
                    toxic, clean = Counter(), Counter()
        yield rows()

    counted = reviewed.select("text", "toxic").mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learned_terms(statistics: DataFrame, n_toxic: int, n_clean: int) -> dict[str, bool]:
    """The terms whose presence tells toxic from clean texts, and whether they speak for toxic ones.

    A term is taken if its likelihood ratio is too large for chance among all terms tested, at most ``MAX_LEARNED``.
    """
    def part(k: Column, n: int) -> Column:
        expected = n * (F.col("toxic") + F.col("clean")) / (n_toxic + n_clean)
        missing, expected_missing = n - k, n - expected
        log = lambda x, y: F.when(x > 0, x * F.ln(x / y)).otherwise(0.0)
        return log(k, expected) + log(missing, expected_missing)

    ratio = 2 * (part(F.col("toxic"), n_toxic) + part(F.col("clean"), n_clean))
    chance = 2 * math.log(max(1, statistics.count()) / 0.05)
    best = statistics.withColumn("ratio", ratio).where(F.col("ratio") > chance).orderBy(F.desc("ratio"), "term").limit(MAX_LEARNED)
    return {r["term"]: r["toxic"] * n_clean > r["clean"] * n_toxic for r in best.collect()}


def known_terms(words: set[str], learned: dict[str, bool]) -> list[str]:
    """The terms of a text that the lexicons or the learned terms hold."""
    return sorted({t for word in words for t in terms_of(word) if t in learned or t in LEXICON_OF})


def votes(text: str | None, words: set[str], learned: dict[str, bool]) -> int:
    """One bit for each voter that takes the text for toxic."""
    text = text or ""
    insults = [w for w in words if w in LEXICON_OF]
    signs = [(word, t) for word in words for t in terms_of(word) if learned.get(t)]
    kinds = {len(t) - 1 if t.endswith("*") else 0 for _, t in signs}
    cast = {LEXICON_OF[w] for w in insults}
    if insults and re.search(r"\byou(?:'re| are)?\W+(?:\w+\W+){0,2}?(?:%s)\b" % "|".join(map(re.escape, insults)), text.lower()):
        cast.add("addressed")
    if re.search(r"!!|\b[A-Z]{4,}\W+[A-Z]{4,}\W+[A-Z]{4,}\b", text):
        cast.add("shouted")
    if len({w for w, _ in signs} | set(insults)) > 1:
        cast.add("repeated")
    if 0 in kinds:
        cast.add("learned word")
    cast |= {f"learned stem of {n}" for n in STEMS if n in kinds}
    return sum(1 << i for i, voter in enumerate(VOTERS) if voter in cast)


class LabelModel:
    """Error rates and correlations of voters, estimated without knowing the true labels.

    ``ballots`` has a row for each distinct combination of votes (0 or 1), the last voter being the review, and
    ``n`` how many texts have it. Expectation maximisation starts from the review.
    """

    def __init__(self, ballots: np.ndarray, n: np.ndarray, turns: int = 50):
        posterior = np.clip(ballots[:, -1], 0.05, 0.95)
        for _ in range(turns):
            shares = []
            self.rates, self.weights = np.empty((2, ballots.shape[1])), np.ones(ballots.shape[1])
            overlap = np.zeros((ballots.shape[1],) * 2)
            for label, p in enumerate((1 - posterior, posterior)):
                mass = n * p
                shares.append(mass.sum() + 1)
                self.rates[label] = (mass @ ballots + 0.5) / (mass.sum() + 1)
                self.rates[label, -1] = REVIEW_RATES[label]
                centred = ballots - self.rates[label]
                covariance = (centred * mass[:, None]).T @ centred / (mass.sum() + 1)
                spread = np.sqrt(self.rates[label] * (1 - self.rates[label]))
                overlap += mass.sum() / n.sum() * np.abs(covariance / np.outer(spread, spread))
            self.correlations = np.clip(overlap, 0, 1)
            # Voters that say the same beyond the label share one vote.
            self.weights = 1 / (1 + self.correlations.sum(axis=1) - np.diag(self.correlations))
            self.weights[-1] = 1
            self.prior = math.log(shares[1] / shares[0])
            posterior = self.posterior(ballots)

    def posterior(self, ballots: np.ndarray) -> np.ndarray:
        """The probability that a text with these votes is toxic."""
        clean, toxic = np.clip(self.rates, 1e-4, 1 - 1e-4)
        evidence = ballots * np.log(toxic / clean) + (1 - ballots) * np.log((1 - toxic) / (1 - clean))
        return 1 / (1 + np.exp(-np.clip(self.prior + evidence @ self.weights, -30, 30)))


def train(docs: DataFrame, labels: DataFrame, work: Workspace) -> tuple[float, dict[str, float]]:
    """Bias and term weights of the classifier, from reviewed texts outside the held-out part."""
    untrained = UNTRAINED_BIAS, dict.fromkeys(LEXICON_OF, UNTRAINED_WEIGHT)
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_REVIEWED)
    reviewed = work.write(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "reviewed-texts")
    sizes = {r["toxic"]: r["count"] for r in reviewed.groupBy("toxic").count().collect()}
    if not (sizes.get(0) and sizes.get(1)):
        return untrained
    statistics = work.write(term_statistics(reviewed), "term-statistics")
    learned = learned_terms(statistics, sizes[1], sizes[0])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch["text"]]
            words = [distinct_words(t) for t in texts]
            cast = pa.array([votes(t, w, learned) for t, w in zip(texts, words)], pa.int32())
            terms = pa.array([known_terms(w, learned) for w in words], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([cast, terms, batch["toxic"]], ["votes", "terms", "toxic"])

    voted = work.write(reviewed.mapInArrow(vote, "votes int, terms array<string>, toxic int"), "votes")
    counts = voted.groupBy("votes", "toxic").count().orderBy("votes", "toxic").collect()
    ballots = np.array([[r["votes"] >> i & 1 for i in range(len(VOTERS))] + [r["toxic"]] for r in counts], dtype=float)
    posterior = LabelModel(ballots, np.array([r["count"] for r in counts], dtype=float)).posterior(ballots)
    believed = [(r["votes"], r["toxic"], float(p)) for r, p in zip(counts, posterior)]
    believed = docs.sparkSession.createDataFrame(believed, "votes int, toxic int, p double")

    terms = sorted(learned.keys() | LEXICON_OF.keys())
    vectors = CountVectorizerModel.from_vocabulary(terms, inputCol="terms", outputCol="features", minTF=1.0)
    both = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("p").alias("w")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("p")).alias("w"))))
    rows = vectors.transform(voted.join(F.broadcast(believed), ["votes", "toxic"])).select("features", both.alias("b")).select("features", "b.*")
    fitted = LogisticRegression(weightCol="w", regParam=1e-4, maxIter=60, standardization=False).fit(rows.where("w > 0"))
    weights = fitted.coefficients.toArray()
    return float(fitted.intercept), {t: float(w) for t, w in zip(terms, weights) if w}


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How likely each text is toxic: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).

    ``labels`` (doc_id, toxic) holds reviewed texts. Without toxic and clean ones among them the lexicons decide. A null
    text counts as empty and gets the score of a text without known words; a null id is not held out.
    """
    work = Workspace(docs.sparkSession)
    bias, weights = train(docs, labels, work)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = []
            for text in batch["text"]:
                found = {t for word in distinct_words(text.as_py()) for t in terms_of(word) if t in weights}
                sums.append(bias + sum(weights[t] for t in sorted(found)))
            scores = 1 / (1 + np.exp(-np.clip(np.array(sums, dtype=float), -500, 500)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores)], ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "text")
    scored = texts.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double")
    return work.finish(scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int")), "toxicity")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of each document, learned from the reviewed ones."""
    return score_toxicity(read_corpus(spark, tables_dir, "documents"), read_corpus(spark, tables_dir, "labels"))
