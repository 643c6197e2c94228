"""Reducing report text to its technical vocabulary.

Text flows in long form, one row per token ``(key..., pos, token)``, so each
cleaning step is a projection, a filter or a join:

normalize -> tokenize -> trim -> drop dictionary words -> drop short tokens
-> drop noise -> regroup into ordered token arrays.

The dictionary is joined by broadcast when its size is proven small; tokens
are never exploded against it. Regrouping collects the surviving tokens of
one report (bounded by the report's own text) on its key; when the input is
already hash partitioned on that key (it comes out of the attribute
aggregation), the regrouping needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bugsift.functions import text as T
from bugsift.session import small_side

DICTIONARY = "dictionary"
STOP = "stop"


def load_word_lists(words: DataFrame, list_name: str | None = None) -> DataFrame:
    """Distinct (list, word) pairs exactly as stored, optionally for one list only."""
    chosen = words if list_name is None else words.where(F.col("list") == list_name)
    return chosen.select("list", "word").distinct()


def word_list(words: DataFrame, name: str) -> DataFrame:
    """Distinct entries of one list, exactly as stored (no trimming, no case change)."""
    return words.where(F.col("list") == name).select("word").distinct()


def normalize_text(texts: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Lower-case each text and delete the seventeen punctuation characters."""
    return texts.select(*keys, T.normalize(F.col("text")).alias("text"))


def tokenize(normalized: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per piece between separators, empty pieces included, with its 0-based position."""
    return normalized.select(*keys, F.posexplode(T.split_pieces(F.col("text"))).alias("pos", "token"))


def trim_tokens(tokens: DataFrame) -> DataFrame:
    """Strip at most one each of five marks from both ends of every token; every row is kept."""
    return tokens.withColumn("token", T.trim_token(F.col("token")))


def _without(tokens: DataFrame, entries: DataFrame) -> DataFrame:
    return tokens.join(small_side(entries.withColumnRenamed("word", "token")), "token", "left_anti")


def drop_stop_words(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Remove tokens equal to a stop-list entry (case-sensitive, entries as stored)."""
    return _without(tokens, word_list(words, STOP)).select(*_columns(tokens))


def drop_dictionary_words(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Remove tokens equal to a dictionary entry; entries are used exactly as stored."""
    return _without(tokens, word_list(words, DICTIONARY)).select(*_columns(tokens))


def drop_short_tokens(tokens: DataFrame) -> DataFrame:
    """Remove empty and one-character tokens (code points)."""
    return tokens.where(F.length("token") >= 2)


def drop_noise(tokens: DataFrame, include_email_hyphen: bool = False) -> DataFrame:
    """Remove tokens that wholly match a noise rule."""
    return tokens.where(~T.is_noise(F.col("token"), include_email_hyphen))


def noise_rule_hits(tokens: DataFrame, include_email_hyphen: bool = False) -> DataFrame:
    """(token, rule) for each distinct token and each noise rule matching all of it."""
    return (
        tokens.select("token")
        .distinct()
        .select("token", F.explode(T.matching_rules(F.col("token"), include_email_hyphen)).alias("rule"))
    )


def _columns(df: DataFrame) -> list[str]:
    return list(df.columns)


def clean_tokens(
    texts: DataFrame,
    words: DataFrame,
    keys: tuple[str, ...] = ("id",),
    remove_stop_words: bool = False,
    include_email_hyphen: bool = False,
) -> DataFrame:
    """Long-form tokens of ``texts`` with a ``keep`` flag for the ones that survive cleaning.

    Every piece keeps its row (so texts left with no token are not lost);
    dictionary and stop-word membership come from one broadcast left join.
    """
    pieces = trim_tokens(tokenize(normalize_text(texts, keys), keys))
    dictionary = word_list(words, DICTIONARY)
    if remove_stop_words:
        dictionary = dictionary.union(word_list(words, STOP)).distinct()
    flagged = pieces.join(
        small_side(dictionary.select(F.col("word").alias("token"), F.lit(True).alias("_listed"))),
        "token",
        "left",
    )
    keep = (
        F.col("_listed").isNull()
        & (F.length("token") >= 2)
        & ~T.is_noise(F.col("token"), include_email_hyphen)
    )
    return flagged.select(*keys, "pos", "token", keep.alias("keep"))


def regroup(flagged: DataFrame, keys: tuple[str, ...] = ("id",)) -> DataFrame:
    """Ordered arrays of the kept tokens per key; keys with none get an empty array."""
    kept = F.when(F.col("keep"), F.struct("pos", "token"))
    return flagged.groupBy(*keys).agg(
        F.transform(F.sort_array(F.collect_list(kept)), lambda s: s.getField("token")).alias("tokens")
    )


def build_corpus(
    texts: DataFrame,
    words: DataFrame,
    keys: tuple[str, ...] = ("id",),
    remove_stop_words: bool = False,
    include_email_hyphen: bool = False,
) -> DataFrame:
    """Each text reduced to its ordered list of cleaned technical tokens (repeats kept)."""
    return regroup(clean_tokens(texts, words, keys, remove_stop_words, include_email_hyphen), keys)


def corpus_tokens(corpus: DataFrame) -> DataFrame:
    """Long form of a corpus: (id, pos, term), pos being the index in the tokens array."""
    return corpus.select("id", F.posexplode("tokens").alias("pos", "term"))
