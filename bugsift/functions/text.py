"""Column expressions for cleaning report text.

Everything here is a built-in Spark expression, so cleaning runs inside
whole-stage code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seventeen punctuation characters deleted (not blanked) from report text.
DELETED_CHARACTERS = ',;)(}{+#*][|!`="?'

# Characters that separate tokens: space, line feed, tab, carriage return.
SEPARATOR_PATTERN = "[ \n\t\r]"

# At most one each of these marks is stripped, first from the end in this
# order (. : , ~ -), then from the start in the same order.
TRIM_SUFFIX_PATTERN = r"-?~?,?:?\.?\z"
TRIM_PREFIX_PATTERN = r"\A\.?:?,?~?-?"

# Noise rules: a token is noise when one of these patterns matches the whole
# token. \d and \w are ASCII classes, as in Java and RE2.
NOISE_RULES: dict[str, str] = {
    "ticket": r"\d{4}-\d{4}-\d{4}",
    "email": r"\w+@[\w.]+",
    "phone": r"[0-9]{1,3}[ -.][0-9]{1,3}[ -.][0-9]{4,10}",
    "number": r"\d{10}",
    "date": r"([1-9]|0[1-9]|1[012])[- /]([1-9]|0[1-9]|[12][0-9]|3[01])[- /.](\d{2}|\d{4})",
    "time": r"(0[1-9]|[12][0-9]):\d{2}:\d{2}",
    "short_time": r"\d{1,2}:\d{2}",
    "long_time": r"(0[1-9]|[12][0-9]):\d{2}:\d{2}.\d{3}",
    "run": r"[.]{3,}|>{3,}|-{3,}",
    "tag": r"<.+>",
    "suffix_ed": r"\w*ed",
    "suffix_ly": r"\w*ly",
    "suffix_ing": r"\w*ing",
}
# Prefixes that mark a token as a URL (the fourteenth rule).
URL_PREFIXES = ("http", "ftp")

# Opt-in rule for e-mail addresses whose local part contains hyphens.
EMAIL_HYPHEN_RULE = r"[\w-]+@[\w.]+"


def whole_match(pattern: str) -> str:
    """Anchor ``pattern`` so it must match the entire string; ``.`` also matches line breaks."""
    return rf"(?s)\A(?:{pattern})\z"


def normalize(text: Column) -> Column:
    """Lower-case, then delete the seventeen punctuation characters."""
    return F.translate(F.lower(text), DELETED_CHARACTERS, "")


def split_pieces(text: Column) -> Column:
    """Split at every single separator, keeping empty pieces; '' gives one empty piece."""
    return F.when(text == "", F.array(F.lit(""))).otherwise(F.split(text, SEPARATOR_PATTERN, -1))


def trim_token(token: Column) -> Column:
    """Strip at most one each of . : , ~ - from the end, then from the start."""
    return F.regexp_replace(F.regexp_replace(token, TRIM_SUFFIX_PATTERN, ""), TRIM_PREFIX_PATTERN, "")


def rule_matches(token: Column, rule: str) -> Column:
    """Whether the noise rule named ``rule`` matches the whole token."""
    if rule == "url_prefix":
        return token.startswith(URL_PREFIXES[0]) | token.startswith(URL_PREFIXES[1])
    if rule == "email_hyphen":
        return token.rlike(whole_match(EMAIL_HYPHEN_RULE))
    return token.rlike(whole_match(NOISE_RULES[rule]))


def rule_names(include_email_hyphen: bool = False) -> list[str]:
    names = list(NOISE_RULES) + ["url_prefix"]
    if include_email_hyphen:
        names.insert(names.index("email") + 1, "email_hyphen")
    return names


def is_noise(token: Column, include_email_hyphen: bool = False) -> Column:
    """Whether any noise rule matches the whole token: one regex plus a prefix test."""
    patterns = list(NOISE_RULES.values())
    if include_email_hyphen:
        patterns.append(EMAIL_HYPHEN_RULE)
    combined = whole_match("|".join(f"(?:{p})" for p in patterns))
    return token.rlike(combined) | rule_matches(token, "url_prefix")


def matching_rules(token: Column, include_email_hyphen: bool = False) -> Column:
    """Array of the names of all noise rules that match the whole token."""
    hits = [F.when(rule_matches(token, r), F.lit(r)) for r in rule_names(include_email_hyphen)]
    return F.filter(F.array(*hits), lambda r: r.isNotNull())


def space_words(text: Column) -> Column:
    """Words of a line: drop trailing spaces, then split at each single space.

    A line of nothing but spaces has no words; the empty line has one, the empty word.
    """
    words = F.split(F.rtrim(text), " ", -1)
    return F.when((text != "") & (F.rtrim(text) == ""), F.slice(words, 1, 0)).otherwise(words)
