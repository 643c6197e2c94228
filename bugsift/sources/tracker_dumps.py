"""Whole-file JSON dumps of a second tracker.

Each dump file is one JSON object mapping report ids (as text) to lists of
``{when, what, who}`` changes, under ``dump/<attribute>/``. Files are parsed
one per row: a small Python helper, run by Spark on a few files at a time, lists the
top-level members in file order, with each value cut out of the text as compact JSON;
invalid files go to a quarantine output. Flattening the members into typed
change rows is done with built-in VARIANT expressions.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bugsift.session import durable

BYTE_ORDER_MARK = "\ufeff"

# Ship this module's parser with each task, so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBERS = T.StructType(
    [
        T.StructField("valid", T.BooleanType()),
        T.StructField(
            "members",
            T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.StringType())])),
        ),
    ]
)


# Strings, marks and other scalars of a JSON text; white space between them is skipped.
TOKENS = re.compile(r'"(?:[^"\\]|\\.)*"|[\[\]{}:,]|[^\s\[\]{}:,"]+')


def _reject_constant(name: str):
    raise ValueError(f"not JSON: {name}")


def _name(token: str) -> str:
    """A member name as text; half of a surrogate pair, which no text can hold, becomes U+FFFD."""
    return json.loads(token).encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _members(tokens: Iterator[str]) -> dict[str, tuple[str, str]]:
    """The members of the object whose opening brace was just read: {name: (name as written, value)}."""
    members = {}
    while (token := next(tokens)) != "}":
        if token != ",":
            next(tokens)  # the colon
            members[_name(token)] = (token, _compact(next(tokens), tokens))
    return members


def _compact(token: str, tokens: Iterator[str]) -> str:
    """The value that starts with ``token``, without white space between its parts."""
    if token == "{":
        return "{" + ",".join(f"{name}:{value}" for name, value in _members(tokens).values()) + "}"
    if token == "[":
        elements = []
        while (token := next(tokens)) != "]":
            if token != ",":
                elements.append(_compact(token, tokens))
        return "[" + ",".join(elements) + "]"
    return token


def parse_members(content: str | None) -> tuple[bool, list[tuple[str, str]]]:
    """Top-level members of one JSON object text, values as compact JSON; (False, []) if not one object.

    Numbers and strings stay as written. A repeated member name keeps its first position and its last value.
    Texts nested too deeply for the parser (hundreds of levels) count as invalid.
    """
    if content is None:
        return False, []
    text = content.removeprefix(BYTE_ORDER_MARK).strip()
    try:
        # Checks the text only. Numbers stay text, so that their length has no limit.
        json.loads(text, parse_int=str, parse_float=str, parse_constant=_reject_constant)
        if not text.startswith("{"):
            return False, []
        tokens = (m.group() for m in TOKENS.finditer(text))
        next(tokens)
        return True, [(name, value) for name, (_, value) in _members(tokens).items()]
    except (ValueError, RecursionError):
        return False, []


# Files come to Python a hundred at a time. An Arrow batch would hold up to ten thousand whole files and their members.
_members_udf = F.udf(parse_members, MEMBERS, useArrow=False)


@dataclass
class Dumps:
    members: DataFrame
    quarantine: DataFrame


def ingest_tracker_files(files: DataFrame) -> Dumps:
    """(file_name, key, value) for each top-level member of each valid dump file.

    Each file is parsed once: the parsed members are checkpointed, then split from the invalid files.
    """
    parsed = durable(files.select("file_name", _members_udf(F.col("content")).alias("_p")))
    members = parsed.where("_p.valid").select("file_name", F.inline("_p.members"))
    quarantine = parsed.where(~F.col("_p.valid")).select("file_name")
    return Dumps(members, quarantine)


def tracker_file_changes(members: DataFrame) -> DataFrame:
    """Typed change rows (file_name, attribute, id, pos, changed_at, what, who) from dump members.

    Keeps members whose key is decimal digits within bigint and whose value
    is a JSON array; one row per array element that is an object.
    """
    keyed = members.where(F.col("key").rlike(r"\A[0-9]+\z")).select(
        "file_name",
        F.regexp_extract("file_name", r"\Adump/([^/]*)/", 1).alias("attribute"),
        F.col("key").try_cast("bigint").alias("id"),
        F.expr("try_parse_json(value)").alias("_v"),
    )
    arrays = keyed.where(F.col("id").isNotNull() & F.expr("schema_of_variant(_v)").startswith("ARRAY"))
    elements = arrays.select(
        "file_name",
        "attribute",
        "id",
        F.posexplode(F.expr("try_variant_get(_v, '$', 'array<variant>')")).alias("pos", "_e"),
    ).where(F.expr("schema_of_variant(_e)").startswith("OBJECT"))

    def member(name: str, sql_type: str, json_type: str) -> F.Column:
        return F.when(
            F.expr(f"schema_of_variant(variant_get(_e, '$.{name}'))") == json_type,
            F.expr(f"try_variant_get(_e, '$.{name}', '{sql_type}')"),
        )

    return elements.select(
        "file_name",
        "attribute",
        "id",
        F.col("pos").cast("int").alias("pos"),
        member("when", "bigint", "BIGINT").alias("changed_at"),
        member("what", "string", "STRING").alias("what"),
        member("who", "string", "STRING").alias("who"),
    )
