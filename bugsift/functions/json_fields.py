"""Typed access to the members of JSON text through Spark's VARIANT type.

``with_parsed`` adds ``_v`` (the parsed value, null when the text is not
JSON) and ``_object`` (the text is exactly one JSON object). The member
helpers read the exact JSON type of a top-level member with
``schema_of_variant``, so a number written as a string is told apart from a
number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# schema_of_variant names a JSON null value VOID.
JSON_NULL = "VOID"
JSON_INTEGER = "BIGINT"
JSON_STRING = "STRING"


def with_parsed(df: DataFrame, text_col: str) -> DataFrame:
    """Add ``_v`` and ``_object`` for the JSON text in ``text_col``."""
    # The parser ignores what follows a complete value. In an array that ends with the text's own digest,
    # the digest is the second element only if the text is exactly one value.
    digest = F.md5(F.col(text_col))
    array = F.concat(F.lit("["), F.col(text_col), F.lit(',"'), digest, F.lit('"]'))
    one_value = F.try_variant_get(F.try_parse_json(array), "$[1]", "string") == digest
    return df.withColumn("_v", F.try_parse_json(F.col(text_col))).withColumn(
        "_object",
        F.coalesce(F.expr("schema_of_variant(_v)").startswith("OBJECT") & one_value, F.lit(False)),
    )


def json_type(member: str) -> Column:
    """JSON type of a top-level member of ``_v``: 'BIGINT', 'STRING', 'VOID', ... or null when absent."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{member}'))")


def is_integer(member: str) -> Column:
    return F.coalesce(json_type(member) == JSON_INTEGER, F.lit(False))


def optional_integer(member: str) -> Column:
    t = json_type(member)
    return t.isNull() | t.isin(JSON_NULL, JSON_INTEGER)


def optional_string(member: str) -> Column:
    t = json_type(member)
    return t.isNull() | t.isin(JSON_NULL, JSON_STRING)


def member(name: str, sql_type: str) -> Column:
    return F.expr(f"try_variant_get(_v, '$.{name}', '{sql_type}')")
