"""JSON helpers over Spark's VARIANT type.

Reply bodies are parsed once with ``try_parse_json``; malformed text becomes
null instead of failing the job. Type checks read the variant's own type, so a
string ``"1"`` is not mistaken for the number 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def accept_repeated_keys(df: DataFrame) -> None:
    """Let the session's JSON parser keep the last of several members with one name, as JSON readers do."""
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse(text: Column) -> Column:
    """The text as one JSON value, or null.

    The parser ignores whatever follows a complete value, so the text is read as
    the first of two array elements. The second is a hash of the text: anything
    after the value breaks the array or isn't followed by that hash.
    """
    check = F.xxhash64(text).cast("string")
    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), check, F.lit('"]')))
    whole = (F.try_variant_get(framed, "$[1]", "string") == check) & at(framed, "$[2]").isNull()
    return F.when(whole, at(framed, "$[0]"))


def at(variant: Column, path: str) -> Column:
    """The sub-value at a JSON path, as a variant (null when absent)."""
    return F.try_variant_get(variant, path, "variant")


def kind(variant: Column) -> Column:
    """The variant's type name, e.g. OBJECT<...>, ARRAY<...>, BIGINT, STRING, BOOLEAN, VOID."""
    return F.schema_of_variant(variant)


def as_object(variant: Column) -> Column:
    """Top-level fields of an object as a map; null unless the value is a JSON object."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def as_array(variant: Column) -> Column:
    """Elements of an array; null unless the value is a JSON array."""
    return F.try_variant_get(variant, "$", "array<variant>")


def is_object(variant: Column) -> Column:
    return as_object(variant).isNotNull()


def is_array(variant: Column) -> Column:
    return as_array(variant).isNotNull()


def integer_value(variant: Column) -> Column:
    """The value as bigint when it is a JSON integer, else null."""
    return F.when(kind(variant).isin(INTEGRAL_TYPES), F.try_variant_get(variant, "$", "bigint"))


def integer_text(text: Column) -> Column:
    """Text read as a 64-bit integer, null when it is not one."""
    return text.try_cast("bigint")


def string_value(variant: Column) -> Column:
    """The value when it is a JSON string, else null."""
    return F.when(kind(variant) == "STRING", F.try_variant_get(variant, "$", "string"))


def is_true(variant: Column) -> Column:
    return (kind(variant) == "BOOLEAN") & (F.try_variant_get(variant, "$", "boolean") == F.lit(True))
