"""JSON access helpers built on Spark's variant type.

Text is parsed once with ``try_parse_json`` (null for invalid JSON) and every
field is then read from the binary variant, so presence, type and value of a
key can be told apart: an absent key gives SQL NULL, a JSON ``null`` gives a
variant null, and a string is distinguished from a number or an object.

Where an object names a key more than once, the last value counts, as in most
JSON readers. Spark refuses such text by default, so parsing turns on the
session's setting for it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Variant scalar type names that hold JSON numbers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
KEEP_LAST_KEY = "spark.sql.variant.allowDuplicateKeys"
NUMBER_TYPE_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE", "DECIMAL")


def parse(text: Column | str) -> Column:
    """Parse JSON text into a variant; invalid or empty text, or text after the value, gives null.

    The parser ignores what follows a complete value, so the text is parsed as
    the first element of an array that must end up with exactly two.
    """
    session = SparkSession.getActiveSession()
    if session is not None:
        session.conf.set(KEEP_LAST_KEY, "true")
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text) if isinstance(text, str) else text, F.lit(",0]")))
    alone = lambda v: F.when(path(v, "$[1]").isNotNull() & path(v, "$[2]").isNull(), path(v, "$[0]"))
    return F.transform(F.array(pair), alone)[0]


def parse_once(df: DataFrame, text_col: str, out_col: str = "_v") -> DataFrame:
    """Add the parsed variant of ``text_col`` as ``out_col``, parsed exactly once per row.

    The parse sits behind a one-element ``explode`` (a Generate node). Filters
    on fields of the variant then cannot be pushed below the parse, which
    would inline and repeat it once per reference.
    """
    return df.select("*", F.explode(F.array(parse(text_col))).alias(out_col))


def field(v: Column, name: str) -> Column:
    """The value at key ``name`` of an object as a variant; null when the key is absent."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def path(v: Column, json_path: str) -> Column:
    """The value at a JSON path as a variant; null when absent."""
    return F.try_variant_get(v, json_path, "variant")


def has_key(v: Column, name: str) -> Column:
    """True when the object has key ``name``, whatever its value (JSON null included)."""
    return field(v, name).isNotNull()


def type_name(v: Column) -> Column:
    """Variant type name: OBJECT<...>, ARRAY<...>, STRING, BIGINT, DOUBLE, VOID (JSON null), ..."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object (not null, scalar or array).

    Casting to a struct succeeds only for objects and does not walk the object,
    so this costs one key lookup whatever the object's size.
    """
    return F.coalesce(F.try_variant_get(v, "$", "struct<__probe__ string>").isNotNull(), F.lit(False))


def is_array(v: Column) -> Column:
    """True when the variant is a JSON array."""
    return F.coalesce(F.try_variant_get(v, "$", "array<variant>").isNotNull(), F.lit(False))


def is_string(v: Column) -> Column:
    """True when the variant is a JSON string."""
    return F.coalesce(type_name(v) == F.lit("STRING"), F.lit(False))


def is_number(v: Column) -> Column:
    """True when the variant is a JSON number of any width."""
    t = type_name(v)
    return F.coalesce(
        F.greatest(*[t.startswith(p) for p in NUMBER_TYPE_PREFIXES]), F.lit(False)
    )


def is_integer(v: Column) -> Column:
    """True when the variant is a JSON integer that fits a 64-bit integer."""
    return F.coalesce(type_name(v).isin(*INTEGER_TYPES), F.lit(False))


def as_text(v: Column) -> Column:
    """The variant as text: strings unchanged, other values as JSON text, null for null/absent."""
    return F.try_variant_get(v, "$", "string")


def string_or_null(v: Column) -> Column:
    """The value if it is a JSON string, else null."""
    return F.when(is_string(v), as_text(v))


def to_json_text(v: Column) -> Column:
    """Serialise a variant back to JSON text."""
    return F.to_json(v)
