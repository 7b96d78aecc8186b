"""JSON value typing for posted request bodies.

The services check Python types of decoded JSON (``isinstance(v, int)``), so
``1``, ``1.0``, ``"1"``, ``true`` and ``null`` must stay distinguishable.
Spark's variant type tells strings, booleans, nulls, arrays and objects
apart; whether a number was written as an integer is read from its text,
which ``from_json`` keeps when the target type is a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_TEXT = r"^-?[0-9]+$"


def json_type(value: Column, text: Column) -> Column:
    """'integer', 'decimal', 'string', 'boolean', 'null', 'array', 'object', or null if absent.

    ``value`` is the variant, ``text`` the same value as ``from_json`` renders it.
    """
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), F.lit(None))
            .when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null")
            .when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT"), "integer")
            .when((kind.startswith("DECIMAL") | (kind == "DOUBLE"))  # integers of any length
                  & F.coalesce(text.rlike(INTEGER_TEXT), F.lit(False)), "integer")
            .otherwise("decimal"))


def json_long(value: Column, kind: Column) -> Column:
    """The value when it is a JSON integer within 64 bits, else null."""
    return F.when(kind == "integer", F.try_variant_get(value, "$", "bigint"))


def json_int_like(value: Column, kind: Column) -> Column:
    """Integer value with booleans read as 1 and 0 (as Python's ``isinstance(v, int)`` does)."""
    return (F.when(kind == "boolean", F.try_variant_get(value, "$", "boolean").cast("long"))
            .otherwise(json_long(value, kind)))


def is_negative_number(text: Column) -> Column:
    """True when a number's text is below zero (works beyond 64 bits); -0 is zero."""
    return F.coalesce(F.trim(text).rlike("^-.*[1-9]"), F.lit(False))


def is_falsy(value: Column) -> Column:
    """Python truthiness of a JSON value is false: absent, null, false, 0, '', [] or {}."""
    kind = F.schema_of_variant(value)
    as_text = F.to_json(value)
    return (value.isNull() | (kind == "VOID")
            | ((kind == "BOOLEAN") & (as_text == "false"))
            | ((kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.startswith("DECIMAL")
                | kind.isin("DOUBLE", "FLOAT"))
               & (F.try_variant_get(value, "$", "double") == 0))
            | ((kind == "STRING") & (as_text == '""'))
            | (kind.startswith("ARRAY") & (as_text == "[]"))
            | (kind.startswith("OBJECT") & (as_text == "{}")))
