"""Typed field extraction from parsed JSON (Spark VARIANT values).

The elements of a response body are parsed into VARIANT values; a key of a coin
object is then looked up once (``field``), its JSON type name taken once
(``kind``), and typed with the pipeline's rules:

- text fields take the JSON string value only (unescaped, untouched);
  numbers, booleans, objects and JSON null give null;
- number fields take a JSON number, or a JSON string that holds a plain or
  exponent-form number; anything else gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelake.functions._col import ColumnOrName, to_col

# A decimal or exponent-form number written as text: "12", "-0.5", "1.2e10".
NUMERIC_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

# schema_of_variant names of JSON numbers (DECIMAL(p,s) is matched by prefix).
_NUMERIC_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def field(obj: ColumnOrName, key: str) -> Column:
    """The raw VARIANT value under ``key``; null when the key is absent or
    ``obj`` is not an object."""
    return F.try_variant_get(to_col(obj), f"$.{key}", "variant")


def kind(value: ColumnOrName) -> Column:
    """Type name of a VARIANT value: STRING, BIGINT, DECIMAL(p,s), DOUBLE,
    BOOLEAN, VOID (JSON null), OBJECT<...>, ARRAY<...>; null when absent."""
    return F.schema_of_variant(to_col(value))


def _is_number_kind(kind_name: Column) -> Column:
    return kind_name.isin(*_NUMERIC_KINDS) | kind_name.startswith("DECIMAL")


def text_of(value: ColumnOrName, kind_name: ColumnOrName) -> Column:
    """The string held by a VARIANT of type ``kind_name``, or null when it is
    not a JSON string."""
    value, kind_name = to_col(value), to_col(kind_name)
    return F.when(kind_name == F.lit("STRING"), F.try_variant_get(value, "$", "string"))


def number_of(value: ColumnOrName, kind_name: ColumnOrName) -> Column:
    """A JSON number, or a JSON string holding a number, as double; otherwise
    null."""
    value, kind_name = to_col(value), to_col(kind_name)
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(_is_number_kind(kind_name), F.try_variant_get(value, "$", "double"))
        .when((kind_name == F.lit("STRING")) & text.rlike(NUMERIC_TEXT), text.try_cast("double"))
        .otherwise(F.lit(None).cast("double"))
    )


def numeric_text_of(kind_name: ColumnOrName, text: ColumnOrName) -> Column:
    """True when the value is a JSON string (``text`` being its string form)
    that holds a number. Never null."""
    kind_name, text = to_col(kind_name), to_col(text)
    return F.coalesce((kind_name == F.lit("STRING")) & text.rlike(NUMERIC_TEXT), F.lit(False))


def usable_of(kind_name: ColumnOrName, text: ColumnOrName) -> Column:
    """True when ``number_of`` gives a value: a JSON number or numeric text.
    Never null."""
    kind_name = to_col(kind_name)
    return F.coalesce(_is_number_kind(kind_name), F.lit(False)) | numeric_text_of(kind_name, text)
