"""JSON building, parsing and inspection with Spark's native JSON and VARIANT functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from keelson.functions.text import col_

_KEEP_NULLS = {"ignoreNullFields": "false"}


def json_object(pairs: list[tuple[str, str | Column]], plain_numbers: list[str] | None = None) -> Column:
    """A JSON object from (key, value) pairs; null values stay as JSON null.

    Keys listed in ``plain_numbers`` hold short decimals written as plain JSON
    numbers (2.7 rather than 2.70); use it only for values a double holds
    exactly in its shortest spelling (up to 15 significant digits).
    """
    plain = set(plain_numbers or [])
    fields = [(col_(v).cast("double") if k in plain else col_(v)).alias(k) for k, v in pairs]
    return F.to_json(F.struct(*fields), _KEEP_NULLS)


def row_json(columns: list[str], plain_numbers: list[str] | None = None) -> Column:
    """The listed columns of a row as one JSON object keyed by column name."""
    return json_object([(c, c) for c in columns], plain_numbers)


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "_bad"}


def is_valid_json(c: str | Column) -> Column:
    """True when the whole text is one syntactically valid JSON value.

    An object may repeat a key; text after the value is an error. The text is
    read once as an object's only field and once as an array's only element: a
    stray comma, bracket or word breaks one of the two.
    """
    c = col_(c)
    field = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), "v string, _bad string", _STRICT)
    element = F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", _STRICT)
    valid = F.transform(F.array(field), lambda r: r.isNotNull() & r["_bad"].isNull() & (F.size(element) == 1))
    return F.coalesce(F.get(valid, F.lit(0)), F.lit(False))


def is_object(c: str | Column) -> Column:
    """True when the text is valid JSON whose top-level value is an object."""
    c = col_(c)
    return c.rlike(r"^[ \t\n\r]*\{") & is_valid_json(c)


def object_keys(c: str | Column) -> Column:
    """Top-level keys of a JSON object; an empty list for anything else.

    Malformed text, arrays, scalars and null all count as an empty object.
    """
    return F.when(is_object(c), F.json_object_keys(col_(c))).otherwise(F.array().cast("array<string>"))


def missing_keys(c: str | Column, required: list[str]) -> Column:
    """Required keys absent from the JSON object, in the listed order.

    A key holding JSON null is present.
    """
    req = F.array(*[F.lit(k) for k in required])
    return F.array_except(req, object_keys(c))


def object_fields(c: str | Column, names: list[str]) -> Column:
    """The named top-level fields of a JSON object as a struct of VARIANT values; null unless the text is one object.

    Only these fields are built. An absent field is null; of a repeated key the last value counts.
    """
    c = col_(c)
    fields = ", ".join(f"`{name}`: variant" for name in names)
    read = F.from_json(F.concat(F.lit('{"v":'), c, F.lit("}")), f"v struct<{fields}>, _bad string", _STRICT)
    # Text after the object can close the first reading, but not this one as well.
    alone = F.size(F.from_json(F.concat(F.lit("["), c, F.lit("]")), "array<string>", _STRICT)) == 1
    # Going through a one-element array gives the reading a name, so that it is done once.
    return F.get(F.transform(F.array(read), lambda r: F.when(r["_bad"].isNull() & alone, r["v"])), F.lit(0))


def text_of(value: Column) -> Column:
    """A VARIANT value as text: strings unquoted, other values as JSON; null for JSON null."""
    return F.try_variant_get(value, "$", "string")


def string_of(value: Column) -> Column:
    """A VARIANT value that is a JSON string; null for any other."""
    return F.when(F.schema_of_variant(value) == "STRING", text_of(value))


def string_field(c: str | Column, field: str) -> Column:
    """A top-level field of a JSON object when it holds a JSON string; null otherwise."""
    return string_of(object_fields(c, [field])[field])
