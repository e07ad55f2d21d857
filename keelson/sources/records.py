"""Strict reading of test records from CSV and JSON lines; a line that cannot be read is kept whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions.json import object_fields
from keelson.functions.text import is_blank

# A comma and the field after it: quoted, with doubled quotes inside, or plain up to the next comma.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|(?!")[^,]*+)'


def _whole_number(text: Column, dtype: T.DataType) -> Column:
    """The number that plain digits spell, or null if they do not or it does not fit ``dtype``."""
    return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast(dtype))


def csv_fields(line: Column, held: Column, schema: T.StructType) -> tuple[dict[str, Column], Column]:
    """Values by field name of a CSV line, split into ``held``, and whether the line is readable.

    A readable line has one value for each field. A field that starts with a
    quote ends with one; in it commas are text and two quotes are one. Nothing at all
    is null, and ``""`` is empty text. Number fields hold plain digits or nothing.
    """
    readable = (F.size(held) == len(schema)) & (F.array_join(held, ",") == line)
    values = {}
    for i, f in enumerate(schema):
        raw = F.get(held, F.lit(i))
        text = F.when(raw.startswith('"'), F.replace(F.substring(raw, F.lit(2), F.length(raw) - 2), F.lit('""'), F.lit('"')))
        text = text.when(raw != "", raw)
        values[f.name] = text if isinstance(f.dataType, T.StringType) else _whole_number(text, f.dataType)
        if not isinstance(f.dataType, T.StringType):
            readable &= text.isNull() | values[f.name].isNotNull()
    return values, readable


def json_fields(held: Column, schema: T.StructType) -> tuple[dict[str, Column], Column]:
    """Values by field name of a JSON line, read by ``object_fields``, and whether the line is readable.

    A readable line is one JSON object. Absent fields are null and further ones are ignored. Text
    fields hold strings or null, number fields whole numbers or null.
    """
    readable, values = held.isNotNull(), {}
    for f in schema:
        value = held[f.name]
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        wanted = "STRING" if isinstance(f.dataType, T.StringType) else "BIGINT"
        values[f.name] = F.when(kind == wanted, F.try_variant_get(value, "$", f.dataType.simpleString()))
        readable &= (kind == "VOID") | values[f.name].isNotNull()
    return values, readable


def parse_records(lines: DataFrame, schema: T.StructType, is_csv: Column, line_col: str = "line") -> DataFrame:
    """Each line that is not blank as a record: its other columns, the fields of ``schema`` and ``unreadable_line``.

    ``unreadable_line`` is null for a readable line. Otherwise it is the whole line, and
    all fields are null. ``is_csv`` tells CSV lines from JSON ones. ``schema`` has text and whole-number fields.
    """
    line = F.col(line_col)
    split = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))
    rows = lines.where(~is_blank(line)).withColumns({"_csv": F.when(is_csv, split), "_json": F.when(~is_csv, object_fields(line, schema.names))})
    parsed = []
    for values, readable in (csv_fields(line, F.col("_csv"), schema), json_fields(F.col("_json"), schema)):
        parsed.append(F.when(readable, F.struct(*[values[f.name].cast(f.dataType).alias(f.name) for f in schema])))
    record = F.when(is_csv, parsed[0]).otherwise(parsed[1])
    others = [c for c in lines.columns if c != line_col]
    rows = rows.select(*others, line_col, record.alias("_record"))
    return rows.select(*others, "_record.*", F.when(F.col("_record").isNull(), line).alias("unreadable_line"))


def read_records(spark: SparkSession, path: str, schema: T.StructType, fmt: str | None = None) -> DataFrame:
    """Read the record files at ``path``: ``file_name``, the fields of ``schema`` and ``unreadable_line``.

    Files are CSV (with a header line, which names the fields of ``schema``) or JSON
    lines, as ``fmt`` says or else their names' ending.
    """
    if fmt not in (None, "csv", "json"):
        raise ValueError(f"unsupported record format: {fmt}")
    lines = spark.read.text(path).select(F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line"))
    is_csv = F.col("file_name").endswith(".csv") if fmt is None else F.lit(fmt == "csv")
    return parse_records(lines.where(~is_csv | (F.col("line") != ",".join(schema.names))), schema, is_csv)
