"""Column expressions: text, numbers, dates and JSON, all native Spark functions."""

from keelson.functions.dates import days_between, in_year, is_weekend, weekday_name_padded
from keelson.functions.json import (
    is_valid_json,
    json_object,
    missing_keys,
    object_fields,
    object_keys,
    row_json,
    string_of,
    text_of,
)
from keelson.functions.numeric import mean_as_double, mean_half_up, percent_half_up, relative_fall_above, round_half_up, scale_price
from keelson.functions.text import (
    blank_to_label,
    char_length,
    full_name,
    full_name_lenient,
    is_blank,
    position_ci,
    word,
)

__all__ = [
    "blank_to_label",
    "char_length",
    "days_between",
    "full_name",
    "full_name_lenient",
    "in_year",
    "is_blank",
    "is_valid_json",
    "is_weekend",
    "json_object",
    "mean_as_double",
    "mean_half_up",
    "missing_keys",
    "object_fields",
    "object_keys",
    "percent_half_up",
    "position_ci",
    "relative_fall_above",
    "round_half_up",
    "row_json",
    "scale_price",
    "string_of",
    "text_of",
    "weekday_name_padded",
    "word",
]
