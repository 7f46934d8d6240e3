"""Column expressions shared by the jobs: text cleaning, time and number parsing, payloads."""

from basketflow.functions.amounts import (
    DECIMAL_TEXT_PATTERN,
    INTEGER_TEXT_PATTERN,
    line_amount,
    money_from_float,
    parse_money_strict,
    parse_quantity,
    ratio_2dp,
)
from basketflow.functions.payload import row_to_json
from basketflow.functions.text import (
    UNICODE_WHITESPACE,
    blank_to_null,
    composite_key,
    join_name,
    strip_unicode_space,
)
from basketflow.functions.times import (
    TIME_TEXT_PATTERN,
    day_of_week,
    parse_time_strict,
    parse_time_text,
    plus_days,
    resolve_event_time,
    year_month,
)

__all__ = [
    "DECIMAL_TEXT_PATTERN", "INTEGER_TEXT_PATTERN", "TIME_TEXT_PATTERN", "UNICODE_WHITESPACE",
    "blank_to_null", "composite_key", "day_of_week", "join_name", "line_amount",
    "money_from_float", "parse_time_strict",
    "parse_money_strict", "parse_quantity", "parse_time_text", "plus_days", "ratio_2dp",
    "resolve_event_time", "row_to_json", "strip_unicode_space", "year_month",
]
