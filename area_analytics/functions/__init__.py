"""Column expressions shared by the operators: number parsing and CSV line handling."""

from area_analytics.functions.numbers import (
    is_decimal_text,
    is_integer_text,
    parse_int32,
    total_pop_fails,
)
from area_analytics.functions.text import (
    NULL_TOKENS,
    null_if_token,
    split_csv_line,
    strip_line_marks,
)

__all__ = [
    "NULL_TOKENS",
    "is_decimal_text",
    "is_integer_text",
    "null_if_token",
    "parse_int32",
    "split_csv_line",
    "strip_line_marks",
    "total_pop_fails",
]
