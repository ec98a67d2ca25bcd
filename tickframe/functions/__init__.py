"""Column expressions shared by the jobs."""

from tickframe.functions.parsing import (
    clean_symbol,
    strip_text,
    parse_number,
    parse_utc_timestamp,
    blank_to_null,
)
from tickframe.functions.arithmetic import safe_div, finite_or_null, is_finite, non_finite

__all__ = [
    "clean_symbol",
    "strip_text",
    "parse_number",
    "parse_utc_timestamp",
    "blank_to_null",
    "safe_div",
    "finite_or_null",
    "is_finite",
    "non_finite",
]
