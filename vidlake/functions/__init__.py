"""Column expressions shared by all operators (all JVM-side, codegen-friendly)."""

from vidlake.functions.parsing import (
    author_key,
    counter_or_zero,
    date_prefix,
    has_author_key,
    is_integer_text,
    parse_counter,
    parse_day_text,
    parse_iso_utc,
    utc_day,
    utc_midnight,
)

__all__ = [
    "author_key",
    "counter_or_zero",
    "date_prefix",
    "has_author_key",
    "is_integer_text",
    "parse_counter",
    "parse_day_text",
    "parse_iso_utc",
    "utc_day",
    "utc_midnight",
]
