"""Parsing and normalisation of API and message values.

All functions return Spark ``Column`` expressions, so they stay inside
whole-stage code generation.  Day arithmetic is done on epoch values and never
depends on the session time zone: a "day" is always a UTC calendar day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# An API counter is whole-number text: optional minus sign, then ASCII digits.
INTEGER_TEXT = r"\A-?[0-9]+\z"
# ISO-8601 instant in UTC, with or without fractional seconds (up to microseconds).
ISO_UTC_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]X"
DAY_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
SURROUNDING_SPACE = r"\A[\s\p{Z}]+|[\s\p{Z}]+\z"
MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(text: Column | str) -> Column:
    """True when the text, trimmed of spaces, is a whole number within 64 bits."""
    t = F.trim(_col(text))
    return t.rlike(INTEGER_TEXT) & t.try_cast("bigint").isNotNull()


def parse_counter(text: Column | str, counter_type: str = "bigint") -> Column:
    """Counter text to BIGINT; text that is not a whole 64-bit number gives NULL.

    ``" 12 "`` and ``"00042"`` parse; ``""``, ``"abc"``, ``"1.9"`` and ``"1e3"`` do not.
    ``counter_type="int"`` reproduces legacy 32-bit tables, where a count above
    2,147,483,647 was silently stored as NULL; the column stays BIGINT.
    """
    t = F.trim(_col(text))
    return F.when(t.rlike(INTEGER_TEXT), t.try_cast(counter_type).cast("bigint"))


def counter_or_zero(text: Column | str) -> Column:
    """As :func:`parse_counter`, but an absent counter (NULL) counts as 0."""
    c = _col(text)
    return F.when(c.isNull(), F.lit(0).cast("bigint")).otherwise(parse_counter(c))


def parse_iso_utc(text: Column | str) -> Column:
    """ISO-8601 UTC text (``...Z`` or ``...+00:00``) to TIMESTAMP; anything else gives NULL.

    Digits beyond microseconds are cut off.
    """
    c = _col(text)
    plain = F.regexp_replace(F.regexp_replace(c, r"\+00:00\z", "Z"), r"(\.[0-9]{6})[0-9]{1,3}Z\z", "$1Z")
    return F.when(plain.endswith("Z"), F.try_to_timestamp(plain, F.lit(ISO_UTC_FORMAT)))


def parse_day_text(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text to DATE; anything else gives NULL."""
    c = _col(text)
    return F.when(c.rlike(DAY_TEXT), F.try_to_date(c, "yyyy-MM-dd"))


def utc_day(ts: Column | str) -> Column:
    """UTC calendar day of a TIMESTAMP, independent of the session time zone."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: Column | str | date) -> Column:
    """00:00 UTC of a DATE as a TIMESTAMP, independent of the session time zone."""
    d = F.lit(day) if isinstance(day, date) else _col(day)
    return F.timestamp_micros(F.unix_date(d).cast("bigint") * F.lit(MICROS_PER_DAY))


def date_prefix(text: Column | str) -> Column:
    """The part of a text before its first ``T`` (the whole text if none)."""
    return F.substring_index(_col(text), "T", 1)


def author_key(author: Column | str) -> Column:
    """Commenter identity: the name trimmed of surrounding white space and lower-cased.

    Empty keys identify nobody; callers drop them with :func:`has_author_key`.
    """
    return F.lower(F.regexp_replace(_col(author), SURROUNDING_SPACE, ""))


def has_author_key(key: Column | str) -> Column:
    c = _col(key)
    return c.isNotNull() & (c != "")
