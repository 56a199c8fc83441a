"""Words of comment texts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def words(text: str) -> Column:
    """The runs of letters, marks and digits in a text, in lower case and in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1)


def distinct_words(text: str) -> Column:
    return F.array_distinct(words(text))
