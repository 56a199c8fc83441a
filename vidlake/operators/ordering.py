"""Per-group selection: keep the first row of each key in a given order.

``row_number() = 1`` over the key lets Spark plan a partial window group limit
before the shuffle, so repeated copies are reduced map-side and each key's
rows are then sorted once.  Groups here are small (copies of one comment, one
video-day or one video), so a window partition never grows with the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_group(df: DataFrame, keys: list[str], order: list[Column], columns: list[str] | None = None) -> DataFrame:
    """One row per ``keys``: the first in ``order``; returns ``columns`` (all by default)."""
    columns = columns or df.columns
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).select(*columns)


def asc(c: str) -> Column:
    """Ascending, NULLs last (strings compare in binary order)."""
    return F.col(c).asc_nulls_last()


def desc(c: str) -> Column:
    """Descending, NULLs last (NULL counts as the lowest value)."""
    return F.col(c).desc_nulls_last()
