"""Looking up one row per key when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_COMMON = 1_000


def look_up(rows: DataFrame, found: DataFrame, keys: list[str], weight: str, spread: Column) -> DataFrame:
    """Left join of ``rows`` with ``found``, which has one row per ``keys`` and is read twice.

    ``weight`` (0 or more) says how many rows each key stands for.  Keys with a thousandth of
    the total or more, of which there are 1,000 at most, are broadcast; their rows take
    no part in the shuffle by key but are dealt out by ``spread``.  Null keys find nothing.
    """
    values = [c for c in found.columns if c not in keys]
    total = found.agg(F.sum(weight)).first()[0] or 0
    is_common = F.col(weight) * MOST_COMMON >= F.lit(max(total, 1))
    common = found.where(is_common).select(*keys, F.struct(*values).alias("_common"))
    rare = found.where(~is_common).select(*keys, F.struct(*values).alias("_rare"), F.lit(0).cast("long").alias("_deal"))
    no_key = F.lit(False)
    for key in keys:
        no_key |= F.col(key).isNull()
    settled = F.col("_common").isNotNull() | no_key
    dealt = rows.join(F.broadcast(common), keys, "left").withColumn(
        "_deal", F.when(settled, F.pmod(F.xxhash64(spread), F.lit(1 << 20)) + 1).otherwise(F.lit(0)).cast("long"))
    joined = dealt.join(rare, [*keys, "_deal"], "left").withColumn("_found", F.coalesce("_common", "_rare"))
    return joined.select(*rows.columns, *[F.col(f"_found.{c}").alias(c) for c in values])
