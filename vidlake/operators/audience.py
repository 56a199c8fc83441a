"""Which channels share their commenting audience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidlake.functions.parsing import author_key, has_author_key

BLOCKS = 32
TASKS = 256


def channel_audience_overlap(comments: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Every two channels with a common commenter, and how much of their audiences they share.

    Channels are dealt into ``blocks``, and all commenters' channels of two blocks meet in one
    task, which counts those blocks' pairs.  So a commenter's channels are sent at most
    ``blocks`` + 1 times, and their pairs, which can be far more, never leave the task.
    Commenters who are active on the same channels are counted together.
    """
    audience = comments.select("channel_id", author_key("author").alias("author_key")).where(
        F.col("channel_id").isNotNull() & has_author_key("author_key")
    ).distinct()
    sizes = audience.groupBy("channel_id").agg(F.count("*").alias("size"))
    channel = F.struct(F.pmod(F.xxhash64("channel_id"), F.lit(blocks)).cast("int").alias("block"), "channel_id", "size")
    sets = audience.join(sizes, "channel_id").groupBy("author_key").agg(F.array_sort(F.collect_list(channel)).alias("channels"))
    sets = sets.where(F.size("channels") > 1).groupBy("channels").agg(F.count("*").alias("people"))
    members = F.transform(F.array_distinct("channels.block"), lambda b: F.struct(
        b.alias("block"), F.transform(F.filter("channels", lambda c: c.block == b), lambda c: F.struct(c.channel_id, c.size)).alias("channels")))
    lefts = sets.select("people", members.alias("blocks")).select("people", "blocks", F.posexplode("blocks").alias("pos", "left"))
    rest = F.slice("blocks", F.col("pos") + 1, F.size("blocks"))
    dealt = lefts.select("people", "left", F.explode(rest).alias("right")).select(
        "people", F.col("left.block").alias("block_a"), F.col("right.block").alias("block_b"), F.col("left.channels").alias("left"), F.col("right.channels").alias("right"))
    # The blocks stay among the grouping columns, so that the pairs are counted where they arise.
    met = dealt.repartition(TASKS, "block_a", "block_b")
    firsts = met.select("people", "block_a", "block_b", "right", F.inline("left").alias("left_id", "left_size"))
    pairs = firsts.select("people", "block_a", "block_b", "left_id", "left_size", F.inline("right").alias("right_id", "right_size"))
    pairs = pairs.where("block_a != block_b or left_id < right_id")
    shared = pairs.groupBy("block_a", "block_b", "left_id", "right_id", "left_size", "right_size").agg(F.sum("people").alias("shared"))
    in_order = F.col("left_id") < F.col("right_id")
    either = F.col("left_size") + F.col("right_size") - F.col("shared")
    return shared.select(
        F.least("left_id", "right_id").alias("channel_a"), F.greatest("left_id", "right_id").alias("channel_b"),
        F.when(in_order, F.col("left_size")).otherwise(F.col("right_size")).alias("audience_a"),
        F.when(in_order, F.col("right_size")).otherwise(F.col("left_size")).alias("audience_b"),
        "shared", (F.col("shared") / either).alias("overlap"))
