"""Searching stored comments through an index of their words.

The index is a folder of additions, each with its comments and, sorted by word, which comment
uses a word how often.  A search reads only the row groups that can hold its words.  An addition
counts once its line is in the log.  New load days are added to the index; if a day that it holds has
other files than before, or one before them arrives late, it is built anew, as older loads decide which copy of a
comment counts and erased comments must go.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.words import distinct_words, words
from vidlake.operators.comment_lake import dedup_comment_lake
from vidlake.operators.ranking import top_k_per_group
from vidlake.session import path_exists
from vidlake.sources.changes import day_versions
from vidlake.sources.lake import load_day

LOG_SCHEMA = "number int, folder string, anew boolean, days map<date, string>, comments bigint, words bigint"
COMMENT_COLUMNS = "comment_id string, video_id string, text string, length int"
USE_COLUMNS = "word string, comment_id string, length int, uses bigint"
# How soon further uses of a word stop counting, and how much long comments are marked down.
SATURATION, LENGTH_SHARE = 1.2, 0.75


def _additions(spark: SparkSession, root: str) -> list[Row]:
    """Log lines of the current index, one for each addition since it was last built anew."""
    if not path_exists(spark, f"{root}/_log"):
        return []
    log = sorted(spark.read.schema(LOG_SCHEMA).parquet(f"{root}/_log").collect(), key=lambda r: r.number)
    return log[max(i for i, r in enumerate(log) if r.anew):]


def _read(spark: SparkSession, root: str, additions: list[Row], part: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(*[f"{root}/{a.folder}/{part}" for a in additions])


def update_index(spark: SparkSession, comment_lake: DataFrame, root: str) -> None:
    """Bring the index below ``root`` up to date with all load days of the lake."""
    additions = _additions(spark, root)
    held = {day: version for a in additions for day, version in a.days.items()}
    days = day_versions(comment_lake)
    new = {day: version for day, version in days.items() if day not in held}
    anew = not held or any(days.get(day) != version for day, version in held.items()) or any(day < max(held) for day in new)
    if additions and not anew and not new:
        return
    days = days if anew else new
    comments = dedup_comment_lake(comment_lake.where(load_day().isin(list(days))))
    comments = comments.select("comment_id", "video_id", "text", F.size(words("text")).alias("length")).where("length > 0")
    if not anew:
        known = _read(spark, root, additions, "comments", COMMENT_COLUMNS).select("comment_id")
        comments = comments.join(known, "comment_id", "left_anti")
    folder = uuid.uuid4().hex[:12]
    comments.write.parquet(f"{root}/{folder}/comments")
    comments = spark.read.schema(COMMENT_COLUMNS).parquet(f"{root}/{folder}/comments")
    uses = comments.select(F.explode(words("text")).alias("word"), "comment_id", "length").groupBy("word", "comment_id", "length").agg(F.count("*").alias("uses"))
    # Ranges over both columns split a very common word over many files.
    uses.repartitionByRange("word", "comment_id").sortWithinPartitions("word", "comment_id").write.parquet(f"{root}/{folder}/uses")
    totals = comments.agg(F.count("*").alias("comments"), F.coalesce(F.sum("length"), F.lit(0)).alias("words")).first()
    number = additions[-1].number + 1 if additions else 1
    line = spark.createDataFrame([(number, folder, anew, days, totals.comments, totals.words)], LOG_SCHEMA)
    line.coalesce(1).write.mode("append").parquet(f"{root}/_log")


def search(spark: SparkSession, root: str, searches: Iterable[str], k: int = 20) -> DataFrame:
    """The ``k`` best comments for each search, by how often they use its words and how rare these are (BM25)."""
    additions = _additions(spark, root)
    if not additions:
        raise FileNotFoundError(f"{root} holds no index")
    asked = spark.createDataFrame([(s,) for s in dict.fromkeys(searches)], "search string")
    asked = asked.select("search", F.explode(distinct_words("search")).alias("word"))
    wanted = sorted({r.word for r in asked.collect()})  # the words of the caller's own list
    total = sum(a.comments for a in additions)
    mean = sum(a.words for a in additions) / max(total, 1)
    uses = _read(spark, root, additions, "uses", USE_COLUMNS).where(F.col("word").isin(wanted))
    spread = uses.groupBy("word").agg(F.count("*").alias("n"))  # one row for each wanted word
    terms = asked.join(spread, "word").select("search", "word", F.log(1 + (total - F.col("n") + 0.5) / (F.col("n") + 0.5)).alias("rarity"))
    long = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean))
    term = F.col("rarity") * F.col("uses") * (SATURATION + 1) / (F.col("uses") + long)
    # Added up in one order, so that equal comments have equal scores.
    score = F.aggregate(F.array_sort(F.collect_list(term)), F.lit(0.0), lambda a, b: a + b)
    scored = uses.join(F.broadcast(terms), "word").groupBy("search", "comment_id").agg(F.round(score, 6).alias("score"))
    best = top_k_per_group(scored, ["search"], [F.col("score").desc(), F.col("comment_id")], k)
    comments = _read(spark, root, additions, "comments", COMMENT_COLUMNS)
    # At most k rows for each search.
    return comments.join(F.broadcast(best), "comment_id").select("search", "rank", "comment_id", "video_id", "text", "score")
