"""A copy of all comments that names no commenters."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.functions.parsing import author_key, has_author_key

# A run without white space that holds an @; runs are only tried from their start.
MENTION = r"(?<!\P{IsWhite_Space})[^\p{IsWhite_Space}@]*+@\P{IsWhite_Space}*+"
LEAST_SECRET_LENGTH = 32


def new_secret(spark: SparkSession, path: str) -> str:
    """Write a random secret to a new folder and return the folder."""
    spark.createDataFrame([(secrets.token_hex(32),)], "value string").coalesce(1).write.text(path)
    return path


def _secret(spark: SparkSession, path: str) -> Column:
    """The secret in a text file, read as the query runs: it appears in no plan and no log."""
    value = F.max("value")
    too_short = F.raise_error(F.lit(f"the secret needs {LEAST_SECRET_LENGTH} characters or more"))
    checked = F.when(F.length(value) >= LEAST_SECRET_LENGTH, value).otherwise(too_short)
    return spark.read.text(path, wholetext=True).agg(checked.alias("secret")).scalar()


def shared_comments(comments: DataFrame, secret_path: str) -> DataFrame:
    """Comments with a code in place of each commenter, and without mentions and mail addresses.

    Equal author keys have equal codes, in every run with the same secret.  A code is a digest
    keyed by the secret, so names can't be tried out without it.  Comment ids are left out, as they lead
    to the author.
    """
    secret, key = _secret(comments.sparkSession, secret_path), author_key("author")
    code = F.sha2(F.concat(secret, F.sha2(F.concat(secret, key), 256)), 256)
    return comments.select(
        "channel_id", "video_id", F.when(has_author_key(key), code).alias("commenter"),
        F.regexp_replace("text", MENTION, "@").alias("text"), "published_at", "like_count")
