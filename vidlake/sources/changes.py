"""Which load days of a partitioned table changed since a job last processed them.

A day's version is a digest of its data files' names and times.  Jobs log the versions that
they have processed, after their work is done, so a stopped run finds its days again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.session import path_exists
from vidlake.sources.lake import load_day

LOG_SCHEMA = "source string, load_date date, version string, run int"


def day_versions(table: DataFrame) -> dict[date, str]:
    """Version of each load day of a table that is partitioned by year, month and day."""
    written = F.unix_micros("_metadata.file_modification_time").cast("string")
    files = table.select(load_day().alias("day"), F.concat_ws("@", "_metadata.file_name", written).alias("file")).distinct()
    version = F.sha2(F.concat_ws("\n", F.array_sort(F.collect_list("file"))), 256)
    return {r.day: r.version for r in files.groupBy("day").agg(version.alias("version")).orderBy("day").collect()}


def _log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def processed_versions(spark: SparkSession, log_path: str, source: str) -> dict[date, str]:
    rows = _log(spark, log_path).where(F.col("source") == source).groupBy("load_date").agg(F.max_by("version", "run").alias("version"))
    return {r.load_date: r.version for r in rows.collect()}


def changed_days(spark: SparkSession, table: DataFrame, log_path: str, source: str) -> dict[date, str]:
    """New version of each day that is new or has other files than when it was processed."""
    done = processed_versions(spark, log_path, source)
    return {d: v for d, v in day_versions(table).items() if done.get(d) != v}


def log_processed(spark: SparkSession, log_path: str, source: str, versions: dict[date, str]) -> None:
    run = (_log(spark, log_path).agg(F.max("run")).first()[0] or 0) + 1
    rows = [(source, day, version, run) for day, version in versions.items()]
    if rows:
        spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
