"""Side outputs of a daily job: one valid set of rows a day, however often it is retried.

Every attempt writes to a folder of its own and then adds a line to a log; the
last attempt logged for a day is the valid one.  Nothing is overwritten, and what
a stopped attempt left behind is never read.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.session import path_exists


def _attempts(spark: SparkSession, path: str, run_date: date) -> tuple[int, str | None]:
    """(number, folder) of the day's last logged attempt."""
    if not path_exists(spark, f"{path}/_attempts"):
        return 0, None
    log = spark.read.parquet(f"{path}/_attempts").where(F.col("run_date") == F.lit(run_date))
    last = log.agg(F.max(F.struct("attempt", "folder")).alias("last")).first()["last"]
    return (last["attempt"], last["folder"]) if last else (0, None)


def write_day_output(rows: DataFrame, path: str, run_date: date) -> DataFrame:
    """Write ``rows`` as the day's valid output and return them as written."""
    spark = rows.sparkSession
    number, _ = _attempts(spark, path, run_date)
    folder = f"run_date={run_date.isoformat()}/{uuid.uuid4().hex[:12]}"
    rows.write.parquet(f"{path}/{folder}")
    (spark.createDataFrame([(run_date, number + 1, folder)], "run_date date, attempt int, folder string")
     .write.mode("append").parquet(f"{path}/_attempts"))
    return spark.read.parquet(f"{path}/{folder}")


def read_day_output(spark: SparkSession, path: str, run_date: date) -> DataFrame:
    """The day's valid output; fails if no attempt for that day finished writing it."""
    _, folder = _attempts(spark, path, run_date)
    if folder is None:
        raise FileNotFoundError(f"{path} holds no output for {run_date}")
    return spark.read.parquet(f"{path}/{folder}")
