"""The date-partitioned Parquet lake written by the loads.

Lake folders are partitioned by the load day (``year``, ``month``, ``day``).
They are always read with an explicit schema, so an empty or missing day still
has the right columns and a late column never changes the table's shape.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import Entity


def read_lake(spark: SparkSession, path: str, entity: Entity) -> DataFrame:
    """Read a lake folder (or a single Parquet file) with the entity's lake schema."""
    return spark.read.schema(entity.lake_schema).parquet(path).select(*entity.lake_columns)


def for_load_day(lake: DataFrame, run_date: date) -> DataFrame:
    """Rows loaded on ``run_date``: equality on all three partition columns."""
    return lake.where(
        (F.col("year") == run_date.year)
        & (F.col("month") == run_date.month)
        & (F.col("day") == run_date.day)
    )


def load_day(year: str = "year", month: str = "month", day: str = "day"):
    """The load partition as a DATE column."""
    return F.make_date(F.col(year), F.col(month), F.col(day))


def stamp(df: DataFrame, run_date: date) -> DataFrame:
    """Stamp every row with the load day's partition values."""
    return df.withColumns({
        "year": F.lit(run_date.year).cast("int"),
        "month": F.lit(run_date.month).cast("int"),
        "day": F.lit(run_date.day).cast("int"),
    })


def stamp_from(df: DataFrame, day: str) -> DataFrame:
    """Stamp each row with the partition values of its DATE column ``day``."""
    return df.withColumns({"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)})
