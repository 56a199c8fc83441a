"""Publish one load day of a lake to its catalog table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vidlake.entities import Entity
from vidlake.sources.lake import for_load_day
from vidlake.sources.warehouse import ensure_database, ensure_table, table_day, write_day


def publish_day(
    spark: SparkSession,
    lake: DataFrame,
    entity: Entity,
    run_date: date,
    database: str,
    table_path: str,
    mode: str = "overwrite",
    database_location: str | None = None,
) -> DataFrame:
    """Replace (or, with ``mode="append"``, add to) the run_date partition of the table.

    Rows are chosen by their load partition, not by their own date, so a late
    row belongs to the day it was loaded.  Returns the table's rows for run_date.
    """
    ensure_database(spark, database, database_location)
    name = ensure_table(spark, database, entity.table, entity, table_path)
    write_day(spark, for_load_day(lake, run_date), name, entity, run_date, mode)
    return table_day(spark, name, run_date)
