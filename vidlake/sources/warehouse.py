"""Catalog tables: the published, queryable copy of the lake.

Each warehouse table is an external Parquet table partitioned by the load day.
Publishing a day replaces exactly that day's partition with a static
``INSERT OVERWRITE ... PARTITION``, so re-publishing a day is idempotent and the
other days stay intact; ``mode="append"`` reproduces plain appends instead.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import PARTITION_COLUMNS, Entity
from vidlake.sources.lake import load_day


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def ensure_table(spark: SparkSession, database: str, table: str, entity: Entity, path: str) -> str:
    """Create the partitioned external table on first use; return its full name."""
    name = f"`{database}`.`{table}`"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in entity.lake_schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({', '.join(PARTITION_COLUMNS)}) LOCATION '{path}'"
    )
    return name


def write_day(
    spark: SparkSession,
    rows: DataFrame,
    table_name: str,
    entity: Entity,
    run_date: date,
    mode: str = "overwrite",
) -> None:
    """Write ``rows`` as the ``run_date`` partition of ``table_name``.

    ``overwrite`` replaces only that partition; ``append`` adds to it.
    """
    view = f"_vidlake_publish_{entity.name}"
    rows.select(*entity.fields).createOrReplaceTempView(view)
    verb = "OVERWRITE" if mode == "overwrite" else "INTO"
    spark.sql(
        f"INSERT {verb} TABLE {table_name} "
        f"PARTITION (year={run_date.year}, month={run_date.month}, day={run_date.day}) "
        f"SELECT {', '.join(f'`{c}`' for c in entity.fields)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def overwrite_partitions(spark: SparkSession, table_name: str, rows: DataFrame, partition_columns: Iterable[str]) -> None:
    """Replace the partitions of ``table_name`` that ``rows`` has rows for, in one write; the others stay.

    Rebalancing writes few files a partition and splits those that are too large for one task.
    """
    setting = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "dynamic")
    try:
        rows.hint("rebalance", *partition_columns).select(*spark.table(table_name).columns).write.mode("overwrite").insertInto(table_name)
    finally:
        spark.conf.set(setting, before)


def write_days(spark: SparkSession, lake: DataFrame, table_name: str, entity: Entity, days: Iterable[date]) -> None:
    """Replace the given load days of the table by the lake's rows for them."""
    rows = lake.where(load_day().isin(list(days))).select(*entity.lake_columns)
    overwrite_partitions(spark, table_name, rows, PARTITION_COLUMNS)


def write_lake(spark: SparkSession, lake: DataFrame, table_name: str, entity: Entity) -> None:
    """Add every row of a lake to its load day's partition of a new table."""
    view = f"_vidlake_publish_{entity.name}"
    lake.select(*entity.lake_columns).createOrReplaceTempView(view)
    days = ", ".join(PARTITION_COLUMNS)
    # Rebalancing writes few files a day and splits the days that are too large for one task.
    spark.sql(f"INSERT INTO TABLE {table_name} PARTITION ({days}) "
              f"SELECT /*+ REBALANCE({days}) */ {', '.join(f'`{c}`' for c in entity.lake_columns)} FROM {view}")
    spark.catalog.dropTempView(view)


def table_day(spark: SparkSession, table_name: str, run_date: date) -> DataFrame:
    """The rows the table holds for ``run_date`` (partition-pruned)."""
    return spark.table(table_name).where(
        (F.col("year") == run_date.year)
        & (F.col("month") == run_date.month)
        & (F.col("day") == run_date.day)
    )


def query(spark: SparkSession, text: str, args: dict | None = None, database: str | None = None) -> DataFrame:
    """Run user SQL over the catalog, with optional named parameters (``:name``).

    Table names without a database are looked up in ``database``.
    """
    before = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(database or before)
    try:
        return spark.sql(text, args=args) if args else spark.sql(text)
    finally:
        spark.catalog.setCurrentDatabase(before)
