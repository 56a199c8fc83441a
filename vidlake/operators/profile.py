"""Profiling of the lake and the labelled texts, in single scans.

Null profiles and label counts are one aggregate row computed in one pass with
``count_if``, which gives 0 rather than NULL on empty input; an absent label
still gets its column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidlake.entities import PARTITION_COLUMNS, Entity
from vidlake.functions.parsing import utc_day
from vidlake.sources.lake import load_day

SENTIMENT_LABELS = (0, 2, 4)  # negative, neutral, positive
POSITIVE_LABEL = 4


def null_counts(df: DataFrame) -> DataFrame:
    """One row: per column, the number of rows where it is NULL (NaN and '' are not)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def row_counts(tables: dict[str, DataFrame], name: str = "lake") -> DataFrame:
    """One row per named table with its row count (0 when empty)."""
    out = None
    for label, df in tables.items():
        row = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(label).alias(name), "rows")
        out = row if out is None else out.unionByName(row)
    return out


def label_counts(texts: DataFrame, column: str = "target", labels=SENTIMENT_LABELS) -> DataFrame:
    """Rows per listed label in one row, plus unlabelled (NULL) and other values."""
    c = F.col(column)
    return texts.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(c == v).alias(f"label_{v}") for v in labels],
        F.count_if(c.isNull()).alias("unlabelled"),
        F.count_if(c.isNotNull() & ~c.isin(*labels)).alias("other"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of a column, NULL included."""
    return df.select(column).distinct()


def binarise(df: DataFrame, column: str = "target", positive=POSITIVE_LABEL, name: str = "target_new") -> DataFrame:
    """Add a 0/1 label: ``positive`` becomes 1, anything else (NULL too) 0."""
    return df.withColumn(name, F.when(F.col(column) == positive, 1).otherwise(0).cast("int"))


def positive_texts(texts: DataFrame) -> DataFrame:
    return binarise(texts).where(F.col("target_new") == 1).select("id", "text")


def where_equals(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` (pushed to the scan, or pruned on a partition column)."""
    return df.where(F.col(column) == F.lit(value))


def rows_on_day_of_month(lake: DataFrame, day_of_month: int) -> DataFrame:
    """Lake rows loaded on a given day of the month, in any month and year."""
    return where_equals(lake, "day", day_of_month)


def preview(df: DataFrame, order: list[str], n: int = 20, name: str = "preview_pos") -> DataFrame:
    """The first n rows in a defined order (NULLs last), numbered 1..n.

    Ordering with a limit runs as a per-partition top-n followed by a merge of
    at most n rows per partition.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    head = df.orderBy(*keys).limit(n)
    numbered = head.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("int"))
    return numbered.select(name, *df.columns)


def distinct_channel_countries(channel_lake: DataFrame) -> DataFrame:
    """Each country value (NULL included) with the number of distinct channels carrying it."""
    return channel_lake.groupBy("country").agg(F.count_distinct("channel_id").alias("channels"))


def partition_inventory(lake: DataFrame, entity: Entity, label: str) -> DataFrame:
    """Per load partition: rows, all-NULL rows, distinct rows and late rows.

    Rows are told apart by a digest, so texts are never shuffled.
    """
    all_null = F.lit(True)
    values = []
    for field in lake.select(*entity.fields).schema:
        all_null = all_null & F.col(field.name).isNull()
        # JSON would cut timestamps to milliseconds.
        exact = F.unix_micros(field.name) if field.dataType.typeName() == "timestamp" else F.col(field.name)
        values.append(exact.alias(field.name))
    late = F.coalesce(utc_day(entity.record_day) < load_day(), F.lit(False))
    rows = lake.select(*PARTITION_COLUMNS, F.sha2(F.to_json(F.struct(*values)), 256).alias("_digest"),
                       all_null.alias("_all_null"), late.alias("_late"))
    counted = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy(*PARTITION_COLUMNS).agg(
        F.sum("_n").alias("rows"),
        F.sum(F.when(F.col("_all_null"), F.col("_n")).otherwise(0)).alias("null_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("_late"), F.col("_n")).otherwise(0)).alias("late_rows"),
    ).select(F.lit(label).alias("lake"), *PARTITION_COLUMNS,
             *[F.col(c).cast("bigint") for c in ("rows", "null_rows", "distinct_rows", "late_rows")])


def load_latency_profile(lake: DataFrame, entity: Entity, label: str) -> DataFrame:
    """Per load partition: how many days rows lag behind their own record day.

    Rows without a record day are counted apart; lag is load day minus the UTC
    day the row describes (negative when a row is dated after its load).
    """
    lag = F.datediff(load_day(), utc_day(entity.record_day))
    return lake.groupBy(*PARTITION_COLUMNS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag.isNull()).alias("undated"),
        F.count_if(lag == 0).alias("same_day"),
        F.count_if(lag > 0).alias("late"),
        F.max(lag).cast("int").alias("max_lag_days"),
        F.avg(F.when(lag > 0, lag)).alias("mean_late_days"),
    ).select(F.lit(label).alias("lake"), *PARTITION_COLUMNS, "rows", "undated", "same_day", "late",
             "max_lag_days", "mean_late_days")
