"""Erasing commenters from stored comments, as privacy requests demand.

Rows are removed file by file: what stays of a file is written aside, and the new file then takes
the old one's place under its name in a single rename.  A run that is stopped has replaced
some files and left the others whole, so it loses no other rows and is completed by running it again.
Files without a match are never written, and a lake that streams load into stays readable to them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.entities import COMMENT, PARTITION_COLUMNS
from vidlake.functions.parsing import author_key
from vidlake.plans.adhoc import published_tables
from vidlake.plans.layout import Layout
from vidlake.session import path_exists
from vidlake.sources.files import rewrite_files
from vidlake.sources.lake import read_lake

REPORT = "target string, year int, month int, day int, erased bigint"


def author_keys(spark: SparkSession, authors: Iterable[str]) -> list[str]:
    """The names as comments are compared by: without surrounding white space, in lower case; blank ones are left out."""
    names = spark.createDataFrame([(a,) for a in authors], "author string").select(author_key("author").alias("key"))
    return sorted({r.key for r in names.collect() if r.key})


def _erase(spark: SparkSession, comments: DataFrame, keys: list[str], staging: str) -> list[tuple[int, int, int, int]]:
    """Rewrite the files of ``comments`` that hold any of the authors; return erased rows per load day."""
    matches = F.coalesce(author_key("author").isin(keys), F.lit(False))
    files = comments.where(matches).groupBy(F.col("_metadata.file_path").alias("file"), *PARTITION_COLUMNS).agg(F.count("*").alias("erased")).collect()
    if not files:
        return []
    rewrite_files(spark, [r.file for r in files], COMMENT.record_schema, lambda rows: rows.where(~matches), staging)
    totals: dict[tuple[int, int, int], int] = {}
    for r in files:
        totals[r.year, r.month, r.day] = totals.get((r.year, r.month, r.day), 0) + r.erased
    return [(*day, erased) for day, erased in sorted(totals.items())]


def erase_commenters(spark: SparkSession, authors: Iterable[str], layout: Layout) -> DataFrame:
    """Erase all comments of ``authors`` from the comment lake and the published comment table.

    Names match whatever their case and surrounding white space.  Returns the rows erased per target and
    load day and adds them to ``layout.erasures``.  Messages that still wait on a topic aren't touched: load them first.
    """
    keys, report = author_keys(spark, authors), []
    if keys:
        table = published_tables(spark, layout)[COMMENT.name]
        targets = {"table": lambda: spark.table(table)}
        if path_exists(spark, layout.lake(COMMENT)):
            targets["lake"] = lambda: read_lake(spark, layout.lake(COMMENT), COMMENT)
        for target, read in targets.items():
            report += [(target, *row) for row in _erase(spark, read(), keys, layout.staging(f"erase_{target}"))]
        spark.catalog.refreshTable(table)
    rows = spark.createDataFrame(report, REPORT)
    if report:
        rows.coalesce(1).write.mode("append").parquet(layout.erasures)
    return rows
