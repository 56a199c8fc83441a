"""Single data files of stored tables, in any store that Spark reads."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidlake.session import path_exists


def _path(spark: SparkSession, uri: str):
    """Path of a file as ``_metadata.file_path`` names it, where special characters are escaped."""
    jvm = spark.sparkContext._jvm
    return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))


def plain_path(spark: SparkSession, uri: str) -> str:
    return _path(spark, uri).toString()


def file_in(spark: SparkSession, folder: str) -> str:
    """URI of the only data file in a folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    listed = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    found = [s.getPath() for s in listed if not s.getPath().getName().startswith(("_", "."))]
    if len(found) != 1:
        raise ValueError(f"{folder} holds {len(found)} data files, not one")
    return found[0].toUri().toString()


def put_in_place(spark: SparkSession, source: str, target: str) -> None:
    """Move a file over another one in a single step, so that readers find the old or the new one."""
    jvm = spark.sparkContext._jvm
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    old = _path(spark, target)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(old.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(_path(spark, source), old, options)


def folders_in(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``; none if it doesn't exist."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(path) if s.isDirectory()) if files.exists(path) else []


def rewrite_files(
    spark: SparkSession, files: Iterable[str], schema: StructType, change: Callable[[DataFrame], DataFrame], staging: str
) -> None:
    """Replace each file by what ``change`` makes of its rows; ``change`` must keep the column ``_file``.

    The new files are written aside and then take the old ones' places one by one, so a run that stops
    leaves every file either old or new.
    """
    files = list(files)
    stored = spark.read.schema(schema).parquet(*[plain_path(spark, f) for f in files])
    changed = change(stored.withColumn("_file", F.md5(F.col("_metadata.file_path").cast("binary"))))
    changed.repartition("_file").write.partitionBy("_file").parquet(f"{staging}/changed")  # one file for each
    names = spark.createDataFrame([(f,) for f in files], "file string").select("file", F.md5(F.col("file").cast("binary")).alias("name"))
    for number, row in enumerate(names.collect()):
        folder = f"{staging}/changed/_file={row.name}"
        if not path_exists(spark, folder):  # nothing is left of this file
            folder = f"{staging}/empty-{number}"
            spark.createDataFrame([], schema).coalesce(1).write.parquet(folder)
        put_in_place(spark, file_in(spark, folder), row.file)
