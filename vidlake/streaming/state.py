"""Stateful stream results kept as a versioned change table.

An ``update``-mode stream emits, per micro-batch, the new value of every key
it changed.  Each batch appends to its own ``batch_id=N`` folder.  A batch replayed
after a failure writes the same rows again into the same folder, which the
readers resolve to the same value, so nothing is ever deleted.

As batches add up, :func:`compact` writes what they resolve to as a snapshot and
then adds a line to a log.  Readers take the last logged snapshot and the batches
after it.  A compaction that stops before its line leaves only a folder that
nobody reads.  Folders that a snapshot has replaced are never read again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidlake.session import path_exists
from vidlake.sources.files import folders_in

BATCHES_A_SNAPSHOT = 20
SNAPSHOT_LOG = "through bigint, folder string"

Resolve = Callable[[DataFrame], DataFrame]


def version_writer(path: str):
    """A ``foreachBatch`` function appending one idempotent version per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{path}/batch_id={batch_id}")

    return write


def _snapshot(spark: SparkSession, path: str) -> tuple[int, str | None]:
    """(last batch it holds, folder) of the newest snapshot."""
    if not path_exists(spark, f"{path}/_snapshot_log"):
        return -1, None
    log = spark.read.schema(SNAPSHOT_LOG).parquet(f"{path}/_snapshot_log")
    last = log.agg(F.max(F.struct("through", "folder")).alias("last")).first()["last"]
    return (last["through"], last["folder"]) if last else (-1, None)


def _later_batches(spark: SparkSession, path: str, through: int) -> list[int]:
    batches = (int(name.removeprefix("batch_id=")) for name in folders_in(spark, path) if name.startswith("batch_id="))
    return sorted(b for b in batches if b > through)


def versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest snapshot's rows and those of all later batches, with their ``batch_id``."""
    through, folder = _snapshot(spark, path)
    columns = f"{schema}, batch_id bigint"
    rows = spark.read.schema(columns).parquet(f"{path}/{folder}") if folder else spark.createDataFrame([], columns)
    later = [f"{path}/batch_id={b}" for b in _later_batches(spark, path, through)]
    if later:
        rows = rows.unionByName(spark.read.schema(columns).option("basePath", path).parquet(*later))
    return rows


def latest(keys: list[str]) -> Resolve:
    """Resolve versions to each key's value from its highest batch."""

    def resolve(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*keys, "_v.*")

    return resolve


def compact(spark: SparkSession, path: str, schema: str, resolve: Resolve, batches: int = BATCHES_A_SNAPSHOT) -> bool:
    """Write a new snapshot once ``batches`` or more follow the last one; tells whether it did.

    Call it only while no stream writes to ``path`` and after its last batch has ended:
    a batch replayed later than its snapshot would not be read.
    """
    through, _ = _snapshot(spark, path)
    later = _later_batches(spark, path, through)
    if len(later) < batches:
        return False
    folder = f"_snapshots/{uuid.uuid4().hex[:12]}"
    resolve(versions(spark, path, schema)).write.parquet(f"{path}/{folder}")
    spark.createDataFrame([(later[-1], folder)], SNAPSHOT_LOG).coalesce(1).write.mode("append").parquet(f"{path}/_snapshot_log")
    return True
