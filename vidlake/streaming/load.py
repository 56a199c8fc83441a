"""Load a topic into the date-partitioned Parquet lake.

The stream decodes each message into a typed record, stamps it with the load
day, the run's or each message's own, and appends it to the lake.  The checkpoint records what was consumed, so
a restart lands each message exactly once and a rerun without new messages adds
nothing.  ``availableNow`` drains whatever is available, then stops.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from vidlake.entities import PARTITION_COLUMNS, Entity
from vidlake.functions.codec import decode_records
from vidlake.functions.parsing import utc_day
from vidlake.sources.lake import stamp, stamp_from
from vidlake.sources.topic import subscribe


def decoded_stream(stream: DataFrame, entity: Entity, run_date: date | None, counter_type: str = "bigint") -> DataFrame:
    """Typed lake rows from a stream of topic rows, stamped with run_date or else each message's broker day."""
    if run_date is not None:
        rows = stamp(decode_records(stream, entity, counter_type=counter_type), run_date)
    else:
        dated = stream.withColumn("_sent_on", utc_day("timestamp"))
        rows = stamp_from(decode_records(dated, entity, keep=("_sent_on",), counter_type=counter_type), "_sent_on")
    return rows.select(*entity.lake_columns)


def load_messages(
    spark: SparkSession,
    entity: Entity,
    run_date: date | None,
    topic_path: str | None,
    lake_path: str,
    checkpoint_path: str,
    kind: str = "file",
    counter_type: str = "bigint",
    **source_options,
) -> int:
    """Drain the entity's topic into the lake; returns the number of micro-batches run.

    Without a ``run_date`` each message lands under its broker day.
    ``counter_type="int"`` reproduces legacy 32-bit counter columns.
    """
    stream = subscribe(spark, entity.topic, path=topic_path, kind=kind, **source_options)
    rows = decoded_stream(stream, entity, run_date, counter_type)
    query = (
        rows.writeStream.format("parquet")
        .option("path", lake_path)
        .option("checkpointLocation", checkpoint_path)
        .partitionBy(*PARTITION_COLUMNS)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return len(query.recentProgress)
