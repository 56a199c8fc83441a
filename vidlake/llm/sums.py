"""Sums of arrays over all rows of a DataFrame, whatever their number."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

GROUPS = 8


def sum_arrays(rows: DataFrame, compute: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray | None:
    """Sum the flat arrays that ``compute`` gives for batches of ``rows``; None without rows.

    Each task adds up its own and a few group sums reach the driver, so what arrives
    there doesn't grow with the data.
    """

    def packed(slot: int, total: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([slot], pa.int32()), pa.array([total.astype("<f8").tobytes()], pa.binary())], ["slot", "sums"])

    def add(parts: Iterator[np.ndarray], slot: int) -> Iterator[pa.RecordBatch]:
        total = None
        for part in parts:
            total = part if total is None else total + part
        if total is not None:
            yield packed(slot, total)

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add((compute(b) for b in batches if b.num_rows), TaskContext.get().partitionId() % GROUPS)

    def by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from add((np.frombuffer(sums.as_buffer()) for b in batches for sums in b.column("sums")), 0)

    schema = "slot int, sums binary"
    parts = rows.mapInArrow(by_task, schema).repartition(GROUPS, "slot").mapInArrow(by_group, schema)
    found = [np.frombuffer(row.sums) for row in parts.collect()]
    return sum(found) if found else None
