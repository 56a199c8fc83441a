"""Vectorised word splitting shared by the text operators.

A chunk of texts becomes one array of word codes plus the chunk's distinct
words, so that per-word work in Python runs once per distinct word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 8 << 20


class Words(NamedTuple):
    """Words of a chunk: ``codes[starts[i]:starts[i + 1]]`` are those of row ``i``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: list[str]


def chunks(batches: Iterable[pa.RecordBatch], column: str, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that one slice holds about ``most`` bytes of text (one row at least)."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> Words:
    """Split texts at ASCII white space; a null or blank text has no words."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    offsets = lists.offsets.to_numpy()
    coded = lists.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    vocabulary = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
    starts = offsets - offsets[0]
    if "" in vocabulary:  # white space at either end of a text leaves an empty word
        real = codes != vocabulary.index("")
        starts = np.concatenate(([0], np.cumsum(real)))[starts]
        codes = codes[real]
    return Words(codes, starts.astype(np.int64), vocabulary)


def spread(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the ranges ``starts[i] : starts[i] + lengths[i]``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
