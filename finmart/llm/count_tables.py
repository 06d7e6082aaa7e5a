"""Count tables of a fixed size, filled from a whole corpus."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from finmart.llm.batches import mapped

_BLOCKS = 128
_SCHEMA = "block int, counts binary"


def _rows(blocks: list[tuple[int, bytes]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([b for b, _ in blocks], pa.int32()), pa.array([c for _, c in blocks], pa.binary())], names=["block", "counts"])


def summed_table(df: DataFrame, add: Callable[[pa.RecordBatch, np.ndarray], None], size: int, onto: np.ndarray | None = None) -> np.ndarray:
    """The sum over all rows of what ``add(batch, table)`` adds to a table of ``size`` counters (a multiple of 128).

    Every task fills a table of its own and sends it in compressed blocks, which
    are added up block by block; the caller gets ``size`` numbers, however
    large the input is. With ``onto``, an earlier result, the sum is added to it.
    """
    width = size // _BLOCKS

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(size, np.uint32)
        for batch in batches:
            if batch.num_rows:
                add(batch, table)
        parts = table.reshape(_BLOCKS, width)
        yield _rows([(i, zlib.compress(parts[i].tobytes(), 1)) for i in range(_BLOCKS) if parts[i].any()])

    def total(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(width, np.int64)
        for batch in batches:
            for blob in batch["counts"]:
                counts += np.frombuffer(zlib.decompress(blob.as_py()), np.uint32)
        yield _rows([(key[0].as_py(), zlib.compress(counts.tobytes(), 1))])

    table = np.zeros(size, np.int64) if onto is None else onto
    for block, counts in df.transform(mapped, fill, _SCHEMA).groupBy("block").applyInArrow(total, _SCHEMA).collect():
        table[block * width : (block + 1) * width] += np.frombuffer(zlib.decompress(counts), np.int64)
    return table
