"""Python functions over Arrow batches of bounded size."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

BATCH_BYTES = 4 << 20


def free_memory() -> None:
    """Give memory that this process no longer uses back to the system.

    Workers live on between tasks, beside others on the same executor; the C
    library would keep most of what they freed.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def mapped(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df.mapInArrow(function, schema)`` for rows of any length.

    The session is set to hand over at most about 4 MB at a time (by default
    it is 10,000 rows, which for long texts can be gigabytes), and each task gives
    its memory back when it ends.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            yield from function(batches)
        finally:
            free_memory()

    return df.mapInArrow(run, schema)
