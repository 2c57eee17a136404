"""Small helpers for functions that run over Arrow batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

SLICE_BYTES = 2 << 20
#: For work on arrays that take about a hundred times the slice's size, in each of an executor's workers.
SMALL_SLICE_BYTES = 256 << 10
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Lets Spark send texts to Python in batches of ``SLICE_BYTES`` while the block runs its jobs.

    The executor and each of its workers hold a whole batch, several times over while
    it is built and sent. Spark's own limit allows 64 MB, in every running task.
    """
    before = spark.conf.get(BATCH_SETTING)
    spark.conf.set(BATCH_SETTING, str(SLICE_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_SETTING, before)


def slices(batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts batches into runs of rows whose ``column`` holds about ``slice_bytes``; a longer value stays alone.

    After the last one, Arrow's unused memory goes back to the system, as Spark keeps workers for later tasks.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        start = held = 0
        for i, size in enumerate(sizes.tolist()):
            if i > start and held + size > slice_bytes:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
    pa.default_memory_pool().release_unused()
