"""Exact de-duplication by sorting texts, so that equal ones stand side by side.

Rows are range-partitioned and sorted by content. Splitters are sampled from each
text's first bytes and its digest, which keeps them short however long the texts are.
Neighbouring texts are then compared in full. The order ends with the id, so a text
that fills many partitions is split over them; only what touches the edge of a
partition is matched with other partitions afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.session import scratch_path

#: Leading bytes of a text that order it; texts alike up to here are ordered by their digest.
HEAD_BYTES = 32


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of equal neighbours in one sorted partition; the first and last carry their text along."""
    part = TaskContext.get().partitionId()

    def rows(ids: pa.Array, digests: pa.Array, ends: np.ndarray, edge: pa.Scalar | None = None) -> pa.RecordBatch:
        """Rows of whole groups that end before the places ``ends``; the last row of a group is the one that stays."""
        sizes = np.diff(ends, prepend=0)
        last = np.zeros(len(ids), bool)
        last[ends - 1] = True
        texts = [None] * len(ids)
        if edge is not None:
            texts[-1] = edge.as_py()
        return pa.RecordBatch.from_arrays([
            ids, digests, ids.take(pa.array(np.repeat(ends - 1, sizes))), pa.array(np.repeat(sizes, sizes), pa.int64()),
            pa.array(last), pa.array(np.full(len(ids), part, np.int32)), pa.array(texts, pa.binary()),
        ], ["id", "digest", "keep", "size", "last", "part", "edge"])

    open_ids, open_digests, text, first = [], [], None, True
    for batch in batches:
        content, ids, digests = (batch.column(c) for c in ("content", "id", "digest"))
        if not len(ids):
            continue
        starts = 1 + np.flatnonzero(pc.not_equal(content[1:], content[:-1]).to_numpy(zero_copy_only=False))
        if text is not None and content[0] != text:
            starts = np.append(0, starts)
        if len(starts):
            before, after = int(starts[0]), int(starts[-1])
            whole = pa.concat_arrays([*open_ids, ids[:before]])
            if len(whole):
                yield rows(whole, pa.concat_arrays([*open_digests, digests[:before]]), np.array([len(whole)]),
                           (text if text is not None else content[0]) if first else None)
                first = False
            if after > before:
                yield rows(ids[before:after], digests[before:after], starts[1:] - before)
            open_ids, open_digests = [ids[after:]], [digests[after:]]
        else:
            open_ids.append(ids)
            open_digests.append(digests)
        text = content[-1]
    if open_ids:
        whole = pa.concat_arrays(open_ids)
        yield rows(whole, pa.concat_arrays(open_digests), np.array([len(whole)]), text)


def equal_texts(docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups rows whose normalised texts are identical and says which row of each group stays.

    ``keep`` names the id that stays, "smallest" or "largest"; ``normalise`` maps the
    text column to what is compared (unchanged by default). Returns one row per input
    row: the id (a whole number), ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256`` of the normalised text. NULL counts as empty, and empty texts equal
    each other. Of rows that repeat id and text exactly one is kept. A NULL id stays
    only where no row of the group has one. An empty table gives no rows.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    spark = docs.sparkSession
    folder = scratch_path(spark, "content-sort")
    text = normalise(F.col(text_col)) if normalise else F.col(text_col)
    content = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("content"))
    # The row that stays comes last in its group.
    order = [F.substring("content", 1, HEAD_BYTES), F.col("digest"), F.asc_nulls_first("id") if keep == "largest" else F.desc_nulls_first("id")]
    (content.withColumn("digest", F.sha2("content", 256)).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(_neighbours, "id long, digest string, keep long, size long, last boolean, part int, edge binary")
     .write.parquet(f"{folder}/rows"))
    rows = spark.read.parquet(f"{folder}/rows")
    # At most two groups of each partition touch an edge, so these stay few whatever the texts.
    edges = (rows.filter("edge is not null").groupBy("edge")
             .agg(F.max(F.struct("part", "keep")).alias("top"), F.sum("size").alias("total"), F.first("digest").alias("digest"))
             .select("digest", "top", "total"))
    across = F.col("top").isNotNull()
    return rows.join(F.broadcast(edges), "digest", "left").select(
        F.col("id").alias(id_col), F.when(across, F.col("top.keep")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("total", "size").alias("group_size"),
        (F.col("last") & F.coalesce(F.col("top.part") == F.col("part"), F.lit(True))).alias("kept"), F.col("digest").alias("text_sha256"))
