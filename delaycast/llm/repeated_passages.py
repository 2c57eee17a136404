"""Removes byte strings of a given width that occur more than once in a corpus.

Every window of ``width`` bytes belongs to the smallest hash among its half-width
strings, its anchor, so equal windows share an anchor wherever they stand. Only
neighbouring windows whose anchor occurs again are gathered, by anchor. There a
bucket-pointer refinement sorts them: positions start in buckets of equal q-grams,
and a bucket is refined by the bucket identifiers at later offsets, which doubles
the compared length each time, until it covers the width.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import SMALL_SLICE_BYTES, slices
from delaycast.llm.shingles import CODES, Powers, mixed, text_bytes
from delaycast.session import scratch_path

#: Bits of the filters that mark repeated anchors and later copies. A corpus that fills them costs more work, with equal results.
FILTER_BITS = 1 << 26
#: Text sorted together, and anchors so frequent that their windows are counted one by one instead.
SORTED_BYTES = 2 << 20
FREQUENT = 50_000


def sums_of(data: np.ndarray, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    up, down = powers.upto(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(CODES[data] * up[:-1], out=sums[1:])
    return sums, down


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int, powers: Powers):
    """Runs of neighbouring windows with one anchor: first and last start, anchor hash, and hash of all bytes covered."""
    half = width // 2
    none = np.zeros(0, np.int64)
    if len(data) < width:
        return none, none, none.view(np.uint64), none.view(np.uint64)
    sums, down = sums_of(data, powers)
    grams = mixed((sums[half:] - sums[:-half]) * down[:-half])
    # The place in the low bits makes the leftmost of equal hashes the smallest.
    low = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    reach, span = width - half + 1, 1
    while span < reach:
        step = min(span, reach - span)
        low = np.minimum(low[:-step], low[step:])
        span += step
    anchor = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    start = np.flatnonzero(text[:len(anchor)] == text[width - 1:])  # windows never cross texts
    if not len(start):
        return none, none, none.view(np.uint64), none.view(np.uint64)
    anchor = anchor[start]
    new = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, last = start[new], start[np.append(new[1:], len(start)) - 1]
    return first, last, grams[anchor[new]], mixed((sums[last + width] - sums[first]) * down[first] + (last - first).astype(np.uint64))


def repeated_starts(data: np.ndarray, width: int, powers: Powers, valid: np.ndarray) -> np.ndarray:
    """Marks the ``valid`` places whose next ``width`` bytes also start at another valid place, by bucket-pointer refinement."""
    q = width
    while q > 32 and q % 2 == 0:
        q //= 2
    sums, down = sums_of(data, powers)
    bucket = (sums[q:] - sums[:-q]) * down[:-q]
    length = 0
    while True:
        # Places alone in their bucket get 0 and are never sorted again.
        places = np.flatnonzero(bucket)
        order = places[np.argsort(bucket[places], kind="stable")]
        ordered = bucket[order]
        change = np.ones(len(order) + 1, bool)
        change[1:-1] = ordered[1:] != ordered[:-1]
        number = np.cumsum(change[:-1]).astype(np.uint64)
        number[change[:-1] & change[1:]] = 0
        bucket = np.zeros(len(bucket), np.uint64)
        bucket[order] = number
        length = length or q
        if length == width:
            return bucket > 0
        step = min(length, width - length)
        first, later = bucket[:-step], bucket[step:]
        bucket = np.where((first > 0) & (later > 0), first << np.uint64(32) | later, np.uint64(0))
        length += step
        if length == width:
            bucket[~valid] = 0


def bitmap(slots: DataFrame) -> np.ndarray:
    """Bitmap of the column ``slot``: ``FILTER_BITS`` at most, whatever the corpus."""
    words = (slots.groupBy(F.floor(F.col("slot") / 32).alias("word"))
             .agg(F.bit_or(F.pow(F.lit(2), F.col("slot") % 32).cast("long")).alias("bits")).toPandas())
    out = np.zeros(FILTER_BITS // 32, np.uint32)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
    return out


def marked(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 5] >> (slots & 31).astype(np.uint32) & np.uint32(1)).astype(bool)


def _at_slots(batches: Iterator[pa.RecordBatch], bits: np.ndarray, wanted: bool) -> Iterator[pa.RecordBatch]:
    """Rows whose slot is marked, or those whose slot is not."""
    for batch in batches:
        yield batch.filter(pa.array(marked(bits, batch.column("slot").to_numpy()) == wanted))


def _searched(batches: Iterator[pa.RecordBatch], copies: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Slices without texts that are later copies of others."""
    for part in slices(batches, "text", SMALL_SLICE_BYTES):
        part = part.filter(pa.array(~marked(copies, part.column("slot").to_numpy())))
        if part.num_rows:
            yield part


def _anchors(docs: DataFrame, width: int, copies: np.ndarray) -> DataFrame:
    """Every anchor with the number of runs that have it, and whether their bytes differ."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in _searched(batches, copies):
            _, _, anchor, covered = anchored_runs(*text_bytes(part.column("text")), width, powers)
            yield pa.RecordBatch.from_arrays([pa.array(anchor.view(np.int64), pa.int64()), pa.array(covered.view(np.int64), pa.int64())], ["anchor", "covered"])

    runs = docs.select("slot", "text").mapInArrow(run, "anchor long, covered long")
    return runs.groupBy("anchor").agg(F.count("*").alias("runs"), (F.min("covered") != F.max("covered")).alias("mixed"))


def _runs(docs: DataFrame, width: int, copies: np.ndarray, repeated: np.ndarray, mixed: np.ndarray) -> DataFrame:
    """Runs of windows with a repeated anchor, with their bytes if the runs of the anchor differ.

    Runs that a task meets twice are repeated for certain: their spans come without
    an anchor, and one copy stands for them all among the gathered runs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in _searched(batches, copies):
            data, offsets = text_bytes(part.column("text"))
            first, last, anchor, covered = anchored_runs(data, offsets, width, powers)
            keep = marked(repeated, (anchor % np.uint64(FILTER_BITS)).astype(np.int64))
            first, last, anchor, covered = first[keep], last[keep], anchor[keep], covered[keep]
            _, one, group, size = np.unique(covered, return_index=True, return_inverse=True, return_counts=True)
            text = np.searchsorted(offsets, first, "right") - 1
            # Certain spans, joined where they touch.
            sure = np.flatnonzero(size[group] > 1)
            joined = np.flatnonzero(np.append(True, (first[sure][1:] > last[sure][:-1] + width) | (text[sure][1:] != text[sure][:-1]))[:len(sure)])
            ends = np.append(joined[1:], len(sure)) - 1 if len(joined) else joined
            a = np.concatenate([first[sure][joined], first[one]])
            b = np.concatenate([last[sure][ends], last[one]]) + width
            own = np.concatenate([text[sure][joined], text[one]])
            raw = data.tobytes()
            wide = [False] * len(joined) + marked(mixed, (anchor[one] % np.uint64(FILTER_BITS)).astype(np.int64)).tolist()
            yield pa.RecordBatch.from_arrays([
                part.column("id").take(pa.array(own)), part.column("key").take(pa.array(own)),
                pa.array(a - offsets[own], pa.int64()), pa.array(b - offsets[own], pa.int64()),
                pa.concat_arrays([pa.nulls(len(joined), pa.int64()), pa.array(anchor[one].view(np.int64))]),
                pa.array([raw[x:y] if w else None for w, x, y in zip(wide, a.tolist(), b.tolist())], pa.binary()),
            ], ["id", "key", "start", "end", "anchor", "bytes"])

    return docs.select("id", "key", "slot", "text").mapInArrow(run, "id long, key long, start long, end long, anchor long, bytes binary")


def _refined(runs: DataFrame, width: int) -> DataFrame:
    """Spans of repeated windows among runs gathered by anchor.

    Runs without bytes equal all others of their anchor, so two of them are repeated.
    """
    def found(rows: list[tuple], powers: Powers) -> pa.RecordBatch:
        alike = Counter(r[4] for r in rows if r[5] is None)
        whole = [r for r in rows if alike[r[4]] > 1]
        rows = [r for r in rows if r[5] is not None]
        data = np.frombuffer(b"".join(r[5] for r in rows), np.uint8)
        lengths = np.array([len(r[5]) for r in rows], np.int64)
        begin = np.cumsum(lengths) - lengths
        # Windows that would cross from one run into the next are none.
        valid = np.zeros(len(data) + 1, np.int64)
        np.add.at(valid, begin, 1)
        np.add.at(valid, begin + lengths - width + 1, -1)
        at = np.flatnonzero(repeated_starts(data, width, powers, np.cumsum(valid)[:len(data) - width + 1] > 0)) if rows else lengths
        row = np.searchsorted(begin, at, "right") - 1
        # Windows of one run overlap, so those repeated cover one span from the first to the last.
        own, low = np.unique(row, return_index=True)
        high = np.append(low[1:], len(row)) - 1 if len(own) else low
        start = np.array([r[2] for r in rows], np.int64)[own]
        rows = whole + [rows[i] for i in own.tolist()]
        starts = [r[2] for r in whole] + (start + at[low] - begin[own]).tolist()
        ends = [r[3] for r in whole] + (start + at[high] - begin[own] + width).tolist()
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in ([r[0] for r in rows], [r[1] for r in rows], starts, ends)], ["id", "key", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, rows, held, last = Powers(), [], 0, None
        for part in slices(batches, "bytes"):
            for row in zip(*(part.column(c).to_pylist() for c in ("id", "key", "start", "end", "anchor", "bytes"))):
                if held > SORTED_BYTES and row[4] != last:
                    yield found(rows, powers)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[5] or "") + 50
                last = row[4]
        if rows:
            yield found(rows, powers)

    return runs.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(run, "id long, key long, start long, end long")


def _counted(runs: DataFrame, width: int) -> DataFrame:
    """The same spans for runs of very frequent anchors: each window is a row, counted by its digest."""
    window = F.explode(F.sequence(F.lit(0), F.length("bytes") - width)).alias("at")
    windows = runs.select("id", "key", "start", "bytes", window).select(
        "id", "key", (F.col("start") + F.col("at")).alias("start"), F.md5(F.substr("bytes", F.col("at") + 1, F.lit(width))).alias("digest"))
    again = windows.groupBy("digest").count().filter("count > 1").select("digest")
    return windows.join(again, "digest").select("id", "key", "start", (F.col("start") + width).alias("end"))


def remove_repeated(docs: DataFrame, width: int = 200, id_col: str = "doc_id", text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """Removes each byte covered by a ``width``-byte string (an even number) that also starts anywhere else in the corpus.

    Texts are UTF-8 bytes; strings never cross texts and are judged on the input.
    Returns one row per input row: the id (a whole number), ``n_bytes``, the removed
    ``spans`` (start, end) and the ``kept`` bytes. NULL texts are empty, and texts
    shorter than ``width`` are kept whole. Rows with the same text are copies of each
    other, so nothing is kept of them if they are long enough.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "repeated")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    docs = docs.withColumn("slot", F.pmod(F.xxhash64("id", "key"), F.lit(FILTER_BITS)))
    digests = docs.select("id", "key", "slot", F.when(F.octet_length("text") >= width, F.sha2("text", 256)).alias("digest"))
    groups = digests.groupBy("digest").agg(F.min("id").alias("one"), F.count("*").alias("n")).filter("digest is not null and n > 1")
    digests.join(groups, "digest", "left").select("id", "key", "slot", F.col("n").isNotNull().alias("copy"), F.coalesce(F.col("id") != F.col("one"), F.lit(False)).alias("later")) \
        .write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    # Of equal texts one is searched for what it shares with others. A slot that other texts share is not marked:
    # searching a copy once more changes no result.
    copies = bitmap(texts.groupBy("slot").agg(F.min("later").alias("later")).filter("later"))

    _anchors(docs, width, copies).filter("runs > 1").write.parquet(f"{folder}/anchors")
    anchors = spark.read.parquet(f"{folder}/anchors")
    slot = F.pmod("anchor", F.lit(FILTER_BITS)).alias("slot")
    _runs(docs, width, copies, bitmap(anchors.select(slot)), bitmap(anchors.filter("mixed").select(slot))).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    gathered, certain = runs.filter("anchor is not null"), runs.filter("anchor is null").select("id", "key", "start", "end")
    # No single task gathers the runs of a very frequent anchor.
    often = anchors.filter(F.col("runs") > frequent).select("anchor", "mixed")
    if not often.isEmpty():
        met = gathered.join(often, "anchor")
        gathered = gathered.join(often, "anchor", "left_anti").select(runs.columns)
        certain = certain.union(met.filter("not mixed").select("id", "key", "start", "end")).union(_counted(met.filter("mixed"), width))
    spans = certain.union(_refined(gathered, width))
    spans = spans.groupBy("id", "key").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans"))
    # Stored first, so that Spark knows their size when it plans the join with the texts.
    spans.write.parquet(f"{folder}/spans")
    spans = spark.read.parquet(f"{folder}/spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            removed, kept = [], []
            for text, spans, copy in zip(*(part.column(c).to_pylist() for c in ("text", "spans", "copy"))):
                text, joined, pieces, at = text.encode(), [], [], 0
                for span in [{"start": 0, "end": len(text)}] if copy else spans or []:
                    if joined and span["start"] <= joined[-1]["end"]:
                        joined[-1]["end"] = max(joined[-1]["end"], span["end"])
                    else:
                        joined.append(dict(span))
                for span in joined:
                    pieces.append(text[at:span["start"]])
                    at = span["end"]
                removed.append(joined)
                kept.append(b"".join(pieces) + text[at:])
            yield pa.RecordBatch.from_arrays([
                part.column("id"), part.column("n_bytes"), pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    # Most texts keep all their bytes. Only the others, found by their slots, move to their spans.
    copied = texts.filter("copy").select("id", "key", "copy").distinct()
    changed = spans.select("id", "key").union(copied.select("id", "key"))
    changed = bitmap(changed.select(F.pmod(F.xxhash64("id", "key"), F.lit(FILTER_BITS)).alias("slot")))
    moved = docs.mapInArrow(lambda batches: _at_slots(batches, changed, True), docs.schema)
    cut = (moved.join(spans, ["id", "key"], "left").join(copied, ["id", "key"], "left")
           .select("id", "text", F.octet_length("text").cast("long").alias("n_bytes"), "spans", "copy")
           .mapInArrow(run, "id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary"))
    whole = docs.mapInArrow(lambda batches: _at_slots(batches, changed, False), docs.schema).select(
        "id", F.octet_length("text").cast("long").alias("n_bytes"), F.array().cast(cut.schema["spans"].dataType).alias("spans"),
        F.col("text").cast("binary").alias("kept"))
    return cut.union(whole).withColumnRenamed("id", id_col)
