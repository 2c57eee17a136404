"""Finds test items of benchmarks that leaked into training text, edited copies included.

Rare n-grams that a passage shares with an item seed the search; n-grams that are
common in the corpus count where two of them meet. Besides four neighbouring words,
four words around a gap are a seed, so that copies with every third or fourth word
changed, added or left out have some too. Each seeded passage is then aligned with
its item by Smith-Waterman over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import SMALL_SLICE_BYTES, slices
from delaycast.llm.repeated_passages import FILTER_BITS, bitmap, marked
from delaycast.llm.shingles import BASE, BY_PUNCTUATION, Powers, mixed, word_hashes

GRAM = 4
#: Places of a seed's words. A gap in the text meets none in the item where a word was added, and the reverse where one is missing.
SHAPES = ((0, 1, 2, 3), (0, 1, 3, 4))
#: Passages up to which a seed is rare enough to pair them with its items by itself.
RARE = 100
#: Items of at most this many seeds need no second one, as an edited copy may keep just one.
FEW_SEEDS = 8
#: Matching words weigh 2, and a replaced, missing or added word costs 1.
MATCH, MISS, GAP = 2, -1, 1
#: Share of an item's best possible alignment score from which a document counts as contaminated.
LEAST_SCORE = 0.4


def seed_hashes(words: np.ndarray, size: int) -> list[tuple[int, np.ndarray]]:
    """For each shape of seeds of ``size`` words: the words it spans, and its hash from each place on."""
    out = []
    for shape in SHAPES if size == GRAM else (tuple(range(size)),):
        total = np.full(max(0, len(words) - shape[-1]), size, np.uint64)
        for i in shape:
            total = mixed(total * BASE + words[i:i + len(total)])
        out.append((shape[-1] + 1, total))
    return out


def item_grams(items: DataFrame) -> DataFrame:
    """Each item's words and seeds; an item of fewer than ``GRAM`` words is one seed."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            words, at = word_hashes(part.column("text"), BY_PUNCTUATION, powers)
            own = [words[a:b] for a, b in zip(at, at[1:])]
            yield pa.RecordBatch.from_arrays([
                part.column("item"), pa.array([w.tobytes() for w in own], pa.binary()),
                pa.array([min(GRAM, len(w)) for w in own], pa.int32()),
                pa.array([np.concatenate([h for _, h in seed_hashes(w, min(GRAM, len(w)))]).view(np.int64).tolist() if len(w) else [] for w in own],
                         pa.list_(pa.int64())),
            ], ["item", "item_words", "size", "grams"])

    kind = items.schema["item"].dataType.simpleString()
    return items.mapInArrow(run, f"item {kind}, item_words binary, size int, grams array<long>")


def seeded_passages(docs: DataFrame, slots: np.ndarray, sizes: list[int], reach: int) -> DataFrame:
    """Passages around seeds marked in the bitmap: ``reach`` words to both sides, joined where they overlap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            words, at = word_hashes(part.column("text"), BY_PUNCTUATION, powers)
            rows = []
            hits = []
            for span, grams in (shape for size in sizes for shape in seed_hashes(words, size)):
                place = np.flatnonzero(marked(slots, (grams & np.uint64(FILTER_BITS - 1)).astype(np.int64)))
                doc = np.searchsorted(at, place, "right") - 1
                whole = place + span <= at[doc + 1]
                hits += zip(doc[whole].tolist(), place[whole].tolist(), grams[place[whole]].view(np.int64).tolist())
            for doc, place, gram in sorted(hits):
                a, b = max(at[doc], place - reach), min(at[doc + 1], place + reach + GRAM)
                if rows and rows[-1][0] == doc and a <= rows[-1][2]:
                    rows[-1][2] = b
                    rows[-1][3].add(gram)
                else:
                    rows.append([doc, a, b, {gram}])
            if rows:
                yield pa.RecordBatch.from_arrays([
                    part.column("doc").take(pa.array([r[0] for r in rows])), pa.array([int(r[1] - at[r[0]]) for r in rows], pa.int64()),
                    pa.array([words[r[1]:r[2]].tobytes() for r in rows], pa.binary()), pa.array([list(r[3]) for r in rows], pa.list_(pa.int64())),
                ], ["doc", "first_word", "words", "grams"])

    kind = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {kind}, first_word long, words binary, grams array<long>")


def align(text: np.ndarray, item: np.ndarray) -> tuple[int, int]:
    """Best Smith-Waterman score of ``item`` in ``text`` and the place in ``text`` where it ends."""
    steps = GAP * np.arange(len(text) + 1)
    above, best, end = np.zeros(len(text) + 1, np.int64), 0, 0
    for word in item:
        row = np.zeros(len(text) + 1, np.int64)
        row[1:] = np.maximum(above[:-1] + np.where(text == word, MATCH, MISS), above[1:] - GAP)
        # A run of added words: the best start to the left, less a gap for each word since.
        above = np.maximum(np.maximum.accumulate(np.maximum(row, 0) + steps) - steps, 0)
        if (top := above.argmax()) and above[top] > best:
            best, end = int(above[top]), int(top)
    return best, end


def contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                 item_text_col: str = "text", least_score: float = LEAST_SCORE) -> DataFrame:
    """Document and item pairs whose alignment reaches ``least_score`` of the item's best possible score.

    Returns the document's id, the item's id, ``score`` (0 to 1) and ``end_word``,
    the place in the document where the best alignment ends. NULL and empty texts on
    either side match nothing. Repeated rows give one pair; without items, or with
    an empty table, there are no pairs.
    """
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("text"))
    grams = item_grams(items.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("text")).distinct()).filter("size > 0")
    distinct = F.array_distinct("grams")
    seeds = grams.select("item", F.explode(distinct).alias("gram"), (F.size(distinct) <= FEW_SEEDS).alias("alone"))
    # A bitmap of fixed size; what passes it is joined exactly.
    slots = bitmap(seeds.select(F.col("gram").bitwiseAND(FILTER_BITS - 1).alias("slot")))
    bounds = grams.agg(F.collect_set("size"), F.max(F.length("item_words") / 8)).first()

    passages = seeded_passages(docs, slots, sorted(bounds[0]), int(bounds[1] or 0))
    # The search runs once: its few passages are stored, which also cuts lineage.
    passages = passages.withColumn("passage", F.xxhash64("doc", "first_word", "words")).checkpoint()
    found = passages.select("doc", "passage", F.explode("grams").alias("gram"))
    known = seeds.join(found.groupBy("gram").agg(F.count("*").alias("passages")), "gram")
    pairs = (found.join(known, "gram").groupBy("doc", "passage", "item")
             .agg(F.min("passages").alias("rarest"), F.min("gram").alias("low"), F.max("gram").alias("high"), F.first("alone").alias("alone"))
             .filter((F.col("rarest") <= RARE) | (F.col("low") < F.col("high")) | F.col("alone")).select("doc", "passage", "item"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [align(np.frombuffer(t, np.uint64), np.frombuffer(i, np.uint64)) for t, i in
                    zip(batch.column("words").to_pylist(), batch.column("item_words").to_pylist())]
            full = [MATCH * len(i) // 8 for i in batch.column("item_words").to_pylist()]
            ends = [f + e for f, (_, e) in zip(batch.column("first_word").to_pylist(), rows)]
            yield pa.RecordBatch.from_arrays([batch.column("doc"), batch.column("item"), pa.array([s / f for (s, _), f in zip(rows, full)], pa.float64()),
                                              pa.array(ends, pa.int64())], ["doc", "item", "score", "end_word"])

    kinds = {c: t for c, t in pairs.dtypes}
    aligned = (pairs.join(passages.select("doc", "passage", "first_word", "words").distinct(), ["doc", "passage"]).join(grams.select("item", "item_words"), "item")
               .select("doc", "item", "first_word", "words", "item_words")
               .mapInArrow(run, f"doc {kinds['doc']}, item {kinds['item']}, score double, end_word long"))
    return (aligned.filter(F.col("score") >= least_score).groupBy("doc", "item").agg(F.max(F.struct("score", F.col("end_word"))).alias("best"))
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.score", "best.end_word"))
