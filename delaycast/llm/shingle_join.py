"""Exact Jaccard join of documents on their word n-grams, by set relations.

Every set is indexed under its rarest n-grams only, of which any two linked sets
share one. Two relations between sets then spare most comparisons:

* In the index. Lists are cut into blocks by set size, and entries carry their
  position in the set; blocks and entries whose sizes or positions rule a link
  out are skipped.
* Between answers. Each list's sets are first compared with one central set only.
  A set linked to it takes over its group, and the list is not searched again for
  sets of one group. For the others the computed distances to the central set
  bound their distance to each other, as do short signatures of the sets, and most
  pairs are settled by these bounds.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import SMALL_SLICE_BYTES, slices
from delaycast.llm.components import components
from delaycast.llm.shingles import BY_SPACE, Powers, gram_hashes, mixed, word_hashes
from delaycast.session import scratch_path

#: Counters of the word frequencies that order n-grams. The order steers the work, never the result.
SKETCH = 1 << 18
#: 64-bit words of a set's parity signature.
SIGNATURE = [f"s{i}" for i in range(4)]


def shingle_sets(column: pa.Array, size: int, powers: Powers) -> list[np.ndarray]:
    """Each text's distinct n-gram hashes, ascending; shorter texts are one sequence, texts without words are empty."""
    words, at = word_hashes(column, BY_SPACE, powers)
    grams = gram_hashes(words, size)
    at = at.tolist()
    return [np.unique(grams[a:b - size + 1]) if b - a >= size else gram_hashes(words[a:b], b - a)[:b - a]
            for a, b in zip(at, at[1:])]


def _slots(words: np.ndarray) -> np.ndarray:
    return (words & np.uint64(SKETCH - 1)).astype(np.int64)


def ordered_sets(column: pa.Array, size: int, powers: Powers, counts: np.ndarray) -> list[np.ndarray]:
    """The same sets, rarest n-grams first: an n-gram is at most as frequent as its rarest word."""
    words, at = word_hashes(column, BY_SPACE, powers)
    grams, seen = gram_hashes(words, size), counts[_slots(words)]
    rarest = np.min([seen[i:i + len(grams)] for i in range(size)], axis=0)
    sets = []
    for a, b in zip(at.tolist(), at[1:].tolist()):
        if b - a < size:
            sets.append(gram_hashes(words[a:b], b - a)[:b - a])
        else:
            own, first = np.unique(grams[a:b - size + 1], return_index=True)
            sets.append(own[np.argsort(rarest[a:b][first], kind="stable")])
    return sets


def signature(grams: np.ndarray) -> np.ndarray:
    """Parity of the number of n-grams at each bit; two signatures differ in no more bits than their sets in n-grams."""
    bits = 64 * len(SIGNATURE)
    counts = np.bincount((mixed(grams) % np.uint64(bits)).astype(np.int64), minlength=bits)
    return np.packbits(counts % 2 == 1).view(np.int64)


def _word_counts(docs: DataFrame) -> np.ndarray:
    """How often words of each slot occur."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers, counts = Powers(), np.zeros(SKETCH, np.int64)
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            counts += np.bincount(_slots(word_hashes(part.column("text"), BY_SPACE, powers)[0]), minlength=SKETCH)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used], pa.int64())], ["slot", "n"])

    counts = np.zeros(SKETCH, np.int64)
    table = docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts[table["slot"]] = table["n"]
    return counts


def _profiles(docs: DataFrame, size: int, percent: int, counts: np.ndarray) -> DataFrame:
    """Per document: set size, two digests and the signature of the set, and the rarest n-grams that it is indexed under."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            sets = ordered_sets(part.column("text"), size, powers, counts)
            tokens = [grams[:len(grams) - -(-percent * len(grams) // 100) + 1 if len(grams) else 0].view(np.int64) for grams in sets]
            signatures = np.array([signature(s) for s in sets], np.int64).reshape(len(sets), len(SIGNATURE))
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array([int(mixed(s).sum(dtype=np.uint64).view(np.int64)) for s in sets], pa.int64()),
                pa.array([int(np.bitwise_xor.reduce(mixed(~s)).view(np.int64)) if len(s) else 0 for s in sets], pa.int64()),
                pa.ListArray.from_arrays(np.cumsum([0, *map(len, tokens)]).astype(np.int32), np.concatenate(tokens) if tokens else []),
                *(pa.array(column) for column in signatures.T.copy()),
            ], ["id", "n", "sum", "xor", "tokens", *SIGNATURE])

    return docs.mapInArrow(run, "id long, n long, sum long, xor long, tokens array<long>, " + ", ".join(f"{s} long" for s in SIGNATURE))


def _promising(pairs: DataFrame, profiles: DataFrame, percent: int) -> DataFrame:
    """Pairs whose indexed n-grams leave room for a link.

    Of two sets, the one whose rarest n-grams end earlier shares none of them with the
    other but those that both are indexed under, so all others are missing there.
    """
    def side(name: str) -> DataFrame:
        return profiles.select(F.col("id").alias(name), F.col("n").alias(f"n{name}"), F.col("tokens").alias(f"t{name}"))

    most = F.greatest(F.col("na") - F.size("ta"), F.col("nb") - F.size("tb")) + F.size(F.array_intersect("ta", "tb"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .filter((100 + percent) * most >= percent * (F.col("na") + F.col("nb")))
            .groupBy("a", "b").agg(F.max(most / (F.col("na") + F.col("nb"))).alias("promise")))


def _compared(pairs: DataFrame, docs: DataFrame, size: int, folder: str) -> DataFrame:
    """Adds ``common``, the number of n-grams that the sets of ``a`` and ``b`` share."""
    spark = pairs.sparkSession
    pairs.write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct().write.parquet(f"{folder}/ids")
    # Stored first, so that Spark knows its size when it plans the join with the texts.
    needed = docs.join(spark.read.parquet(f"{folder}/ids"), "id", "left_semi")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            found = shingle_sets(part.column("text"), size, powers)
            at = np.cumsum([0, *map(len, found)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.ListArray.from_arrays(at, np.concatenate(found).view(np.int64))], ["id", "grams"])

    needed.select("id", "text").mapInArrow(sets, "id long, grams array<long>").write.parquet(f"{folder}/sets")
    grams = spark.read.parquet(f"{folder}/sets")
    joined = (pairs.join(grams.select(F.col("id").alias("a"), F.col("grams").alias("x")), "a")
              .join(grams.select(F.col("id").alias("b"), F.col("grams").alias("y")), "b"))
    # Pairs of whole sets are wide, so they are compared row by row where they are joined. Sizes are
    # taken from the sets themselves, as one id may stand for several texts.
    sizes = [F.size(c).cast("long").alias(name) for c, name in (("x", "na"), ("y", "nb"), (F.array_intersect("x", "y"), "common"))]
    joined.select("a", "b", *sizes).write.parquet(f"{folder}/compared")
    return spark.read.parquet(f"{folder}/compared")


def _linked(compared: DataFrame, percent: int) -> DataFrame:
    return compared.filter(100 * F.col("common") >= percent * (F.col("na") + F.col("nb") - F.col("common"))).select("a", "b")


def _links_between_groups(pairs: DataFrame, docs: DataFrame, profiles: DataFrame, size: int, percent: int, folder: str) -> DataFrame:
    """Links among ``pairs``, less those between sets that other links join already.

    Each set first meets its most promising partner only, which joins most sets of a
    group of near copies; then what still lies between groups is compared.
    """
    spark = docs.sparkSession
    _promising(pairs, profiles, percent).write.parquet(f"{folder}/promising")
    pairs = spark.read.parquet(f"{folder}/promising")
    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("end"), "promise")
    best = ends.groupBy("end").agg(F.max(F.struct("promise", "a", "b")).alias("best")).select("best.a", "best.b").distinct()
    met = _compared(best, docs, size, f"{folder}/best")
    groups = components(_linked(met, percent))
    a, b = (groups.select(F.col("id").alias(end), F.col("component").alias(f"group_{end}")) for end in ("a", "b"))
    left = pairs.join(met, ["a", "b"], "left_anti").join(a, "a", "left").join(b, "b", "left").filter(
        F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b")
    return _linked(met.union(_compared(left, docs, size, f"{folder}/left")), percent)


def similar_components(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links documents whose n-gram sets have a Jaccard similarity of at least ``percent`` / 100.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased;
    n-grams have ``size`` words, and a text with fewer words is one sequence.
    Returns one row per input row: the id (a whole number), ``n_shingles`` (size of
    its set) and ``component_id``, the smallest id that links lead to, its own
    included. NULL and empty texts, and texts without words, have size 0 and link
    with nothing. Rows that share an id count as linked. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "shingle-join")
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    _profiles(docs, size, percent, _word_counts(docs)).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    same = ["n", "sum", "xor"]

    # Equal sets are one set from here on, named by its smallest document.
    classes = profiles.filter("n > 0").groupBy(same).agg(F.min("id").alias("own"))
    sets = profiles.filter("n > 0").select("id", *same, "tokens").join(classes.select(F.col("own").alias("id"), *same), ["id", *same], "left_semi").dropDuplicates(["id", *same])
    index = sets.select("id", "n", F.posexplode("tokens").alias("place", "token"))
    shared = index.groupBy("token").count().filter("count > 1").select("token")
    index.join(shared, "token").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")

    def possible(n, place, other_n, other_place):
        """Whether sizes and places leave room for a link, if this is the rarest n-gram that the two sets share.

        Then nothing before it is common. Linked sets pass in the list of that n-gram
        at least, so lists where they fail lose no link.
        """
        most = F.least(n - place, other_n - other_place)
        return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & ((100 + percent) * most >= percent * (n + other_n))

    # The central set of a list has the n-gram earliest: little of its own precedes what it shares.
    centres = index.groupBy("token").agg(F.min(F.struct("place", "n", "id")).alias("c")).select(
        "token", F.col("c.id").alias("b"), F.col("c.n").alias("nb"), F.col("c.place").alias("other"))
    listed = index.join(centres, "token")
    stars = listed.filter((F.col("id") != F.col("b")) & possible(F.col("n"), F.col("place"), F.col("nb"), F.col("other"))) \
        .select(F.col("id").alias("a"), "b")
    # A linked pair whose rarest common n-gram has another centre is found with the remaining pairs.
    compared = _compared(_promising(stars.distinct(), profiles, percent).select("a", "b"), docs, size, f"{folder}/stars")
    first_links = _linked(compared, percent)
    groups = components(first_links)

    # Lists that still hold several groups: their sets with the distance to the list's central set,
    # which has met all others of its list and leaves it.
    distance = compared.select(F.col("a").alias("id"), "b", (1 - F.col("common") / (F.col("na") + F.col("nb") - F.col("common"))).alias("far"))
    others = listed.filter(F.struct("place", "n", "id") != F.struct("other", "nb", "b"))
    entries = (others.join(groups, "id", "left").join(distance, ["id", "b"], "left")
               .select("token", "id", "n", "place", F.coalesce("component", "id").alias("group"), "far"))
    open_lists = entries.groupBy("token").agg(F.min("group").alias("low"), F.max("group").alias("high")).filter("low <> high").select("token")
    entries.join(open_lists, "token", "left_semi").write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries").join(profiles.select("id", "n", *SIGNATURE).distinct(), ["id", "n"]).withColumn(
        "block", F.floor(F.log(F.col("n").cast("double")) / math.log(100 / percent) + 1e-9) if percent < 100 else F.col("n"))
    # The left set of a pair is the smaller one, which leaves less room before the common n-gram.
    left = entries.filter((100 + percent) * (F.col("n") - F.col("place")) >= 2 * percent * F.col("n")).select(
        "token", F.explode(F.array("block", F.col("block") + 1)).alias("block"), *[F.col(c).alias(f"{c}_") for c in ("id", "n", "place", "group", "far", *SIGNATURE)])
    slack = 1 - percent / 100 + 1e-9
    apart = sum((F.bit_count(F.col(f"{s}_").bitwiseXOR(F.col(s))) for s in SIGNATURE), F.lit(0))
    rest = left.join(entries, ["token", "block"]).filter(
        (F.struct("n_", "id_") < F.struct("n", "id")) & (F.col("group_") != F.col("group"))
        & possible(F.col("n_"), F.col("place_"), F.col("n"), F.col("place"))
        & ((100 + percent) * apart <= (100 - percent) * (F.col("n_") + F.col("n")))
        & F.coalesce(F.abs(F.col("far_") - F.col("far")) <= slack, F.lit(True)))
    rest = rest.select(F.col("id_").alias("a"), F.col("id").alias("b"))
    more = _links_between_groups(rest.distinct(), docs, profiles, size, percent, f"{folder}/rest")
    groups = components(first_links.union(more))

    classes = classes.join(groups, F.col("own") == groups["id"], "left").select(*same, F.coalesce("component", "own").alias("component_id"))
    return profiles.select("id", *same).join(classes, same, "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
