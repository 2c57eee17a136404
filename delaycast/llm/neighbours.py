"""Nearest neighbours by inner product over hierarchical navigable small-world graphs.

Vectors are dealt to shards by hash. Each shard holds one graph as flat
neighbour arrays: level 0 links all its vectors, every higher level a sixteenth
of the one below. Queries visit all shards in blocks, descend greedily to level 0
and search it with a beam; the shards' best are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.session import scratch_path

#: Vectors per shard. Larger shards mean fewer visits for each query; one graph must fit in a task.
SHARD_ROWS = 16_384
#: Queries that visit a shard together, as each visit carries the shard's graph, and those searched at once.
QUERY_BLOCK = 4096
SEARCHED = 256
#: Links per vector on upper levels; level 0 has twice as many.
LINKS = 16
CANDIDATES = 48
BEAM = 160
#: The beam is this many times wider where lengths differ, as the nearest by inner product then lie further apart.
UNEVEN = 5
EXPANDED = 4


def _nearest(vectors: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` nearest other vectors of each vector, nearest first."""
    out = np.empty((len(vectors), count), np.int32)
    for a in range(0, len(vectors), 512):
        near = vectors[a:a + 512] @ vectors.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        top = np.argpartition(-near, count - 1, axis=1)[:, :count]
        out[a:a + 512] = np.take_along_axis(top, np.argsort(-np.take_along_axis(near, top, 1), axis=1, kind="stable"), 1)
    return out


def link(vectors: np.ndarray, links: int) -> np.ndarray:
    """Neighbour array of one level: diverse near vectors, linked both ways; -1 fills free places."""
    n = len(vectors)
    if n <= links + 1:
        every = np.tile(np.arange(n, dtype=np.int32), (n, 1))
        return np.where(every == np.arange(n)[:, None], -1, every)
    unit = (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)).astype(np.float32)
    near = _nearest(unit, min(CANDIDATES, n - 1))
    chosen = np.zeros(near.shape, bool)
    for a in range(0, n, 512):
        own = unit[near[a:a + 512]]
        among = own @ own.transpose(0, 2, 1)
        to_self = np.einsum("bkd,bd->bk", own, unit[a:a + 512])
        pick = chosen[a:a + 512]
        for k in range(near.shape[1]):
            # A candidate that is nearer to a chosen neighbour is reached through that one.
            covered = (pick & (among[:, k] > to_self[:, k, None])).any(1)
            pick[:, k] = ~covered & (pick.sum(1) < links // 2)
    pick = chosen | (np.cumsum(~chosen, 1) <= links // 4) & ~chosen
    source, place = np.nonzero(pick)
    target = near[source, place]
    pairs = np.unique(np.concatenate([source * n + target, target.astype(np.int64) * n + source]))
    source, target = pairs // n, pairs % n
    order = np.lexsort((-np.einsum("ij,ij->i", unit[source], unit[target]), source))
    source, target = source[order], target[order]
    rank = np.arange(len(source)) - np.searchsorted(source, source)
    # Diverse links stay; links back fill the places that are left, nearest first.
    out = np.full((n, links), -1, np.int32)
    kept = rank < links
    out[source[kept], rank[kept]] = target[kept]
    return out


def evened(vectors: np.ndarray) -> np.ndarray:
    """Vectors with one more coordinate that gives all the same length.

    Queries have 0 there, so inner products stay as they are while their order becomes that of the angles.
    """
    squares = np.einsum("ij,ij->i", vectors, vectors)
    return np.column_stack([vectors, np.sqrt(squares.max() - squares)])


def build(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Levels from 0 up, each as the places of its vectors and their neighbour array."""
    vectors = evened(vectors)
    order = np.random.default_rng(len(vectors)).permutation(len(vectors)).astype(np.int32)
    levels, nodes = [], np.arange(len(vectors), dtype=np.int32)
    while True:
        near = link(vectors[nodes], LINKS if levels else 2 * LINKS)
        levels.append((nodes, np.where(near < 0, -1, nodes[near])))
        if len(nodes) <= LINKS:
            return levels
        nodes = np.sort(order[:max(1, len(nodes) // LINKS)])


def search(vectors: np.ndarray, levels: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of about the ``k`` nearest vectors of every query; -inf marks free places."""
    row = np.arange(len(queries))
    score = lambda places: np.einsum("qnd,qd->qn", vectors[places], queries)
    here = np.full(len(queries), levels[-1][0][0])
    best = score(here[:, None])[:, 0]
    for nodes, near in levels[:0:-1]:
        place = np.zeros(len(vectors), np.int64)
        place[nodes] = np.arange(len(nodes))
        while True:
            around = near[place[here]]
            found = np.where(around < 0, -np.inf, score(around))
            top = found.argmax(1)
            better = found[row, top] > best
            if not better.any():
                break
            here, best = np.where(better, around[row, top], here), np.where(better, found[row, top], best)
    lengths = np.linalg.norm(vectors, axis=1)
    near, width = levels[0][1], max(BEAM, 2 * k) * (UNEVEN if lengths.min() < 0.99 * lengths.max() else 1)
    beam, scores = np.full((len(queries), width), -1), np.full((len(queries), width), -np.inf)
    beam[:, 0], scores[:, 0] = here, best
    done = np.zeros(beam.shape, bool)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for free places
    seen[row, here] = seen[:, -1] = True
    while True:
        waiting = np.where(done, -np.inf, scores)
        next_ones = np.argsort(-waiting, axis=1, kind="stable")[:, :EXPANDED]
        usable = np.take_along_axis(waiting, next_ones, 1) > -np.inf
        active = np.flatnonzero(usable.any(1))
        if not len(active):
            return beam, scores
        next_ones, usable = next_ones[active], usable[active]
        around = np.where(usable[:, :, None], near[beam[active[:, None], next_ones]], -1).reshape(len(active), -1)
        done[active[:, None], next_ones] = True
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        fresh = ~seen[active[:, None], around]
        seen[active[:, None], around] = True
        found = np.where(fresh, np.einsum("qnd,qd->qn", vectors[around], queries[active]), -np.inf)
        places = np.concatenate([beam[active], np.where(fresh, around, -1)], 1)
        values = np.concatenate([scores[active], found], 1)
        flags = np.concatenate([done[active], np.zeros(found.shape, bool)], 1)
        keep = np.argsort(-values, axis=1, kind="stable")[:, :width]
        beam[active], scores[active], done[active] = (np.take_along_axis(x, keep, 1) for x in (places, values, flags))


def index(vectors: DataFrame, k: int, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per shard: its distinct vectors, the smallest ``k + 1`` ids of each, and its graph."""
    same = Window.partitionBy("vector").orderBy("id")
    distinct = vectors.withColumn("copy", F.row_number().over(same)).filter(F.col("copy") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids"))
    shards = F.lit(max(1, -(-vectors.count() // shard_rows)))
    distinct = distinct.withColumns({"dims": F.size("vector"), "shard": F.pmod(F.xxhash64("vector"), shards)})

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        data = np.array(table.column("vector").to_pylist(), np.float64)
        levels = build(data)
        return pa.table({
            "dims": table.column("dims")[:1], "shard": table.column("shard")[:1], "vectors": pa.array([data.tobytes()], pa.binary()),
            "ids": pa.array([table.column("ids").to_pylist()], pa.list_(pa.list_(pa.int64()))),
            "nodes": pa.array([[n.tobytes() for n, _ in levels]], pa.list_(pa.binary())),
            "links": pa.array([[x.astype(np.int32).tobytes() for _, x in levels]], pa.list_(pa.binary()))})

    return distinct.groupBy("dims", "shard").applyInArrow(
        run, "dims int, shard long, vectors binary, ids array<array<long>>, nodes array<binary>, links array<binary>")


def nearest(table: DataFrame, is_query, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` nearest other rows of every row that ``is_query`` selects, by largest inner product.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``, the
    inner product in double precision; ties go to the smaller id. NULL and zero
    vectors, and those with NULL or non-finite components, take no part; vectors of
    different lengths never meet. Equal vectors are indexed once and all found; rows
    that share an id count as one. An empty table gives no rows.
    """
    folder = scratch_path(table.sparkSession, "neighbours")
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    source = table.filter(F.col(id_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), vector.alias("vector"), is_query.alias("asks")).dropDuplicates(["id"])
    index(source.select("id", "vector"), k, shard_rows).write.parquet(f"{folder}/index")
    graphs = table.sparkSession.read.parquet(f"{folder}/index")

    asked = source.filter("asks").withColumn("dims", F.size("vector"))
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    asked = asked.groupBy("dims", F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("queries"))
    # Every block of queries visits every shard of its length.
    visits = asked.join(graphs.groupBy("dims").agg(F.collect_list("shard").alias("shards")), "dims").withColumn("shard", F.explode("shards")).drop("shards")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                visit = batch.slice(i, 1)
                queries, dims = visit.column("queries")[0].as_py(), visit.column("dims")[0].as_py()
                vectors = np.frombuffer(visit.column("vectors")[0].as_buffer(), np.float64).reshape(-1, dims)
                nodes = [np.frombuffer(x, np.int32) for x in visit.column("nodes")[0].as_py()]
                levels = [(n, np.frombuffer(x, np.int32).reshape(len(n), -1)) for n, x in zip(nodes, visit.column("links")[0].as_py())]
                asking = np.array([q["vector"] for q in queries])
                parts = [search(vectors, levels, asking[a:a + SEARCHED], k) for a in range(0, len(asking), SEARCHED)]
                ids, out = visit.column("ids")[0].as_py(), []
                for q, own, near in zip(queries, (p.tolist() for places, _ in parts for p in places), (s for _, scores in parts for s in scores)):
                    # The score is summed anew in one fixed order, so equal vectors tie exactly.
                    own = own[:np.isfinite(near).sum()]
                    exact = (vectors[own] * np.array(q["vector"])).sum(1).tolist()
                    rows = sorted((-s, i) for s, p in zip(exact, own) for i in ids[p] if i != q["id"])[:k]
                    out.extend((q["id"], i, -s) for s, i in rows)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(list(zip(*out)) or [[], [], []], (pa.int64(), pa.int64(), pa.float64()))],
                                                 ["query_id", "id", "score"])

    found = (visits.repartition("shard", "block").join(graphs, ["dims", "shard"]).select("dims", "queries", "vectors", "ids", "nodes", "links")
             .mapInArrow(run, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
