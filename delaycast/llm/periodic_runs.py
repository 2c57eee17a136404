"""Finds stretches of words that repeat with a period, and collapses them to one period.

A suffix array of each text that repeats something, with its longest common prefixes
(LCP), gives the branching squares: a place i and a depth d such that the d words at i
and at i + d are equal and the words behind them differ. Both places then lie in
different children of one LCP interval of depth d, so for each suffix of the smaller
child it is enough to look up in the inverse suffix array (ISA) where i + d and i - d
stand. Each maximal run ends in one such square; rotating it to the left gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import SMALL_SLICE_BYTES, slices
from delaycast.llm.shingles import BASE, CODES, SPACES, Powers, gram_hashes, mixed, word_hashes

#: Codes of bytes as written; white space separates words.
AS_WRITTEN = CODES.copy()
AS_WRITTEN[SPACES] = 0


def ranked_suffixes(keys: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Suffixes in order, and the rank of every place by its next 2^k keys for k = 0, 1, ... until all differ."""
    n = len(keys)
    order = np.argsort(keys)
    key, levels = keys[order], []
    while True:
        heads = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        sizes = np.diff(np.append(heads, n))
        number = np.repeat(heads, sizes)
        rank = np.full(n + 1, n, np.int32)
        rank[order] = number
        levels.append(rank)
        equal = np.flatnonzero(np.repeat(sizes, sizes) > 1)
        if not len(equal):
            return order, levels
        # Only places that are still equal to others are sorted again, by the rank of what follows.
        key = number << 32
        key[equal] |= rank[order[equal] + (1 << len(levels) - 1)]
        step = equal[np.argsort(key[equal])]
        order[equal], key[equal] = order[step], key[step]


def _intervals(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each border between neighbouring suffixes, where the child before it begins and where its LCP interval ends."""
    low, high, stack = [0] * len(lcp), [len(lcp)] * len(lcp), [0]
    for k in range(1, len(lcp)):
        depth = lcp[k]
        while lcp[stack[-1]] > depth:
            high[stack.pop()] = k
        low[k] = stack[-1]
        stack.append(k)
    return np.array(low), np.array(high)


def branching_squares(order: np.ndarray, lcp: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and depths of all branching squares; ``lcp`` compares each suffix in order with the one before it."""
    low, high = _intervals(lcp.tolist())
    # Twice as long as the text: places behind its end and (counted from the back) before its start have no rank.
    isa = np.full(2 * len(order) + 1, -1)
    isa[order] = np.arange(len(order))
    border = np.flatnonzero(lcp)
    low, high, depth = low[border], high[border], lcp[border]
    before = border - low <= high - border
    begin, size = np.where(before, low, border), np.where(before, border - low, high - border)
    # All suffixes of the smaller sides, behind one another.
    side = np.repeat(np.arange(len(border)), size)
    place = order[np.arange(len(side)) - np.repeat(np.cumsum(size) - size, size) + begin[side]]
    other_low, other_high, depth = np.where(before, border, low)[side], np.where(before, high, border)[side], depth[side]
    starts, depths = [], []
    for partner, start in ((isa[place + depth], place), (isa[place - depth], place - depth)):
        found = (partner >= other_low) & (partner < other_high)
        starts.append(start[found])
        depths.append(depth[found])
    return np.concatenate(starts), np.concatenate(depths)


def runs_of(words: np.ndarray, at: np.ndarray, min_length: int) -> np.ndarray:
    """Start, end and smallest period of every run, by start and period; ``at`` holds the place of each text's first word and the end."""
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    words = mixed(words + text.astype(np.uint64) * BASE)  # equal within a text only
    # The words of a run from its second period on, half of it at least, also stand at its start.
    _, gram, count = np.unique(gram_hashes(words, -(-min_length // 2)), return_inverse=True, return_counts=True)
    searched = np.zeros(len(at), bool)
    searched[text[np.flatnonzero(count[gram] > 1)]] = True
    if not searched.any():
        return np.zeros((0, 3), np.int64)
    places = np.flatnonzero(searched[text])

    order, levels = ranked_suffixes(words[places])
    a, b, lcp = order[:-1], order[1:], np.zeros(len(order) - 1, np.int64)
    for k in reversed(range(len(levels))):
        lcp += np.where(levels[k][a + lcp] == levels[k][b + lcp], 1 << k, 0)
    start, period = branching_squares(order, np.append(0, lcp))
    end = start + 2 * period
    # Rotates each square to the left for as long as the words one period apart are equal.
    for k in reversed(range(len(levels))):
        back = np.maximum(start - (1 << k), 0)
        start = np.where((start >= 1 << k) & (levels[k][back] == levels[k][back + period]), back, start)
    # Squares of several periods end in the same run; the smallest period names it.
    by = np.lexsort((period, end, start))
    start, end, period = start[by], end[by], period[by]
    found = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[:len(start)] & (end - start >= min_length)
    start, end, period = start[found], end[found], period[found]
    # Runs never cross texts, so their words stood together before the selection too.
    return np.stack([places[start], places[start] + end - start, period], axis=1)[np.lexsort((period, start))]


def find_runs(docs: DataFrame, min_length: int = 12, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of periodically repeated words in every text, and the text with each run cut to its first period.

    Words are runs of characters other than ASCII white space, compared as written. A
    run is a stretch of at least ``min_length`` words and two periods, with
    its smallest period, that no neighbouring word extends. Returns one row per input
    row: the id, ``n_words``, ``runs`` (start, length, period; by start, then period) and
    ``collapsed``, the words left joined by single spaces. NULL and empty texts have no
    words. Rows are independent: repeated rows and ids give repeated results, and an
    empty table gives none.
    """
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for part in slices(batches, "text", SMALL_SLICE_BYTES):
            words, at = word_hashes(part.column("text"), AS_WRITTEN, powers)
            found = runs_of(words, at, min_length)
            cut = np.zeros(len(words) + 1, np.int64)
            np.add.at(cut, found[:, 0] + found[:, 2], 1)
            np.add.at(cut, found[:, 1], -1)
            kept = np.cumsum(cut[:-1]) == 0
            border = np.searchsorted(found[:, 0], at)
            runs, collapsed = [], []
            for i, text in enumerate(part.column("text").to_pylist()):
                own = found[border[i]:border[i + 1]]
                left = (text or "").encode().split()
                if len(own):
                    left = compress(left, kept[at[i]:at[i + 1]].tolist())
                runs.append([{"start": s - int(at[i]), "length": e - s, "period": p} for s, e, p in own.tolist()])
                collapsed.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(np.diff(at), pa.int64()), pa.array(runs, run_type), pa.array(collapsed, pa.string()),
            ], ["id", "n_words", "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string").withColumnRenamed("id", id_col)
