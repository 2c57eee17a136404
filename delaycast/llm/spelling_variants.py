"""Groups spelling variants: words one edit apart, each led to the much commoner form.

Each word has two disjoint pivotal bigrams, chosen among its rarest; one edit touches
one of them at most. Bigrams are ordered by how many words hold them, and of two words
the one whose rarest bigrams end earlier in that order has both pivots among the rarest
bigrams (the prefix) of the other. So pivots are joined with prefixes only, at places
that one edit can move them to. As an untouched pivot has the edit on one side, the
other side must agree whole, and so must the edited side but for one short block. That
keeps lists short however many words share a bigram. What is left is verified.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.session import scratch_path

LETTERS = "A-Za-zÀ-ÿ"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Characters of the edited side that may differ between joined words; the edit lies in one such block.
BLOCK = 3
#: Bigrams of a prefix: one edit touches two, so a third is left.
PREFIX = 3


def word_counts(docs: DataFrame, min_chars: int = 7, min_count: int = 2, text_col: str = "text") -> DataFrame:
    """``word`` and ``n`` of every run of letters with at least ``min_chars`` characters and ``min_count`` occurrences; A-Z count as a-z."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_chars},}}"), F.lit(0))
    words = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return words.groupBy(F.translate("word", CAPITALS, SMALL).alias("word")).agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def prefix_of(word: str, held_by: dict[str, int]) -> list[tuple[int, int]]:
    """Place and frequency of the word's rarest bigrams, by place; occurrences of the last one's bigram all count."""
    grams = sorted((held_by[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
    last = grams[:PREFIX][-1][:2]
    return sorted((i, n) for n, gram, i in grams if (n, gram) <= last)


def pivots_of(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two disjoint bigrams with the lowest total frequency, by dynamic programming over places."""
    cheapest, pair, free = (math.inf, 0), (math.inf, 0, 0), 0
    for place, n in prefix:
        # Bigrams that end before this place can be the first of a pair.
        while prefix[free][0] + 2 <= place:
            cheapest = min(cheapest, prefix[free][::-1])
            free += 1
        pair = min(pair, (cheapest[0] + n, cheapest[1], place))
    return pair[1:]


def contexts(word: str, place: int, stop: int, side: str, shifts: tuple[int, ...]) -> Iterator[str]:
    """The word without one block before ``place``, for each block down to ``stop``.

    ``shifts`` are the places that the bigram may have moved by in the other word.
    """
    for k in range((place - stop) // BLOCK + 1):
        rest = word[place - k * BLOCK:]
        for head in {max(0, place + s - (k + 1) * BLOCK) for s in shifts}:
            yield f"{side}{k}{word[:head]} {rest}"


def join_keys(word: str, held_by: dict[str, int], pivotal: bool) -> set[str]:
    """Keys of a word's pivots, or of its prefix; the right side of a bigram is the left side of the reversed word."""
    prefix, back, end = prefix_of(word, held_by), word[::-1], len(word) - 2
    if not pivotal:
        return {key for i, _ in prefix for text, place, side in ((word, i, "<"), (back, end - i, ">")) for key in contexts(text, place, 0, side, (0,))}
    first, second = pivots_of(prefix)
    # Edits before the first pivot, between the two (seen from either), and behind the second.
    spans = ((word, first, 0, "<"), (word, second, first, "<"), (back, end - first, end - second, ">"), (back, end - second, 0, ">"))
    return {key for text, place, stop, side in spans for key in contexts(text, place, stop, side, (-1, 0, 1))}


def _keys(words: DataFrame, held_by: dict[str, int], pivotal: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(join_keys(word, held_by, pivotal)) for word in batch.column("word").to_pylist()]
            rows = pa.array(np.repeat(np.arange(len(keys)), [len(own) for own in keys]), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(chain.from_iterable(keys), pa.string()), batch.column("word").take(rows), batch.column("n").take(rows)],
                                             ["key", "word", "n"])

    return words.select("word", "n").mapInArrow(run, "key string, word string, n long")


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``word`` and ``other`` (with its count ``m``) that differ by one inserted, deleted or replaced character, in both directions."""
    # At most the square of the alphabet, however many words there are.
    grams = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("gram"))
    held_by = {r.gram: r.n for r in grams.groupBy("gram").agg(F.count("*").alias("n")).collect()}
    pivots, prefixes = _keys(words, held_by, True), _keys(words, held_by, False)
    pairs = (pivots.join(prefixes.select("key", F.col("word").alias("other"), F.col("n").alias("m")), "key")
             .filter((F.col("word") != F.col("other")) & (F.levenshtein("word", "other", 1) == 1)))
    both = F.explode(F.array(F.struct("word", "other", "m"), F.struct(F.col("other").alias("word"), F.col("word").alias("other"), F.col("n").alias("m"))))
    return pairs.select(both.alias("pair")).select("pair.*").repartition("word").dropDuplicates(["word", "other"])


def group_variants(docs: DataFrame, min_chars: int = 7, min_count: int = 2, ratio: int = 10, text_col: str = "text") -> DataFrame:
    """Every word with its near words and the form that it is a variant of.

    Words are runs of Latin letters of at least ``min_chars`` characters (4 or more) that
    occur at least ``min_count`` times in all texts, A-Z lower-cased. Two are near if one
    inserted, deleted or replaced character turns one into the other. A word's ``form`` is
    its commonest near word (ties: first in code-point order) if that is at least ``ratio``
    (above 1) times as common, else NULL; ``root`` follows forms to the last. Also returns
    ``n``, ``n_near`` and ``form_n``. NULL and empty texts hold no words; repeated rows
    count each time. An empty table gives no rows.
    """
    spark = docs.sparkSession
    folder = scratch_path(spark, "variants")
    word_counts(docs, min_chars, min_count, text_col).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "other")).alias("best"))
    common = -F.col("best.m") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(common, -F.col("best.m")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")

    # Each step doubles the length of the followed chains; counts grow along a chain, so it ends soon.
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    turn = 0
    while True:
        roots.write.parquet(f"{folder}/roots-{turn}")
        roots = spark.read.parquet(f"{folder}/roots-{turn}")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
        turn += 1
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
