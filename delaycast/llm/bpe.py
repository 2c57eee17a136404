"""Byte-level BPE encoding and decoding with a pair occurrence index.

The distinct pre-tokens that a partition meets are laid out in one symbol
array. An index maps each mergeable pair to all its positions; active ranks are
applied in ascending order and the lists of the pairs next to each merge are
updated. That single sweep is exact because a merge only creates pairs of later
ranks: a symbol is always learned before the merges that use it.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import slices

#: How byte-level vocabularies split text before merging. White space is Unicode's White_Space property.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
             r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SPACE_IN_SPACE = re.compile(r"\s \s")
#: Encoded chunks kept per task before the table starts anew.
CACHE_ENTRIES = 300_000
#: Text encoded together: more text means fewer sweeps over the ranks.
ENCODE_SLICE_BYTES = 4 << 20


def byte_symbols() -> dict[str, int]:
    """Printable stand-ins of the 256 bytes in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Ranks, symbols and special tokens of a byte-level BPE file in the ``tokenizers`` JSON format."""

    def __init__(self, text: str):
        spec = json.loads(text)
        split = spec.get("pre_tokenizer") or {}
        if (spec["model"].get("type", "BPE") != "BPE" or spec.get("normalizer") or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True)):
            raise ValueError("only byte-level BPE files without normalizer and with the standard text splitting are supported")
        vocab, to_byte = spec["model"]["vocab"], byte_symbols()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            self.bytes_of[i] = bytes(to_byte[c] for c in token) if all(c in to_byte for c in token) else token.encode()
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.symbol = np.zeros(256, np.int64)
        for char, byte in to_byte.items():
            self.symbol[byte] = vocab[char]
        self.merges: list[tuple[int, int, int]] = []
        for pair in spec["model"]["merges"]:
            a, b = pair if isinstance(pair, list) else pair.split(" ")
            self.merges.append((vocab[a], vocab[b], vocab[a + b]))
        keys = np.array([a << 32 | b for a, b, _ in self.merges], np.int64)
        self.pair_ranks = np.argsort(keys)
        self.pair_keys = keys[self.pair_ranks]
        self.pre_token = regex.compile(PRE_TOKEN)
        self.cut = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.forget()

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each symbol pair, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], -1)

    def learn(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Merges chunks of text together; returns all their ids, one chunk behind another, and each chunk's count."""
        words = list(map(self.pre_token.findall, chunks))
        raw = [w.encode() for found in words for w in found]
        ends = np.cumsum([len(w) + 1 for w in raw])
        # Words lie behind one another, each closed by -1, which is part of no pair.
        sym = np.full(ends[-1] + 1, -1, np.int64)
        inside = np.ones(ends[-1], bool)
        inside[ends - 1] = False
        sym[:-1][inside] = self.symbol[np.frombuffer(b"".join(raw), np.uint8)]
        after, before = np.arange(1, len(sym) + 1, dtype=np.int32), np.arange(-1, len(sym) - 1, dtype=np.int32)
        where: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def note(places: np.ndarray, ranks: np.ndarray) -> None:
            places, ranks = places[ranks >= 0], ranks[ranks >= 0]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            places, ranks = places[order], ranks[order]
            starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
            for rank, a, b in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
                if rank not in where:
                    where[rank] = []
                    heapq.heappush(active, rank)
                where[rank].append(places[a:b])

        note(np.arange(len(sym) - 1, dtype=np.int32), self.ranks(sym[:-1], sym[1:]))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank]
            places = np.unique(np.concatenate(where.pop(rank)))
            places = places[sym[places] == left]
            places = places[sym[after[places]] == right]
            if left == right:  # overlapping pairs merge from the left
                free, chosen = -1, []
                for i in places.tolist():
                    if i != free:
                        chosen.append(i)
                        free = after[i]
                places = np.array(chosen, np.int64)
            gone = after[places]
            sym[places], sym[gone] = merged, -2
            following = after[gone]
            after[places], before[following] = following, places
            previous = before[places]
            note(np.concatenate([previous, places]), self.ranks(
                np.concatenate([sym[previous], sym[places]]), np.concatenate([sym[places], sym[following]])))
        kept = sym >= 0
        last = ends[np.cumsum([len(found) for found in words]) - 1] - 1
        return sym[kept].astype("<u4"), np.diff(np.cumsum(kept)[last], prepend=0)

    def forget(self) -> None:
        """Starts the table of encoded chunks anew, with only the special tokens in it."""
        special = {i: k for k, i in enumerate(self.special.values())}
        # A counter, as a function of this object would keep it, and all its tables, in memory after the task.
        self.number = defaultdict(count(len(special)).__next__, special)
        self.ids = np.array(list(self.special.values()), "<u4")
        self.counts = np.ones(len(self.special), np.int64)

    def chunks(self, text: str) -> list:
        """Keys of the chunks that are encoded alone.

        No pre-token reaches over a space that follows or precedes a non-space, so
        text is cut before spaces: a string stands for itself behind a space, a tuple
        holds a chunk as it is, and a number is a special token. Text with a space
        between white space is cut into pre-tokens at once.
        """
        found: list = []
        for k, part in enumerate(self.cut.split(text) if self.cut else [text]):
            if k % 2:
                found.append(self.special[part])
            elif SPACE_IN_SPACE.search(part):
                found.extend((w,) for w in self.pre_token.findall(part))
            elif part:
                first, *rest = part.split(" ")
                if first:
                    found.append((first,))
                found.extend(rest)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; special tokens keep their ids."""
        if len(self.number) > CACHE_ENTRIES:
            self.forget()
        known, numbers = len(self.number), []
        for text in texts:
            found = self.chunks(text)
            numbers.append(np.fromiter(map(self.number.__getitem__, found), np.int32, len(found)))
        if len(self.number) > known:
            ids, counts = self.learn([c[0] if isinstance(c, tuple) else f" {c}" for c in islice(self.number, known, None)])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts])
        starts = np.cumsum(self.counts) - self.counts
        out = []
        for words in numbers:
            counts = self.counts[words]
            shift = starts[words] - (np.cumsum(counts) - counts)
            out.append(self.ids[np.repeat(shift, counts) + np.arange(counts.sum())].tobytes())
        return out

    def decode(self, ids: bytes) -> str:
        """Text of token ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.bytes_of.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def _vocabulary(docs: DataFrame, vocabulary_file: str):
    """The vocabulary file's text, sent to each executor once; its size does not depend on the data."""
    with open(vocabulary_file, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text.

    Returns the id and ``token_ids``: binary, little-endian unsigned 32-bit
    integers. A NULL text is encoded like an empty one, to no tokens. One row per
    input row, repeated rows included; an empty table gives no rows.
    """
    shared = _vocabulary(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for part in slices(batches, "text", ENCODE_SLICE_BYTES):
            ids = vocabulary.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary())], ["id", "token_ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, token_ids binary").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, vocabulary_file: str, id_col: str = "doc_id", ids_col: str = "token_ids") -> DataFrame:
    """Adds the decoded ``text`` to token ids written by :func:`encode`; NULL ids give an empty text."""
    shared = _vocabulary(tokens, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for part in slices(batches, "token_ids"):
            texts = [vocabulary.decode(t or b"") for t in part.column("token_ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "token_ids", "text"])

    source = tokens.select(F.col(id_col).alias("id"), F.col(ids_col).alias("token_ids"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, token_ids binary, text string").withColumnRenamed("id", id_col).withColumnRenamed("token_ids", ids_col)


def round_trip(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encodes every text as :func:`encode` does and decodes the ids again in the same task.

    Returns the id, ``token_ids`` and the decoded ``text``.
    """
    shared = _vocabulary(docs, vocabulary_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        for part in slices(batches, "text", ENCODE_SLICE_BYTES):
            ids = vocabulary.encode([t or "" for t in part.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(ids, pa.binary()), pa.array(map(vocabulary.decode, ids), pa.string())],
                                             ["id", "token_ids", "text"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, token_ids binary, text string").withColumnRenamed("id", id_col)
