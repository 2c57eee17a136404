"""Toxicity scores by multiple-instance learning.

Only documents are labelled, not the sentences that make them toxic. A sentence
is scored by a logistic model of its words, and a document is toxic if at least
one sentence is: sentence scores are combined by noisy-or, through which the
document labels train the sentence model. The fitted model then points to the
offending sentences.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.llm.batches import slices
from delaycast.session import scratch_path

#: Labelled rows that the model is fitted on at most, taken by a hash of their id.
TRAINING_ROWS = 10_000
SENTENCE = re.compile(r"[^.!?\n]+")
WORD = re.compile(r"\w+")
#: Word beginnings are features too, so that inflected forms share what is learned.
STEMS = (4, 5, 6, 7)
#: Log-likelihood ratio from which a feature counts as tied to the label, and its least number of labelled documents.
LEAST_RATIO, LEAST_DOCUMENTS = 14.0, 3
STEPS, RATE, SHRINK = 400, 0.1, 2e-4
CACHE_WORDS = 300_000


def features(word: str) -> tuple[int, ...]:
    """Hashes of a lower-case word and its beginnings."""
    return (crc32(word.encode()), *(crc32(f"{word[:n]}*".encode()) for n in STEMS if len(word) > n))


def sentence_features(text: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of sentences, then the distinct (sentence, feature) pairs."""
    sentences = SENTENCE.findall(text)
    pairs = {(i, f) for i, s in enumerate(sentences) for w in WORD.findall(s.lower()) for f in features(w)}
    table = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return len(sentences), table[:, 0].astype("<i4"), table[:, 1].astype("<u4")


class Model:
    """Weight of each feature and the bias, which a sentence without known features scores."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias
        self.words: dict[str, float] = {}

    def word(self, word: str) -> float:
        if (found := self.words.get(word)) is None:
            if len(self.words) >= CACHE_WORDS:
                self.words.clear()
            found = self.words[word] = float(any(f in self.weights for f in features(word)))
        return found

    def score(self, text: str) -> tuple[float, list[dict]]:
        """Noisy-or of the sentence scores, and the sentences that are more likely toxic than not."""
        if not any(map(self.word, set(WORD.findall(text.lower())))):
            sentences = max(1, len(SENTENCE.findall(text)))
            return 1 - np.exp(-sentences * np.logaddexp(0, self.bias)), []
        total, offending = 0.0, []
        for m in SENTENCE.finditer(text):
            known = {f for w in WORD.findall(m[0].lower()) if self.word(w) for f in features(w)} & self.weights.keys()
            z = self.bias + sum(self.weights[f] for f in known)
            total += np.logaddexp(0, z)
            if z >= 0:
                offending.append({"start": m.start(), "length": len(m[0]), "score": float(1 / (1 + np.exp(-z)))})
        return 1 - np.exp(-total), offending


def fit(rows: pa.Table, known: np.ndarray) -> Model:
    """Fits sentence weights of the ``known`` features (sorted) to document labels.

    ``rows`` holds ``toxic``, ``sentences`` and the bytes of ``sentence`` and ``feature``, known features only.
    With one class only, every sentence scores next to nothing or next to one.
    """
    toxic = rows["toxic"].to_numpy().astype(np.float64)
    if not 0 < toxic.sum() < len(toxic):
        return Model({}, 20.0 if len(toxic) and toxic.all() else -20.0)
    found = [np.frombuffer(b.as_buffer(), "<u4") for b in rows["feature"]]
    column = np.searchsorted(known, np.concatenate(found))
    doc = np.repeat(np.arange(len(rows)), [len(f) for f in found])
    sentence = np.concatenate([np.frombuffer(b.as_buffer(), "<i4") for b in rows["sentence"]])
    spots, row = np.unique(doc * (1 << 32) + sentence, return_inverse=True)
    owner = spots >> 32
    plain = rows["sentences"].to_numpy().astype(np.float64) - np.bincount(owner, minlength=len(rows))

    # Adam on the noisy-or likelihood: a document's score is 1 - exp(-sum of softplus(z) over its sentences).
    w = np.zeros(len(known) + 1)
    w[-1] = -6.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        z = np.bincount(row, w[column], len(spots)) + w[-1]
        hazard = np.bincount(owner, np.logaddexp(0, z), len(rows)) + plain * np.logaddexp(0, w[-1])
        slope = np.where(toxic > 0, -1 / np.expm1(np.maximum(hazard, 1e-9)), 1.0) / len(rows)
        dz = slope[owner] / (1 + np.exp(-z))
        grad = np.append(np.bincount(column, dz[row], len(w) - 1), dz.sum() + (slope * plain).sum() / (1 + np.exp(-w[-1])))
        grad[:-1] += SHRINK * w[:-1]
        mean, square = 0.9 * mean + 0.1 * grad, 0.99 * square + 0.01 * grad ** 2
        w -= RATE * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Model(dict(zip(known.tolist(), w[:-1].tolist())), float(w[-1]))


def tied_features(rows: DataFrame) -> np.ndarray:
    """Features that are likelier in toxic documents, by a likelihood-ratio test over the documents that have them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = [np.unique(np.frombuffer(b.as_buffer(), "<u4")) for b in batch.column("feature")]
            toxic = np.repeat(batch.column("toxic").to_numpy(), [len(f) for f in each])
            names, place = np.unique(np.concatenate([np.zeros(0, np.uint32), *each]), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.astype(np.int64)), pa.array(np.bincount(place, minlength=len(names)).astype(np.int64)),
                                              pa.array(np.bincount(place, toxic, len(names)).astype(np.int64))], ["feature", "total", "hits"])

    counts = rows.select("toxic", "feature").mapInArrow(run, "feature long, total long, hits long").groupBy("feature").agg(
        F.sum("total").alias("total"), F.sum("hits").alias("hits"))
    rate = rows.agg(F.avg("toxic")).first()[0]
    if not rate or rate == 1:
        return np.zeros(0, np.uint32)
    total, hits = F.col("total"), F.col("hits")
    share = F.greatest(F.least(hits / total, F.lit(1 - 1e-9)), F.lit(1e-9))
    ratio = 2 * (hits * F.log(share / rate) + (total - hits) * F.log((1 - share) / (1 - rate)))
    known = counts.filter((hits >= LEAST_DOCUMENTS) & (share > rate) & (ratio >= LEAST_RATIO)).select("feature").toPandas()
    return np.sort(known["feature"].to_numpy(np.int64).astype(np.uint32))


def held_out(id_column):
    """Whether a row's label is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(id_column.cast("string")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
          rows: int = TRAINING_ROWS) -> Model:
    """Fits the model on at most ``rows`` labelled documents outside the held-out fifth.

    Rows with a NULL label are left out. Spark counts the sample's features; only the
    occurrences of those tied to the label reach its driver.
    """
    sample = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & ~held_out(F.col(id_col)))
              .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("toxic")).distinct()
              .orderBy(F.xxhash64("id"), "id", "toxic").limit(rows))
    # The sample's size is bounded, so it may be sent to every executor.
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id").select("toxic", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            found = [sentence_features(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("toxic"), pa.array([n for n, _, _ in found], pa.int32()),
                 pa.array([s.tobytes() for _, s, _ in found], pa.binary()), pa.array([f.tobytes() for _, _, f in found], pa.binary())],
                ["toxic", "sentences", "sentence", "feature"])

    kind, path = "toxic int, sentences int, sentence binary, feature binary", scratch_path(docs.sparkSession, "toxicity")
    source.mapInArrow(run, kind).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    known = tied_features(rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(b.as_buffer(), "<u4") for b in batch.column("feature")]
            kept = [np.isin(f, known) for f in found]
            sentences = [np.frombuffer(b.as_buffer(), "<i4")[k].tobytes() for b, k in zip(batch.column("sentence"), kept)]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("sentences"), pa.array(sentences, pa.binary()),
                                              pa.array([f[k].tobytes() for f, k in zip(found, kept)], pa.binary())], batch.schema.names)

    return fit(rows.mapInArrow(keep, kind).toArrow(), known)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, ``score`` from 0 to 1 and ``offending`` sentences (start, length, score).

    NULL and empty texts score as one sentence without words. One row per input row,
    repeated rows included; an empty table gives no rows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.list_(pa.struct([("start", pa.int32()), ("length", pa.int32()), ("score", pa.float64())]))
        for part in slices(batches, "text"):
            found = [model.score(t or "") for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array([float(s) for s, _ in found], pa.float64()),
                                              pa.array([o for _, o in found], schema)], ["id", "score", "offending"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, score double, offending array<struct<start:int,length:int,score:double>>").withColumnRenamed("id", id_col)
