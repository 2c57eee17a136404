"""From raw documents to token ids: the cleaning pipeline of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; all but the last
return the columns of ``documents``. Stages that drop documents store the ids to
drop first, so that the texts themselves need not be shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import bpe, decontamination, pseudonyms, shingle_join, toxicity
from delaycast.llm.batches import small_batches
from delaycast.llm.queries import PSEUDONYM_KEY, vocabulary_file
from delaycast.session import checkpoint_root, scratch_path


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``dropped``; rows with a NULL id stay."""
    path = scratch_path(docs.sparkSession, "dropped")
    dropped.select("doc_id").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that score as toxic by a model fitted to the labelled ones."""
    model = toxicity.train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _without(docs, toxicity.score(docs, model).filter("score >= 0.5"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the smallest id of each group of documents alike in four fifths of their five-word n-grams."""
    return _without(docs, shingle_join.similar_components(docs, size=5, percent=80).filter("doc_id <> component_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item or an edited copy of one."""
    checkpoint_root(spark)
    return _without(docs, decontamination.contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def replace_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replaces personal data by format-preserving pseudonyms; ``n_chars`` follows the new text."""
    out = pseudonyms.pseudonymise(docs, PSEUDONYM_KEY)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document that is left, with their count."""
    return bpe.encode(docs, vocabulary_file()).withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_similar),
    ("benchmark leaks", drop_benchmark_leaks),
    ("personal data", replace_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents``; each result is stored and read again by the next."""
    folder = scratch_path(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    with small_batches(spark):
        for k, (_, stage) in enumerate(STAGES):
            stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
            docs = spark.read.parquet(f"{folder}/{k}")
    return docs
