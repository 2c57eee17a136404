"""Runnable jobs over the text tables: each takes a SparkSession and the folder that holds them."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.llm import bpe, content_sort, decontamination, main_text, neighbours, pseudonyms, repeated_passages, shingle_join, toxicity, url_filter, warc
from delaycast.session import checkpoint_root, scratch_path

#: Secret key of the pseudonyms. Unless DELAYCAST_PSEUDONYM_KEY sets one, each process draws its own, so only its own runs link.
PSEUDONYM_KEY = os.environ.get("DELAYCAST_PSEUDONYM_KEY") or secrets.token_hex(16)
#: Host, path and action of the site rules.
SITE_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
              ("net", "/es/", "block"), ("net", "/fr/", "block")]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def main_text_of_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article text of every crawled page."""
    return main_text.extract(_table(spark, data_dir, "pages"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page, reads the archives back and lists each record's size, digest and kind."""
    folder = scratch_path(spark, "warc")
    warc.write(_table(spark, data_dir, "pages"), f"{folder}/archives").write.parquet(f"{folder}/list")
    archives = spark.read.parquet(f"{folder}/list")
    files = max(1, archives.count())
    return warc.read(archives.repartition(files), folder).select(
        F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
        F.col("type").alias("record_type"), F.col("refers_to").cast("long").alias("refers_to"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block verdict of every page's URL under the site rules."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, action string")
    return url_filter.filter_urls(_table(spark, data_dir, "pages"), rules)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text decoded from them."""
    return bpe.round_trip(_table(spark, data_dir, "documents"), vocabulary_file()).select(
        "doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the held-out fifth."""
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train(docs, _table(spark, data_dir, "labels"))
    return toxicity.score(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "offending")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, with the alignment's score."""
    checkpoint_root(spark)
    return decontamination.contaminated(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal data replaced by format-preserving pseudonyms."""
    return pseudonyms.pseudonymise(_table(spark, data_dir, "documents"), PSEUDONYM_KEY)


def similar_document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose sets of three-word shingles are at least nine tenths alike."""
    return shingle_join.similar_components(_table(spark, data_dir, "documents"), size=3, percent=90)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth embedding."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere too."""
    out = repeated_passages.remove_repeated(_table(spark, data_dir, "documents"), width=200)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return out.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with identical texts; the newest, with the largest id, stays."""
    return content_sort.equal_texts(_table(spark, data_dir, "documents"), keep="largest")
