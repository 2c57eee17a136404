"""Connected components of a link table, computed by joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.session import scratch_path


def _smallest(edges: DataFrame) -> DataFrame:
    """Each ``a`` with the smallest of itself and its partners."""
    return edges.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest reachable id) of every id in the links ``a``, ``b``.

    Rounds of large-star and small-star steps bend every link towards the smallest
    id, until nothing changes; their number grows with the logarithm of the longest
    path. Each round is written to the shared folder, which also cuts lineage. Links
    with a NULL end or to themselves are left out.
    """
    spark = links.sparkSession
    folder = scratch_path(spark, "components")
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    for turn in range(64):
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        both = links.union(links.select("b", "a"))
        # Large star: partners above a node move to its smallest partner.
        links = (both.join(_smallest(both), F.col("a") == F.col("node")).filter("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct())
        # Small star: partners below a node, and the node itself, move to the smallest of them.
        low = links.join(_smallest(links), F.col("a") == F.col("node"))
        links = low.select(F.col("b").alias("a"), F.col("m").alias("b")).union(low.select("a", F.col("m").alias("b"))).filter("a <> b").distinct()
    ends = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return ends.union(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()).groupBy("id").agg(F.min("component").alias("component"))
