"""Seeded sampling, splitting and fold assignment keyed on a record key.

Every decision is a function of (seed, purpose, key) through
``seeded_uniform``, so it is the same under any partitioning or row order,
and different purposes give independent streams.

Exact-size selections pick the records with the smallest uniform values.
Rather than sorting everything (which Spark ends in one task), records are
counted per bucket of the uniform value; whole buckets below the cut are
kept, and only the single boundary bucket - about n / BUCKETS records - is
ranked.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import seeded_uniform

BUCKETS = 1 << 16


def bernoulli_sample(df: DataFrame, key: str, fraction: float, seed: int,
                     purpose: str = "sample") -> DataFrame:
    """Keep each record independently with probability ``fraction``.

    A larger fraction with the same seed keeps a superset.
    """
    return df.filter(seeded_uniform(seed, purpose, key) < F.lit(float(fraction)))


def _target_count(n: Column, fraction: float, rule: str) -> Column:
    exact = n.cast("decimal(38,0)") * F.lit(Decimal(str(fraction)))
    if rule == "ceil":
        return F.ceil(exact).cast("long")
    if rule == "floor":
        return F.floor(exact).cast("long")
    if rule == "half_even":
        return F.bround(exact, 0).cast("long")
    raise ValueError(f"unknown rounding rule {rule!r}")


def flag_smallest_fraction(df: DataFrame, key: str, fraction: float, seed: int, purpose: str,
                           out: str, rule: str = "half_even") -> DataFrame:
    """Add boolean ``out``: true on exactly ``rule(fraction * n)`` records.

    ``rule`` is ``half_even`` (round, halves to even), ``ceil`` or ``floor``.
    The flagged records are those with the smallest seeded value (ties by
    key), independent of the records' other values.
    """
    staged = df.withColumn("_u", seeded_uniform(seed, purpose, key)) \
        .withColumn("_b", F.floor(F.col("_u") * F.lit(float(BUCKETS))).cast("int"))
    counts = staged.groupBy("_b").agg(F.count(F.lit(1)).alias("_cnt"))
    # At most BUCKETS rows: the running total over buckets runs in one task.
    running = counts.withColumn("_upto", F.sum("_cnt").over(Window.orderBy("_b")))
    total = counts.agg(F.sum("_cnt").alias("_n"))
    target = total.select(_target_count(F.col("_n"), fraction, rule).alias("_k"))
    cut = (running.crossJoin(target).filter(F.col("_upto") >= F.col("_k"))
           .groupBy().agg(F.min(F.struct("_b", "_upto", "_cnt", "_k")).alias("_c"))
           .select(F.col("_c._b").alias("_cut_b"),
                   (F.col("_c._k") - (F.col("_c._upto") - F.col("_c._cnt"))).alias("_cut_rem")))
    # One row (NULL when nothing is to be flagged), broadcast to every task.
    flagged = staged.crossJoin(F.broadcast(cut))
    outside = flagged.filter(F.col("_cut_b").isNull() | (F.col("_b") != F.col("_cut_b"))) \
        .withColumn(out, F.coalesce(F.col("_b") < F.col("_cut_b"), F.lit(False)))
    boundary = flagged.filter(F.col("_b") == F.col("_cut_b"))
    rank = F.row_number().over(Window.partitionBy("_b").orderBy("_u", key))
    boundary = boundary.withColumn(out, rank <= F.col("_cut_rem"))
    return outside.unionByName(boundary).drop("_u", "_b", "_cut_b", "_cut_rem")


def exact_sample(df: DataFrame, key: str, fraction: float, seed: int,
                 purpose: str = "exact-sample") -> DataFrame:
    """Exactly ``round(fraction * n)`` records (halves to even)."""
    flagged = flag_smallest_fraction(df, key, fraction, seed, purpose, "_keep", "half_even")
    return flagged.filter("_keep").drop("_keep")


def add_fold(df: DataFrame, key: str, k: int, seed: int, out: str = "fold",
             purpose: str = "fold") -> DataFrame:
    """Assign each record to one of ``k`` folds (0 .. k-1), about n / k each."""
    fold = F.floor(seeded_uniform(seed, purpose, key) * F.lit(float(k))).cast("int")
    return df.withColumn(out, F.least(fold, F.lit(k - 1)))
