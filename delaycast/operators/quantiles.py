"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile`` merges every distinct value of a column in a
single task. Here each target rank is located in two steps:

1. one aggregation gives the count and approximate quantiles slightly below
   and above each target probability; their rank error is at most n /
   ACCURACY, so the exact order statistics lie between them;
2. in one aggregation, values below the band collapse to one row per
   group and values inside it to (value, count) - so ties cost one row;
   a running count over the band, starting with the below-band row, gives
   every band value its rank.

For small groups (n < 2 * ACCURACY) the band is the whole group. Results
interpolate linearly between order statistics, like ``percentile``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ACCURACY = 10_000


GRID = 1000


def _narrowed(values: DataFrame, keys: list[str], value: str, bounds: DataFrame, accuracy: int) -> DataFrame:
    """Second round for large groups: tighter (_lo, _hi) from a quantile grid of the first band.

    The band's values are summarised by approximate quantiles at GRID + 1
    evenly spaced probabilities; the grid points just outside the target
    ranks (counted from the band's start) become the new bounds, so the band
    shrinks by about GRID times.
    """
    eps = 1.0 / accuracy
    joined = values.join(F.broadcast(bounds), [*keys], "inner")
    grid = [i / GRID for i in range(GRID + 1)]
    band = joined.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
    summary = joined.groupBy(*keys, "p").agg(
        F.sum(F.when(F.col(value) < F.col("_lo"), 1).otherwise(0)).cast("long").alias("_below"))
    sketch = band.groupBy(*keys, "p").agg(F.count(F.lit(1)).alias("_m"),
                                          F.percentile_approx(value, grid, accuracy).alias("_g"))
    b = bounds.join(summary, [*keys, "p"]).join(sketch, [*keys, "p"])
    lo_rank = (F.col("_k0") - F.col("_below")).cast("double") / F.col("_m")
    hi_rank = (F.col("_k1") - F.col("_below") + 1).cast("double") / F.col("_m")
    i_lo = F.greatest(F.floor((lo_rank - F.lit(2 * eps)) * F.lit(GRID)), F.lit(0)).cast("int")
    i_hi = F.least(F.ceil((hi_rank + F.lit(2 * eps)) * F.lit(GRID)), F.lit(GRID)).cast("int")
    return b.select(*keys, "p", "_n", "_r", "_k0", "_k1",
                    F.element_at("_g", i_lo + 1).alias("_lo"), F.element_at("_g", i_hi + 1).alias("_hi"))


def exact_quantiles(values: DataFrame, keys: list[str], value: str, probs: list[float],
                    accuracy: int | None = None, narrow_large: bool = False) -> DataFrame:
    """(keys..., p, n, q): the exact interpolated quantile q of ``value`` per group and p.

    ``values`` holds only non-NULL values. Groups with no value are absent.
    With ``narrow_large``, groups of more than ``accuracy ** 2`` values get a
    second narrowing round before the final ranking; use it where a column
    may hold that many distinct values (ids), since ties already collapse.
    """
    accuracy = accuracy or ACCURACY
    eps = 1.0 / accuracy
    margin = 3 * eps
    probe = []
    for p in probs:
        probe += [max(0.0, p - margin), min(1.0, p + margin)]
    agg = values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min(value).alias("_min"), F.max(value).alias("_max"),
        F.percentile_approx(value, probe, accuracy).alias("_a"))
    small = F.col("_n") < F.lit(2 * accuracy)
    rows = []
    for i, p in enumerate(probs):
        lo = F.when(small, F.col("_min")).otherwise(F.col("_a")[2 * i])
        hi = F.when(small, F.col("_max")).otherwise(F.col("_a")[2 * i + 1])
        rows.append(F.struct(F.lit(float(p)).alias("p"), lo.alias("_lo"), hi.alias("_hi")))
    # One row per group and probability: as many rows as columns times probabilities.
    bounds = agg.select(*keys, "_n", F.inline(F.array(*rows))).withColumn(
        "_r", (F.col("_n") - 1).cast("double") * F.col("p"))
    bounds = bounds.withColumns({"_k0": F.floor("_r").cast("long")}).withColumn(
        "_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1))
    # Groups of more than accuracy**2 values (10^8 by default) are narrowed once
    # more; when there is none, that branch joins an empty table and does no work.
    if narrow_large:
        large = bounds.filter(F.col("_n") > F.lit(accuracy * accuracy))
        keep = bounds.filter(F.col("_n") <= F.lit(accuracy * accuracy))
        bounds = keep.unionByName(_narrowed(values, keys, value, large, accuracy))
    # One aggregation: values below the band collapse into a single NULL-valued
    # row per group, values in the band into (value, count); values above are dropped.
    joined = values.join(F.broadcast(bounds), keys, "inner").filter(F.col(value) <= F.col("_hi"))
    banded = joined.withColumn("_v", F.when(F.col(value) >= F.col("_lo"), F.col(value)))
    groups = [*keys, "p", "_n", "_r", "_k0", "_k1"]
    counts = banded.groupBy(*groups, "_v").agg(F.count(F.lit(1)).alias("_c"))
    # Running count with the below-band row first: it carries the offset.
    w = Window.partitionBy(*keys, "p").orderBy(F.col("_v").asc_nulls_first())
    band = counts.withColumn("_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0))) \
        .filter(F.col("_v").isNotNull())
    first = F.col("_cum") - F.col("_c")
    last = F.col("_cum") - 1
    value = "_v"

    def at(k):
        return F.max(F.when((first <= F.col(k)) & (F.col(k) <= last), F.col(value)))

    picked = band.groupBy(*keys, "p", "_n", "_r", "_k0").agg(at("_k0").alias("_v0"), at("_k1").alias("_v1"))
    missing = F.col("_v0").isNull() | F.col("_v1").isNull()
    q = F.col("_v0") + (F.col("_r") - F.col("_k0")) * (F.col("_v1") - F.col("_v0"))
    q = F.when(missing, F.raise_error(F.lit("quantile band missed its rank")).cast("double")).otherwise(q)
    return picked.select(*keys, "p", F.col("_n").alias("n"), q.alias("q"))


def quantiles_from_counts(counts: DataFrame, keys: list[str], value: str, count: str,
                          probs: list[float]) -> DataFrame:
    """(keys..., p, n, q) from a histogram of (value, count) rows, exactly.

    The histogram holds one row per distinct value, so the ranking window
    covers distinct values only.
    """
    merged = counts.groupBy(*keys, value).agg(F.sum(count).alias("_c"))
    w = Window.partitionBy(*keys).orderBy(value)
    ranked = merged.withColumns({
        "_cum": F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_n": F.sum("_c").over(Window.partitionBy(*keys))})
    probs_df = counts.sparkSession.createDataFrame([(float(p),) for p in probs], "p double")
    ranked = ranked.crossJoin(F.broadcast(probs_df)).withColumn(
        "_r", (F.col("_n") - 1).cast("double") * F.col("p"))
    ranked = ranked.withColumn("_k0", F.floor("_r").cast("long")).withColumn(
        "_k1", F.least(F.col("_k0") + 1, F.col("_n") - 1))
    first, last = F.col("_cum") - F.col("_c"), F.col("_cum") - 1

    def at(k):
        return F.max(F.when((first <= F.col(k)) & (F.col(k) <= last), F.col(value)))

    picked = ranked.groupBy(*keys, "p", "_n", "_r", "_k0").agg(at("_k0").alias("_v0"), at("_k1").alias("_v1"))
    q = F.col("_v0") + (F.col("_r") - F.col("_k0")) * (F.col("_v1") - F.col("_v0"))
    return picked.select(*keys, "p", F.col("_n").alias("n"), q.alias("q"))
