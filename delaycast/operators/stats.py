"""Column statistics: profiles, medians and pairwise correlation.

Wide inputs are turned into a long (column, value) form with ``unpivot`` so
that one ``groupBy`` computes every column's statistics with partial
aggregation before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.functions import nan_to_null
from delaycast.operators.quantiles import exact_quantiles

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
                 T.DecimalType)
QUARTILES = [0.25, 0.5, 0.75]
# Rank error of approximate quantiles is at most n / APPROX_ACCURACY.
APPROX_ACCURACY = 10_000


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of integer, floating or decimal type (booleans excluded), in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def long_values(df: DataFrame, cols: list[str], label_col: str = "col") -> DataFrame:
    """(label_col, value) rows; NaN and NULL values are dropped."""
    doubles = df.select(*[nan_to_null(F.col(f"`{c}`").cast("double")).alias(c) for c in cols])
    return (doubles.unpivot([], cols, label_col, "value")
            .filter(F.col("value").isNotNull()))


def profile(df: DataFrame, cols: list[str] | None = None, approximate: bool = False) -> DataFrame:
    """n, mean, std (n-1), min, p25, p50, p75, max per numeric column.

    Exact quartiles interpolate linearly between order statistics (1, 2, 3,
    10 gives 1.75, 2.5, 4.75); ``approximate`` returns actual values whose
    rank is within n / APPROX_ACCURACY of the exact quantile's rank.
    """
    cols = cols if cols is not None else numeric_columns(df)
    values = long_values(df, cols)
    moments = [F.count("value").alias("n"), F.avg("value").alias("mean"),
               F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
               F.max("value").alias("max")]
    if approximate:
        stats = values.groupBy("col").agg(
            *moments, F.percentile_approx("value", QUARTILES, APPROX_ACCURACY).alias("_q"))
    else:
        # Profiled columns may be ids with a distinct value per row: narrow twice.
        quart = exact_quantiles(values, ["col"], "value", QUARTILES, narrow_large=True) \
            .groupBy("col").agg(F.sort_array(F.collect_list(F.struct("p", "q"))).alias("_pq")) \
            .select("col", F.transform("_pq", lambda s: s["q"]).alias("_q"))
        # One row per column on each side: the join is between small tables.
        stats = values.groupBy("col").agg(*moments).join(quart, "col", "left")
    # Columns with no value at all still get a row, with n = 0.
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "col string")
    out = names.join(F.broadcast(stats), "col", "left").select(
        "col", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "mean", "std", "min",
        F.col("_q")[0].cast("double").alias("p25"), F.col("_q")[1].cast("double").alias("p50"),
        F.col("_q")[2].cast("double").alias("p75"), "max")
    return out


def medians(df: DataFrame, cols: list[str], approximate: bool = False) -> DataFrame:
    """(col, n, median) per column; exact medians average the two middle values."""
    values = long_values(df, cols)
    if approximate:
        stats = values.groupBy("col").agg(
            F.count("value").alias("n"),
            F.percentile_approx("value", 0.5, APPROX_ACCURACY).cast("double").alias("median"))
    else:
        stats = exact_quantiles(values, ["col"], "value", [0.5]).select(
            "col", "n", F.col("q").alias("median"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "col string")
    return names.join(F.broadcast(stats), "col", "left").select(
        "col", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "median")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation for every ordered pair, NULLs skipped pair by pair.

    Each row is expanded into one (pair, x, y) entry per unordered pair and
    a single ``groupBy(pair)`` computes count and centred sums; the expansion
    and the partial aggregation run in the same code-generated stage, so the
    expanded rows are never materialised. ``corr`` is NULL (never an error)
    when fewer than two rows have both values or either column is constant
    on them. The diagonal is 1.
    """
    doubles = df.select(*[nan_to_null(F.col(f"`{c}`").cast("double")).alias(c) for c in cols])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    entries = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j"),
                                 F.col(cols[i]).alias("x"), F.col(cols[j]).alias("y"))
                        for i, j in pairs])
    long = doubles.select(F.inline(entries))
    sums = long.groupBy("i", "j").agg(
        F.regr_count("x", "y").alias("n"), F.regr_sxy("x", "y").alias("sxy"),
        F.regr_sxx("x", "y").alias("sxx"), F.regr_syy("x", "y").alias("syy"))
    ok = (F.col("n") >= 2) & (F.col("sxx") > 0) & (F.col("syy") > 0)
    corr = F.when(ok, F.when(F.col("i") == F.col("j"), F.lit(1.0))
                  .otherwise(F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))))
    names = F.array(*[F.lit(c) for c in cols])
    one = sums.select(F.col("i"), F.col("j"), F.col("n").cast("long").alias("n"), corr.alias("corr"))
    mirrored = one.filter(F.col("i") != F.col("j")).select(
        F.col("j").alias("i"), F.col("i").alias("j"), "n", "corr")
    both = one.unionByName(mirrored)
    return both.select(F.element_at(names, F.col("i") + 1).alias("col_a"),
                       F.element_at(names, F.col("j") + 1).alias("col_b"), "n", "corr")
