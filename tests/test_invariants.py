"""Laws that hold whatever the partitioning: sequence features, samples, splits and folds."""

import math

from pyspark.sql import functions as F

from delaycast import jobs
from delaycast.operators import sampling
from tests.compare import rows_of, same_row


def _rows(df):
    pdf = df.toPandas()
    return rows_of(pdf, list(pdf.columns))


def test_day_features_survive_repartitioning(spark, odd):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = _rows(jobs.aircraft_day_features(spark, odd))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = _rows(jobs.aircraft_day_features(spark, odd))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert len(a) == len(b) and all(same_row(x, y) for x, y in zip(a, b))


def test_sample_laws(spark, odd):
    flights = jobs._flights(spark, odd, [])
    n = flights.count()
    small = {r.flight_id for r in sampling.bernoulli_sample(flights, "flight_id", 0.3, 7).collect()}
    large = {r.flight_id for r in sampling.bernoulli_sample(flights.repartition(5), "flight_id", 0.4, 7).collect()}
    other = {r.flight_id for r in sampling.bernoulli_sample(flights, "flight_id", 0.3, 8).collect()}
    assert small <= large and small != other
    assert abs(len(large) - 0.4 * n) <= 4 * math.sqrt(n * 0.4 * 0.6)


def test_exact_selections_have_exact_sizes_under_any_order(spark, odd):
    flights = jobs._flights(spark, odd, [])
    n = flights.count()
    a = sampling.flag_smallest_fraction(flights, "flight_id", 0.3, 42, "split", "is_test", "ceil")
    b = sampling.flag_smallest_fraction(flights.repartition(11).orderBy(F.rand(3)), "flight_id", 0.3, 42,
                                        "split", "is_test", "ceil")
    ta = {r.flight_id for r in a.filter("is_test").collect()}
    tb = {r.flight_id for r in b.filter("is_test").collect()}
    assert len(ta) == math.ceil(0.3 * n) and ta == tb
    assert a.count() == n
    k = sampling.exact_sample(flights, "flight_id", 0.4, 42).count()
    assert k == round(0.4 * n)


def test_folds_are_balanced_and_independent_of_the_split(spark, odd):
    flights = jobs._flights(spark, odd, [])
    n = flights.count()
    folds = sampling.add_fold(flights, "flight_id", 10, 42)
    sizes = [r["count"] for r in folds.groupBy("fold").count().collect()]
    assert len(sizes) == 10 and all(abs(s - n / 10) <= 4 * math.sqrt(n * 0.09) for s in sizes)
    split = sampling.flag_smallest_fraction(folds, "flight_id", 0.3, 42, "split", "is_test", "ceil")
    share = split.groupBy("fold").agg(F.avg(F.col("is_test").cast("double")).alias("s")).collect()
    assert all(abs(r.s - 0.3) < 0.05 for r in share)
