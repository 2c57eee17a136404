"""Work that must not grow faster than the tables: what is moved, how rows are dealt out, how files are cut."""

from pyspark.sql import functions as F

from delaycast.plans import modeling as ml
from delaycast.sources import flights


def _feed(spark, folder, n=400):
    """Made-up flights; every eighth record is delivered twice."""
    made = {"flight_id": F.col("id"), "FlightDate": F.concat(F.lit("2023-01-0"), (F.col("id") % 5 + 1).cast("string")),
            "Tail_Number": F.concat(F.lit("N"), (F.col("id") % 7).cast("string")), "Dep_Airport": F.when(F.col("id") % 3 == 0, "ATL").otherwise("JFK"),
            "Arr_Airport": F.lit("ORD"), "DepTime_label": F.lit("Morning"), "Airline": F.lit("Test Air"),
            "Arr_Delay": F.when(F.col("id") % 9 == 0, float("nan")).when(F.col("id") % 9 == 1, -0.0).otherwise(F.col("id") % 50).cast("double")}
    rows = spark.range(n).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in flights.FLIGHT_SCHEMA])
    rows.union(rows.filter("flight_id % 8 = 0")).write.parquet(f"{folder}/flights.parquet")
    return f"{folder}/flights.parquet"


def test_only_repeated_records_are_compared_in_full(spark, scratch_dir, monkeypatch):
    path, compared = _feed(spark, scratch_dir), []
    plain = flights.distinct_records
    monkeypatch.setattr(flights, "distinct_records", lambda df: compared.append(df.count()) or plain(df))
    got = flights.load_flights(spark, path)
    want = flights.typed_flights(flights.read_raw_flights(spark, path)).distinct()
    assert compared == [100]
    assert got.count() == 400 and got.exceptAll(want).isEmpty()
    assert "-0.0" not in {str(r["Arr_Delay"]) for r in got.collect()}
    # Too many repeated keys to broadcast: the same rows the plain way.
    monkeypatch.setattr(flights, "REPEATED_MAX_KEYS", 10)
    assert flights.load_flights(spark, path).exceptAll(want).isEmpty() and compared[-1] == 450


def test_partitions_of_learning_rows_follow_their_number(spark):
    rows = spark.range(1000).withColumnRenamed("id", "flight_id").repartition(40)
    assert ml.spread_for_fits(rows, 1000).rdd.getNumPartitions() == 1
    assert ml.spread_for_fits(rows, 1_000_001).rdd.getNumPartitions() == 5
    assert ml.spread_for_fits(rows, 1_000_000, width=800).rdd.getNumPartitions() == 100
