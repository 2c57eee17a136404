"""Delay chains, weather gaps and the full prepared table agree with their reference SQL."""

import os

import pytest
from pyspark.sql import functions as F

from delaycast import jobs
from delaycast.plans.features import delay_chains
from delaycast.sources.airports import AIRPORT_SCHEMA
from delaycast.plans.weather_gaps import fill_from_nearest
from delaycast.sources.weather import MEASUREMENTS
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["delay_chains", "weather_gap_fill", "prepared_table_columns"])
def test_job_matches_sql(spark, odd, sf0001, name):
    for folder in (odd, sf0001):
        assert_matches_sql(getattr(jobs, name)(spark, folder), folder, name)


def test_written_table_has_one_column_per_level(spark, odd, scratch_dir):
    rows = jobs.prepared_table_columns(spark, odd, out_dir=scratch_dir)
    wide = spark.read.parquet(os.path.join(scratch_dir, "table"))
    names = rows.columns[:-1]
    assert wide.columns[:len(names)] == names
    flags = wide.columns[len(names):]
    assert flags and all(t == "boolean" for _, t in wide.dtypes[len(names):])
    have = wide.select(sum(F.col(f"`{c}`").cast("int") for c in flags).alias("n")).agg(F.sum("n")).first()[0]
    assert have == rows.agg(F.sum(F.size("indicators"))).first()[0]


def test_an_unknown_delay_ends_a_chain(spark):
    # Made-up flights of one aircraft and day.
    delays = [20.0, 30.0, None, 15.0, 14.9]
    rows = [(i, "N1", "2023-01-01", "Morning", "ATL", d) for i, d in enumerate(delays)] + [(9, None, "2023-01-01", "Morning", "ATL", 99.0)]
    flights = spark.createDataFrame(rows, "flight_id long, Tail_Number string, day string, DepTime_label string, Dep_Airport string, Arr_Delay double") \
        .withColumn("FlightDate", F.to_date("day"))
    got = {(r.first_flight_id, r.last_flight_id, r.flights, r.first_delay, r.later_delay) for r in delay_chains(flights).collect()}
    assert got == {(0, 1, 2, 20.0, 30.0), (3, 3, 1, 15.0, 0.0)}


def test_gaps_take_the_nearest_reported_value_only(spark):
    # Made-up places on the equator; the last has no usable position.
    places = [(c, None, None, None, None, 0.0, x) for c, x in (("A", 0.0), ("B", 1.0), ("C", 2.0), ("D", float("nan")))]
    airports = spark.createDataFrame(places, AIRPORT_SCHEMA)
    day = "2023-01-01"
    values = [("B", 5.0, None), ("C", 7.0, 9.0), ("Z", None, 1.0)]
    weather = spark.createDataFrame([(a, day, t, u) for a, t, u in values], "airport_id string, d string, tavg double, tmin double") \
        .select("airport_id", F.to_date("d").alias("FlightDate"), "tavg", "tmin", *[F.lit(None).cast("double").alias(m) for m in MEASUREMENTS[2:]])
    got = {r.airport_id: (r.tavg, r.tmin, r.filled) for r in fill_from_nearest(weather, airports).collect()}
    assert got == {"A": (5.0, 9.0, ["tavg", "tmin"]), "B": (5.0, 9.0, ["tmin"]), "C": (7.0, 9.0, []), "D": (None, None, []), "Z": (None, 1.0, [])}
