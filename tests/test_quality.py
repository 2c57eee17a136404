"""Ingest, weather-key and data-quality jobs."""

import pytest
from pyspark.sql import functions as F

from delaycast import jobs
from delaycast.sources.flights import typed_flights
from delaycast.sources.weather import clean_weather, read_raw_weather


def test_ingest_flights_one_row_per_record(spark, odd, scratch_dir):
    out = jobs.ingest_flights(spark, odd, out_dir=scratch_dir + "/flights")
    raw = spark.read.parquet(odd + "/flights.parquet")
    assert out.count() == raw.select("flight_id").distinct().count()
    assert dict(out.dtypes)["FlightDate"] == "date"
    assert out.filter(F.isnan("Arr_Delay")).count() == 0


def test_ingest_weather_one_row_per_key(spark, odd, scratch_dir):
    out = jobs.ingest_weather(spark, odd, out_dir=scratch_dir + "/weather")
    assert out.count() == out.select("airport_id", "FlightDate").distinct().count()
    assert out.columns[-1] == "FlightDate"


def test_unparseable_flight_date_fails_naming_the_record(spark):
    rows = [(1, "2023-01-02"), (77, "2023-02-30x")]
    raw = spark.createDataFrame(rows, "flight_id long, FlightDate string")
    with pytest.raises(Exception, match="77"):
        typed_flights(raw).collect()


def test_conflicting_weather_fails_naming_the_key(spark, odd):
    raw = read_raw_weather(spark, odd + "/weather.parquet").limit(3)
    # A second, different version of one airport-day, made up for the test.
    clash = raw.limit(1).withColumn("tmax", F.lit(99.5))
    with pytest.raises(Exception, match="conflicting weather rows"):
        clean_weather(raw.unionByName(clash)).collect()
