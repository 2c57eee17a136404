"""Streaming jobs end equal to their batch jobs, whatever the batches and restarts."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from delaycast import jobs
from delaycast.streaming import incremental as inc
from tests.compare import rows_of, same_row


def _same(a, b):
    pa, pb = a.toPandas(), b.toPandas()
    assert list(pa.columns) == list(pb.columns)
    ra, rb = rows_of(pa, list(pa.columns)), rows_of(pb, list(pb.columns))
    assert len(ra) == len(rb)
    bad = [(x, y) for x, y in zip(ra, rb) if not same_row(x, y)]
    assert not bad, bad[:3]


@pytest.fixture(scope="module")
def feed_parts(spark, odd):
    """The odd flight table split into files in landing order (late and repeated records included)."""
    folder = tempfile.mkdtemp(prefix="delaycast-feed-")
    raw = spark.read.parquet(os.path.join(odd, "flights.parquet"))
    # A few thousand rows: numbering them in one window is fine for a test.
    staged = raw.withColumn("_part", F.ntile(6).over(Window.orderBy("loaded_at", "flight_id")))
    paths = []
    for i in range(1, 7):
        path = os.path.join(folder, f"part{i}")
        staged.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _feed_dir(parts, upto):
    """A feed folder holding the first ``upto`` landed files."""
    folder = tempfile.mkdtemp(prefix="delaycast-feed-view-")
    for i, p in enumerate(parts[:upto]):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.symlink(os.path.join(p, f), os.path.join(folder, f"{i:03d}-{f}"))
    return folder


def _add_files(folder, parts, start, stop):
    for i, p in enumerate(parts[start:stop], start=start):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        os.symlink(os.path.join(p, f), os.path.join(folder, f"{i:03d}-{f}"))


CASES = {
    "previous_delay": (lambda s, st, w, d: inc.previous_delay_stream(s, st, d, buckets=8),
                       ["flight_id", "Tail_Number", "FlightDate", "DepTime_order", "Arr_Delay",
                        "Delay_LastAircraft"], jobs.previous_aircraft_delay),
    "daily_departures": (lambda s, st, w, d: inc.daily_departures_stream(s, st, d),
                         ["FlightDate", "Dep_Airport", "Daily_Departure_Count"], jobs.daily_departure_count),
    "weather_enrich": (lambda s, st, w, d: inc.enrich_stream(s, st, w, d),
                       ["flight_id", "FlightDate", "Dep_Airport", "Arr_Airport"] +
                       jobs.feat.WEATHER_ROLE_COLUMNS, jobs.flight_weather_join),
    "day_features": (lambda s, st, w, d: inc.day_features_stream(s, st, w, d, buckets=8),
                     None, jobs.aircraft_day_features),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_stream_with_restart_equals_batch(spark, odd, feed_parts, case):
    start, cols, batch_job = CASES[case]
    state = tempfile.mkdtemp(prefix="delaycast-state-")
    weather = jobs._weather(spark, odd)
    feed = _feed_dir(feed_parts, 3)
    q, out = start(spark, inc.flight_stream(spark, feed, max_files_per_trigger=1), weather, state)
    q.awaitTermination()
    # Stop, more files land, restart on the same checkpoint.
    _add_files(feed, feed_parts, 3, 6)
    q, out = start(spark, inc.flight_stream(spark, feed, max_files_per_trigger=2), weather, state)
    q.awaitTermination()
    result = inc.assemble_day_features(spark, out) if cols is None else inc.read_maintained(spark, out, cols)
    _same(result, batch_job(spark, odd))


@pytest.mark.parametrize("one_file", [True, False])
def test_registered_jobs_read_files_and_folders(spark, odd, one_file):
    """The flight table may be one file or a folder of part files."""
    folder = tempfile.mkdtemp(prefix="delaycast-table-")
    for name in ("flights", "weather", "airports"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    if not one_file:
        os.unlink(os.path.join(folder, "flights.parquet"))
        spark.read.parquet(os.path.join(odd, "flights.parquet")).repartition(3).write.parquet(os.path.join(folder, "flights.parquet"))
    _same(jobs.streaming_daily_departures(spark, folder), jobs.daily_departure_count(spark, folder))
