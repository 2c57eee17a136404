"""Blend weights, the backtest in time, flights out of place, typed CSV files and deadlines. All rows are made up for the tests."""

import datetime as dt
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.plans import features as feat
from delaycast.plans import modeling as ml


def _learning(spark, later_delay):
    r = np.random.default_rng(2)
    rows = []
    for i in range(400):
        x = [float(v) for v in r.integers(0, 9, len(ml.FEATURES))]
        day = dt.date(2022, 11, 1) + dt.timedelta(days=i % 120)
        rows.append((i, day, *x[:-1], 3.0, later_delay if day.year > 2022 else 4 * x[1] + x[2]))
    return spark.createDataFrame(rows, ["flight_id", "FlightDate", *ml.FEATURES, "Arr_Delay"])


def test_mismatch_does_not_skip_unknown_airports(spark):
    day = dt.date(2023, 5, 1)
    rows = [(1, "N1", "A", "B", 5.0, day), (2, "N1", "B", None, 6.0, day), (3, "N1", "C", "D", 7.0, day), (4, "N1", "E", "F", None, day + dt.timedelta(3)),
            (5, "N1", "G", "H", 1.0, day + dt.timedelta(9)), (6, None, "A", "B", 1.0, day), (7, None, "C", "B", 1.0, day)]
    flights = spark.createDataFrame([(*x, "Morning") for x in rows], "flight_id long, Tail_Number string, Dep_Airport string, Arr_Airport string, "
                                    "Arr_Delay double, FlightDate date, DepTime_label string")
    got = {x.flight_id: (x.previous_flight_id, x.previous_Arr_Airport, x.Delay_LastAircraft) for x in feat.incoming_flight_mismatch(flights).collect()}
    assert got == {4: (3, "D", 7.0), 5: (4, "F", 0.0)}


def test_a_deadline_stops_running_and_later_trials(spark):
    def slow(trial):
        if trial:
            # A chain of jobs that takes far longer than the budget.
            for _ in range(100):
                spark.range(4).repartition(4).mapInPandas(lambda it: (time.sleep(1) or x for x in it), "id long").count()
        return trial

    begun = time.time()
    assert ml.run_trials(spark, ml.Budget(seconds=4), [0, 1, 2, 3], slow, parallelism=2) == [(0, 0)]
    assert time.time() - begun < 30
    assert ml.run_trials(spark, ml.Budget(max_trials=2), [0, 0, 0], slow, parallelism=1) == [(0, 0)] * 2
