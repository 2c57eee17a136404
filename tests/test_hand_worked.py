"""A hand-worked case: eight flights covering a NULL aircraft, missing weather,
an unknown daypart and the order of lag, clip, impute and filter.

The flights and weather below are made up for the test.
"""

import os

import pytest
from pyspark.sql import functions as F

from delaycast import jobs
from delaycast.sources.flights import FLIGHT_SCHEMA
from delaycast.sources.weather import WEATHER_SCHEMA

FLIGHTS = [
    (1, "2023-01-02", "N1", "Night", "ORD", "ATL", "AA", 90.0),
    (2, "2023-01-02", "N1", "Morning", "ATL", "ORD", "AA", -10.0),
    (3, "2023-01-02", "N1", "Afternoon", "ATL", "DFW", "AA", 20.0),
    (4, "2023-01-02", "N1", "Evening", "ATL", "DEN", "AA", None),
    (5, "2023-01-03", "N1", "Morning", "ATL", "ORD", "AA", 75.0),
    (6, "2023-01-02", "N2", "Morning", "ATL", "LAX", "DL", 5.0),
    (7, "2023-01-02", None, "Evening", "ATL", "DEN", "DL", 30.0),
    (8, "2023-01-03", "N2", "Dawn", "ATL", "ORD", "DL", 0.0),
]
WEATHER = [
    ("2023-01-02", "ATL", 4.0, 14.0), ("2023-01-02", "ORD", -6.0, 2.0), ("2023-01-02", "DFW", 8.0, None),
    ("2023-01-02", "DEN", -1.0, 7.0), ("2023-01-03", "ATL", 5.0, 16.0), ("2023-01-03", "ORD", -4.0, 1.0),
]
# flight_id: (Delay_LastAircraft, Flight_Order, PreviousFlights_Delay, Daily_Departure_Count, DayOfWeek, TempDiff)
EXPECTED = {
    2: (90.0, 1, 0.0, 4, 0, 8.0),
    3: (-10.0, 2, 90.0, 4, 0, -3.5),
    4: (20.0, 3, 80.0, 4, 0, 8.0),
    5: (0.0, 1, 0.0, 2, 1, 5.0),
    6: (0.0, 1, 0.0, 4, 0, 5.5),
    7: (0.0, None, 0.0, 4, 0, 8.0),
    8: (5.0, 1, 0.0, 2, 1, 5.0),
}


@pytest.fixture(scope="module")
def case_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand-worked"))
    names = [f.name for f in FLIGHT_SCHEMA.fields]
    rows = []
    for fid, day, tail, label, dep, arr, airline, delay in FLIGHTS:
        rec = dict.fromkeys(names)
        rec.update(flight_id=fid, FlightDate=day, Tail_Number=tail, DepTime_label=label, Dep_Airport=dep,
                   Arr_Airport=arr, Airline=airline, Arr_Delay=delay, Delay_LastAircraft=0.0, Day_Of_Week=1)
        rows.append(tuple(rec[n] for n in names))
    spark.createDataFrame(rows, FLIGHT_SCHEMA).write.parquet(os.path.join(folder, "flights.parquet"))
    wnames = [f.name for f in WEATHER_SCHEMA.fields]
    wrows = []
    for time, airport, tmin, tmax in WEATHER:
        rec = dict.fromkeys(wnames, 0.0)
        rec.update(time=time, airport_id=airport, tmin=tmin, tmax=tmax)
        wrows.append(tuple(rec[n] for n in wnames))
    spark.createDataFrame(wrows, WEATHER_SCHEMA).write.parquet(os.path.join(folder, "weather.parquet"))
    return folder


def test_aircraft_day_features_by_hand(spark, case_dir):
    got = {r.flight_id: r for r in jobs.aircraft_day_features(spark, case_dir).collect()}
    assert set(got) == set(EXPECTED)
    for fid, (dla, fo, pfd, ddc, dow, td) in EXPECTED.items():
        r = got[fid]
        assert (r.Delay_LastAircraft, r.Flight_Order, r.PreviousFlights_Delay, r.Daily_Departure_Count,
                r.DayOfWeek, r.TempDiff) == (dla, fo, pfd, ddc, dow, td), fid


def test_unknown_aircraft_history_fails(spark, case_dir):
    with pytest.raises(LookupError, match="N9"):
        jobs.aircraft_flight_history(spark, case_dir, tail="N9")
    assert jobs.aircraft_flight_history(spark, case_dir, tail="N1").count() == 5
