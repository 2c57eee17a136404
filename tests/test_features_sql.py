"""The sequence-feature jobs agree with their reference SQL on whole tables."""

import pytest

from delaycast import jobs
from tests.compare import assert_matches_sql

NAMES = [
    "previous_aircraft_delay",
    "atl_departure_slice",
    "aircraft_day_features",
    "flight_order",
    "previous_flights_delay",
    "daily_departure_count",
    "feature_preview",
    "aircraft_flight_history",
]


@pytest.mark.parametrize("name", NAMES)
def test_feature_job_matches_sql_on_odd_rows(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, name)


@pytest.mark.parametrize("name", ["aircraft_day_features", "previous_aircraft_delay"])
def test_feature_job_matches_sql_sf001(spark, sf001, name):
    assert_matches_sql(getattr(jobs, name)(spark, sf001), sf001, name)
