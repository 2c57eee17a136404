"""Plan shape of the feature jobs: no Python UDF and no window without a partition key."""

import pytest

from delaycast import jobs

JOBS = ["atl_departure_slice", "aircraft_day_features", "previous_aircraft_delay", "flight_order",
        "previous_flights_delay", "daily_departure_count", "flight_weather_join", "median_impute",
        "flight_validation_report", "delay_correlation_matrix", "column_medians", "one_hot_indicators",
        "sampled_aircraft_day_features", "drop_leak_columns"]


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


@pytest.fixture
def static_plans(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_and_no_unpartitioned_window(spark, sf0001, static_plans, name):
    df = getattr(jobs, name)(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan()
    names = []
    for node in _nodes(plan):
        names.append(node.nodeName())
        if node.nodeName() == "Window":
            assert not node.partitionSpec().isEmpty(), f"{name}: window without partition key"
    assert not [n for n in names if "Python" in n or "Pandas" in n], names


def test_feature_scan_reads_only_needed_columns(spark, sf0001, static_plans):
    plan = jobs.atl_departure_slice(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    scans = [ln for ln in plan.splitlines() if "FileScan parquet" in ln and "flights.parquet" in ln]
    assert scans
    for ln in scans:
        assert "Dep_CityName" not in ln and "Manufacturer" not in ln and "loaded_at" not in ln
