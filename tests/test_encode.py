"""One-hot levels and indicators."""

import pytest
from pyspark.sql import functions as F

from delaycast import jobs
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["one_hot_levels", "one_hot_indicators"])
def test_encoding_job_matches_sql(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, name)


def test_one_true_flag_per_present_value(spark, odd):
    flags = jobs.one_hot_indicators(spark, odd)
    per = flags.groupBy("flight_id", "col").agg(F.sum(F.col("flag").cast("int")).alias("t"))
    assert per.filter("t > 1").count() == 0


def test_wide_matches_long(spark, odd):
    wide = jobs.one_hot_wide(spark, odd)
    long = jobs.one_hot_indicators(spark, odd)
    assert wide.count() * len([c for c in wide.columns if c not in
                               ("flight_id", "Airline", "DepTime_label", "Arr_Airport")]) == long.count()
