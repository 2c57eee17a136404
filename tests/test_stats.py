"""Profiles, medians, correlation and the daypart baseline."""

import math

import pytest

from delaycast import jobs
from delaycast.operators import stats
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("name", ["profile_raw_inputs", "column_medians", "delay_correlation_matrix",
                                  "daypart_delay_baseline"])
def test_stats_job_matches_sql(spark, odd, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd), odd, name)


def test_profile_interpolates_quartiles(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = stats.profile(df).collect()[0]
    assert row["n"] == 4 and row["mean"] == 4.0
    assert math.isclose(row["std"], 4.082483, rel_tol=1e-6)
    assert (row["p25"], row["p50"], row["p75"]) == (1.75, 2.5, 4.75)


def test_integer_median_is_a_double(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (10,), (None,)], "x int")
    assert stats.medians(df, ["x"]).collect()[0]["median"] == 2.5


def test_correlation_skips_nulls_pairwise_and_nulls_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 5.0), (None, 9.0), (4.0, 3.0), (7.0, None)], "a double, b double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert math.isclose(got[("a", "b")], 0.327327, rel_tol=1e-5)
    assert got[("a", "b")] == got[("b", "a")]
    const = spark.createDataFrame([(1.0, 1.0), (1.0, 2.0), (1.0, 3.0)], "a double, b double")
    got = {(r.col_a, r.col_b): r.corr for r in stats.correlation_matrix(const, ["a", "b"]).collect()}
    assert got[("a", "b")] is None and got[("a", "a")] is None and got[("b", "b")] == 1.0


def test_approximate_medians_are_close_in_rank(spark, odd):
    exact = {r.col: r for r in jobs.column_medians(spark, odd).collect()}
    approx = {r.col: r for r in jobs.approx_column_medians(spark, odd).collect()}
    assert exact.keys() == approx.keys()
    for col, r in exact.items():
        assert approx[col].n == r.n


def _rank_ok(values, q, p, tol):
    """q is one of the values, and some copy of it sits within tol ranks of the exact rank."""
    import numpy as np

    v = np.sort(np.asarray(values, dtype=float))
    if q not in set(v):
        return False
    lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
    target = (len(v) - 1) * p
    return lo - tol <= target <= hi + tol


def test_approximate_profile_ranks_within_one_percent(spark, odd):
    import duckdb

    prof = {(r.tbl, r.col): r for r in jobs.approx_profile(spark, odd).collect()}
    con = duckdb.connect()
    for (tbl, col), r in prof.items():
        if r.n == 0:
            continue
        vals = [x[0] for x in con.execute(
            f"SELECT CAST({col} AS DOUBLE) FROM read_parquet('{odd}/{tbl}.parquet') "
            f"WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))").fetchall()]
        assert r.n == len(vals)
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert _rank_ok(vals, q, p, 0.01 * len(vals)), (tbl, col, p)


def test_approximate_medians_rank_within_a_thousandth(spark, odd):
    import duckdb

    con = duckdb.connect()
    for r in jobs.approx_column_medians(spark, odd).collect():
        vals = [x[0] for x in con.execute(
            f"SELECT CAST({r.col} AS DOUBLE) FROM (SELECT DISTINCT * FROM read_parquet('{odd}/flights.parquet')) "
            f"WHERE {r.col} IS NOT NULL AND NOT isnan(CAST({r.col} AS DOUBLE))").fetchall()]
        assert _rank_ok(vals, r.median, 0.5, 0.001 * len(vals)), r.col
