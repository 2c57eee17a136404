"""Exact quantiles by banding agree with NumPy, with ties, small and large groups."""

import numpy as np
import pytest

from delaycast.operators import quantiles
from delaycast.operators.quantiles import exact_quantiles


@pytest.mark.parametrize("n,distinct", [(1, 1), (2, 2), (7, 3), (50_000, 50_000), (60_000, 4), (45_001, 900)])
def test_matches_numpy_linear_interpolation(spark, n, distinct):
    rng = np.random.default_rng(n)
    vals = rng.integers(0, distinct, size=n).astype(float) * 1.5 - 7.0
    df = spark.createDataFrame([("a", float(v)) for v in vals], "col string, value double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = {r.p: r.q for r in exact_quantiles(df, ["col"], "value", probs).collect()}
    for p in probs:
        assert got[p] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)


def test_large_groups_use_the_narrow_band(spark):
    assert quantiles.ACCURACY * 2 < 50_000


@pytest.mark.parametrize("distinct", [30_000, 7])
def test_second_narrowing_round_is_exact(spark, distinct):
    # accuracy 40 makes groups above 1,600 values take both narrowing rounds.
    rng = np.random.default_rng(distinct)
    vals = rng.integers(0, distinct, size=30_000).astype(float) / 3.0
    df = spark.createDataFrame([("a", float(v)) for v in vals] + [("b", float(v)) for v in vals[:900]],
                               "col string, value double")
    probs = [0.0, 0.1, 0.5, 0.75, 1.0]
    got = {(r.col, r.p): r.q for r in exact_quantiles(df, ["col"], "value", probs, accuracy=40,
                                                       narrow_large=True).collect()}
    for p in probs:
        assert got[("a", p)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)
        assert got[("b", p)] == pytest.approx(float(np.quantile(vals[:900], p)), abs=1e-9)
