"""Model jobs: closed-form agreement, out-of-fold coverage, permutation laws, encoding."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from delaycast import jobs
from delaycast.plans import modeling as ml


@pytest.fixture(scope="module")
def split(spark, sf001):
    return jobs._train_test(spark, sf001, 42)


def test_linear_matches_closed_form_least_squares(spark, split):
    train, test = split
    model = ml.fit(train, ml.Candidate("linear"), 42)
    got = ml.predict(model, test).select("flight_id", "prediction").toPandas().set_index("flight_id")
    tr = train.select(*ml.FEATURES, "Arr_Delay").toPandas()
    x = np.column_stack([np.ones(len(tr)), tr[ml.FEATURES].to_numpy(float)])
    beta, *_ = np.linalg.lstsq(x, tr["Arr_Delay"].to_numpy(float), rcond=None)
    te = test.select("flight_id", *ml.FEATURES).toPandas().set_index("flight_id")
    want = np.column_stack([np.ones(len(te)), te[ml.FEATURES].to_numpy(float)]) @ beta
    assert np.allclose(got.loc[te.index, "prediction"].to_numpy(), want, atol=1e-4)


@pytest.mark.parametrize("name", ["linear", "gbt", "random_forest"])
def test_models_beat_the_training_mean(spark, split, name):
    train, test = split
    model = ml.fit(train, ml.Candidate(name), 42)
    pred = ml.predict(model, test).toPandas()
    mean = train.agg(F.avg("Arr_Delay")).first()[0]
    assert (pred["Arr_Delay"] - pred["prediction"]).abs().mean() < (pred["Arr_Delay"] - mean).abs().mean()
    if name == "random_forest":
        lo, hi = train.agg(F.min("Arr_Delay"), F.max("Arr_Delay")).first()
        assert pred["prediction"].between(lo, hi).all()


def test_split_is_exact_and_disjoint(spark, split):
    train, test = split
    n = train.count() + test.count()
    assert test.count() == -(-3 * n // 10)
    assert train.join(test, "flight_id").count() == 0


def test_cross_validation_and_out_of_fold_cover_training_rows(spark, split):
    train, _ = split
    cands = [ml.Candidate("linear"), ml.Candidate("gbt", {"maxIter": 5, "maxDepth": 3})]
    res = ml.cross_validate(spark, train, cands, 10, 42)
    trials = res.trials.toPandas()
    n = train.count()
    assert (trials.groupby("candidate")["n_val"].sum() == n).all()
    assert trials.loc[trials["chosen"], "candidate"].nunique() == 1
    oof = ml.out_of_fold(train, res.fold_models).toPandas()
    assert len(oof) == n and oof["flight_id"].is_unique and oof["oof_prediction"].notna().all()


def test_out_of_fold_prediction_ignores_its_own_fold_targets(spark, split):
    train, _ = split
    cands = [ml.Candidate("linear")]
    base = ml.out_of_fold(train, ml.cross_validate(spark, train, cands, 10, 42).fold_models)
    changed = train.withColumn("Arr_Delay", F.when(F.col("fold") == 3, F.lit(59.0)).otherwise(F.col("Arr_Delay")))
    other = ml.out_of_fold(changed, ml.cross_validate(spark, changed, cands, 10, 42).fold_models)
    a = base.filter("fold = 3").select("flight_id", "oof_prediction").toPandas().set_index("flight_id")
    b = other.filter("fold = 3").select("flight_id", "oof_prediction").toPandas().set_index("flight_id")
    assert np.allclose(a.loc[b.index, "oof_prediction"], b["oof_prediction"])


def test_permutation_keeps_each_column_multiset(spark):
    rows = [(i, float(i % 7), float(i * 3)) for i in range(1, 500)]
    df = spark.createDataFrame(rows, "flight_id long, a double, b double")
    out = ml.permute_within_buckets(df, ["a", "b"], seed=1, bucket_rows=60).toPandas()
    assert sorted(out["a"]) == sorted(out["a__perm"]) and sorted(out["b"]) == sorted(out["b__perm"])
    assert (out["b"] != out["b__perm"]).mean() > 0.9


def test_permutation_importance_ranks_the_signal(spark, split):
    train, test = split
    model = ml.fit(train, ml.Candidate("linear"), 42)
    imp = ml.permutation_importance(model, test, 42).toPandas()
    assert sorted(imp["rank"]) == list(range(1, len(ml.FEATURES) + 1))
    top3 = set(imp.nsmallest(3, "rank")["Feature"])
    assert {"DepTime_order", "Delay_LastAircraft"} & top3


def test_target_encoding_matches_brute_force(spark):
    rows = [(i, "T" + str(i % 5) if i % 11 else None, float(i % 13), i % 3) for i in range(60)]
    train = spark.createDataFrame(rows, "flight_id long, Tail_Number string, Arr_Delay double, fold int")
    test = spark.createDataFrame([(100, "T1", 5.0), (101, "ZZ", 1.0)], "flight_id long, Tail_Number string, Arr_Delay double")
    got = ml.target_encode_out_of_fold(train, test, "Tail_Number", smoothing=2.0).toPandas().set_index("flight_id")
    tr = pd.DataFrame(rows, columns=["flight_id", "tail", "y", "fold"])
    prior = tr["y"].mean()
    for r in tr.itertuples():
        if r.tail is None:
            want = prior
        else:
            o = tr[(tr["tail"] == r.tail) & (tr["fold"] != r.fold)]
            want = (o["y"].sum() + 2.0 * prior) / (len(o) + 2.0)
        assert abs(got.loc[r.flight_id, "Tail_Number_target_mean"] - want) < 1e-9
    t1 = tr[tr["tail"] == "T1"]
    assert abs(got.loc[100, "Tail_Number_target_mean"] - (t1["y"].sum() + 2 * prior) / (len(t1) + 2)) < 1e-9
    assert abs(got.loc[101, "Tail_Number_target_mean"] - prior) < 1e-9


def test_ignored_feature_has_exactly_zero_importance(spark):
    rows = [(i, float(i % 9), 3.0, float((i % 9) * 2 + (i % 2))) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "flight_id long, a double, b double, Arr_Delay double")
    model = ml.fit(df, ml.Candidate("gbt", {"maxIter": 5, "maxDepth": 3}), 1, ["a", "b"])
    imp = {r.Feature: r for r in ml.permutation_importance(model, df, 1, ["a", "b"]).collect()}
    assert imp["b"].Importance == 0.0 and imp["a"].Importance > 0 and imp["a"].rank == 1


def test_only_features_with_a_split_are_scored(spark):
    rows = [(i, float(i % 2), float(i % 7), float(10 * (i % 2))) for i in range(200)]
    df = spark.createDataFrame(rows, "flight_id long, a double, b double, Arr_Delay double")
    model = ml.fit(df, ml.Candidate("gbt", {"maxIter": 1, "maxDepth": 1}), 42, ["a", "b"])
    assert ml.used_features(model.stages[-1]) == [0]
    found = {r["Feature"]: r["Importance"] for r in ml.permutation_importance(model, df, 42, ["a", "b"]).collect()}
    assert found["a"] > 0 and found["b"] == 0


def test_all_features_ignored_gives_zeros(spark):
    df = spark.createDataFrame([(i, float(i % 2), 5.0) for i in range(20)], "flight_id long, a double, Arr_Delay double")
    model = ml.fit(df, ml.Candidate("random_forest", {"numTrees": 1}), 42, ["a"])
    assert [tuple(r) for r in ml.permutation_importance(model, df, 42, ["a"]).collect()] == [("a", 0.0, 1)]
