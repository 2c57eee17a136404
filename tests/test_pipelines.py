"""End-to-end model jobs on the smallest tables: sizes, laws and written outputs."""

import glob
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from delaycast import jobs
from delaycast.plans import modeling as ml


def test_train_delay_model_answers_and_outputs(spark, sf0001, scratch_dir):
    answers = jobs.train_delay_model(spark, sf0001, out_dir=scratch_dir).toPandas()
    prepared = spark.read.parquet(scratch_dir + "/prepared/table").dropna()
    n = prepared.count()
    assert len(answers) == math.ceil(0.3 * n) and answers["flight_id"].is_unique
    p = answers["Predicted_Arr_Delay"]
    assert (p >= 0).all() and np.allclose(p * 10, np.round(p * 10))
    assert answers["Arr_Delay"].between(0, 60).all()
    for part in ("trials", "metrics", "importance_top5", "answers"):
        assert glob.glob(os.path.join(scratch_dir, part, "part-*")), part
    header = open(sorted(glob.glob(scratch_dir + "/answers/part-*.csv"))[0]).readline().strip()
    assert header.split(",")[0] == "flight_id"
    top = spark.read.parquet(scratch_dir + "/importance_top5")
    assert top.count() == 5


def test_search_delay_model_holdout_and_history(spark, sf001, scratch_dir):
    preds = jobs.search_delay_model(spark, sf001, out_dir=scratch_dir, history=True).toPandas()
    prepared = spark.read.parquet(scratch_dir + "/prepared/table")
    n = prepared.count()
    assert abs(len(preds) - 0.2 * n) <= 1 and preds["prediction"].notna().all()
    train = prepared.join(spark.createDataFrame(preds[["flight_id"]]), "flight_id", "left_anti")
    mean = train.agg(F.avg("Arr_Delay")).first()[0]
    assert (preds["Arr_Delay"] - preds["prediction"]).abs().mean() < (preds["Arr_Delay"] - mean).abs().mean()
    hist = spark.read.json(scratch_dir + "/history")
    assert hist.count() >= 3 and set(hist.columns) >= {"stage", "family", "settings", "val_mse"}
    report = spark.read.parquet(scratch_dir + "/report").first()
    assert report["mae"] == round(report["mae"], 2)


def test_tuning_chooses_the_lowest_validation_error(spark, sf0001):
    train, _ = jobs._train_test(spark, sf0001, 42)
    grid = [{"regParam": r} for r in (0.0, 0.5, 5.0)]
    trials = ml.tune(spark, train, "linear", grid, 42).toPandas()
    assert trials["chosen"].sum() == 1
    best = trials.sort_values(["val_mse", "trial"]).iloc[0]
    assert bool(trials.loc[trials["trial"] == best["trial"], "chosen"].iloc[0])


def test_metrics_report_follows_from_its_rows(spark, sf0001):
    report = {r.split: r for r in jobs.model_metrics_report(spark, sf0001).collect()}
    assert set(report) == {"oof", "holdout"}
    train, test, result, model = jobs._holdout(spark, sf0001, 42)
    hold = ml.predict(model, test).toPandas()
    y, p = hold["Arr_Delay"].to_numpy(), hold["prediction"].to_numpy()
    h = report["holdout"]
    assert h.n == len(y)
    assert math.isclose(h.mse, np.mean((y - p) ** 2), rel_tol=1e-9)
    assert math.isclose(h.rmse, math.sqrt(h.mse), rel_tol=1e-12)
    assert math.isclose(h.mae, np.mean(np.abs(y - p)), rel_tol=1e-9)
    assert math.isclose(h.r2, 1 - np.sum((y - p) ** 2) / np.sum((y - y.mean()) ** 2), rel_tol=1e-9)
    q = np.maximum(p, 0)
    assert math.isclose(h.rmsle, math.sqrt(np.mean((np.log1p(y) - np.log1p(q)) ** 2)), rel_tol=1e-9)


def test_blend_weights_sum_to_one(spark, sf0001):
    blend = {r.candidate: r for r in jobs.model_blend(spark, sf0001).collect()}
    assert "blend" in blend
    assert math.isclose(sum(r.weight for c, r in blend.items() if c != "blend"), 1.0, rel_tol=1e-9)


def test_feature_roles_and_prepared_correlation(spark, sf0001):
    roles = {r.column: r.role for r in jobs.feature_typing(spark, sf0001).collect()}
    assert roles["Arr_Delay"] == "target" and roles["flight_id"] == "key"
    assert roles["FlightDate"] == "date" and roles["Tail_Number"] == "categorical"
    assert any(r == "indicator" for r in roles.values())
    corr = jobs.prepared_correlation_report(spark, sf0001).toPandas()
    assert corr["corr"].dropna().apply(lambda v: round(v, 2) == v).all()
    pairs = {(a, b): c for a, b, c in corr[["col_a", "col_b", "corr"]].itertuples(index=False)}
    assert all(pairs[(b, a)] == c or (c != c and pairs[(b, a)] != pairs[(b, a)]) for (a, b), c in pairs.items())


@pytest.mark.parametrize("name", ["holdout_scoring", "out_of_fold_predictions"])
def test_scoring_jobs_cover_their_rows(spark, sf0001, name):
    df = getattr(jobs, name)(spark, sf0001).toPandas()
    pred = "prediction" if name == "holdout_scoring" else "oof_prediction"
    assert df["flight_id"].is_unique and df[pred].notna().all()
    train, test = jobs._train_test(spark, sf0001, 42)
    assert len(df) == (test.count() if name == "holdout_scoring" else train.count())
