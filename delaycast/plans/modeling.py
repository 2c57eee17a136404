"""Arrival-delay regression on Spark MLlib.

Learning rows are the aircraft-day features of the kept departures with the
target y = Arr_Delay clipped to [0, 60]; rows with a NULL target or feature
are left out. The test rows are an exact, seeded share of the learning rows;
folds are assigned to the training rows from their own seeded stream.

Models are MLlib ``Pipeline``s (a ``VectorAssembler`` then a regressor), so
every fit is a distributed job: linear least squares accumulates the normal
equations in one tree aggregation, and tree learners aggregate split
statistics per partition. The driver only orchestrates the trials.
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from threading import Event, Lock, Thread
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.functions import clip, seeded_uniform
from delaycast.operators import metrics as mt
from delaycast.operators import sampling
from delaycast.plans import reports

FEATURES = ["DepTime_order", "Delay_LastAircraft", "Flight_Order", "PreviousFlights_Delay",
            "Daily_Departure_Count", "DayOfWeek", "Month", "TempDiff"]
LABEL = "Arr_Delay"
KEY = "flight_id"


def learning_rows(features: DataFrame) -> DataFrame:
    """Feature rows with their target clipped to [0, 60]; incomplete rows left out.

    ``features`` carries the raw ``Arr_Delay`` beside the features, so the
    target needs no join back to the flights.
    """
    df = features.withColumn(LABEL, clip(LABEL, 0.0, 60.0))
    complete = F.col(LABEL).isNotNull()
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    return df.filter(complete).select(KEY, *FEATURES, *[c for c in df.columns
                                                         if c not in FEATURES and c != KEY])


def split_rows(rows: DataFrame, seed: int, test_fraction: float = 0.3, rule: str = "ceil") -> DataFrame:
    """Add ``is_test`` on exactly rule(test_fraction * n) rows (see ``sampling``)."""
    return sampling.flag_smallest_fraction(rows, KEY, test_fraction, seed, "split", "is_test", rule)


# A fit passes over its rows some hundred times. Few rows a partition make it a matter of starting
# tasks; this many rows, or values where rows are wide, keep a pass at work and fit in memory.
PARTITION_ROWS = 250_000
PARTITION_VALUES = 8_000_000


def spread_for_fits(rows: DataFrame, n: int, width: int = len(FEATURES)) -> DataFrame:
    """The ``n`` rows in as many partitions as fits over ``width`` features need; their number grows with ``n``."""
    per_partition = min(PARTITION_ROWS, max(1, PARTITION_VALUES // max(1, width)))
    return rows.repartition(max(1, -(-n // per_partition)), KEY)


def add_folds(train: DataFrame, k: int, seed: int) -> DataFrame:
    return sampling.add_fold(train, KEY, k, seed, "fold")


def assembler(features: list[str] | None = None) -> VectorAssembler:
    return VectorAssembler(inputCols=features or FEATURES, outputCol="features", handleInvalid="keep")


@dataclass
class Candidate:
    """A named regressor factory; ``build`` returns a fresh estimator."""

    name: str
    params: dict = field(default_factory=dict)

    def build(self, seed: int):
        p = dict(self.params)
        if self.name == "linear":
            return LinearRegression(featuresCol="features", labelCol=LABEL, solver="normal",
                                    regParam=p.get("regParam", 0.0), elasticNetParam=0.0)
        if self.name == "gbt":
            return GBTRegressor(featuresCol="features", labelCol=LABEL, seed=seed,
                                maxIter=p.get("maxIter", 30), maxDepth=p.get("maxDepth", 4),
                                stepSize=p.get("stepSize", 0.1), maxBins=p.get("maxBins", 32),
                                subsamplingRate=p.get("subsamplingRate", 1.0))
        if self.name == "random_forest":
            return RandomForestRegressor(featuresCol="features", labelCol=LABEL, seed=seed,
                                         numTrees=p.get("numTrees", 20), maxDepth=p.get("maxDepth", 6),
                                         maxBins=p.get("maxBins", 32))
        raise ValueError(f"unknown candidate {self.name!r}")

    def describe(self) -> str:
        return ", ".join(f"{k}={v}" for k, v in sorted(self.params.items())) or "defaults"


DEFAULT_CANDIDATES = [Candidate("linear"), Candidate("gbt")]


def fit(train: DataFrame, candidate: Candidate, seed: int, features: list[str] | None = None,
        prefix: list | None = None) -> PipelineModel:
    """Fit ``prefix`` stages (e.g. an imputer), the assembler and the regressor as one pipeline."""
    return Pipeline(stages=[*(prefix or []), assembler(features), candidate.build(seed)]).fit(train)


def predict(model: PipelineModel, rows: DataFrame, out: str = "prediction") -> DataFrame:
    scored = model.transform(rows)
    if out != "prediction":
        scored = scored.withColumnRenamed("prediction", out)
    return scored.drop("features")


def mse(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> float:
    d = F.col(label) - F.col(prediction)
    return df.agg(F.avg(d * d)).first()[0]


@dataclass
class Budget:
    """A trial limit and a wall-clock deadline, checked between trials."""

    max_trials: int | None = None
    seconds: float | None = None
    started: float = field(default_factory=time.time)
    used: int = 0

    def late(self) -> bool:
        return self.seconds is not None and time.time() - self.started > self.seconds

    def allows(self) -> bool:
        return not self.late() and (self.max_trials is None or self.used < self.max_trials)

    def spend(self) -> None:
        self.used += 1


def run_trials(spark: SparkSession, budget: Budget, trials: list, run, parallelism: int = 4) -> list[tuple]:
    """(trial, ``run(trial)``) of every trial that ends within the budget, in order.

    Trials are distributed Spark jobs; a few run side by side. None starts once the
    budget is spent, and the jobs of those still running at the deadline are cancelled.
    """
    context, tag = spark.sparkContext, f"trials-{uuid.uuid4().hex}"
    turn, done = Lock(), Event()

    def one(trial):
        with turn:
            if not budget.allows():
                return None
            budget.spend()
        context.addJobTag(tag)
        try:
            return trial, run(trial)
        except Exception:
            if budget.late():
                return None
            raise
        finally:
            context.removeJobTag(tag)

    def watch():
        # A trial is a chain of jobs, so cancelling goes on until all have ended.
        while not done.wait(0.5):
            if budget.late():
                context.cancelJobsWithTag(tag)

    watcher = Thread(target=watch, daemon=True)
    if budget.seconds is not None:
        watcher.start()
    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return [r for r in pool.map(one, trials) if r]
    finally:
        done.set()


@dataclass
class SearchResult:
    trials: DataFrame
    chosen: Candidate
    fold_models: dict[int, PipelineModel]
    all_fold_models: dict[str, dict[int, PipelineModel]] = field(default_factory=dict)


def cross_validate(spark: SparkSession, train: DataFrame, candidates: list[Candidate], k: int, seed: int,
                   budget: Budget | None = None, features: list[str] | None = None,
                   parallelism: int = 4) -> SearchResult:
    """Fit every candidate on k-1 folds and score the held-out fold.

    ``train`` carries a ``fold`` column. Returns the trial table (candidate,
    fold, n_val, mse, chosen) and the chosen candidate's fold models, kept
    for out-of-fold scoring. Up to ``parallelism`` fits run at once (each is
    its own distributed Spark job). A candidate counts if all its folds were fitted
    within the budget.
    A candidate's validation errors are summed in one aggregation over the
    union of its fold predictions.
    """
    budget = budget or Budget()
    train = train.persist()
    rows, models = [], {}
    trials = [(cand, f) for cand in candidates for f in range(k)]
    fitted = run_trials(spark, budget, trials, lambda t: fit(train.filter(F.col("fold") != t[1]), t[0], seed, features), parallelism)
    for cand in candidates:
        cand_models = {f: model for (c, f), model in fitted if c is cand}
        if len(cand_models) < k:
            continue
        union = None
        for f, model in cand_models.items():
            part = predict(model, train.filter(F.col("fold") == f))
            union = part if union is None else union.unionByName(part)
        d = F.col(LABEL) - F.col("prediction")
        per_fold = union.groupBy("fold").agg(F.count(F.lit(1)).alias("n_val"), F.avg(d * d).alias("mse"))
        for r in per_fold.collect():
            rows.append((cand.name, int(r["fold"]), int(r["n_val"]), float(r["mse"])))
        models[cand.name] = cand_models
    if not rows:
        raise RuntimeError("the budget allowed no complete candidate")
    means = {}
    for name, _, _, m in rows:
        means.setdefault(name, []).append(m)
    best = min(means, key=lambda n: (sum(means[n]) / len(means[n]), n))
    schema = "candidate string, fold int, n_val bigint, mse double, chosen boolean"
    trials = spark.createDataFrame([(c, f, n, m, c == best) for c, f, n, m in rows], schema)
    chosen = next(c for c in candidates if c.name == best)
    return SearchResult(trials, chosen, models[best], models)


def out_of_fold(train: DataFrame, fold_models: dict[int, PipelineModel]) -> DataFrame:
    """Each training row scored by the model of its own fold (fitted without it)."""
    parts = [predict(m, train.filter(F.col("fold") == f), "oof_prediction") for f, m in fold_models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def permute_within_buckets(rows: DataFrame, cols: list[str], seed: int, bucket_rows: int = 100_000,
                           n_rows: int | None = None) -> DataFrame:
    """Add ``<col>__perm`` for each column: a seeded permutation of its values.

    Rows are spread over hash buckets of about ``bucket_rows`` rows, ordered
    within a bucket by a second seeded hash, and each row takes the next
    row's value (the last takes the first). Every value is used exactly once,
    so the multiset is kept, and no step gathers all rows in one task.
    """
    n_rows = n_rows if n_rows is not None else rows.count()
    buckets = max(1, -(-n_rows // bucket_rows))
    staged = rows.withColumns({
        "_pb": F.floor(seeded_uniform(seed, "perm-bucket", KEY) * F.lit(float(buckets))).cast("int"),
        "_po": seeded_uniform(seed, "perm-order", KEY)})
    w = Window.partitionBy("_pb").orderBy("_po", KEY)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    perms = {f"{c}__perm": F.coalesce(F.lead(F.col(f"`{c}`")).over(w), F.first(F.col(f"`{c}`")).over(whole))
             for c in cols}
    return staged.withColumns(perms).drop("_pb", "_po")


def used_features(regressor) -> list[int]:
    """Places of the features that a fitted regressor looks at: those with a coefficient or a split."""
    weights = regressor.coefficients if hasattr(regressor, "coefficients") else regressor.featureImportances
    return np.flatnonzero(weights.toArray()).tolist()


def permutation_importance(model: PipelineModel, test: DataFrame, seed: int,
                           features: list[str] | None = None) -> DataFrame:
    """Per feature: MSE after permuting it minus MSE before; rank 1 is the largest.

    A feature that the model ignores has importance 0 and needs no scoring. One
    pass scores every other variant: each test row is expanded into one copy
    per feature, beside its unpermuted prediction; the copy's feature array takes
    the permuted value in that feature's slot only (a ``transform`` lambda,
    so the plan stays small however many features there are), and the
    fitted regressor scores all copies; errors are aggregated per variant.
    ``model`` is a pipeline whose last stage is the regressor and whose
    assembler takes ``features`` in order.
    """
    features = features or FEATURES
    regressor = model.stages[-1]
    used = used_features(regressor)
    permuted = permute_within_buckets(test, [features[i] for i in used], seed)
    nan = F.lit(float("nan"))

    def arr(names):
        return F.array(*[F.coalesce(F.col(f"`{c}`").cast("double"), nan) for c in names])

    rows = permuted.select(F.col(LABEL), arr(features).alias("_o"),
                           arr([f"{c}__perm" if i in used else c for i, c in enumerate(features)]).alias("_p"))
    # The unpermuted prediction of each row, kept beside it.
    base = regressor.transform(rows.withColumn("features", array_to_vector(F.col("_o")))) \
        .withColumnRenamed("prediction", "_base").drop("features")
    variants = base.withColumn("_v", F.explode(F.array(*map(F.lit, used)).cast("array<int>")))
    swapped = F.transform("_o", lambda x, i: F.when(i == F.col("_v"), F.col("_p")[i]).otherwise(x))
    scored = regressor.transform(variants.withColumn("features", array_to_vector(swapped)))
    after = (F.col(LABEL) - F.col("prediction")) ** 2
    before = (F.col(LABEL) - F.col("_base")) ** 2
    loss = dict.fromkeys(range(len(features)), 0.0) | {r["_v"]: r["d"] for r in scored.groupBy("_v").agg(F.avg(after - before).alias("d")).collect()}
    rows_out = sorted(((features[v], float(d)) for v, d in loss.items()), key=lambda r: (-r[1], r[0]))
    ranked = [(f, imp, i) for i, (f, imp) in enumerate(rows_out, start=1)]
    return test.sparkSession.createDataFrame(ranked, "Feature string, Importance double, rank int")


def tune(spark: SparkSession, train: DataFrame, family: str, grid: list[dict], seed: int,
         budget: Budget | None = None, validation_fraction: float = 0.2,
         features: list[str] | None = None, prefix: list | None = None) -> DataFrame:
    """Try settings of one model family on a seeded validation part of the training rows.

    Returns (trial, settings, val_mse, chosen); the chosen trial has the
    lowest validation MSE, ties to the lowest trial number.
    """
    budget = budget or Budget()
    staged = train.withColumn("_val", seeded_uniform(seed, "validation", KEY) < F.lit(validation_fraction))
    staged = staged.persist()
    fit_rows, val_rows = staged.filter(~F.col("_val")), staged.filter(F.col("_val"))
    trials = [(i, Candidate(family, params)) for i, params in enumerate(grid, start=1)]
    tried = run_trials(spark, budget, trials, lambda t: mse(predict(fit(fit_rows, t[1], seed, features, prefix), val_rows)))
    results = [(i, cand.describe(), error) for (i, cand), error in tried]
    if not results:
        raise RuntimeError("the budget allowed no tuning trial")
    best = min(results, key=lambda r: (r[2], r[0]))[0]
    schema = T.StructType([T.StructField("trial", T.IntegerType()), T.StructField("settings", T.StringType()),
                           T.StructField("val_mse", T.DoubleType()), T.StructField("chosen", T.BooleanType())])
    return spark.createDataFrame([(t, s, v, t == best) for t, s, v in results], schema)


def default_grid(family: str) -> list[dict]:
    if family == "linear":
        return [{"regParam": r} for r in (0.0, 0.01, 0.1, 1.0)]
    if family == "gbt":
        return [{"maxIter": it, "maxDepth": d, "stepSize": s}
                for it, d, s in ((20, 3, 0.1), (30, 4, 0.1), (40, 5, 0.1), (30, 4, 0.2))]
    return [{"numTrees": t, "maxDepth": d} for t, d in ((20, 5), (20, 8), (40, 6))]


# ---------------------------------------------------------------- prepared-table models

ID_COLUMNS = ["flight_id", "loaded_at"]


def feature_roles(df: DataFrame, target: str = LABEL) -> DataFrame:
    """Role of every column: target, key, numeric, indicator, date, categorical or dropped.

    Text columns are not used as raw features: ``Tail_Number`` is
    high-cardinality (see ``target_encode_out_of_fold``), and the weather
    ``time``/``airport_id`` copies repeat the date and airports.
    """
    rows = []
    for f in df.schema.fields:
        t = f.dataType
        if f.name == target:
            role = "target"
        elif f.name in ID_COLUMNS:
            role = "key"
        elif isinstance(t, T.BooleanType):
            role = "indicator"
        elif isinstance(t, (T.DateType, T.TimestampType, T.TimestampNTZType)):
            role = "date"
        elif isinstance(t, T.NumericType):
            role = "numeric"
        elif isinstance(t, T.StringType):
            role = "categorical" if f.name == "Tail_Number" else "dropped"
        else:
            role = "dropped"
        rows.append((f.name, t.simpleString(), role))
    return df.sparkSession.createDataFrame(rows, "column string, dtype string, role string")


def model_inputs(df: DataFrame, roles: DataFrame) -> tuple[DataFrame, list[str]]:
    """Cast indicators to double and expand dates to day number; return feature names."""
    r = {row["column"]: row["role"] for row in roles.collect()}
    feats, cols = [], {}
    for name, role in r.items():
        if role in ("numeric", "indicator"):
            feats.append(name)
            if role == "indicator":
                cols[name] = F.col(f"`{name}`").cast("double")
        elif role == "date":
            day = f"{name}__day"
            cols[day] = F.datediff(F.col(f"`{name}`"), F.lit("2000-01-01")).cast("double")
            feats.append(day)
    return df.withColumns(cols), feats


def target_encode_out_of_fold(train: DataFrame, test: DataFrame, col: str, smoothing: float = 10.0,
                              out: str | None = None) -> DataFrame:
    """Mean-target encoding of a high-cardinality column, fitted without the row's own fold.

    A training row of fold f gets the smoothed mean of y over training rows
    of the same value outside fold f; a test row gets it over all training
    rows. The prior is the training mean. Sums are pre-aggregated per
    (value, fold), so a very frequent value costs one small row per fold.
    """
    out = out or f"{col}_target_mean"
    per_fold = train.groupBy(col, "fold").agg(F.sum(LABEL).alias("_s"), F.count(F.lit(1)).alias("_c"))
    totals = Window.partitionBy(col)
    per_fold = per_fold.withColumns({"_ts": F.sum("_s").over(totals), "_tc": F.sum("_c").over(totals)})
    prior = train.agg(F.avg(LABEL).alias("_prior"))
    m = F.lit(float(smoothing))
    enc_train = per_fold.crossJoin(F.broadcast(prior)).select(
        col, "fold", ((F.col("_ts") - F.col("_s") + m * F.col("_prior")) /
                      (F.col("_tc") - F.col("_c") + m)).alias(out))
    enc_all = per_fold.groupBy(col).agg(F.first("_ts").alias("_ts"), F.first("_tc").alias("_tc")) \
        .crossJoin(F.broadcast(prior)).select(
            col, ((F.col("_ts") + m * F.col("_prior")) / (F.col("_tc") + m)).alias(out))
    a = train.join(enc_train, [col, "fold"], "left")
    b = test.withColumn("fold", F.lit(None).cast("int")).join(enc_all, col, "left")
    both = a.unionByName(b).crossJoin(F.broadcast(prior))
    # Unseen or NULL values fall back to the prior.
    return both.withColumn(out, F.coalesce(F.col(out), F.col("_prior"))).drop("_prior")


def train_on_prepared(spark: SparkSession, prepared: DataFrame, seed: int, folds: int,
                      candidates: list[Candidate], budget: Budget | None = None) -> dict:
    """Split, cross-validate, score out-of-fold and holdout, explain: the main training run.

    ``prepared`` is the prepared table; rows with any NULL are dropped first.
    Returns a dict of DataFrames: ``answers`` (holdout rows with the floored,
    rounded prediction), ``metrics``, ``importance``, ``trials``, ``guard``.
    """
    budget = budget or Budget()
    complete = prepared.dropna(how="any")
    roles = feature_roles(complete)
    inputs, feats = model_inputs(complete, roles)
    inputs = inputs.checkpoint()
    table = spread_for_fits(split_rows(inputs, seed), inputs.count(), len(feats)).checkpoint()
    train = add_folds(table.filter(~F.col("is_test")), folds, seed)
    test = table.filter(F.col("is_test"))
    result = cross_validate(spark, train, candidates, folds, seed, budget, feats)
    # Once the budget is spent, no further fit starts: a fold's model scores the holdout.
    model = fit(train, result.chosen, seed, feats) if budget.allows() else result.fold_models[0]
    oof = out_of_fold(train, result.fold_models)
    hold = predict(model, test)
    guard = mt.missing_guard(hold, LABEL, "prediction")
    out = {"trials": result.trials, "guard": guard, "features": roles}
    if guard.first()["blocked"]:
        return out
    raw = mt.regression_metrics(hold, LABEL, "prediction").select("n", "mse", "mae", "r2")
    logs = oof.select(F.lit("oof").alias("split"), LABEL, F.col("oof_prediction").alias("p")).unionByName(
        hold.select(F.lit("holdout").alias("split"), LABEL, F.col("prediction").alias("p")))
    out["metrics"] = raw.crossJoin(
        mt.rmsle(logs, LABEL, "p", ["split"]).groupBy().pivot("split", ["oof", "holdout"])
        .agg(F.first("rmsle").alias("rmsle"), F.first("rmsle_expm1").alias("rmsle_expm1"))).crossJoin(
        train.agg(F.count("*").alias("n_train"), F.avg(LABEL).alias("_mean")).crossJoin(hold.select(F.col(LABEL).alias("_y")))
        .groupBy("n_train").agg(F.avg(F.abs(F.col("_y") - F.col("_mean"))).alias("baseline_mae")))
    out["importance"] = permutation_importance(model, test, seed, feats)
    out["answers"] = reports.answer_rows(hold)
    return out


SEARCH_FAMILIES = ["linear", "gbt", "random_forest"]


def search_on_prepared(spark: SparkSession, prepared: DataFrame, seed: int = 42,
                       budget: Budget | None = None) -> dict:
    """Second search: 80/20 holdout, candidate pipelines with median imputation, tuning the winner.

    NULLs are kept; an ``Imputer`` stage fills them inside each pipeline, so
    predictions are never NULL. Columns with no value at all are left out.
    Returns ``predictions`` (flight_id, Arr_Delay, prediction), ``history``
    (every evaluated candidate) and ``report`` (MAE and R2, two decimals).
    """
    roles = feature_roles(prepared)
    inputs, feats = model_inputs(prepared, roles)
    present = inputs.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in feats]).first().asDict()
    feats = [c for c in feats if present[c] > 0]
    inputs = inputs.withColumns({c: F.col(f"`{c}`").cast("double") for c in feats})
    inputs = inputs.checkpoint()
    table = sampling.flag_smallest_fraction(inputs, KEY, 0.2, seed, "holdout", "is_test", "half_even")
    table = spread_for_fits(table, inputs.count(), len(feats)).checkpoint()
    train, test = table.filter(~F.col("is_test")), table.filter(F.col("is_test"))
    filled = [f"{c}__filled" for c in feats]

    def imputer():
        return [Imputer(inputCols=feats, outputCols=filled, strategy="median")]

    budget = budget or Budget()
    staged = train.withColumn("_val", seeded_uniform(seed, "validation", KEY) < F.lit(0.2)).persist()
    fit_rows, val_rows = staged.filter(~F.col("_val")), staged.filter(F.col("_val"))

    def searched(family: str) -> tuple[PipelineModel, float]:
        model = fit(fit_rows, Candidate(family), seed, filled, imputer())
        return model, mse(predict(model, val_rows))

    found = run_trials(spark, budget, SEARCH_FAMILIES, searched)
    if not found:
        raise RuntimeError("the budget allowed no search trial")
    history = [("search", family, Candidate(family).describe(), error) for family, (_, error) in found]
    best_family, (final, _) = min(found, key=lambda r: r[1][1])
    params = {}
    if budget.allows():
        # The winner's own settings come first, so tuning never ends with a worse model.
        grid = [{}, *default_grid(best_family)]
        for r in tune(spark, train, best_family, grid, seed, budget, features=filled, prefix=imputer()).collect():
            history.append(("tune", best_family, r["settings"], r["val_mse"]))
            params = grid[r["trial"] - 1] if r["chosen"] else params
    # Once the budget is spent, the best model so far scores the holdout.
    if budget.allows():
        final = fit(train, Candidate(best_family, params), seed, filled, imputer())
    preds = predict(final, test).select(KEY, LABEL, "prediction")
    learned = train.agg(F.count("*").alias("n_train"), F.avg(LABEL).alias("mean"))
    counts = learned.crossJoin(preds.select(LABEL)).groupBy("n_train").agg(F.avg(F.abs(F.col(LABEL) - F.col("mean"))).alias("baseline_mae"))
    report = mt.regression_metrics(preds, LABEL, "prediction").select(
        F.round("mae", 2).alias("mae"), F.round("r2", 2).alias("r2"), "n")
    report = report.crossJoin(counts.select("n_train", F.round("baseline_mae", 2).alias("baseline_mae")))
    hist = spark.createDataFrame(history, "stage string, family string, settings string, val_mse double")
    return {"predictions": preds, "history": hist, "report": report}

