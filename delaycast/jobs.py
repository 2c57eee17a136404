"""Runnable jobs: each takes a SparkSession and the folder holding the tables.

The folder holds ``flights.parquet``, ``weather.parquet`` and
``airports.parquet``. Every job reads them whole and returns a DataFrame
(lazy where possible); jobs that also write outputs take an ``out_dir`` and
otherwise write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delaycast.operators import encode, metrics, sampling, stats
from delaycast.plans import features as feat
from delaycast.plans import forecast
from delaycast.plans import modeling as ml
from delaycast.plans import prepare as prep
from delaycast.plans import reports
from delaycast.plans import quality, weather_gaps
from delaycast.sources import weather as weather_source
from delaycast.sources.airports import load_airports
from delaycast.sources.csv import read_csv_table, write_csv_table
from delaycast.session import checkpoint_root, scratch_path, stored
from delaycast.sources.flights import FLIGHT_SCHEMA, distinct_records, load_flights, read_raw_flights, typed_distinct_flights, typed_flights, write_table
from delaycast.sources.weather import bounded_broadcast, load_weather
from delaycast.streaming import incremental as inc


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def _flights(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    return load_flights(spark, _path(data_dir, "flights"), columns)


def _weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return bounded_broadcast(load_weather(spark, _path(data_dir, "weather")))


# ---------------------------------------------------------------- sequence features

def previous_aircraft_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per flight: the aircraft's previous unclipped arrival delay and the clipped target."""
    flights = _flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS)
    return feat.previous_aircraft_delay(flights)


def incoming_flight_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flights whose aircraft last landed at another airport, so that their incoming delay is doubtful."""
    return feat.incoming_flight_mismatch(_flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS))


def delay_chains(spark: SparkSession, data_dir: str, late_from: float = 15.0) -> DataFrame:
    """Runs of late flights in an aircraft's day: where delays start and how far they spread."""
    return feat.delay_chains(_flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS), late_from)


def atl_departure_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ATL departure: incoming delay, place in the aircraft's day, destination temperature range."""
    flights = _flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS)
    return feat.hub_day_features(flights, _weather(spark, data_dir), keep=feat.SLICE_COLUMNS)


def aircraft_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """All aircraft-day features of ATL departures (unsampled)."""
    flights = _flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS)
    return feat.hub_day_features(flights, _weather(spark, data_dir))


def flight_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of each ATL departure within its aircraft's day."""
    flights = _flights(spark, data_dir, ["FlightDate", "Tail_Number", "DepTime_label", "Dep_Airport"])
    return feat.flight_order(flights).select("flight_id", "Tail_Number", "FlightDate", "Flight_Order")


def previous_flights_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incoming delays accumulated earlier in the aircraft's day, per ATL departure."""
    flights = _flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS)
    return feat.previous_flights_delay(flights)


def daily_departure_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departures with a known aircraft per airport and day."""
    flights = _flights(spark, data_dir, ["FlightDate", "Dep_Airport", "Tail_Number"])
    return feat.daily_departure_count(flights)


def feature_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five aircraft-day feature rows in date and daypart order, with their position."""
    df = aircraft_day_features(spark, data_dir)
    order = [F.col("FlightDate").asc(), F.col("DepTime_order").asc_nulls_last(), F.col("flight_id").asc()]
    top = df.orderBy(*order).limit(5)
    # Five rows at most: numbering them in one partition is bounded.
    top = top.withColumn("pos", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top.select("pos", *feat.AIRCRAFT_DAY_COLUMNS)


def aircraft_flight_history(spark: SparkSession, data_dir: str, tail: str | None = None) -> DataFrame:
    """One aircraft's flights in sequence; by default the busiest aircraft."""
    flights = _flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS)
    if tail is None:
        tail = feat.busiest_aircraft(flights)
    return feat.aircraft_history(flights, tail)


# ---------------------------------------------------------------- sampling and splits

DEFAULT_SEED = 42
SAMPLE_FRACTION = 0.4
TEST_FRACTION = 0.3
FOLDS = 10
ALL_FLIGHT_COLUMNS = [f.name for f in FLIGHT_SCHEMA.fields]


def flight_sample(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded Bernoulli sample of distinct flight records."""
    return sampling.bernoulli_sample(_flights(spark, data_dir), "flight_id", fraction, seed)


def flight_sample_exact_count(spark: SparkSession, data_dir: str, fraction: float = SAMPLE_FRACTION,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly round(fraction * n) distinct flight records, chosen by seed."""
    return sampling.exact_sample(_flights(spark, data_dir), "flight_id", fraction, seed)


def train_test_split(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per flight, ``is_test`` on exactly ceil(0.3 n) records."""
    flights = _flights(spark, data_dir, [])
    return sampling.flag_smallest_fraction(flights, "flight_id", TEST_FRACTION, seed, "split",
                                           "is_test", rule="ceil")


def holdout_split_80_20(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per flight, ``is_test`` on round(0.2 n) records (the second search's holdout)."""
    flights = _flights(spark, data_dir, [])
    return sampling.flag_smallest_fraction(flights, "flight_id", 0.2, seed, "holdout",
                                           "is_test", rule="half_even")


def fold_assignment(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Per flight, a cross-validation fold 0..9 from its own seeded stream."""
    return sampling.add_fold(_flights(spark, data_dir, []), "flight_id", FOLDS, seed)


def _record_kept(spark: SparkSession, kept: DataFrame, out_dir: str | None, name: str) -> str:
    path = out_dir or scratch_path(spark, name)
    write_table(kept.select("flight_id"), path)
    return path


def sampled_previous_delay(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           out_dir: str | None = None) -> DataFrame:
    """Incoming aircraft delay where the previous flight is the previous *sampled* one.

    The kept flight_id set is written to ``out_dir`` (or a new scratch folder).
    """
    flights = sampling.bernoulli_sample(_flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS),
                                        "flight_id", SAMPLE_FRACTION, seed)
    _record_kept(spark, flights, out_dir, "sampled-previous-delay-kept")
    return feat.previous_aircraft_delay(flights)


def sampled_aircraft_day_features(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                                  out_dir: str | None = None) -> DataFrame:
    """Aircraft-day features where every step sees only the sampled flights."""
    flights = sampling.bernoulli_sample(_flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS),
                                        "flight_id", SAMPLE_FRACTION, seed)
    _record_kept(spark, flights, out_dir, "sampled-day-features-kept")
    return feat.hub_day_features(flights, _weather(spark, data_dir))


# ---------------------------------------------------------------- joins and cleaning

def flight_weather_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival and departure weather attached to every distinct flight."""
    flights = _flights(spark, data_dir, ["FlightDate", "Dep_Airport", "Arr_Airport"])
    out = feat.weather_both_roles(flights, _weather(spark, data_dir))
    return out.select("flight_id", "FlightDate", "Dep_Airport", "Arr_Airport", *feat.WEATHER_ROLE_COLUMNS)


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clipped target and weather of joined flights, NULLs filled with column medians."""
    flights = _flights(spark, data_dir, ["FlightDate", "Dep_Airport", "Arr_Airport", "Arr_Delay"])
    out = feat.impute_joined(flights, _weather(spark, data_dir))
    return out.select("flight_id", *feat.IMPUTED_COLUMNS)


def weather_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather of every airport, gaps filled from the nearest airport that reported that day."""
    return weather_gaps.fill_from_nearest(load_weather(spark, _path(data_dir, "weather")), load_airports(spark, _path(data_dir, "airports")))


def drop_leak_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct flights without the columns that leak the target or carry no signal."""
    return feat.drop_columns_exact(_flights(spark, data_dir), feat.LEAK_COLUMNS)


# ---------------------------------------------------------------- ingest and quality

def ingest_flights(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed flight table (declared schema, one row per record, NaN as NULL) written as Parquet.

    Returns the written table read back, so later steps start from the
    typed files rather than the raw feed's lineage.
    """
    path = out_dir or scratch_path(spark, "flights-typed")
    write_table(_flights(spark, data_dir), path)
    return spark.read.parquet(path)


def ingest_csv(spark: SparkSession, flights_csv: str | list[str], weather_csv: str | list[str],
               out_dir: str | None = None) -> DataFrame:
    """Loads flights and weather from CSV files, writes both as typed tables and returns the flights."""
    path = out_dir or scratch_path(spark, "csv-inputs")
    flights = typed_flights(read_csv_table(spark, flights_csv, FLIGHT_SCHEMA))
    write_table(distinct_records(flights), f"{path}/flights")
    write_table(weather_source.clean_weather(read_csv_table(spark, weather_csv, weather_source.WEATHER_SCHEMA)), f"{path}/weather")
    return spark.read.parquet(f"{path}/flights")


def ingest_weather(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed weather table, one row per airport and day, written as Parquet."""
    path = out_dir or scratch_path(spark, "weather-typed")
    write_table(load_weather(spark, _path(data_dir, "weather")), path)
    return spark.read.parquet(path)


def weather_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airport-days whose weather rows disagree."""
    return weather_source.key_conflicts(weather_source.read_raw_weather(spark, _path(data_dir, "weather")))


def flight_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per data-quality rule, the number of flight records breaking it."""
    return quality.validation_report(
        read_raw_flights(spark, _path(data_dir, "flights")),
        weather_source.read_raw_weather(spark, _path(data_dir, "weather")),
        load_airports(spark, _path(data_dir, "airports")))


# ---------------------------------------------------------------- profiles and statistics

# Numeric flight columns whose medians are used for imputation.
MEDIAN_COLUMNS = ["Day_Of_Week", "Dep_Delay", "Dep_Delay_Tag", "Arr_Delay", "Flight_Duration",
                  "Delay_Carrier", "Delay_Weather", "Delay_NAS", "Delay_Security",
                  "Delay_LastAircraft", "Aircraft_age"]
# Delay and aircraft columns of the correlation matrix, in report order.
CORRELATION_COLUMNS = ["Dep_Delay", "Arr_Delay", "Flight_Duration", "Delay_Carrier", "Delay_Weather",
                       "Delay_NAS", "Delay_Security", "Delay_LastAircraft", "Aircraft_age",
                       "Day_Of_Week"]


def _raw_profiles(spark: SparkSession, data_dir: str, approximate: bool) -> DataFrame:
    flights = read_raw_flights(spark, _path(data_dir, "flights"))
    weather = weather_source.read_raw_weather(spark, _path(data_dir, "weather"))
    parts = []
    for name, df in (("flights", flights), ("weather", weather)):
        parts.append(stats.profile(df, approximate=approximate).select(F.lit(name).alias("tbl"), "*"))
    return parts[0].unionByName(parts[1])


def profile_raw_inputs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of every numeric input column.

    Repeated records count as delivered: this profiles the files. One
    profile per input table is written (``out_dir/tbl=<table>``, or a new
    scratch folder) and the written profiles are returned.
    """
    path = out_dir or scratch_path(spark, "profiles")
    write_table(_raw_profiles(spark, data_dir, approximate=False), path, partition_by=["tbl"])
    out = spark.read.parquet(path)
    return out.select("tbl", *[c for c in out.columns if c != "tbl"])


def approx_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw-input profile with approximate quartiles, for very large inputs."""
    return _raw_profiles(spark, data_dir, approximate=True)


def column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and non-NULL count of each numeric flight column."""
    return stats.medians(_flights(spark, data_dir, MEDIAN_COLUMNS), MEDIAN_COLUMNS)


def approx_column_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate medians (rank within 0.001 n) of each numeric flight column."""
    return stats.medians(_flights(spark, data_dir, MEDIAN_COLUMNS), MEDIAN_COLUMNS, approximate=True)


def delay_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise Pearson correlation of delay and aircraft columns."""
    return stats.correlation_matrix(_flights(spark, data_dir, CORRELATION_COLUMNS), CORRELATION_COLUMNS)


def daypart_delay_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean clipped arrival delay per daypart and its mean absolute error."""
    return feat.daypart_delay_baseline(_flights(spark, data_dir, ["DepTime_label", "Arr_Delay"]))


# ---------------------------------------------------------------- one-hot encoding

# Columns the prepared table one-hot encodes.
ENCODED_COLUMNS = ["Airline", "DepTime_label", "Arr_Airport"]


def _hub_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = _flights(spark, data_dir, ["Dep_Airport"] + ENCODED_COLUMNS)
    return flights.filter(F.col("Dep_Airport").isin(feat.HUB_AIRPORTS))


def one_hot_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of the encoded columns among ATL departures, with indicator names and ordinals."""
    return encode.levels(_hub_departures(spark, data_dir), ENCODED_COLUMNS)


def one_hot_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form one-hot flags of ATL departures: (flight_id, col, level, flag)."""
    rows = _hub_departures(spark, data_dir)
    return encode.indicators_long(rows, "flight_id", ENCODED_COLUMNS, encode.levels(rows, ENCODED_COLUMNS))


def one_hot_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """ATL departures with one boolean column per level of each encoded column."""
    rows = _hub_departures(spark, data_dir)
    wide = encode.indicators_wide(rows, ENCODED_COLUMNS, encode.levels(rows, ENCODED_COLUMNS))
    return wide.drop("Dep_Airport")


# ---------------------------------------------------------------- models


def _learning_table(spark: SparkSession, data_dir: str, seed: int) -> DataFrame:
    """Learning rows with ``is_test``, checkpointed so every fit reads them, not their lineage."""
    checkpoint_root(spark)
    # The features read the flights several times, so they are typed and de-duplicated once.
    raw = read_raw_flights(spark, _path(data_dir, "flights")).select("flight_id", *feat.FEATURE_INPUT_COLUMNS)
    flights = stored(typed_distinct_flights(raw), "flights")
    features = feat.hub_day_features(flights, _weather(spark, data_dir),
                                     keep=feat.AIRCRAFT_DAY_COLUMNS + ["Arr_Delay"])
    # Checkpointed before the exact split, which reads its input more than once.
    rows = ml.learning_rows(features).checkpoint()
    return ml.spread_for_fits(ml.split_rows(rows, seed), rows.count()).checkpoint()


def _train_test(spark: SparkSession, data_dir: str, seed: int) -> tuple[DataFrame, DataFrame]:
    table = _learning_table(spark, data_dir, seed)
    train = ml.add_folds(table.filter(~F.col("is_test")), FOLDS, seed)
    return train, table.filter(F.col("is_test"))


def _fit_and_score(spark, data_dir, seed, candidate) -> DataFrame:
    train, test = _train_test(spark, data_dir, seed)
    model = ml.fit(train, candidate, seed)
    return ml.predict(model, test).select("flight_id", "Arr_Delay", "prediction")


def linear_delay_regressor(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Ordinary least squares (intercept, no penalty) on the aircraft-day features; test predictions."""
    return _fit_and_score(spark, data_dir, seed, ml.Candidate("linear"))


def random_forest_delay_regressor(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Random forest of regression trees on bootstrap samples; test predictions."""
    return _fit_and_score(spark, data_dir, seed, ml.Candidate("random_forest"))


def gbt_delay_regressor(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Gradient-boosted regression trees (squared loss); test predictions."""
    return _fit_and_score(spark, data_dir, seed, ml.Candidate("gbt"))


# Candidates of the cross-validated search: a linear model and boosted trees.
SEARCH_CANDIDATES = [ml.Candidate("linear"), ml.Candidate("gbt", {"maxIter": 20, "maxDepth": 4})]


def _search(spark, data_dir, seed, max_trials=None, seconds=None):
    train, test = _train_test(spark, data_dir, seed)
    result = ml.cross_validate(spark, train, SEARCH_CANDIDATES, FOLDS, seed,
                               ml.Budget(max_trials=max_trials, seconds=seconds))
    return train, test, result


def cv_model_search(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                    max_trials: int | None = None, seconds: float | None = None) -> DataFrame:
    """Ten-fold cross-validated trial table of linear and boosted-tree candidates."""
    return _search(spark, data_dir, seed, max_trials, seconds)[2].trials


def out_of_fold_predictions(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every training row scored by the chosen family's model fitted without its fold."""
    train, _, result = _search(spark, data_dir, seed)
    return ml.out_of_fold(train, result.fold_models).select("flight_id", "fold", "Arr_Delay", "oof_prediction")


def _holdout(spark, data_dir, seed):
    train, test, result = _search(spark, data_dir, seed)
    model = ml.fit(train, result.chosen, seed)
    return train, test, result, model


def holdout_scoring(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test rows scored by the chosen candidate refitted on all training rows."""
    _, test, _, model = _holdout(spark, data_dir, seed)
    return ml.predict(model, test).select("flight_id", "Arr_Delay", "prediction")


def permutation_importance(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           out_dir: str | None = None) -> DataFrame:
    """Loss of accuracy per permuted feature on the test rows; the top five are written out."""
    _, test, _, model = _holdout(spark, data_dir, seed)
    imp = ml.permutation_importance(model, test, seed).persist()
    write_table(imp.filter(F.col("rank") <= 5), out_dir or scratch_path(spark, "importance-top5"))
    return imp


def hyperparameter_tuning(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                          max_trials: int | None = None) -> DataFrame:
    """Settings of the chosen family tried on a seeded validation part of the training rows."""
    train, _, result = _search(spark, data_dir, seed)
    family = result.chosen.name
    return ml.tune(spark, train, family, ml.default_grid(family), seed, ml.Budget(max_trials=max_trials))


def model_metrics_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """MSE, RMSE, MAE, R2 (raw) and RMSLE (floored) for out-of-fold and holdout predictions."""
    train, test, result, model = _holdout(spark, data_dir, seed)
    oof = ml.out_of_fold(train, result.fold_models).select(
        F.lit("oof").alias("split"), "Arr_Delay", F.col("oof_prediction").alias("prediction"))
    hold = ml.predict(model, test).select(F.lit("holdout").alias("split"), "Arr_Delay", "prediction")
    both = oof.unionByName(hold)
    m = metrics.regression_metrics(both, "Arr_Delay", "prediction", ["split"])
    r = metrics.rmsle(both, "Arr_Delay", "prediction", ["split"]).select("split", "rmsle")
    return m.join(r, "split").select("split", "n", "mse", "rmse", "mae", "r2", "rmsle")


# ---------------------------------------------------------------- prepared table and its models


def prepare_training_table(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                           fraction: float = SAMPLE_FRACTION, out_dir: str | None = None) -> DataFrame:
    """Sampled ATL training table with sequence features, weather, medians and indicators.

    Written as Parquet in date and daypart order to ``out_dir`` (or a new
    scratch folder) with its correlation report beside it; returns the table
    read back from the files.
    """
    checkpoint_root(spark)
    path = out_dir or scratch_path(spark, "prepared")
    flights = _flights(spark, data_dir)
    prepared = prep.prepare(flights, _weather(spark, data_dir), fraction, seed)
    write_table(prep.ordered_for_output(prepared), f"{path}/table")
    table = spark.read.parquet(f"{path}/table")
    write_table(prep.correlation_report(table), f"{path}/correlation")
    return table


def prepared_table_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full prepared table, unsampled, with the names of each row's indicators in one list.

    The wide table, with one boolean column per level, is written in date and daypart
    order to ``table`` under ``out_dir`` (or a new scratch folder).
    """
    path = out_dir or scratch_path(spark, "prepared")
    write_table(prep.full_table(_flights(spark, data_dir), _weather(spark, data_dir)), f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    wide = encode.indicators_wide(rows, prep.ENCODED, encode.levels(rows, prep.ENCODED))
    write_table(prep.ordered_for_output(wide), f"{path}/table")
    return prep.with_indicator_names(rows)


def prepared_correlation_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Correlation of the numeric columns among the prepared table's first sixteen, two decimals."""
    return prep.correlation_report(prepare_training_table(spark, data_dir, seed))


def feature_typing(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Role of each prepared column (target, key, numeric, indicator, date, categorical, dropped)."""
    return ml.feature_roles(prepare_training_table(spark, data_dir, seed))


def train_delay_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                      out_dir: str | None = None, folds: int = FOLDS, seconds: float | None = None) -> DataFrame:
    """Split the prepared table, search a 10-fold cross-validated regressor, score and explain.

    Writes the answer table (CSV with header), metrics, top-five importance
    and trial table under ``out_dir``; returns the answer rows. When a
    holdout target or prediction is missing, metrics and answers are skipped
    and an empty answer table is returned. The search ends after ``seconds``.
    """
    path = out_dir or scratch_path(spark, "train-delay-model")
    prepared = prepare_training_table(spark, data_dir, seed, out_dir=f"{path}/prepared")
    res = ml.train_on_prepared(spark, prepared, seed, folds, SEARCH_CANDIDATES, ml.Budget(seconds=seconds))
    write_table(res["trials"], f"{path}/trials")
    if "answers" not in res:
        return spark.createDataFrame([], prepared.select(*[c for c in reports.ANSWER_COLUMNS
                                                            if c != "Predicted_Arr_Delay"])
                                     .withColumn("Predicted_Arr_Delay", F.lit(0.0)).schema)
    write_table(res["metrics"], f"{path}/metrics")
    write_table(res["importance"].filter(F.col("rank") <= 5), f"{path}/importance_top5")
    write_csv_table(res["answers"], f"{path}/answers")
    return res["answers"]


METRIC_COLUMNS = ["n_train", "n_holdout", "mse", "mae", "r2", "baseline_mae", "oof_rmsle", "holdout_rmsle",
                  "oof_rmsle_expm1", "holdout_rmsle_expm1"]


def train_delay_model_metrics(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              seconds: float | None = None) -> DataFrame:
    """The main run's errors on the holdout and out of fold, in one row; none if a target or prediction is missing."""
    path = scratch_path(spark, "train-delay-model")
    train_delay_model(spark, data_dir, seed, path, seconds=seconds)
    schema = ", ".join(f"{c} {'long' if c.startswith('n_') else 'double'}" for c in METRIC_COLUMNS)
    try:
        return spark.read.parquet(f"{path}/metrics").withColumnRenamed("n", "n_holdout").select(*METRIC_COLUMNS)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _search_prepared(spark, data_dir, seed, out_dir, seconds=None):
    path = out_dir or scratch_path(spark, "search-delay-model")
    write = f"{path}/prepared"
    prepare_training_table(spark, data_dir, seed, out_dir=write)
    # The labelled read: the prepared table is read back from its files.
    prepared = spark.read.parquet(f"{write}/table")
    return path, ml.search_on_prepared(spark, prepared, seed, ml.Budget(seconds=seconds))


def search_delay_model(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                       out_dir: str | None = None, history: bool = False, seconds: float | None = None) -> DataFrame:
    """Second search on the prepared table (80/20 holdout, imputing pipelines, tuning), for ``seconds`` at most.

    Writes the MAE/R2 report, and the search history as JSON when ``history``.
    """
    path, res = _search_prepared(spark, data_dir, seed, out_dir, seconds)
    write_table(res["report"], f"{path}/report")
    if history:
        res["history"].write.mode("overwrite").json(f"{path}/history")
    return res["predictions"]


def search_delay_model_report(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED, seconds: float = 600) -> DataFrame:
    """The second search's MAE and R2 on its holdout, to two decimals, beside those of predicting the mean."""
    _, res = _search_prepared(spark, data_dir, seed, None, seconds)
    return res["report"].select("n_train", F.col("n").alias("n_holdout"), "mae", "r2", "baseline_mae")


def search_history(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                   out_dir: str | None = None) -> DataFrame:
    """The second search's evaluated candidates, written as JSON and returned."""
    path, res = _search_prepared(spark, data_dir, seed, out_dir)
    res["history"].write.mode("overwrite").json(f"{path}/history")
    return spark.read.schema(res["history"].schema).json(f"{path}/history")


def _blend(spark, data_dir, seed):
    train, test, result = _search(spark, data_dir, seed)
    scored = forecast.out_of_fold_all(train, result.all_fold_models).select("flight_id", "Arr_Delay", "candidate_predictions").persist()
    return train, test, result, scored, forecast.blend_weights(scored)


def model_blend(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Least-squares blend of every candidate's out-of-fold predictions.

    One row per candidate with its out-of-fold MSE and weight, plus a
    ``blend`` row with the blended predictor's out-of-fold MSE.
    """
    _, _, result, scored, weights = _blend(spark, data_dir, seed)
    names = list(result.all_fold_models)
    predictions = [F.col("candidate_predictions")[i] for i in range(len(names))] + [F.col("prediction")]
    errors = forecast.blended(scored, weights).agg(*[F.avg((F.col("Arr_Delay") - p) ** 2) for p in predictions]).first()
    rows = list(zip([*names, "blend"], [*weights.tolist(), 1.0], map(float, errors)))
    return spark.createDataFrame(rows, "candidate string, weight double, oof_mse double")


def blended_holdout_scoring(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Test rows scored by one predictor blended from all candidates, each refitted on all training rows."""
    train, test, result, _, weights = _blend(spark, data_dir, seed)
    models = {c.name: ml.fit(train, c, seed) for c in SEARCH_CANDIDATES if c.name in result.all_fold_models}
    return forecast.blended(forecast.predict_all(models, test), weights).select(
        "flight_id", "Arr_Delay", "candidate_predictions", "weights", "prediction")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of predicting each month's delays with a model fitted on earlier months only."""
    checkpoint_root(spark)
    features = feat.hub_day_features(_flights(spark, data_dir, feat.FEATURE_INPUT_COLUMNS), _weather(spark, data_dir),
                                     keep=feat.AIRCRAFT_DAY_COLUMNS + ["Arr_Delay"])
    return forecast.monthly_backtest(ml.learning_rows(features).checkpoint())


def predict_unreported_delays(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predicted delay of every ATL departure whose arrival delay is not reported.

    Writes the fitted model and its check on known flights under ``out_dir``.
    """
    path = out_dir or scratch_path(spark, "unreported-delays")
    checkpoint_root(spark)
    flights = _flights(spark, data_dir, [*feat.FEATURE_INPUT_COLUMNS, *forecast.TEXT_FEATURES])
    features = feat.hub_day_features(flights, _weather(spark, data_dir), keep=list(dict.fromkeys(
        [*feat.AIRCRAFT_DAY_COLUMNS, "Dep_Airport", "Arr_Delay", *forecast.TEXT_FEATURES]))).checkpoint()
    predictions, check = forecast.predict_unreported(features, f"{path}/model")
    write_table(check, f"{path}/check")
    return predictions.select("flight_id", "FlightDate", "Dep_Airport", "Tail_Number", "Flight_Order", "Predicted_Arr_Delay")


def out_of_fold_target_encoding(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Tail_Number encoded by smoothed target means fitted outside each row's fold."""
    table = _learning_table(spark, data_dir, seed)
    train = ml.add_folds(table.filter(~F.col("is_test")), FOLDS, seed)
    test = table.filter(F.col("is_test"))
    enc = ml.target_encode_out_of_fold(train, test, "Tail_Number")
    return enc.select("flight_id", "fold", "Tail_Number", "Arr_Delay", "Tail_Number_target_mean")


# ---------------------------------------------------------------- streaming

def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    # The flight table is the feed, one file or a folder of part files. A stream source
    # takes folders or patterns, and this pattern matches just the table's own name.
    return inc.flight_stream(spark, f"{data_dir.rstrip('/')}/flights.parque[t]")


def streaming_weather_enrich(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Flight records enriched with weather as they stream in; each record written once."""
    state = state_dir or scratch_path(spark, "stream-weather-enrich")
    query, out = inc.enrich_stream(spark, _feed(spark, data_dir), _weather(spark, data_dir), state)
    _drain(query)
    return inc.read_maintained(spark, out, ["flight_id", "FlightDate", "Dep_Airport", "Arr_Airport",
                                            *feat.WEATHER_ROLE_COLUMNS])


def streaming_daily_departures(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Departures per airport and day kept current as records (late ones included) stream in."""
    state = state_dir or scratch_path(spark, "stream-daily-departures")
    query, out = inc.daily_departures_stream(spark, _feed(spark, data_dir), state)
    _drain(query)
    return inc.read_maintained(spark, out, ["FlightDate", "Dep_Airport", "Daily_Departure_Count"])


def incremental_previous_delay(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Per-flight incoming aircraft delay and clipped target, revised as late records land."""
    state = state_dir or scratch_path(spark, "stream-previous-delay")
    query, out = inc.previous_delay_stream(spark, _feed(spark, data_dir), state)
    _drain(query)
    return inc.read_maintained(spark, out, ["flight_id", "Tail_Number", "FlightDate", "DepTime_order",
                                            "Arr_Delay", "Delay_LastAircraft"])


def incremental_aircraft_day_features(spark: SparkSession, data_dir: str,
                                      state_dir: str | None = None) -> DataFrame:
    """The ATL aircraft-day feature table, revised in place as records land."""
    state = state_dir or scratch_path(spark, "stream-day-features")
    query, parts = inc.day_features_stream(spark, _feed(spark, data_dir), _weather(spark, data_dir), state)
    _drain(query)
    return inc.assemble_day_features(spark, parts)
