"""Incremental maintenance of flight tables from a stream of landing records.

Every job reads the flight feed folder with ``readStream`` (declared schema,
files in landing order) and handles each micro-batch in ``foreachBatch``:

1. the batch's typed records are appended to a *landed* table, partitioned
   so that the rows a result depends on can be read back by partition;
2. the partitions of the maintained table that the batch can affect are
   recomputed from the landed records and replaced with a dynamic partition
   overwrite - an upsert per partition.

The aircraft-day feature table depends on global medians and per-day
counts, so it is kept as per-bucket components (sequence features, value
histograms, day counts) and assembled from them with small broadcast joins.

Re-delivered records are exact copies and are de-duplicated on recompute,
so they change nothing. A micro-batch that is replayed after a failure
appends copies and rewrites the same partitions with the same rows, so the
result does not depend on batch boundaries, stops or restarts. Progress is
kept in the stream's checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delaycast.functions import weekday_from_monday
from delaycast.operators.quantiles import quantiles_from_counts
from delaycast.operators.sequence import add_group_position, add_sum_of_earlier
from delaycast.plans import features as feat
from delaycast.sources.flights import FLIGHT_SCHEMA, distinct_records, typed_flights

DEFAULT_BUCKETS = 64


def flight_stream(spark: SparkSession, feed_dir: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """The flight feed folder as a stream, under the declared schema."""
    reader = spark.readStream.schema(FLIGHT_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(feed_dir)


def _read_if_written(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None before anything has been written there."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _overwrite_partitions(df: DataFrame, path: str, partition_col: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite).

    Rows are clustered by the partition column first, so each partition is
    written by one task as one file instead of one file per task.
    """
    (df.repartition(partition_col).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))


def _append(df: DataFrame, path: str, partition_col: str) -> None:
    df.repartition(partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def _values(df: DataFrame, col: str) -> list:
    """Distinct values of a partition column of one micro-batch (days or buckets: few)."""
    return [r[0] for r in df.select(col).distinct().collect()]


def _run(stream: DataFrame, handler, checkpoint: str, available_now: bool = True):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------- weather enrichment

def weather_enrich_handler(spark: SparkSession, weather: DataFrame, out: str):
    """Append the batch's not-yet-written records, with weather at both ends."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = distinct_records(typed_flights(batch).select(
            "flight_id", "FlightDate", "Dep_Airport", "Arr_Airport")).persist()
        days = _values(rows, "FlightDate")
        if not days:
            rows.unpersist()
            return
        written = _read_if_written(spark, out)
        if written is not None:
            written = written.filter(F.col("FlightDate").isin(days)).select("flight_id")
            rows = rows.join(written, "flight_id", "left_anti")
        enriched = feat.weather_both_roles(rows, weather)
        _append(enriched, out, "FlightDate")

    return handle


def enrich_stream(spark: SparkSession, stream: DataFrame, weather: DataFrame, state_dir: str):
    out = os.path.join(state_dir, "enriched")
    query = _run(stream, weather_enrich_handler(spark, weather, out), os.path.join(state_dir, "checkpoint"))
    return query, out


# ---------------------------------------------------------------- daily departures

def daily_departures_handler(spark: SparkSession, landed: str, out: str):
    """Land the batch by day, then recount the batch's days from all landed records."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = typed_flights(batch).select("flight_id", "FlightDate", "Dep_Airport", "Tail_Number")
        rows = distinct_records(rows).persist()
        days = _values(rows, "FlightDate")
        if not days:
            rows.unpersist()
            return
        _append(rows, landed, "FlightDate")
        history = distinct_records(spark.read.parquet(landed).filter(F.col("FlightDate").isin(days)))
        counts = feat.daily_departure_count(history)
        _overwrite_partitions(counts, out, "FlightDate")
        rows.unpersist()

    return handle


def daily_departures_stream(spark: SparkSession, stream: DataFrame, state_dir: str):
    landed, out = os.path.join(state_dir, "landed"), os.path.join(state_dir, "counts")
    query = _run(stream, daily_departures_handler(spark, landed, out), os.path.join(state_dir, "checkpoint"))
    return query, out


# ---------------------------------------------------------------- aircraft sequences

def aircraft_bucket(buckets: int):
    """Bucket of an aircraft; all of one aircraft's records share it.

    Records without an aircraft need no sequence context, so they are spread
    over all buckets by their own id instead of piling into one.
    """
    key = F.when(F.col("Tail_Number").isNull(), F.xxhash64(F.col("flight_id"))) \
        .otherwise(F.xxhash64(F.col("Tail_Number")))
    return F.pmod(key, F.lit(buckets)).cast("int")


def previous_delay_handler(spark: SparkSession, landed: str, out: str, buckets: int):
    """Land the batch by aircraft bucket, then recompute the touched buckets' sequences."""

    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = typed_flights(batch).select("flight_id", *feat.FEATURE_INPUT_COLUMNS)
        rows = distinct_records(rows).withColumn("bucket", aircraft_bucket(buckets)).persist()
        touched = _values(rows, "bucket")
        if not touched:
            rows.unpersist()
            return
        _append(rows, landed, "bucket")
        history = distinct_records(spark.read.parquet(landed).filter(F.col("bucket").isin(touched)))
        result = feat.previous_aircraft_delay(history.drop("bucket")).withColumn(
            "bucket", aircraft_bucket(buckets))
        _overwrite_partitions(result, out, "bucket")
        rows.unpersist()

    return handle


def previous_delay_stream(spark: SparkSession, stream: DataFrame, state_dir: str,
                          buckets: int = DEFAULT_BUCKETS):
    landed, out = os.path.join(state_dir, "landed"), os.path.join(state_dir, "previous_delay")
    query = _run(stream, previous_delay_handler(spark, landed, out, buckets),
                 os.path.join(state_dir, "checkpoint"))
    return query, out


def day_features_handler(spark: SparkSession, weather: DataFrame, landed: str, parts: dict,
                         buckets: int, airports: list[str]):
    """Land the batch by aircraft bucket and rebuild the touched buckets' components.

    Per bucket, three component tables are replaced: the kept departures'
    sequence features with their raw arrival temperatures; a histogram of
    arrival tmin/tmax values over all the bucket's flights; and the number of
    kept departures with an aircraft per day. The feature table is assembled
    from them (``assemble_day_features``): medians and day counts are global,
    but merging per-bucket histograms and counts is small work.
    """
    def handle(batch: DataFrame, epoch_id: int) -> None:
        rows = typed_flights(batch).select("flight_id", *feat.FEATURE_INPUT_COLUMNS)
        rows = distinct_records(rows).withColumn("bucket", aircraft_bucket(buckets)).persist()
        touched = _values(rows, "bucket")
        if not touched:
            rows.unpersist()
            return
        _append(rows, landed, "bucket")
        history = distinct_records(spark.read.parquet(landed).filter(F.col("bucket").isin(touched)))
        seq = feat.with_previous_delay(history)
        seq = feat.join_weather_roles(seq, weather, {"Arr_Airport": ""}, ["tmin", "tmax"]).persist()
        # Arrival temperatures of every flight in the bucket, as (value, count).
        hist = seq.select(F.col("bucket"), F.col("tmin"), F.col("tmax")) \
            .unpivot(["bucket"], ["tmin", "tmax"], "col", "value").filter(F.col("value").isNotNull()) \
            .groupBy("bucket", "col", "value").agg(F.count(F.lit(1)).alias("count"))
        hub = seq.filter(F.col("Dep_Airport").isin(airports))
        order = feat.WITHIN_DAY_ORDER
        hub = add_group_position(hub, [feat.TAIL, feat.DAY], order, "Flight_Order", null_key=feat.TAIL)
        hub = add_sum_of_earlier(hub, [feat.TAIL, feat.DAY], order, "Delay_LastAircraft",
                                 "PreviousFlights_Delay", null_key=feat.TAIL)
        hub = hub.select("bucket", "flight_id", feat.TAIL, feat.DAY, "DepTime_order", "Delay_LastAircraft",
                         "Flight_Order", "PreviousFlights_Delay", "tmin", "tmax")
        counts = hub.groupBy("bucket", feat.DAY).agg(F.count("Flight_Order").alias("n"))
        _overwrite_partitions(hub, parts["sequence"], "bucket")
        _overwrite_partitions(hist, parts["temperatures"], "bucket")
        _overwrite_partitions(counts, parts["departures"], "bucket")
        seq.unpersist()
        rows.unpersist()

    return handle


def assemble_day_features(spark: SparkSession, parts: dict) -> DataFrame:
    """The aircraft-day feature table from its maintained components."""
    hub = spark.read.parquet(parts["sequence"])
    med = quantiles_from_counts(spark.read.parquet(parts["temperatures"]), ["col"], "value", "count", [0.5])
    med = med.groupBy().pivot("col", ["tmin", "tmax"]).agg(F.first("q")) \
        .select(F.col("tmin").alias("_mtmin"), F.col("tmax").alias("_mtmax"))
    # One row per day: a small, fixed domain, broadcast.
    days = spark.read.parquet(parts["departures"]).groupBy(feat.DAY).agg(
        F.sum("n").cast("long").alias("Daily_Departure_Count"))
    out = hub.join(F.broadcast(days), feat.DAY, "left").crossJoin(F.broadcast(med))
    out = out.withColumns({
        "DayOfWeek": weekday_from_monday(feat.DAY), "Month": F.month(feat.DAY),
        "TempDiff": F.coalesce("tmax", "_mtmax") - F.coalesce("tmin", "_mtmin")})
    return out.select(*feat.AIRCRAFT_DAY_COLUMNS)


def day_features_stream(spark: SparkSession, stream: DataFrame, weather: DataFrame, state_dir: str,
                        buckets: int = DEFAULT_BUCKETS, airports: list[str] | None = None):
    landed = os.path.join(state_dir, "landed")
    parts = {name: os.path.join(state_dir, name) for name in ("sequence", "temperatures", "departures")}
    handler = day_features_handler(spark, weather, landed, parts, buckets, airports or feat.HUB_AIRPORTS)
    query = _run(stream, handler, os.path.join(state_dir, "checkpoint"))
    return query, parts


def read_maintained(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """The maintained table in its declared column order (partition columns included)."""
    return spark.read.parquet(path).select(*columns)
