"""Daily airport weather: declared schema, de-duplication and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.functions import nan_to_null
from delaycast.sources.flights import parse_day

MEASUREMENTS = ["tavg", "tmin", "tmax", "prcp", "snow", "wdir", "wspd", "pres"]

# Columns of the weather table, in delivery order, with their declared types.
WEATHER_SCHEMA = T.StructType(
    [T.StructField("time", T.StringType())]
    + [T.StructField(m, T.DoubleType()) for m in MEASUREMENTS]
    + [T.StructField("airport_id", T.StringType())]
)

# A weather table is one row per airport and day; above this many rows the
# joins stop broadcasting it and fall back to a shuffled join.
BROADCAST_MAX_ROWS = 2_000_000


def read_raw_weather(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEATHER_SCHEMA).parquet(path)


def typed_weather(raw: DataFrame) -> DataFrame:
    """NaN to NULL, exact repeats once, and ``FlightDate`` parsed from ``time``."""
    cols = [F.col("time")] + [nan_to_null(m).alias(m) for m in MEASUREMENTS] + [F.col("airport_id")]
    df = raw.select(*cols).distinct()
    return df.withColumn("FlightDate", parse_day("time", "airport_id", "time"))


def key_conflicts(raw: DataFrame) -> DataFrame:
    """Airport-days with two or more distinct versions (NULL equals NULL).

    Columns: airport_id, FlightDate, versions.
    """
    versions = typed_weather(raw)
    return (versions.groupBy("airport_id", "time")
            .agg(F.count(F.lit(1)).alias("versions"), F.first("FlightDate").alias("FlightDate"))
            .filter(F.col("versions") > 1)
            .select("airport_id", "FlightDate", "versions"))


def clean_weather(raw: DataFrame) -> DataFrame:
    """One row per airport and day; an airport-day with conflicting rows fails the job.

    The check is part of the plan (``raise_error``), naming the key, because
    weather joins must not multiply flights.
    """
    df = typed_weather(raw)
    n = F.count(F.lit(1)).over(Window.partitionBy("airport_id", "time"))
    message = F.concat(F.lit("conflicting weather rows for airport_id "),
                       F.coalesce(F.col("airport_id"), F.lit("NULL")), F.lit(" on "), F.col("time"))
    # A filter is never pruned away, so the check always runs.
    checked = df.withColumn("_versions", n)
    ok = F.when(F.col("_versions") > 1, F.raise_error(message).cast("boolean")).otherwise(F.lit(True))
    return checked.filter(ok).drop("_versions")


def load_weather(spark: SparkSession, path: str) -> DataFrame:
    """Clean weather: time, the eight measurements, airport_id, FlightDate."""
    return clean_weather(read_raw_weather(spark, path))


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast a dimension only after counting it.

    The table is cached first, so the count and the later join read it once.
    Above ``max_rows`` it is returned as is and Spark plans a shuffled join.
    """
    df = df.persist()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df
