"""The raw flight feed: declared schema, typing and de-duplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delaycast.functions import nan_to_null

# Columns of the raw flight feed, in delivery order, with their declared types.
FLIGHT_SCHEMA = T.StructType([
    T.StructField("flight_id", T.LongType()),
    T.StructField("FlightDate", T.StringType()),
    T.StructField("Day_Of_Week", T.IntegerType()),
    T.StructField("Airline", T.StringType()),
    T.StructField("Tail_Number", T.StringType()),
    T.StructField("Dep_Airport", T.StringType()),
    T.StructField("Dep_CityName", T.StringType()),
    T.StructField("DepTime_label", T.StringType()),
    T.StructField("Dep_Delay", T.DoubleType()),
    T.StructField("Dep_Delay_Tag", T.IntegerType()),
    T.StructField("Dep_Delay_Type", T.StringType()),
    T.StructField("Arr_Airport", T.StringType()),
    T.StructField("Arr_CityName", T.StringType()),
    T.StructField("Arr_Delay", T.DoubleType()),
    T.StructField("Arr_Delay_Type", T.StringType()),
    T.StructField("Flight_Duration", T.DoubleType()),
    T.StructField("Distance_type", T.StringType()),
    T.StructField("Delay_Carrier", T.DoubleType()),
    T.StructField("Delay_Weather", T.DoubleType()),
    T.StructField("Delay_NAS", T.DoubleType()),
    T.StructField("Delay_Security", T.DoubleType()),
    T.StructField("Delay_LastAircraft", T.DoubleType()),
    T.StructField("Manufacturer", T.StringType()),
    T.StructField("Model", T.StringType()),
    T.StructField("Aircraft_age", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

KEY = "flight_id"

# Keys of re-delivered records are broadcast up to this number.
REPEATED_MAX_KEYS = 2_000_000


def read_raw_flights(spark: SparkSession, path: str) -> DataFrame:
    """The feed as delivered, under the declared schema (never inferred)."""
    return spark.read.schema(FLIGHT_SCHEMA).parquet(path)


def parse_day(text_col: str, key_col: str, what: str):
    """``yyyy-MM-dd`` text to a date; text that does not parse fails the job.

    The failure is raised inside the query (``raise_error``), so no extra
    pass over the data is needed, and its message names the record's key.
    """
    raw = F.col(text_col)
    # A cast is several times faster than a pattern; text that it gives back unchanged is in the pattern.
    cast = raw.try_cast("date")
    parsed = F.when(cast.cast("string") == raw, cast).otherwise(F.try_to_date(raw, "yyyy-MM-dd"))
    message = F.concat(
        F.lit(f"unparseable {what} '"), raw, F.lit(f"' for {key_col} "),
        F.coalesce(F.col(key_col).cast("string"), F.lit("NULL")),
    )
    return F.when(raw.isNull(), F.lit(None).cast("date")).otherwise(
        F.coalesce(parsed, F.raise_error(message).cast("date")))


def typed_flights(raw: DataFrame) -> DataFrame:
    """NaN to NULL in every double column and ``FlightDate`` parsed to a date.

    Text is not trimmed or case-folded and no row is dropped: later jobs
    count untidy rows rather than silently repairing them.
    """
    out = []
    for field in raw.schema.fields:
        name = field.name
        if name == "FlightDate":
            out.append(parse_day("FlightDate", KEY, "FlightDate").alias(name))
        elif isinstance(field.dataType, T.DoubleType):
            out.append(nan_to_null(name).alias(name))
        else:
            out.append(F.col(name))
    return raw.select(*out)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record.

    Re-delivered records are exact copies, so ``distinct`` over the columns
    in use is the same as keeping one row per ``flight_id``; it aggregates
    map-side first, so a large group of copies collapses before the shuffle.
    """
    return df.distinct()


def typed_distinct_flights(raw: DataFrame) -> DataFrame:
    """Typed flights, one row per record, where only re-delivered records move between tasks.

    The keys that come more than once are found first. Rows of other keys are
    distinct as they are. Too many such keys to broadcast take the plain way.
    """
    # A missing key shares its place with key 0: either way its rows are compared in full.
    place = F.coalesce(F.col(KEY), F.lit(0))
    repeated = raw.groupBy(place.alias("_repeated")).count().filter("count > 1").select("_repeated").persist()
    if repeated.count() > REPEATED_MAX_KEYS:
        return distinct_records(typed_flights(raw))
    again = place == F.col("_repeated")
    once = typed_flights(raw.join(F.broadcast(repeated), again, "left_anti"))
    # ``distinct`` turns -0.0 into 0.0, so rows that skip it are treated alike.
    doubles = [f.name for f in once.schema.fields if isinstance(f.dataType, T.DoubleType)]
    once = once.withColumns({c: F.when(F.col(c) == 0.0, F.lit(0.0)).otherwise(F.col(c)) for c in doubles})
    return once.unionByName(
        distinct_records(typed_flights(raw.join(F.broadcast(repeated), again, "left_semi"))))


def load_flights(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """Typed, de-duplicated flights, optionally narrowed to ``columns``.

    Narrowing before de-duplication keeps the shuffle to the columns a job
    needs (``flight_id`` is always kept so distinct rows stay distinct).
    """
    raw = read_raw_flights(spark, path)
    if columns is None:
        return typed_distinct_flights(raw)
    return distinct_records(typed_flights(raw).select(KEY, *[c for c in columns if c != KEY]))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a typed table as Parquet (overwriting the target folder)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
