"""Data-quality rules of the flight feed.

Each rule counts the records that the delay jobs will drop, repair or
mis-sequence. All eight counts come from one aggregation over the
de-duplicated records; the airport list and the weather keys are small,
fixed-size dimensions joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delaycast.functions import DAYPART_ORDER
from delaycast.sources.weather import bounded_broadcast

RULES = ["repeated_record", "null_tail", "untidy_tail", "unknown_daypart", "unknown_airport",
         "missing_delay", "no_arrival_weather", "no_departure_weather"]


def _flag_membership(df: DataFrame, keys: DataFrame, left_cols: list[str], right_cols: list[str],
                     out: str) -> DataFrame:
    """``out`` is true when (left_cols) appears among ``keys`` (exact, NULL never matches).

    The key table (airport codes, weather airport-days) is counted before it
    is broadcast.
    """
    marked = keys.select(*[F.col(r).alias(f"_k{i}") for i, r in enumerate(right_cols)]).distinct() \
        .withColumn(out, F.lit(True))
    cond = None
    for i, c in enumerate(left_cols):
        term = F.col(c) == F.col(f"_k{i}")
        cond = term if cond is None else cond & term
    joined = df.join(bounded_broadcast(marked), cond, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(False))) \
        .drop(*[f"_k{i}" for i in range(len(right_cols))])


def validation_report(raw_flights: DataFrame, weather_raw: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per rule: ``rule``, ``failing``.

    ``raw_flights`` is the feed as delivered (text ``FlightDate``); the
    weather keys are compared to it as text, exactly as delivered.
    """
    cols = ["flight_id", "FlightDate", "Tail_Number", "DepTime_label", "Dep_Airport", "Arr_Airport",
            "Arr_Delay"]
    records = raw_flights.select(*cols).distinct()
    codes = airports.select("IATA_CODE")
    wkeys = weather_raw.select("airport_id", "time")
    df = _flag_membership(records, codes, ["Dep_Airport"], ["IATA_CODE"], "_dep_known")
    df = _flag_membership(df, codes, ["Arr_Airport"], ["IATA_CODE"], "_arr_known")
    df = _flag_membership(df, wkeys, ["Arr_Airport", "FlightDate"], ["airport_id", "time"], "_arr_w")
    df = _flag_membership(df, wkeys, ["Dep_Airport", "FlightDate"], ["airport_id", "time"], "_dep_w")
    tail = F.col("Tail_Number")
    label = F.col("DepTime_label")
    delay = F.col("Arr_Delay")

    def n(cond):
        return F.count_if(cond)

    counts = df.agg(
        F.count(F.lit(1)).alias("_records"),
        n(tail.isNull()).alias("null_tail"),
        n(tail.isNotNull() & (tail != F.upper(F.trim(tail)))).alias("untidy_tail"),
        n(label.isNull() | ~label.isin(list(DAYPART_ORDER))).alias("unknown_daypart"),
        n(~F.col("_dep_known") | ~F.col("_arr_known")).alias("unknown_airport"),
        n(delay.isNull() | F.isnan(delay)).alias("missing_delay"),
        n(~F.col("_arr_w")).alias("no_arrival_weather"),
        n(~F.col("_dep_w")).alias("no_departure_weather"),
    )
    delivered = raw_flights.agg(F.count(F.lit(1)).alias("_delivered"))
    row = counts.crossJoin(delivered).withColumn(
        "repeated_record", F.col("_delivered") - F.col("_records"))
    pairs = ", ".join(f"'{r}', `{r}`" for r in RULES)
    return row.selectExpr(f"stack({len(RULES)}, {pairs}) AS (rule, failing)")
