"""Per-aircraft sequence features of the flight feed.

Rules shared by every job here:

* flights are typed and de-duplicated (one row per ``flight_id``, NaN as NULL);
* an aircraft's sequence is its flights (``Tail_Number`` as exact text, NULL
  meaning no aircraft) ordered by ``FlightDate``, daypart order with NULLs
  last, then ``flight_id``;
* ``Delay_LastAircraft`` is the previous flight's *unclipped* ``Arr_Delay``
  across days and airports, 0 when there is none, it is NULL, or the flight has
  no aircraft; the clip of the target to [0, 60] comes after the lag;
* the lag and the temperature medians see every airport, while the
  within-day numbering, earlier-delay sums and departure counts see only the
  kept departure airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delaycast.functions import clip, daypart_order, weekday_from_monday
from delaycast.operators.enrich import join_daily_dimension
from delaycast.operators.quantiles import exact_quantiles, quantiles_from_counts
from delaycast.operators.sequence import (
    add_group_count,
    add_group_position,
    add_sequence_columns,
    add_sum_of_earlier,
    ascending_nulls_last,
)
from delaycast.operators.stats import long_values
from delaycast.sources.weather import MEASUREMENTS

TAIL = "Tail_Number"
DAY = "FlightDate"
TARGET_RANGE = (0.0, 60.0)
HUB_AIRPORTS = ["ATL"]
WEATHER_COLUMNS = ["time"] + MEASUREMENTS + ["airport_id"]


# Order of an aircraft's flights inside one day (ascending, NULLs last).
WITHIN_DAY_ORDER = ["DepTime_order", "flight_id"]


def with_daypart_order(flights: DataFrame) -> DataFrame:
    return flights.withColumn("DepTime_order", daypart_order("DepTime_label"))


def with_previous_delay(flights: DataFrame) -> DataFrame:
    """Add ``DepTime_order`` and ``Delay_LastAircraft`` (the input column is replaced)."""
    df = with_daypart_order(flights)
    if "Delay_LastAircraft" in df.columns:
        df = df.drop("Delay_LastAircraft")
    df = add_sequence_columns(df, TAIL, DAY, WITHIN_DAY_ORDER, value="Arr_Delay",
                              previous_col="_prev_delay")
    return df.withColumn("Delay_LastAircraft", F.coalesce(F.col("_prev_delay"), F.lit(0.0))) \
        .drop("_prev_delay")


def incoming_flight_mismatch(flights: DataFrame) -> DataFrame:
    """Flights whose aircraft last landed at another airport than they leave from.

    The whole previous flight is carried along the aircraft's sequence, so one with an
    unknown airport is never skipped; it only leaves nothing to compare.
    """
    df = with_daypart_order(flights).withColumn("_own", F.struct("flight_id", DAY, "Arr_Airport", "Arr_Delay"))
    df = add_sequence_columns(df, TAIL, DAY, WITHIN_DAY_ORDER, value="_own", previous_col="_previous")
    return df.filter(F.col("_previous.Arr_Airport") != F.col("Dep_Airport")).select(
        "flight_id", TAIL, DAY, "Dep_Airport", F.col("_previous.flight_id").alias("previous_flight_id"),
        F.col(f"_previous.{DAY}").alias(f"previous_{DAY}"), F.col("_previous.Arr_Airport").alias("previous_Arr_Airport"),
        F.coalesce("_previous.Arr_Delay", F.lit(0.0)).alias("Delay_LastAircraft"))


def delay_chains(flights: DataFrame, late_from: float = 15.0) -> DataFrame:
    """Runs of consecutive late flights in an aircraft's day: where each starts and how much delay follows.

    A flight is late from ``late_from`` minutes on; any other flight, also one with an
    unknown delay, ends a run. Flights of an unknown aircraft are in none.
    """
    order = Window.partitionBy(TAIL, DAY).orderBy(*ascending_nulls_last(WITHIN_DAY_ORDER))
    late = F.coalesce(F.col("Arr_Delay") >= late_from, F.lit(False))
    df = with_daypart_order(flights).filter(F.col(TAIL).isNotNull()).withColumn("_late", late)
    df = df.withColumns({
        "_place": F.row_number().over(order),
        # All flights of a run have the same number of flights in time before them.
        "_run": F.count(F.when(~F.col("_late"), 1)).over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "_follows": F.coalesce(F.lag("_late").over(order), F.lit(False)),
    }).filter("_late")
    runs = df.groupBy(TAIL, DAY, "_run").agg(
        F.min_by(F.struct("flight_id", "Dep_Airport", "Arr_Delay"), "_place").alias("first"),
        F.max_by("flight_id", "_place").alias("last_flight_id"), F.count("*").alias("flights"),
        F.sum(F.when(F.col("_follows"), F.col("Arr_Delay")).otherwise(0.0)).alias("later_delay"))
    return runs.select(F.col("first.flight_id").alias("first_flight_id"), TAIL, DAY, "first.Dep_Airport",
                       F.col("first.Arr_Delay").alias("first_delay"), "last_flight_id", "flights", "later_delay")


def clip_target(df: DataFrame, col: str = "Arr_Delay") -> DataFrame:
    return df.withColumn(col, clip(col, *TARGET_RANGE))


def previous_aircraft_delay(flights: DataFrame) -> DataFrame:
    """Per flight: DepTime_order, clipped Arr_Delay and the incoming aircraft delay."""
    df = clip_target(with_previous_delay(flights))
    return df.select("flight_id", TAIL, DAY, "DepTime_order", "Arr_Delay", "Delay_LastAircraft")


def join_weather_roles(flights: DataFrame, weather: DataFrame,
                       roles: dict[str, str] | None = None,
                       columns: list[str] | None = None) -> DataFrame:
    """Attach the day's weather per airport role (arrival unsuffixed, departure ``_dep``)."""
    roles = roles if roles is not None else {"Arr_Airport": "", "Dep_Airport": "_dep"}
    columns = columns or WEATHER_COLUMNS
    out = flights
    for airport_col, suffix in roles.items():
        out = join_daily_dimension(out, weather, airport_col, DAY, "airport_id", "FlightDate",
                                   columns, suffix)
    return out


def column_medians_row(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row with the exact (interpolated) median of each column, NULLs skipped.

    A column with no value gives NULL. Computed with ``exact_quantiles``, so
    no column is gathered into one task.
    """
    values = long_values(df, cols)
    med = exact_quantiles(values, ["col"], "value", [0.5])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "col string")
    full = names.join(F.broadcast(med), "col", "left")
    return full.groupBy().pivot("col", cols).agg(F.first("q")).select(
        *[F.col(f"`{c}`").alias(f"_median_{c}") for c in cols])


def weather_medians_row(flights: DataFrame, weather: DataFrame, roles: dict[str, str],
                        columns: list[str]) -> DataFrame:
    """One row with the exact median of each weather column over flights, per role.

    A flight's weather value is its airport-day's value, so the median over
    flights is a median over airport-days weighted by their flight counts.
    The flights are reduced to one count per (airport, day) with a partial
    aggregation - never more rows than the weather table has keys, plus the
    unmatched ones - and the rest works on that small table. Columns are
    named ``_median_<column><suffix>``; a column with no value gives NULL.
    """
    parts = []
    for airport_col, suffix in roles.items():
        counts = flights.groupBy(airport_col, DAY).agg(F.count(F.lit(1)).alias("_flights"))
        dim = weather.select(F.col("airport_id").alias("_a"), F.col("FlightDate").alias("_d"),
                             *[F.col(c).cast("double").alias(c + suffix) for c in columns])
        joined = counts.join(dim, (F.col(airport_col) == F.col("_a")) & (F.col(DAY) == F.col("_d")))
        names = [c + suffix for c in columns]
        parts.append(joined.select("_flights", *names).unpivot(["_flights"], names, "col", "value")
                     .filter(F.col("value").isNotNull()))
    hist = parts[0]
    for extra in parts[1:]:
        hist = hist.unionByName(extra)
    med = quantiles_from_counts(hist, ["col"], "value", "_flights", [0.5])
    wanted = [c + suffix for suffix in roles.values() for c in columns]
    return med.groupBy().pivot("col", wanted).agg(F.first("q")).select(
        *[F.col(f"`{c}`").alias(f"_median_{c}") for c in wanted])


def fill_with_medians(df: DataFrame, cols: list[str], medians: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of ``cols`` with each column's median over all rows of ``df``.

    The medians are one row, joined to every row with a broadcast nested
    loop join that keeps the rows' partitioning. A column with no value
    stays NULL.
    """
    medians = medians if medians is not None else column_medians_row(df, cols)
    joined = df.crossJoin(F.broadcast(medians))
    filled = {c: F.coalesce(F.col(c).cast("double"), F.col(f"_median_{c}")) for c in cols}
    return joined.withColumns(filled).drop(*[f"_median_{c}" for c in cols])


def hub_day_features(flights: DataFrame, weather: DataFrame, airports: list[str] | None = None,
                     keep: list[str] | None = None) -> DataFrame:
    """Aircraft-day features of departures from ``airports`` (default ATL).

    Steps, in this order: incoming delay over all flights; arrival weather;
    tmin/tmax medians over all flights; keep the departure airports; order in
    the aircraft's day; earlier incoming delays that day; departures counted
    per day; calendar parts and the destination's temperature range.
    """
    airports = airports or HUB_AIRPORTS
    arrival = {"Arr_Airport": ""}
    # Medians over all flights come from flight counts per airport-day, so
    # this branch skips the sequence work and keeps no per-flight rows.
    medians = weather_medians_row(flights, weather, arrival, ["tmin", "tmax"])
    df = with_previous_delay(flights)
    df = join_weather_roles(df, weather, arrival, ["tmin", "tmax"])
    df = fill_with_medians(df, ["tmin", "tmax"], medians)
    df = add_day_features(df.filter(F.col("Dep_Airport").isin(airports)), flights, airports)
    keep = keep or AIRCRAFT_DAY_COLUMNS
    return df.select(*keep)


def add_day_features(df: DataFrame, flights: DataFrame, airports: list[str]) -> DataFrame:
    """Order and earlier delays in the aircraft's day, departures of the day, calendar parts, temperature range.

    ``df`` holds the departures of ``airports`` with their incoming delay and the
    filled arrival temperatures; ``flights`` are all flights, of which departures are counted.
    """
    df = add_group_position(df, [TAIL, DAY], WITHIN_DAY_ORDER, "Flight_Order", null_key=TAIL)
    df = add_sum_of_earlier(df, [TAIL, DAY], WITHIN_DAY_ORDER, "Delay_LastAircraft",
                            "PreviousFlights_Delay", null_key=TAIL)
    # One count per calendar day: a small, fixed domain, so it is broadcast.
    # Flights with a known aircraft are those with an order, so the raw departures are counted.
    departures = flights.filter(F.col("Dep_Airport").isin(airports))
    df = add_group_count(df, [DAY], TAIL, "Daily_Departure_Count", small_domain=True, source=departures)
    return df.withColumns({
        "DayOfWeek": weekday_from_monday(DAY),
        "Month": F.month(DAY),
        "TempDiff": F.col("tmax") - F.col("tmin"),
    })


AIRCRAFT_DAY_COLUMNS = ["flight_id", TAIL, DAY, "DepTime_order", "Delay_LastAircraft", "Flight_Order",
                        "PreviousFlights_Delay", "Daily_Departure_Count", "DayOfWeek", "Month",
                        "TempDiff"]
SLICE_COLUMNS = ["flight_id", TAIL, DAY, "Delay_LastAircraft", "Flight_Order",
                 "PreviousFlights_Delay", "TempDiff"]
FEATURE_INPUT_COLUMNS = ["FlightDate", TAIL, "DepTime_label", "Dep_Airport", "Arr_Airport", "Arr_Delay"]


def flight_order(flights: DataFrame, airports: list[str] | None = None) -> DataFrame:
    """Number each departure from ``airports`` within its aircraft's day."""
    df = with_daypart_order(flights).filter(F.col("Dep_Airport").isin(airports or HUB_AIRPORTS))
    df = add_group_position(df, [TAIL, DAY], WITHIN_DAY_ORDER, "Flight_Order", null_key=TAIL)
    return df


def previous_flights_delay(flights: DataFrame, airports: list[str] | None = None) -> DataFrame:
    """Incoming delays accumulated earlier in the aircraft's day, per kept departure."""
    df = with_previous_delay(flights).filter(F.col("Dep_Airport").isin(airports or HUB_AIRPORTS))
    df = add_sum_of_earlier(df, [TAIL, DAY], WITHIN_DAY_ORDER, "Delay_LastAircraft",
                            "PreviousFlights_Delay", null_key=TAIL)
    return df.select("flight_id", "PreviousFlights_Delay")


def daily_departure_count(flights: DataFrame) -> DataFrame:
    """Departures with a known aircraft per (FlightDate, Dep_Airport)."""
    return (flights.filter(F.col("Dep_Airport").isNotNull())
            .groupBy(DAY, "Dep_Airport")
            .agg(F.count(TAIL).alias("Daily_Departure_Count")))


def aircraft_history(flights: DataFrame, tail: str) -> DataFrame:
    """All flights of one aircraft in sequence, with incoming delay and clipped target.

    The lag is computed over every aircraft first (the feed is not filtered
    before it), then the aircraft is selected. Raises ``LookupError`` when the
    aircraft has no flight.
    """
    df = previous_aircraft_delay(flights).filter(F.col(TAIL) == F.lit(tail))
    if df.isEmpty():
        raise LookupError(f"aircraft {tail!r} has no flights")
    df = add_sequence_columns(df, TAIL, DAY, WITHIN_DAY_ORDER, position_col="seq")
    return df.select("seq", "flight_id", DAY, "DepTime_order", "Arr_Delay", "Delay_LastAircraft")


def busiest_aircraft(flights: DataFrame) -> str | None:
    """The aircraft with the most flights (ties: smallest text); a default example."""
    row = (flights.filter(F.col(TAIL).isNotNull()).groupBy(TAIL).count()
           .orderBy(F.desc("count"), F.asc(TAIL)).limit(1).collect())
    return row[0][TAIL] if row else None


# Columns that leak the target (departure delay, delay causes, delay bands) or
# carry no signal once airports are coded (place names and coordinates).
LEAK_COLUMNS = ["Dep_Delay_Tag", "Dep_Delay", "Dep_Delay_Type", "Arr_Delay_Type", "STATE",
                "Dep_CityName", "AIRPORT", "CITY", "Arr_CityName", "LATITUDE", "LONGITUDE",
                "Delay_NAS", "Delay_Security", "Delay_Weather", "Delay_Carrier"]


def drop_columns_exact(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop the listed columns that exist, matching names exactly (case counts).

    Names are matched in Python and the rest selected by position-safe
    references, because Spark's ``drop`` resolves names case-insensitively.
    """
    dropped = set(names)
    return df.select(*[df[f"`{c}`"] for c in df.columns if c not in dropped])


def weather_both_roles(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Arrival weather (unsuffixed) and departure weather (``_dep``) per flight."""
    return join_weather_roles(flights, weather)


WEATHER_ROLE_COLUMNS = WEATHER_COLUMNS + [c + "_dep" for c in WEATHER_COLUMNS]
IMPUTED_COLUMNS = ["Arr_Delay"] + MEASUREMENTS + [m + "_dep" for m in MEASUREMENTS]


def impute_joined(flights: DataFrame, weather: DataFrame) -> DataFrame:
    """Weather at both ends, then the clipped target and 16 measurements median-filled.

    Medians are over all joined flights, so weather counts once per flight.
    """
    flights = clip_target(flights)
    joined = weather_both_roles(flights, weather)
    medians = weather_medians_row(flights, weather, {"Arr_Airport": "", "Dep_Airport": "_dep"},
                                  MEASUREMENTS).crossJoin(column_medians_row(flights, ["Arr_Delay"]))
    return fill_with_medians(joined, IMPUTED_COLUMNS, medians)


def daypart_delay_baseline(flights: DataFrame) -> DataFrame:
    """Mean clipped delay per daypart order and the mean absolute error of predicting it.

    Two passes: group means, then absolute deviations from them. The means
    have at most five rows (four dayparts and NULL) and are broadcast.
    """
    df = clip_target(with_daypart_order(flights).filter(F.col("Arr_Delay").isNotNull()))
    means = df.groupBy("DepTime_order").agg(F.count(F.lit(1)).alias("n"),
                                            F.avg("Arr_Delay").alias("mean_delay"))
    m = means.select(F.col("DepTime_order").alias("_o"), F.col("mean_delay").alias("_m"))
    dev = df.join(F.broadcast(m), df["DepTime_order"].eqNullSafe(m["_o"]), "inner") \
        .groupBy("DepTime_order").agg(F.avg(F.abs(F.col("Arr_Delay") - F.col("_m"))).alias("mae"))
    return means.join(dev, means["DepTime_order"].eqNullSafe(dev["DepTime_order"]), "inner") \
        .select(means["DepTime_order"], "n", "mean_delay", "mae")
