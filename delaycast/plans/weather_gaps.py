"""Fills gaps in the daily weather from the nearest airport that reported that day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delaycast.sources.weather import MEASUREMENTS


def _distance(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine of the angle between two places: it grows with their great-circle distance."""
    half = lambda a, b: F.pow(F.sin(F.radians(F.abs(a - b)) / 2), F.lit(2))
    return half(lat1, lat2) + F.cos(F.radians(F.least(lat1, lat2))) * F.cos(F.radians(F.greatest(lat1, lat2))) * half(lon1, lon2)


def fill_from_nearest(weather: DataFrame, airports: DataFrame) -> DataFrame:
    """One row per listed airport and day with weather anywhere, and each row of an unlisted airport.

    Every measurement is filled on its own, with a value reported that day; ``filled``
    names those taken from elsewhere. Airports without finite coordinates, and unlisted
    ones, neither give nor take. Only missing values meet the day's reported ones, at most
    one per airport, and partial aggregation keeps the nearest.
    """
    places = airports.filter(F.col("IATA_CODE").isNotNull()).groupBy(F.col("IATA_CODE").alias("airport_id")).agg(
        F.min(F.struct("LATITUDE", "LONGITUDE")).alias("at"))
    days = weather.filter(F.col("FlightDate").isNotNull()).select("FlightDate").distinct()
    grid = places.select("airport_id").crossJoin(F.broadcast(days))  # the rows to return, not candidates
    rows = grid.join(weather.select("airport_id", "FlightDate", *MEASUREMENTS), ["airport_id", "FlightDate"], "full")

    finite = (F.abs(F.col("at.LATITUDE")) < float("inf")) & (F.abs(F.col("at.LONGITUDE")) < float("inf"))
    cells = rows.join(places.filter(finite), "airport_id").unpivot(["airport_id", "FlightDate", "at"], MEASUREMENTS, "name", "value")
    given = cells.filter("value is not null").select("FlightDate", "name", "value", F.col("airport_id").alias("giver"), F.col("at").alias("there"))
    distance = _distance(F.col("at.LATITUDE"), F.col("at.LONGITUDE"), F.col("there.LATITUDE"), F.col("there.LONGITUDE"))
    nearest = cells.filter("value is null").drop("value").join(given, ["FlightDate", "name"]).groupBy("airport_id", "FlightDate", "name").agg(
        F.min_by("value", F.struct(distance, "giver")).alias("value"))
    found = nearest.groupBy("airport_id", "FlightDate").agg(*[F.max(F.when(F.col("name") == m, F.col("value"))).alias(f"{m}_near") for m in MEASUREMENTS])
    return rows.join(found, ["airport_id", "FlightDate"], "left").select(
        "airport_id", "FlightDate", *[F.coalesce(m, f"{m}_near").alias(m) for m in MEASUREMENTS],
        F.array_compact(F.array(*[F.when(F.col(f"{m}_near").isNotNull(), F.lit(m)) for m in MEASUREMENTS])).alias("filled"))
