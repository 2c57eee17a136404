"""The airport list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns of the airport list with their declared types.
AIRPORT_SCHEMA = T.StructType([
    T.StructField("IATA_CODE", T.StringType()),
    T.StructField("AIRPORT", T.StringType()),
    T.StructField("CITY", T.StringType()),
    T.StructField("STATE", T.StringType()),
    T.StructField("COUNTRY", T.StringType()),
    T.StructField("LATITUDE", T.DoubleType()),
    T.StructField("LONGITUDE", T.DoubleType()),
])


def load_airports(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(AIRPORT_SCHEMA).parquet(path)
