"""Dimension joins: attach a daily dimension to fact rows in one or more roles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_daily_dimension(facts: DataFrame, dimension: DataFrame, fact_key: str, fact_day: str,
                         dim_key: str, dim_day: str, columns: list[str], suffix: str = "") -> DataFrame:
    """Left-join ``dimension`` on (fact_key = dim_key, fact_day = dim_day).

    ``columns`` of the dimension are attached with ``suffix``; a fact row with
    no match, or a NULL key, gets NULL in all of them. The dimension must be
    unique on its key (see ``sources.weather.clean_weather``), so no fact row
    is multiplied. Pass a dimension wrapped by ``bounded_broadcast`` to plan a
    broadcast hash join that keeps the facts' partitioning.
    """
    renamed = dimension.select(
        F.col(dim_key).alias("_dim_key"), F.col(dim_day).alias("_dim_day"),
        *[F.col(c).alias(c + suffix) for c in columns])
    cond = (F.col(fact_key) == F.col("_dim_key")) & (F.col(fact_day) == F.col("_dim_day"))
    return facts.join(renamed, cond, "left").drop("_dim_key", "_dim_day")
