"""Per-entity sequence operators (previous value, position, running sums).

An entity's sequence is its rows ordered by a day column and then by
within-day order columns (ascending, NULLs last) that end in a unique
tie-breaker. Windows are partitioned by (entity, day), never by the entity
alone, so one very busy entity is spread over as many tasks as it has days.
What crosses a day boundary (the last value of the previous day, the number
of rows on earlier days) comes from a per-(entity, day) summary built with a
partial aggregation - one row per entity-day, far smaller than the rows -
and joined back on (entity, day).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in cols]


def _last_key(cols: list[str]) -> list[Column]:
    """Struct fields whose maximum is the last row in ``cols`` order (NULLs last)."""
    key = []
    for c in cols:
        key += [F.col(c).isNull(), F.col(c)]
    return key


def add_sequence_columns(df: DataFrame, entity: str, day: str, order: list[str],
                         value: str | None = None, previous_col: str | None = None,
                         position_col: str | None = None) -> DataFrame:
    """Add the previous row's ``value`` and/or the 1-based position in the entity's sequence.

    ``previous_col``: ``value`` of the previous row of the same entity across
    days; NULL for the first row, a NULL value, or a NULL entity.
    ``position_col``: 1-based position over all the entity's days; NULL for a
    NULL entity. Both are exact whatever the partitioning.
    """
    w = Window.partitionBy(entity, day).orderBy(*ascending_nulls_last(order))
    cols = {"_seq_pos": F.row_number().over(w)}
    if previous_col:
        cols["_seq_prev"] = F.lag(F.col(value)).over(w)
    staged = df.withColumns(cols)

    # One row per (entity, day): its row count and the value of its last row.
    aggs = [F.count(F.lit(1)).alias("_seq_n")]
    if previous_col:
        last = F.max(F.struct(*_last_key(order), F.col(value).alias("_v")))
        aggs.append(last.getField("_v").alias("_seq_last"))
    days = df.filter(F.col(entity).isNotNull()).groupBy(entity, day).agg(*aggs)
    by_entity = Window.partitionBy(entity).orderBy(day)
    carried = {}
    if previous_col:
        carried["_seq_prev_day_last"] = F.lag("_seq_last").over(by_entity)
    if position_col:
        carried["_seq_rows_before"] = F.coalesce(
            F.sum("_seq_n").over(by_entity.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    days = days.withColumns(carried).select(entity, day, *carried.keys())

    joined = staged.join(days, [entity, day], "left")
    out = {}
    if previous_col:
        out[previous_col] = F.when(
            F.col(entity).isNotNull(),
            F.when(F.col("_seq_pos") == 1, F.col("_seq_prev_day_last")).otherwise(F.col("_seq_prev")))
    if position_col:
        out[position_col] = F.when(
            F.col(entity).isNotNull(),
            (F.col("_seq_rows_before") + F.col("_seq_pos")).cast("int"))
    drop = ["_seq_pos", "_seq_prev", "_seq_prev_day_last", "_seq_rows_before"]
    return joined.withColumns(out).drop(*[c for c in drop if c in joined.columns])


def add_group_position(df: DataFrame, group: list[str], order: list[str], out: str,
                       null_key: str | None = None) -> DataFrame:
    """1-based position of each row within its group; NULL where ``null_key`` is NULL."""
    pos = F.row_number().over(Window.partitionBy(*group).orderBy(*ascending_nulls_last(order)))
    if null_key:
        pos = F.when(F.col(null_key).isNotNull(), pos)
    return df.withColumn(out, pos.cast("long"))


def add_sum_of_earlier(df: DataFrame, group: list[str], order: list[str], value: str, out: str,
                       null_key: str | None = None) -> DataFrame:
    """Sum of ``value`` over the strictly earlier rows of the group, row by row.

    A ROWS frame, so rows that tie in the order columns still count one at a
    time. 0 for the first row, and where ``null_key`` is NULL.
    """
    frame = (Window.partitionBy(*group).orderBy(*ascending_nulls_last(order))
             .rowsBetween(Window.unboundedPreceding, -1))
    total = F.coalesce(F.sum(value).over(frame), F.lit(0.0))
    if null_key:
        total = F.when(F.col(null_key).isNotNull(), total).otherwise(F.lit(0.0))
    return df.withColumn(out, total.cast("double"))


def add_group_count(df: DataFrame, group: list[str], counted: str, out: str,
                    small_domain: bool = False, source: DataFrame | None = None) -> DataFrame:
    """Count of non-NULL ``counted`` per group, on every row of the group.

    Counted with ``groupBy`` (partial counts before the shuffle) and joined
    back, rather than a window that would move every row to its group's task.
    ``small_domain``: the group key has a small fixed domain (calendar days,
    airports), so the counts are broadcast and the rows are not reshuffled.
    ``source``: rows to count instead of ``df``, when they are cheaper to compute.
    Groups with a NULL key get a NULL count.
    """
    counts = (source or df).groupBy(*group).agg(F.count(counted).alias(out))
    if small_domain:
        counts = F.broadcast(counts)
    return df.join(counts, group, "left")
