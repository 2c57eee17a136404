"""Row-for-row comparison of a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from delaycast.reference_sql import reference_sql


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for table in ("flights", "weather", "airports"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and getattr(v, "ndim", 0) or isinstance(v, list):
        return tuple(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        # -0.0 and 0.0 are the same value; engines differ in which they keep.
        return round(v, 6) + 0.0
    if hasattr(v, "isoformat"):
        return str(v)[:10] if not hasattr(v, "hour") or str(v).endswith("00:00:00") else str(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return bool(v)
    if isinstance(v, (int,)) or type(v).__name__.startswith("int"):
        return round(float(v), 6)
    if type(v).__name__.startswith("float"):
        return round(float(v), 6) + 0.0
    if isinstance(v, bool) or type(v).__name__ == "bool_":
        return bool(v)
    return v


def _sort_key(row):
    return tuple((x is None, f"{x:.3f}" if isinstance(x, float) else str(x)) for x in row)


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=_sort_key)


def same_row(a: tuple, b: tuple) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-7, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True


def assert_matches_sql(df, data_dir: str, name: str):
    expected = duckdb_result(data_dir, reference_sql(name))
    got = df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = rows_of(got, list(got.columns))
    e = rows_of(expected, list(expected.columns))
    assert len(g) == len(e), f"{name}: {len(g)} rows, expected {len(e)}"
    mismatches = [(a, b) for a, b in zip(g, e) if not same_row(a, b)]
    assert not mismatches, f"{name}: {len(mismatches)} rows differ, first {mismatches[:3]}"
