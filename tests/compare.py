"""Order-free comparison of result rows from Spark and DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
import numpy as np

LANDING = ["customer_landing", "accelerometer_landing", "step_trainer_landing", "landing_lines"]


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (float, np.floating)):
        return float(f"{float(v):.{digits}g}")
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, bool):
        return v
    return v


def duck_rows(folder: str, sql: str):
    """Column names and ``(row..., count)`` tuples of ``sql`` over the landing tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDING:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    counted = con.execute(f"SELECT *, count(*) AS _copies FROM ({sql}) GROUP BY ALL").fetchall()
    return cols, counted


def _expand(rows, digits):
    out = Counter()
    for r in rows:
        out[tuple(_norm(v, digits) for v in r[:-1])] += r[-1]
    return out


def assert_same(spark_df, folder: str, sql: str, digits: int = 9):
    """Same multiset of rows; rows are counted per distinct value on each engine first."""
    from pyspark.sql import functions as F

    cols, expected = duck_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    counted = spark_df.groupBy(*spark_df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    got = _expand([tuple(r) for r in counted.collect()], digits)
    want = _expand(expected, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"rows differ: missing {missing} extra {extra}")
