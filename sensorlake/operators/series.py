"""Neighbours in time within long series, split into bounded groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import floor_to

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
LEAST_TASKS = 200


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to many tasks, for grouping or sorting it by them.

    A gate leaves readings dealt by person, and Spark would group them as they lie: all
    readings of a busy person in one task. It would also merge small partitions into tasks
    whose hash tables and sorts need gigabytes; a number of tasks that is given stays.
    """
    tasks = max(int(df.sparkSession.conf.get(SHUFFLE_PARTITIONS)), LEAST_TASKS)
    return df.repartition(tasks, *keys)


def with_next(df: DataFrame, key: str, time: str, max_gap_ms: int, bucket_ms: int = 3_600_000) -> DataFrame:
    """``df`` with ``next``: all columns of the next row of the same ``key``, null if it is more than ``max_gap_ms`` later.

    ``df`` has one row per key and time. Rows are grouped by key and stretch of time; those
    at the start of a stretch are also lent to the one before. So a series is never sorted
    as a whole, however long it is.
    """
    width = max(bucket_ms, max_gap_ms + 1)
    start = floor_to(F.col(time), width)
    lent = F.when(F.col(time) - start <= max_gap_ms, start - width)
    rows = df.withColumn("_stretch", F.explode(F.array_compact(F.array(start, lent))))
    rows = dealt_by(rows, key, "_stretch")
    following = F.lead(F.struct(*df.columns)).over(Window.partitionBy(key, "_stretch").orderBy(time))
    near = F.when(following[time] - F.col(time) <= max_gap_ms, following)
    return rows.withColumn("next", near).where(F.col("_stretch") == start).drop("_stretch")


def on_grid(df: DataFrame, key: str, time: str, values: list[str], step_ms: int, max_gap_ms: int) -> DataFrame:
    """``(key, time, *values)`` at every multiple of ``step_ms`` at which the series have a value.

    ``df`` has one row per key and time. Between two rows at most ``max_gap_ms`` apart the
    values lie on a straight line; longer gaps stay empty.
    """
    at, then = F.col(time), F.col(f"next.{time}")
    first = at + F.pmod(-at, F.lit(step_ms))
    last = F.coalesce(then - 1, at)
    rows = with_next(df, key, time, max_gap_ms).where(first <= last).withColumn("_at", F.explode(F.sequence(first, last, F.lit(step_ms).cast("bigint"))))

    def value(name: str) -> Column:
        here, there = F.col(name), F.col(f"next.{name}")
        between = here + (there - here) * (F.col("_at") - at) / (then - at)
        return F.when(then.isNull() | (F.col("_at") == at), here).otherwise(F.greatest(F.least(here, there), F.least(F.greatest(here, there), between)))

    return rows.select(key, F.col("_at").alias(time), *[value(v).alias(v) for v in values])
