"""Places of rows within groups of any size.

A ranking window sorts each group in one task, and one group may hold a large share of
the rows. Here all rows are sorted in ranges over all tasks; a group that spans several
ranges takes its counts of earlier ranges from a summary of one row per group and range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.workspace import saved

ROW_BITS = 33  # monotonically_increasing_id counts the rows of a partition in this many low bits


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "place", details: DataFrame | None = None
) -> DataFrame:
    """``df`` with ``name``: each row's place among the rows with the same ``keys``, from 0, by ``order``.

    Null keys are a group like any other. Rows that tie in ``order`` get different places.
    ``details`` may hold one row per group; its other columns are added to the group's
    rows (null where it has none) without bringing the group together.
    """
    spread = F.monotonically_increasing_id()  # parts rows that are equal in everything else
    ranged = df.repartitionByRange(*keys, *order, spread).sortWithinPartitions(*keys, *order)
    rows = saved(ranged.withColumn("_at", F.monotonically_increasing_id()), "in-order").withColumn(
        "_range", F.shiftright("_at", ROW_BITS)
    )
    runs = rows.groupBy(*keys, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    added = []
    if details is not None:
        added = [c for c in details.columns if c not in keys]
        runs = _join_null_safe(runs, details, keys, "left").select(*[runs[c] for c in runs.columns], *[details[c] for c in added])
    runs = runs.select(*[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)], F.col("_range").alias("_its_range"), "_first", "_before", *added)
    same = F.col("_range") == F.col("_its_range")
    for i, k in enumerate(keys):
        same &= rows[k].eqNullSafe(F.col(f"_key{i}"))
    place = F.col("_at") - F.col("_first") + F.col("_before")
    return rows.join(runs, same).select(*[rows[c] for c in df.columns], place.alias(name), *added)


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    same = F.lit(True)
    for k in keys:
        same &= left[k].eqNullSafe(right[k])
    return left.join(right, same, how)
