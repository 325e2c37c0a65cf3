"""Zone audits: row counts, null counts and parent-key reconciliation.

Each audit is a single aggregate pass per table (partial aggregation on the map
side), combined with ``unionByName``; nothing is collected on the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_counts(tables: Iterable[tuple[str, str, DataFrame]]) -> DataFrame:
    """``(zone, table_name, n_rows)`` for each ``(zone, name, df)``."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(zone).alias("zone"), F.lit(name).alias("table_name"), "n_rows"
        )
        for zone, name, df in tables
    ]
    return _union(parts)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """``(table_name, column_name, n_rows, n_null)`` for every column of ``df``.

    NaN and empty strings are values, not nulls.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [
        F.count_if(df[c].isNull()).alias(f"n_null_{i}") for i, c in enumerate(df.columns)
    ]
    return _row_per_column(df.agg(*aggs), df.columns, table_name)


def pair_null_counts(left: DataFrame, right: DataFrame, left_time: str, right_time: str, drop: str, table_name: str) -> DataFrame:
    """:func:`null_counts` of the pairs of ``left`` and ``right`` at equal times, without the column ``drop``.

    Both sides are counted per time first, so the pairs are never built.
    """
    columns = [*left.columns, *(c for c in right.columns if c != drop)]

    def per_time(df: DataFrame, time: str, n: str) -> DataFrame:
        nulls = [F.count_if(df[c].isNull()).alias(f"_null_{c}") for c in df.columns if c != drop]
        return df.where(df[time].isNotNull()).groupBy(df[time].alias("_time")).agg(F.count(F.lit(1)).alias(n), *nulls)

    pairs = per_time(left, left_time, "_n_left").join(per_time(right, right_time, "_n_right"), "_time")
    partners = {c: "_n_right" if c in left.columns else "_n_left" for c in columns}
    sums = [F.coalesce(F.sum(F.col("_n_left") * F.col("_n_right")), F.lit(0)).cast("bigint").alias("n_rows")] + [
        F.coalesce(F.sum(F.col(f"_null_{c}") * F.col(partners[c])), F.lit(0)).cast("bigint").alias(f"n_null_{i}")
        for i, c in enumerate(columns)
    ]
    return _row_per_column(pairs.agg(*sums), columns, table_name)


def _row_per_column(wide: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', n_null_{i}" for i, c in enumerate(columns))
    return wide.selectExpr(
        f"'{table_name}' AS table_name", "n_rows", f"stack({len(columns)}, {pairs}) AS (column_name, n_null)"
    ).select("table_name", "column_name", "n_rows", F.col("n_null").cast("bigint").alias("n_null"))


def reconcile(
    child: DataFrame, child_key: str, parent: DataFrame, parent_key: str, check_name: str, weight: str | None = None
) -> DataFrame:
    """``(check_name, n_rows, n_orphans)``: child rows whose key is null or has no parent.

    The child is first counted per key (combined map-side), so a key holding a
    large share of the rows costs one row in the join; the parent side is its
    distinct non-null keys, so the left outer join never multiplies. A child row
    stands for as many rows as its column ``weight`` says, if one is named.
    """
    per_key = child.groupBy(child[child_key].alias("_child_key")).agg(
        (F.sum(weight) if weight else F.count(F.lit(1))).alias("_n")
    )
    keys = (
        parent.select(parent[parent_key].alias("_parent_key"))
        .where(F.col("_parent_key").isNotNull())
        .dropDuplicates()
    )
    joined = per_key.join(keys, F.col("_child_key") == F.col("_parent_key"), "left_outer")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_parent_key").isNull(), F.col("_n"))), F.lit(0))
        .cast("bigint")
        .alias("n_orphans"),
    ).select(F.lit(check_name).alias("check_name"), "n_rows", "n_orphans")


def assert_no_nulls(df: DataFrame, column: str, table_name: str) -> None:
    """Raise if ``column`` holds a null (one aggregate job)."""
    n = df.agg(F.count_if(df[column].isNull()).alias("n")).first()["n"]
    if n:
        raise ValueError(f"{table_name}.{column} has {n} null values")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
