"""Equi-joins used to gate and align the zone tables.

No join here forces a physical strategy. Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (and AQE revises
that choice with runtime sizes); otherwise it shuffles both sides on the keys,
and AQE splits a skewed partition where both sides come straight from a shuffle on
the keys. Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import floor_to

COPIES_AT_ONCE = 100_000


def _condition(lk: Sequence[str], rk: Sequence[str], la: str = "_l", ra: str = "_r") -> Column:
    if len(lk) != len(rk) or not lk:
        raise ValueError("join needs the same, non-zero number of keys on each side")
    cond = None
    for a, b in zip(lk, rk):
        term = F.col(f"{la}.`{a}`") == F.col(f"{ra}.`{b}`")
        cond = term if cond is None else cond & term
    return cond


def _cols(alias: str, columns: Sequence[str]) -> list[Column]:
    return [F.col(f"{alias}.`{c}`").alias(c) for c in columns]


def join_inner(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    suffix: str = "_right",
) -> DataFrame:
    """Inner equi-join keeping both sides' columns; duplicate keys multiply rows.

    Right-hand columns whose names clash with a left-hand column (ignoring case,
    as Spark resolves names) get ``suffix`` appended.
    """
    taken = {c.lower() for c in left.columns}
    joined = left.alias("_l").join(right.alias("_r"), _condition(left_keys, right_keys), "inner")
    right_cols = [
        F.col(f"_r.`{c}`").alias(c + suffix if c.lower() in taken else c) for c in right.columns
    ]
    return joined.select(*_cols("_l", left.columns), *right_cols)


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The distinct ``keys`` of ``df``, for a join on them.

    Grouping by a hash as well leaves the result partitioned otherwise than the join
    needs, so Spark shuffles the few keys once more. Without that shuffle next to the
    join it would not split the partition of a heavy key on the other side.
    """
    columns = [df[k] for k in keys]
    return df.select(*columns, F.xxhash64(*columns).alias("_spread")).dropDuplicates().drop("_spread")


def join_semi(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    fanout: bool = False,
) -> DataFrame:
    """Rows of ``left`` that have at least one key match in ``right``.

    Only the right side's distinct keys take part, so a large right side is
    first reduced by a map-side partial aggregate. With ``fanout=True`` the
    result is the literal inner join projected to the left columns: each left
    row once per matching right row. That output is the product per key, so the
    right side is counted per key and the copies are made last, by
    :func:`repeated`, and never shuffled.
    """
    if fanout:
        copies = right.groupBy(*[right[k] for k in right_keys]).agg(F.count(F.lit(1)).alias("_copies"))
        joined = left.alias("_l").join(copies.alias("_r"), _condition(left_keys, right_keys), "inner")
        return repeated(joined.select(*_cols("_l", left.columns), "_copies"), "_copies")
    keys = distinct_keys(right, right_keys)
    joined = left.alias("_l").join(keys.alias("_r"), _condition(left_keys, right_keys), "left_semi")
    return joined.select(*_cols("_l", left.columns))


def repeated(rows: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column.

    Rows with many copies are first cut into stretches of at most ``COPIES_AT_ONCE``,
    which are dealt evenly to all cores of the cluster.
    """
    n, most = F.col(copies), F.lit(COPIES_AT_ONCE).cast("bigint")
    stretches = rows.where(n > 0).withColumn("_before", F.explode(F.sequence(F.lit(0).cast("bigint"), n - 1, most)))
    dealt = stretches.withColumn(copies, F.least(n - F.col("_before"), most).cast("int")).drop("_before").repartition(
        rows.sparkSession.sparkContext.defaultParallelism
    )
    return dealt.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col(copies)))).drop("_copy", copies)


def join_anti(
    left: DataFrame, right: DataFrame, left_keys: Sequence[str], right_keys: Sequence[str]
) -> DataFrame:
    """Rows of ``left`` with no key match in ``right`` (null keys never match)."""
    keys = distinct_keys(right, right_keys)
    joined = left.alias("_l").join(keys.alias("_r"), _condition(left_keys, right_keys), "left_anti")
    return joined.select(*_cols("_l", left.columns))


def align_on_time(
    step: DataFrame,
    accel: DataFrame,
    step_time: str = "sensorreadingtime",
    accel_time: str = "timestamp",
    drop: Sequence[str] = ("user",),
) -> DataFrame:
    """Pair device and phone readings whose times are exactly equal, whoever owns them.

    Every step row at a time pairs with every phone row at that time, so the
    output grows with the product of the two sides per timestamp.
    """
    joined = step.alias("_l").join(accel.alias("_r"), _condition([step_time], [accel_time]), "inner")
    return joined.select(*_cols("_l", step.columns), *_cols("_r", [c for c in accel.columns if c not in drop]))


def owner_pairs(customers: DataFrame, serial: str = "serialnumber", email: str = "email") -> DataFrame:
    """Distinct (owner_serial, owner_email) pairs with both present."""
    return (
        customers.select(customers[serial].alias("owner_serial"), customers[email].alias("owner_email"))
        .where(F.col("owner_serial").isNotNull() & F.col("owner_email").isNotNull())
        .dropDuplicates()
    )


def align_on_owner_and_time(
    step: DataFrame,
    accel: DataFrame,
    owners: DataFrame,
    drop: Sequence[str] = ("user",),
) -> DataFrame:
    """Pair each device reading with its owners' phone readings at the same time.

    ``owners`` holds ``owner_serial`` and ``owner_email`` (see :func:`owner_pairs`).
    Joining on (email, time) rather than on time alone spreads a busy timestamp
    over its users, and the owner table is one row per device and email.
    """
    with_owner = step.alias("_l").join(
        owners.alias("_r"), _condition(["serialnumber"], ["owner_serial"]), "inner"
    ).select(*_cols("_l", step.columns), F.col("_r.owner_email").alias("owner_email"))
    joined = with_owner.alias("_l").join(
        accel.alias("_r"),
        _condition(["owner_email", "sensorreadingtime"], ["user", "timestamp"]),
        "inner",
    )
    return joined.select(*_cols("_l", step.columns), *_cols("_r", [c for c in accel.columns if c not in drop]))


def align_nearest(step: DataFrame, accel: DataFrame, owners: DataFrame, max_gap_ms: int = 250) -> DataFrame:
    """Every device reading with its owners' phone reading nearest in time, at most ``max_gap_ms`` away.

    Ties go to the earlier phone reading, then to the smallest axes (null first, NaN
    last). Adds timestamp, x, y, z and ``offset_ms``, all null where there is no such
    reading. Times are cut into stretches longer than the gap, so a reading meets only
    those of its own and the two neighbouring stretches, whoever is heavy.
    """
    width = max_gap_ms + 1
    phone = (
        accel.where(F.col("timestamp").isNotNull()).groupBy("user", "timestamp")
        .agg(F.min(F.struct("x", "y", "z")).alias("axes"))
        .withColumn("stretch", floor_to(F.col("timestamp"), width))
    )
    stretch = floor_to(F.col("_time"), width)
    wanted = (
        step.where(F.col("sensorreadingtime").isNotNull())
        .select(F.col("serialnumber").alias("_serial"), F.col("sensorreadingtime").alias("_time")).dropDuplicates()
        .join(owners, F.col("_serial") == F.col("owner_serial"))
        .select("_serial", "_time", F.col("owner_email").alias("user"), F.explode(F.array(stretch - width, stretch, stretch + width)).alias("stretch"))
    )
    offset = F.col("timestamp") - F.col("_time")
    nearest = (
        wanted.join(phone, ["user", "stretch"]).where(F.abs(offset) <= max_gap_ms)
        .groupBy("_serial", "_time").agg(F.min(F.struct(F.abs(offset).alias("gap"), "timestamp", "axes")).alias("_near"))
    )
    same = (F.col("serialnumber") == F.col("_serial")) & (F.col("sensorreadingtime") == F.col("_time"))
    return step.join(nearest, same, "left_outer").select(
        *[step[c] for c in step.columns], "_near.timestamp", "_near.axes.x", "_near.axes.y", "_near.axes.z",
        (F.col("_near.timestamp") - F.col("_time")).alias("offset_ms"),
    )
