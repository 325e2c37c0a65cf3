"""Measures of motion over time: sway in each session, and evenly spaced series for training."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.joins import owner_pairs
from sensorlake.operators.series import dealt_by, on_grid, with_next
from sensorlake.operators.sessions import tag_sessions
from sensorlake.plans.zones import zone_tables

CHI_SQUARE_95 = 5.991  # of two degrees of freedom


def finite(value: Column) -> Column:
    """False for null, NaN and infinite values."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def sway(readings: DataFrame, gap_ms: int = 60_000) -> DataFrame:
    """Path length and 95% ellipse area of the motion in the x-y plane, for each user's sessions.

    Readings at one time are averaged into a point, copies counted once. A session ends where
    the next point is more than ``gap_ms`` away. The area is null with fewer than three points.
    """
    usable = readings.where(F.col("timestamp").isNotNull() & F.col("user").isNotNull() & finite(F.col("x")) & finite(F.col("y")))
    points = dealt_by(usable.select("user", "timestamp", "x", "y"), "user", "timestamp").distinct().groupBy("user", "timestamp").agg(F.avg("x").alias("x"), F.avg("y").alias("y"))
    dx, dy = F.col("next.x") - F.col("x"), F.col("next.y") - F.col("y")
    steps = with_next(points, "user", "timestamp", gap_ms).withColumn("step", F.coalesce(F.sqrt(dx * dx + dy * dy), F.lit(0.0))).drop("next")
    spread = F.var_samp("x") * F.var_samp("y") - F.covar_samp("x", "y") * F.covar_samp("x", "y")
    area = math.pi * CHI_SQUARE_95 * F.sqrt(F.greatest(spread, F.lit(0.0)))
    found = tag_sessions(steps, "user", "timestamp", gap_ms).groupBy("user", "session_start").agg(
        F.count(F.lit(1)).alias("n_points"), F.sum("step").alias("path_length"), F.when(F.count(F.lit(1)) >= 3, area).alias("area")
    )
    return found.select(
        "user", "session_start", "n_points", "path_length", F.when(F.col("area") < 0.000001, 0.0).otherwise(F.col("area")).alias("ellipse_area")
    )


def averaged(readings: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """One row per key and time: the mean of its distinct readings, without those that lack a value."""
    usable = F.col(time).isNotNull() & F.col(key).isNotNull()
    for v in values:
        usable &= F.col(v).isNotNull() & ~F.isnan(F.col(v).cast("double"))
    return dealt_by(readings.where(usable).select(key, time, *values), key, time).distinct().groupBy(key, time).agg(*[F.avg(v).alias(v) for v in values])


def regular_series(step: DataFrame, phone: DataFrame, owners: DataFrame, step_ms: int = 100, max_gap_ms: int = 1000) -> DataFrame:
    """Distance and phone motion side by side at every multiple of ``step_ms``, for each device and owner.

    A time has a row if both series have a value there: a reading, or a straight line
    between readings at most ``max_gap_ms`` apart.
    """
    device = on_grid(averaged(step, "serialnumber", "sensorreadingtime", ["distancefromobject"]), "serialnumber", "sensorreadingtime", ["distancefromobject"], step_ms, max_gap_ms)
    motion = on_grid(averaged(phone, "user", "timestamp", ["x", "y", "z"]), "user", "timestamp", ["x", "y", "z"], step_ms, max_gap_ms)
    owned = device.join(owners, F.col("serialnumber") == F.col("owner_serial"))
    both = owned.join(motion, (F.col("owner_email") == F.col("user")) & (F.col("sensorreadingtime") == F.col("timestamp")))
    return both.select("serialnumber", F.col("sensorreadingtime").alias("reading_time"), F.col("distancefromobject").alias("distance"), "x", "y", "z")


# Jobs ----------------------------------------------------------------------


def sway_by_session(spark: SparkSession, folder: str) -> DataFrame:
    return sway(zone_tables(spark, folder)["accelerometer_trusted"])


def regular_training_series(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return regular_series(t["step_trainer_trusted"], t["accelerometer_trusted"], owner_pairs(t["customer_curated"]))
