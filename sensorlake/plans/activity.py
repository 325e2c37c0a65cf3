"""Activity and alignment analyses over the trusted and curated tables.

The time-only pairing multiplies rows per shared timestamp. The measures below
that summarise it (per-time means, per-day pair counts) are computed from
per-timestamp partial aggregates of each side joined on the timestamp, which
gives the same numbers without building the pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import epoch_ms_date, finite_axes, floor_to, magnitude
from sensorlake.operators.joins import align_nearest, distinct_keys, owner_pairs
from sensorlake.operators.series import dealt_by
from sensorlake.operators.sessions import sessionize, tag_sessions
from sensorlake.plans.zones import owner_aligned, zone_tables
from sensorlake.sources import tables

AXES = ("x", "y", "z")


# Table transformations -----------------------------------------------------


def per_user_day(accel: DataFrame) -> DataFrame:
    rows = accel.where(F.col("timestamp").isNotNull())
    return rows.groupBy("user", epoch_ms_date(F.col("timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )


def per_device_day(step: DataFrame) -> DataFrame:
    rows = step.where(F.col("sensorreadingtime").isNotNull())
    return rows.groupBy("serialnumber", epoch_ms_date(F.col("sensorreadingtime")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg(F.col("distancefromobject").cast("double")).alias("avg_distance"),
    )


def coverage(step: DataFrame) -> DataFrame:
    t = F.col("sensorreadingtime")
    return step.groupBy("serialnumber").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min(t).alias("first_reading"),
        F.max(t).alias("last_reading"),
        F.count_distinct(epoch_ms_date(t)).alias("n_days"),
    )


def alignment_rate(step_trusted: DataFrame, accel_trusted: DataFrame, curated: DataFrame) -> DataFrame:
    """Per device: readings, readings with an owner's phone reading at the same time, rate."""
    owners = owner_pairs(curated)
    matchable = (
        accel_trusted.select("user", "timestamp")
        .where(F.col("timestamp").isNotNull())
        .dropDuplicates()
        .join(owners, F.col("user") == F.col("owner_email"))
        .select(F.col("owner_serial").alias("_s"), F.col("timestamp").alias("_t"))
        .dropDuplicates()
        .withColumn("_hit", F.lit(True))
    )
    per_time = step_trusted.groupBy("serialnumber", "sensorreadingtime").agg(F.count(F.lit(1)).alias("_n"))
    joined = per_time.join(
        matchable,
        (F.col("serialnumber") == F.col("_s")) & (F.col("sensorreadingtime") == F.col("_t")),
        "left_outer",
    )
    return joined.groupBy("serialnumber").agg(
        F.sum("_n").cast("bigint").alias("n_readings"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_matched"),
    ).withColumn("match_rate", F.try_divide(F.col("n_matched").cast("double"), F.col("n_readings")))


def distance_bins(step_trusted: DataFrame, width: int = 10) -> DataFrame:
    d = F.col("distancefromobject")
    return step_trusted.groupBy(
        (F.floor(d / F.lit(width)) * F.lit(width)).cast("int").alias("bin_start")
    ).agg(F.count(F.lit(1)).alias("n_readings"))


def magnitude_stats(accel: DataFrame) -> DataFrame:
    rows = accel.where(finite_axes(F.col("x"), F.col("y"), F.col("z"))).withColumn(
        "_m", magnitude(F.col("x"), F.col("y"), F.col("z"))
    )
    return rows.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("_m").alias("mean_mag"),
        F.stddev_samp("_m").alias("sd_mag"),
        F.min("_m").alias("min_mag"),
        F.max("_m").alias("max_mag"),
    )


def anomaly_flags(accel: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Readings whose magnitude lies more than ``threshold`` sample deviations from the user's mean."""
    rows = accel.where(finite_axes(F.col("x"), F.col("y"), F.col("z"))).select(
        "user", "timestamp", magnitude(F.col("x"), F.col("y"), F.col("z")).alias("magnitude")
    )
    stats = rows.groupBy("user").agg(F.avg("magnitude").alias("_mean"), F.stddev_samp("magnitude").alias("_sd"))
    scored = rows.join(stats, "user").where(F.col("_sd").isNotNull() & (F.col("_sd") > 0))
    scored = scored.withColumn("z_score", F.try_divide(F.col("magnitude") - F.col("_mean"), F.col("_sd")))
    return scored.where(F.abs(F.col("z_score")) > threshold).select("user", "timestamp", "magnitude", "z_score")


def top_users(accel_landing: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with most readings (ties by user); a top-k report, so the limit is the feature."""
    counts = accel_landing.where(F.col("user").isNotNull()).groupBy("user").agg(
        F.count(F.lit(1)).alias("n_readings")
    )
    ranked = counts.orderBy(F.col("n_readings").desc(), F.col("user").asc()).limit(k)
    w = Window.orderBy(F.col("n_readings").desc(), F.col("user").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "user", "n_readings")


def approx_users_per_day(accel_landing: DataFrame, rsd: float = 0.01) -> DataFrame:
    rows = accel_landing.where(F.col("user").isNotNull() & F.col("timestamp").isNotNull())
    return rows.groupBy(epoch_ms_date(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("user", rsd).cast("double").alias("approx_users")
    )


def approx_quantiles(step: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = step.where(F.col("distancefromobject").isNotNull())
    q = F.percentile_approx("distancefromobject", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy("serialnumber").agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q")).select(
        "serialnumber",
        "n_values",
        F.col("_q")[0].cast("int").alias("p50"),
        F.col("_q")[1].cast("int").alias("p90"),
        F.col("_q")[2].cast("int").alias("p99"),
    )


def _step_per_time(step: DataFrame, keys: list[str]) -> DataFrame:
    d = F.col("distancefromobject").cast("double")
    return step.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("cs"), F.sum(d).alias("sd"), F.count(d).alias("nd")
    )


def _accel_per_time(accel: DataFrame, keys: list[str]) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("ca")]
    for a in AXES:
        c = F.col(a).cast("double")
        aggs += [F.sum(c).alias(f"s{a}"), F.count(c).alias(f"n{a}")]
    return accel.groupBy(*keys).agg(*aggs)


def _pair_means(grouped):
    """Means over pairs from per-time partials: each step value counts ``ca`` times, each phone value ``cs``."""
    out = [
        F.sum(F.col("cs") * F.col("ca")).cast("bigint").alias("n_rows"),
        F.try_divide(F.sum(F.col("sd") * F.col("ca")), F.sum(F.col("nd") * F.col("ca"))).alias("avg_distance"),
    ]
    for a in AXES:
        out.append(F.try_divide(F.sum(F.col(f"s{a}") * F.col("cs")), F.sum(F.col(f"n{a}") * F.col("cs"))).alias(f"avg_{a}"))
    return grouped.agg(*out)


def time_aggregates(step_trusted: DataFrame, accel_trusted: DataFrame, bucket_ms: int | None = None) -> DataFrame:
    """Per timestamp (or per ``bucket_ms`` bucket) of the time-only pairing: rows and means."""
    sp = _step_per_time(step_trusted.where(F.col("sensorreadingtime").isNotNull()), ["sensorreadingtime"])
    ap = _accel_per_time(accel_trusted.where(F.col("timestamp").isNotNull()), ["timestamp"])
    pairs = sp.join(ap, sp["sensorreadingtime"] == ap["timestamp"])
    if bucket_ms is None:
        grouped = pairs.groupBy("sensorreadingtime")
    else:
        grouped = pairs.groupBy(floor_to(F.col("sensorreadingtime"), bucket_ms).alias("bucket_start"))
    return _pair_means(grouped)


def rms_acceleration() -> Column:
    """Root mean square of the acceleration over rows with all three axes."""
    complete = F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull()
    return F.sqrt(F.avg(F.when(complete, magnitude(F.col("x"), F.col("y"), F.col("z")) ** 2)))


def balance_metrics(aligned: DataFrame) -> DataFrame:
    """Per device over owner-aligned pairs: rows, means and RMS acceleration."""
    return aligned.groupBy("serialnumber").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("distancefromobject").cast("double")).alias("avg_distance"),
        *[F.avg(F.col(a).cast("double")).alias(f"avg_{a}") for a in AXES],
        rms_acceleration().alias("rms_accel"),
    )


def weekly_trend(aligned: DataFrame) -> DataFrame:
    """Balance measures per device and week (Monday, UTC), and the change of RMS acceleration since its last week."""
    week = F.trunc(epoch_ms_date(F.col("sensorreadingtime")), "week").alias("week_start")
    weeks = aligned.groupBy("serialnumber", week).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.col("distancefromobject").cast("double")).alias("avg_distance"),
        rms_acceleration().alias("rms_accel"),
    )
    before = F.lag("rms_accel").over(Window.partitionBy("serialnumber").orderBy("week_start"))
    return weeks.withColumn("rms_ratio", F.try_divide("rms_accel", before))


def fanout_by_day(step_trusted: DataFrame, accel_trusted: DataFrame, curated: DataFrame) -> DataFrame:
    """Per day: step rows, time-only pairs and owner-and-time pairs, counted from partials."""
    step = step_trusted.where(F.col("sensorreadingtime").isNotNull())
    day = epoch_ms_date(F.col("sensorreadingtime")).alias("day")
    steps = step.groupBy(day).agg(F.count(F.lit(1)).alias("n_step_rows"))

    st = step.groupBy("sensorreadingtime").agg(F.count(F.lit(1)).alias("cs"))
    at = accel_trusted.groupBy("timestamp").agg(F.count(F.lit(1)).alias("ca"))
    time_pairs = (
        st.join(at, st["sensorreadingtime"] == at["timestamp"])
        .groupBy(day)
        .agg(F.sum(F.col("cs") * F.col("ca")).cast("bigint").alias("n_time_pairs"))
    )

    owners = owner_pairs(curated)
    sst = step.groupBy("serialnumber", "sensorreadingtime").agg(F.count(F.lit(1)).alias("cs"))
    aut = accel_trusted.groupBy("user", "timestamp").agg(F.count(F.lit(1)).alias("ca"))
    owner_pairs_per_day = (
        sst.join(owners, F.col("serialnumber") == F.col("owner_serial"))
        .join(aut, (F.col("owner_email") == F.col("user")) & (F.col("sensorreadingtime") == F.col("timestamp")))
        .groupBy(day)
        .agg(F.sum(F.col("cs") * F.col("ca")).cast("bigint").alias("n_owner_pairs"))
    )
    return (
        steps.join(time_pairs, "day", "left_outer")
        .join(owner_pairs_per_day, "day", "left_outer")
        .select(
            "day",
            "n_step_rows",
            F.coalesce("n_time_pairs", F.lit(0)).cast("bigint").alias("n_time_pairs"),
            F.coalesce("n_owner_pairs", F.lit(0)).cast("bigint").alias("n_owner_pairs"),
        )
    )


# Jobs ----------------------------------------------------------------------
#
# Summaries by user or device are made of all landed readings and gated afterwards.
# The readings of a heavy user are then added up in many tasks before they meet; a
# gate before the summary would bring them all to one.


def gated(summary: DataFrame, key: str, customers: DataFrame, customer_key: str) -> DataFrame:
    """The rows of ``summary`` whose key a customer has.

    An inner join on distinct keys, as Spark moves a semi join below the summary.
    """
    keys = distinct_keys(customers, [customer_key]).withColumnRenamed(customer_key, "_key")
    return summary.join(keys, F.col(key) == F.col("_key")).drop("_key")


def of_consenting_users(by_user: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """The rows of a summary by ``user`` that belong to trusted customers."""
    return gated(by_user, "user", t["customer_trusted"], "email")


def of_curated_devices(by_device: DataFrame, t: dict[str, DataFrame]) -> DataFrame:
    """The rows of a summary by ``serialnumber`` that belong to curated customers."""
    return gated(by_device, "serialnumber", t["customer_curated"], "serialnumber")


def daily_user_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return of_consenting_users(per_user_day(t["accelerometer_landing"]), t)


def device_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return of_curated_devices(per_device_day(t["step_trainer_landing"]), t)


def accelerometer_sessions(spark: SparkSession, folder: str, gap_ms: int = 60_000) -> DataFrame:
    at = zone_tables(spark, folder)["accelerometer_trusted"]
    return sessionize(at, "user", "timestamp", gap_ms).select(
        "user", "session_start", "session_end", "n_readings"
    )


def step_trainer_sessions(spark: SparkSession, folder: str, gap_ms: int = 60_000) -> DataFrame:
    st = zone_tables(spark, folder)["step_trainer_trusted"]
    avg = F.avg(F.col("distancefromobject").cast("double")).alias("avg_distance")
    return sessionize(st, "serialnumber", "sensorreadingtime", gap_ms, aggs=[avg]).select(
        "serialnumber", "session_start", "session_end", "n_readings", "avg_distance"
    )


def device_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return of_curated_devices(coverage(t["step_trainer_landing"]), t)


def owner_alignment_rate(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return alignment_rate(t["step_trainer_trusted"], t["accelerometer_trusted"], t["customer_curated"])


def distance_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return distance_bins(zone_tables(spark, folder)["step_trainer_trusted"])


def motion_magnitude_stats(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return of_consenting_users(magnitude_stats(t["accelerometer_landing"]), t)


def motion_anomaly_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return of_consenting_users(anomaly_flags(t["accelerometer_landing"]), t)


def top_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return top_users(tables.accelerometer_landing(spark, folder))


def approx_distinct_users_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return approx_users_per_day(tables.accelerometer_landing(spark, folder))


def approx_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return of_curated_devices(approx_quantiles(t["step_trainer_landing"]), t)


def aggregate_by_time(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return time_aggregates(t["step_trainer_trusted"], t["accelerometer_trusted"])


def aggregate_by_time_bucket(spark: SparkSession, folder: str, bucket_ms: int = 60_000) -> DataFrame:
    t = zone_tables(spark, folder)
    return time_aggregates(t["step_trainer_trusted"], t["accelerometer_trusted"], bucket_ms)


def customer_balance_metrics(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return balance_metrics(owner_aligned(t["step_trainer_landing"], t["accelerometer_landing"], t["customer_curated"]))


def weekly_balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return weekly_trend(owner_aligned(t["step_trainer_landing"], t["accelerometer_landing"], t["customer_curated"]))


def align_nearest_reading(spark: SparkSession, folder: str, max_gap_ms: int = 250) -> DataFrame:
    t = zone_tables(spark, folder)
    owners = owner_pairs(t["customer_curated"])
    return align_nearest(t["step_trainer_trusted"], t["accelerometer_trusted"], owners, max_gap_ms)


def time_join_fanout_by_day(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return fanout_by_day(t["step_trainer_trusted"], t["accelerometer_trusted"], t["customer_curated"])


def first_readings_after_consent(
    trusted: DataFrame, accel_trusted: DataFrame, step_trusted: DataFrame
) -> DataFrame:
    """Per trusted serial: consent date, first phone and device readings, and the lags."""
    pairs = trusted.where(F.col("serialnumber").isNotNull())
    consent = pairs.groupBy("serialnumber").agg(F.min("sharewithresearchasofdate").alias("consent_start"))
    first_by_user = accel_trusted.groupBy("user").agg(F.min("timestamp").alias("_first_phone"))
    phone = (
        pairs.select("serialnumber", "email")
        .where(F.col("email").isNotNull())
        .dropDuplicates()
        .join(first_by_user, F.col("email") == F.col("user"))
        .groupBy("serialnumber")
        .agg(F.min("_first_phone").alias("first_phone_reading"))
    )
    device = step_trusted.groupBy("serialnumber").agg(F.min("sensorreadingtime").alias("first_device_reading"))
    out = consent.join(phone, "serialnumber", "left_outer").join(device, "serialnumber", "left_outer")
    return out.select(
        "serialnumber",
        "consent_start",
        "first_phone_reading",
        "first_device_reading",
        (F.col("first_phone_reading") - F.col("consent_start")).alias("phone_lag_ms"),
        (F.col("first_device_reading") - F.col("consent_start")).alias("device_lag_ms"),
    )


def session_alignment(
    accel_trusted: DataFrame, step_trusted: DataFrame, curated: DataFrame, gap_ms: int = 60_000
) -> DataFrame:
    """Per phone session: readings, readings with an owned device reading at the same time, rate."""
    readings = accel_trusted.where(F.col("timestamp").isNotNull()).select("user", "timestamp")
    per_time = dealt_by(readings, "user", "timestamp").groupBy("user", "timestamp").agg(
        F.count(F.lit(1)).alias("_n")
    )
    tagged = tag_sessions(per_time, "user", "timestamp", gap_ms)
    owners = owner_pairs(curated)
    device_times = (
        step_trusted.select("serialnumber", "sensorreadingtime")
        .where(F.col("sensorreadingtime").isNotNull())
        .dropDuplicates()
        .join(owners, F.col("serialnumber") == F.col("owner_serial"))
        .select(F.col("owner_email").alias("_e"), F.col("sensorreadingtime").alias("_t"))
        .dropDuplicates()
        .withColumn("_hit", F.lit(True))
    )
    flagged = tagged.join(
        device_times, (F.col("user") == F.col("_e")) & (F.col("timestamp") == F.col("_t")), "left_outer"
    )
    return flagged.groupBy("user", "session_start").agg(
        F.max("timestamp").alias("session_end"),
        F.sum("_n").cast("bigint").alias("n_readings"),
        F.coalesce(F.sum(F.when(F.col("_hit"), F.col("_n"))), F.lit(0)).cast("bigint").alias("n_aligned"),
    ).withColumn("aligned_rate", F.try_divide(F.col("n_aligned").cast("double"), F.col("n_readings")))


def consent_to_first_reading(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return first_readings_after_consent(t["customer_trusted"], t["accelerometer_trusted"], t["step_trainer_trusted"])


def session_alignment_quality(spark: SparkSession, folder: str, gap_ms: int = 60_000) -> DataFrame:
    t = zone_tables(spark, folder)
    return session_alignment(t["accelerometer_trusted"], t["step_trainer_trusted"], t["customer_curated"], gap_ms)
