"""Deduplication jobs, zone audits and data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import consents, withholds
from sensorlake.operators import audit, dedup
from sensorlake.operators.graph import serial_email_components
from sensorlake.operators.joins import join_anti
from sensorlake.operators.series import dealt_by
from sensorlake.plans.zones import BUILT_TABLES, ZONE_OF, zone_tables
from sensorlake.schemas import CONSENT
from sensorlake.sources import tables

LANDING_AND_BUILT = [
    "customer_landing",
    "accelerometer_landing",
    "step_trainer_landing",
    *BUILT_TABLES,
]

# (check name, child table, child column, parent table, parent column)
CONSISTENCY_CHECKS = [
    ("accelerometer_landing", "user", "customer_landing", "email"),
    ("step_trainer_landing", "serialnumber", "customer_landing", "serialnumber"),
    ("accelerometer_trusted", "user", "customer_trusted", "email"),
    ("step_trainer_trusted", "serialnumber", "customer_curated", "serialnumber"),
    ("machine_learning_curated", "serialnumber", "customer_curated", "serialnumber"),
]

# Landing tables and the key whose repeats the duplicate report counts.
DUPLICATE_KEYS = {
    "customer_landing": ["serialnumber"],
    "accelerometer_landing": ["user", "timestamp"],
    "step_trainer_landing": ["serialnumber", "sensorreadingtime"],
}

# Stage name and table of the consent funnel, in order.
FUNNEL = [
    ("landing", "customer_landing"),
    ("trusted", "customer_trusted"),
    ("curated", "customer_curated"),
    ("device_data", "step_trainer_trusted"),
    ("training", "machine_learning_curated"),
]

TRAINING = "machine_learning_curated"

PARTS = 16
_UNICODE_TRIM = r"^(?U)\s+|(?U)\s+$"


# Table transformations -----------------------------------------------------


def training_pair_counts(t: dict[str, DataFrame]) -> DataFrame:
    """``(serialnumber, n_pairs)`` per device and time: rows of the training table, counted without building them."""
    step = t["step_trainer_trusted"].groupBy("serialnumber", "sensorreadingtime").agg(F.count(F.lit(1)).alias("_step"))
    phone = t["accelerometer_trusted"].groupBy("timestamp").agg(F.count(F.lit(1)).alias("_phone"))
    return step.join(phone, F.col("sensorreadingtime") == F.col("timestamp")).select(
        "serialnumber", (F.col("_step") * F.col("_phone")).alias("n_pairs")
    )


def consent_status(customers: DataFrame) -> DataFrame:
    """Customers counted by the consent state of their latest record."""
    latest = dedup.latest_customer_versions(customers)
    c = F.col(CONSENT)
    status = (
        F.when(c.isNull(), "missing").when(c > 0, "granted").when(c < 0, "negative").otherwise("zero")
    )
    return latest.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n_customers"))


def withdrawn_after_consent(customers: DataFrame) -> DataFrame:
    """Serials whose latest record withholds consent although an older one gave it."""
    rows = customers.where(F.col("serialnumber").isNotNull())
    latest = dedup.latest_customer_versions(rows).where(withholds(F.col(CONSENT))).select("serialnumber")
    per_serial = rows.groupBy("serialnumber").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count_if(consents(F.col(CONSENT))).alias("_n_consenting"),
        F.max(F.when(consents(F.col(CONSENT)), F.col("lastupdatedate"))).alias("last_consenting_update"),
    )
    return per_serial.join(latest, "serialnumber").where(F.col("_n_consenting") > 0).select(
        "serialnumber", "n_versions", "last_consenting_update"
    )


def before_consent(accel_trusted: DataFrame, trusted: DataFrame) -> DataFrame:
    starts = trusted.where(F.col("email").isNotNull()).groupBy(F.col("email").alias("user")).agg(
        F.min(CONSENT).alias("consent_start")
    )
    # Every user's readings are dealt into parts, so that a busy one is shared by several tasks.
    part = F.pmod(F.coalesce("timestamp", F.lit(0)), F.lit(PARTS)).cast("int").alias("_part")
    readings = dealt_by(accel_trusted.select("user", "timestamp", part), "user", "_part")
    starts = starts.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    before = F.col("timestamp").isNotNull() & (F.col("timestamp") < F.col("consent_start"))
    counted = readings.join(starts, ["user", "_part"], "left_outer").groupBy("user", "_part").agg(
        F.max("consent_start").alias("consent_start"), F.count(F.lit(1)).alias("_n"), F.count_if(before).alias("_n_before")
    )
    return counted.groupBy("user").agg(
        F.max("consent_start").alias("consent_start"), F.sum("_n").alias("n_readings"), F.sum("_n_before").alias("n_before")
    )


def unknown_users(accel_landing: DataFrame, customers: DataFrame) -> DataFrame:
    per_user = accel_landing.groupBy("user").agg(F.count(F.lit(1)).alias("n_readings"))
    emails = customers.select("email").where(F.col("email").isNotNull())
    unknown = join_anti(per_user, emails, ["user"], ["email"])
    norm = emails.select(F.lower(F.regexp_replace("email", _UNICODE_TRIM, "")).alias("_norm")).dropDuplicates()
    norm = norm.withColumn("_near", F.lit(True))
    joined = unknown.join(norm, F.lower(F.regexp_replace("user", _UNICODE_TRIM, "")) == F.col("_norm"), "left_outer")
    return joined.select("user", "n_readings", F.coalesce("_near", F.lit(False)).alias("near_match"))


def unknown_serials(step_landing: DataFrame, customers: DataFrame) -> DataFrame:
    per_serial = step_landing.groupBy("serialnumber").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.min("sensorreadingtime").alias("first_reading"),
        F.max("sensorreadingtime").alias("last_reading"),
    )
    serials = customers.select("serialnumber").where(F.col("serialnumber").isNotNull())
    return join_anti(per_serial, serials, ["serialnumber"], ["serialnumber"])


def serials_with_several_emails(customers: DataFrame) -> DataFrame:
    pairs = customers.select("serialnumber", "email").where(
        F.col("serialnumber").isNotNull() & F.col("email").isNotNull()
    ).dropDuplicates()
    return (
        pairs.groupBy("serialnumber")
        .agg(F.count(F.lit(1)).alias("n_emails"), F.array_sort(F.collect_list("email")).alias("emails"))
        .where(F.col("n_emails") >= 2)
    )


def duplicates(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Row, distinct-row, key and repeated-key counts of one table (one row).

    The three one-row aggregates are stacked and folded with a grouped ``max``,
    so no join is needed to put them side by side.
    """
    label = F.lit(table_name).alias("table_name")
    none = F.lit(None).cast("bigint")
    rows = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        label, "n_rows", none.alias("n_distinct_rows"), none.alias("n_keys"), none.alias("n_repeated_keys")
    )
    distinct_rows = df.dropDuplicates().agg(F.count(F.lit(1)).alias("n_distinct_rows")).select(
        label, none.alias("n_rows"), "n_distinct_rows", none.alias("n_keys"), none.alias("n_repeated_keys")
    )
    present = None
    for k in keys:
        term = F.col(k).isNotNull()
        present = term if present is None else present & term
    key_counts = df.where(present).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    key_stats = key_counts.agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("_n") >= 2).cast("bigint").alias("n_repeated_keys")
    ).select(label, none.alias("n_rows"), none.alias("n_distinct_rows"), "n_keys", "n_repeated_keys")
    folded = rows.unionByName(distinct_rows).unionByName(key_stats).groupBy("table_name").agg(
        *[F.max(c).alias(c) for c in ["n_rows", "n_distinct_rows", "n_keys", "n_repeated_keys"]]
    )
    return folded.select(
        "table_name",
        "n_rows",
        "n_distinct_rows",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_exact_copies"),
        "n_keys",
        "n_repeated_keys",
    )


def distinct_serials(df: DataFrame, stage: str, order: int) -> DataFrame:
    return (
        df.select("serialnumber")
        .where(F.col("serialnumber").isNotNull())
        .dropDuplicates()
        .agg(F.count(F.lit(1)).alias("n_serials"))
        .select(F.lit(stage).alias("stage"), F.lit(order).cast("int").alias("step_order"), "n_serials")
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs ----------------------------------------------------------------------


def dedup_customers(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_customers(tables.customer_landing(spark, folder))


def dedup_device_readings(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_device_readings(tables.step_trainer_landing(spark, folder))


def dedup_accelerometer_exact(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_exact(tables.accelerometer_landing(spark, folder))


def dedup_step_exact(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_exact(tables.step_trainer_landing(spark, folder))


def audit_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    counts = audit.row_counts([(ZONE_OF[n], n, t[n]) for n in LANDING_AND_BUILT if n != TRAINING])
    pairs = training_pair_counts(t).agg(F.coalesce(F.sum("n_pairs"), F.lit(0)).cast("bigint").alias("n_rows"))
    return counts.unionByName(pairs.select(F.lit(ZONE_OF[TRAINING]).alias("zone"), F.lit(TRAINING).alias("table_name"), "n_rows"))


def audit_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Null counts of every column; fails if a trusted customer lacks a consent date."""
    t = zone_tables(spark, folder)
    audit.assert_no_nulls(t["customer_trusted"], CONSENT, "customer_trusted")
    pairs = audit.pair_null_counts(
        t["step_trainer_trusted"], t["accelerometer_trusted"], "sensorreadingtime", "timestamp", "user", TRAINING
    )
    return _union([*(audit.null_counts(t[n], n) for n in LANDING_AND_BUILT if n != TRAINING), pairs])


def audit_consistency(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    t[TRAINING] = training_pair_counts(t)
    return _union(
        [
            audit.reconcile(
                t[child], ccol, t[parent], pcol, f"{child}.{ccol}>{parent}.{pcol}", "n_pairs" if child == TRAINING else None
            )
            for child, ccol, parent, pcol in CONSISTENCY_CHECKS
        ]
    )


def consent_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return consent_status(tables.customer_landing(spark, folder))


def withdrawn_but_trusted(spark: SparkSession, folder: str) -> DataFrame:
    return withdrawn_after_consent(tables.customer_landing(spark, folder))


def readings_before_consent(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    return before_consent(t["accelerometer_trusted"], t["customer_trusted"])


def unknown_sensor_users(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_users(tables.accelerometer_landing(spark, folder), tables.customer_landing(spark, folder))


def unknown_devices(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_serials(tables.step_trainer_landing(spark, folder), tables.customer_landing(spark, folder))


def shared_devices(spark: SparkSession, folder: str) -> DataFrame:
    return serials_with_several_emails(tables.customer_landing(spark, folder))


def duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    return _union(
        [duplicates(tables.read_landing(spark, folder, n), n, keys) for n, keys in DUPLICATE_KEYS.items()]
    )


def consent_funnel(spark: SparkSession, folder: str) -> DataFrame:
    t = zone_tables(spark, folder)
    t[TRAINING] = training_pair_counts(t)
    return _union([distinct_serials(t[table], stage, i + 1) for i, (stage, table) in enumerate(FUNNEL)])


def identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return serial_email_components(tables.customer_landing(spark, folder))
