"""Research consent over time: each customer's periods, and the readings taken while consent was in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import consents
from sensorlake.schemas import ACCELEROMETER_COLUMNS, CONSENT, names
from sensorlake.sources import tables
from sensorlake.workspace import saved


# Table transformations -----------------------------------------------------


def record_states(customers: DataFrame, key: str) -> DataFrame:
    """``(key, valid_from, consent_date, n)``: the consent date in force from each time that ``key`` has records of.

    Of several records of one time the greatest consent date counts. Records
    without the key or a time are left out.
    """
    dated = customers.where(F.col(key).isNotNull() & F.col("lastupdatedate").isNotNull())
    return dated.groupBy(key, F.col("lastupdatedate").alias("valid_from")).agg(
        F.max(CONSENT).alias("consent_date"), F.count(F.lit(1)).alias("n")
    )


def consent_periods(customers: DataFrame) -> DataFrame:
    """Per serial, the periods in which consent was given or missing; the last one is open (null ``valid_to``)."""
    by_time = Window.partitionBy("serialnumber").orderBy("valid_from")
    states = record_states(customers, "serialnumber").withColumn(
        "has_consent", F.coalesce(consents(F.col("consent_date")), F.lit(False))
    )
    changed = ~F.col("has_consent").eqNullSafe(F.lag("has_consent").over(by_time))
    periods = (
        states.withColumn("_changed", changed.cast("long"))
        .withColumn("_period", F.sum("_changed").over(by_time))
        .groupBy("serialnumber", "_period")
        .agg(F.min("valid_from").alias("valid_from"), F.first("has_consent").alias("has_consent"), F.sum("n").alias("n_records"))
    )
    return periods.select(
        "serialnumber", "valid_from", F.lead("valid_from").over(by_time).alias("valid_to"), "has_consent", "n_records"
    )


def covered_readings(accel_landing: DataFrame, customers: DataFrame) -> DataFrame:
    """Phone readings whose customer record in force at that time consents, with its ``consent_date``.

    The consenting stretches of each email do not overlap, so no reading is repeated.
    They are saved first: Spark then knows their size, and can split the readings of a
    heavy user if it has to shuffle.
    """
    by_time = Window.partitionBy("email").orderBy("valid_from")
    stretches = (
        record_states(customers, "email").withColumn("valid_to", F.lead("valid_from").over(by_time))
        .where(consents(F.col("consent_date"))).drop("n")
    )
    stretches = saved(stretches, "consent-stretches")
    time = F.col("timestamp")
    in_force = (
        (F.col("user") == F.col("email"))
        & (time >= F.greatest("valid_from", "consent_date"))
        & (F.col("valid_to").isNull() | (time < F.col("valid_to")))
    )
    return accel_landing.join(stretches, in_force).select(*names(ACCELEROMETER_COLUMNS), "consent_date")


# Jobs ----------------------------------------------------------------------


def consent_history(spark: SparkSession, folder: str) -> DataFrame:
    return consent_periods(tables.customer_landing(spark, folder))


def readings_under_consent(spark: SparkSession, folder: str) -> DataFrame:
    return covered_readings(tables.accelerometer_landing(spark, folder), tables.customer_landing(spark, folder))
