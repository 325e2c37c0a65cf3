"""Release copies without personal data, their audit, and consent maintenance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import consents, epoch_ms_date
from sensorlake.operators import dedup
from sensorlake.operators.joins import join_inner, join_semi
from sensorlake.operators.privacy import deidentify, drop_fields
from sensorlake.plans.zones import accelerometer_landing_to_trusted, customer_trusted, zone_tables
from sensorlake.schemas import ACCELEROMETER_COLUMNS, CONSENT, CUSTOMER_COLUMNS, PERSONAL_COLUMNS, ddl, names
from sensorlake.sources import tables
from sensorlake.sources.catalog import (
    BATCH_COLUMN, DEFAULT_DATABASE, PART_COLUMN, delete_rows, exists, publish, register_rows, register_table, zone_path,
)
from sensorlake.workspace import fresh_dir, saved

TEST_SECRET = "lake-secret"
PII_SOURCE_COLUMNS = ["email", "phone", "customername", "serialnumber"]
DATED_TABLE = "accelerometer_trusted_by_date"
DATED_COLUMNS = [*ACCELEROMETER_COLUMNS, ("reading_date", "date")]


# Table transformations -----------------------------------------------------


def release_customers(curated: DataFrame, secret: str) -> DataFrame:
    """Curated customers without personal columns; serial replaced by ``serial_token``."""
    return deidentify(curated, PERSONAL_COLUMNS, {"serialnumber": "serial_token"}, secret)


def release_training(training: DataFrame, secret: str) -> DataFrame:
    """The training table with ``serialnumber`` replaced in place by ``serial_token``."""
    return deidentify(training, [], {"serialnumber": "serial_token"}, secret)


def pii_hits(released: dict[str, DataFrame], customers: DataFrame) -> DataFrame:
    """Per released column, rows whose value (as text) equals a customer's personal value."""
    pii = None
    for c in PII_SOURCE_COLUMNS:
        part = customers.select(F.col(c).alias("_pii")).where(F.col("_pii").isNotNull())
        pii = part if pii is None else pii.unionByName(part)
    pii = pii.dropDuplicates().withColumn("_hit", F.lit(1))
    parts = []
    for name, df in released.items():
        pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in df.columns)
        long = df.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, value)")
        per_value = long.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("_n")
        )
        hits = (
            per_value.join(pii, F.col("value") == F.col("_pii"))
            .groupBy("column_name")
            .agg(F.sum("_n").cast("bigint").alias("n_pii_values"))
        )
        every = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
        parts.append(
            every.join(hits, "column_name", "left_outer").select(
                F.lit(name).alias("table_name"),
                "column_name",
                F.coalesce("n_pii_values", F.lit(0)).cast("bigint").alias("n_pii_values"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def assert_clean_release(audit: DataFrame) -> None:
    """Raise if any released column holds a personal value."""
    leaks = audit.where(F.col("n_pii_values") > 0).limit(5).collect()
    if leaks:
        raise ValueError("release refused, personal values found: " + ", ".join(
            f"{r['table_name']}.{r['column_name']}={r['n_pii_values']}" for r in leaks
        ))


def allowed_emails(customers: DataFrame) -> DataFrame:
    """Emails of latest customer versions that still consent."""
    latest = dedup.latest_customer_versions(customers)
    return latest.where(consents(F.col(CONSENT)) & F.col("email").isNotNull()).select("email").dropDuplicates()


def purge_withdrawn(accel_trusted: DataFrame, customers: DataFrame) -> DataFrame:
    return join_semi(accel_trusted, allowed_emails(customers), ["user"], ["email"])


# Jobs ----------------------------------------------------------------------


def readings_without_customer_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Phone readings joined with their trusted customers, once per pair, without the customers' fields."""
    trusted = customer_trusted(tables.customer_landing(spark, folder))
    joined = join_inner(tables.accelerometer_landing(spark, folder), trusted, ["user"], ["email"])
    return drop_fields(joined, names(CUSTOMER_COLUMNS))


def deidentify_customers(spark: SparkSession, folder: str, secret: str = TEST_SECRET) -> DataFrame:
    return release_customers(zone_tables(spark, folder)["customer_curated"], secret)


def training_table_release(spark: SparkSession, folder: str, secret: str = TEST_SECRET) -> DataFrame:
    return release_training(zone_tables(spark, folder)["machine_learning_curated"], secret)


def release_pii_audit(spark: SparkSession, folder: str, secret: str = TEST_SECRET) -> DataFrame:
    """Count personal values in both release copies; fail the release if any is found."""
    t = zone_tables(spark, folder)
    audit = saved(pii_hits(
        {
            "deidentify_customers": release_customers(t["customer_curated"], secret),
            "training_table_release": release_training(t["machine_learning_curated"], secret),
        },
        t["customer_landing"],
    ), "release-audit")
    assert_clean_release(audit)
    return audit


def write_partitioned_readings(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Save accelerometer_trusted partitioned by UTC reading date and read it back."""
    at = zone_tables(spark, folder)["accelerometer_trusted"]
    dated = at.withColumn("reading_date", epoch_ms_date(F.col("timestamp")))
    table = publish(
        dated.hint("rebalance", "reading_date"),  # few files a day, yet a big day is split over tasks
        root or fresh_dir(spark, "lake"),
        "trusted",
        DATED_TABLE,
        database,
        partition_by=["reading_date"],
    )
    return table.select(*names(ACCELEROMETER_COLUMNS), "reading_date")


def purge_withdrawn_readings(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Delete from the saved phone readings those of withdrawn customers; return what is left.

    Covers accelerometer_trusted, with the rows that incremental runs appended, and
    its copy by date. A lake without the table gets it built first.
    """
    root = root or fresh_dir(spark, "lake")
    path = zone_path(root, "trusted", "accelerometer_trusted")
    if not exists(spark, path):
        accelerometer_landing_to_trusted(spark, folder, root, database)
    customers = tables.customer_landing(spark, folder)
    readings = register_rows(spark, root, "accelerometer_trusted", database)
    delete_rows(readings, purge_withdrawn(readings, customers), path, [BATCH_COLUMN, PART_COLUMN])
    by_date = zone_path(root, "trusted", DATED_TABLE)
    if exists(spark, by_date):
        dated = spark.read.schema(ddl(DATED_COLUMNS)).parquet(by_date)
        delete_rows(dated, purge_withdrawn(dated, customers), by_date, ["reading_date"])
        register_table(spark, database, DATED_TABLE, by_date, dated.schema, ["reading_date"])
    return register_rows(spark, root, "accelerometer_trusted", database).select(
        *names(ACCELEROMETER_COLUMNS)
    )
