"""The five zone jobs and the lake build.

    customer_landing      -- consent is set ------------------> customer_trusted
    accelerometer_landing -- user is a trusted email ---------> accelerometer_trusted
    customer_trusted      -- email has phone readings --------> customer_curated
    step_trainer_landing  -- serial is a curated customer ----> step_trainer_trusted
    step_trainer_trusted  -- same time as a trusted reading --> machine_learning_curated

The gates are semi joins: a reading appears once however many customer records
share its key. ``fanout=True`` reproduces the literal inner joins instead, where
each customer row is repeated once per matching reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import consents
from sensorlake.operators.audit import assert_no_nulls, row_counts
from sensorlake.operators import joins
from sensorlake.operators.joins import align_on_time, join_semi, owner_pairs
from sensorlake.plans.erasure import without_erased
from sensorlake.schemas import ACCELEROMETER_COLUMNS, BUILT_COLUMNS, CONSENT, CUSTOMER_COLUMNS, STEP_TRAINER_COLUMNS, ZONE_OF, names
from sensorlake.sources import tables
from sensorlake.sources.catalog import BATCH_COLUMN, BUILT_BATCH, DEFAULT_DATABASE, publish_rows, saved_rows
from sensorlake.workspace import fresh_dir

BUILT_TABLES = list(BUILT_COLUMNS)


# Table transformations -----------------------------------------------------


def customer_trusted(customer_landing: DataFrame) -> DataFrame:
    """Customer records whose research consent date is set (not null, not 0)."""
    return customer_landing.filter(consents(customer_landing[CONSENT]))


def accelerometer_trusted(
    accelerometer_landing: DataFrame, trusted: DataFrame, fanout: bool = False
) -> DataFrame:
    """Phone readings whose user is the email of a trusted customer record."""
    out = join_semi(accelerometer_landing, trusted, ["user"], ["email"], fanout=fanout)
    return out.select(*names(ACCELEROMETER_COLUMNS))


def customer_curated(
    trusted: DataFrame, accelerometer_landing: DataFrame, fanout: bool = False
) -> DataFrame:
    """Trusted customer records whose email has at least one phone reading."""
    out = join_semi(trusted, accelerometer_landing, ["email"], ["user"], fanout=fanout)
    return out.select(*names(CUSTOMER_COLUMNS))


def step_trainer_trusted(
    step_trainer_landing: DataFrame, curated: DataFrame, fanout: bool = False
) -> DataFrame:
    """Device readings whose serial belongs to a curated customer (device's own serial kept)."""
    out = join_semi(step_trainer_landing, curated, ["serialnumber"], ["serialnumber"], fanout=fanout)
    return out.select(*names(STEP_TRAINER_COLUMNS))


def machine_learning_curated(step_trusted: DataFrame, accel_trusted: DataFrame) -> DataFrame:
    """Device and phone readings at exactly equal times, whoever owns them; no user column."""
    return align_on_time(step_trusted, accel_trusted)


def owner_aligned(step: DataFrame, accel: DataFrame, curated: DataFrame) -> DataFrame:
    """Device readings paired with the phone readings of the device's own owners.

    Landed and trusted readings give the same pairs, since every owner is a curated
    customer. With landed ones Spark can split the readings of a heavy device.
    """
    return joins.align_on_owner_and_time(step, accel, owner_pairs(curated))


def zone_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """All eight zone tables as lazy DataFrames over the landing tables in ``folder``."""
    cl = tables.customer_landing(spark, folder)
    al = tables.accelerometer_landing(spark, folder)
    sl = tables.step_trainer_landing(spark, folder)
    ct = customer_trusted(cl)
    at = accelerometer_trusted(al, ct)
    cc = customer_curated(ct, al)
    st = step_trainer_trusted(sl, cc)
    ml = machine_learning_curated(st, at)
    return {
        "customer_landing": cl,
        "accelerometer_landing": al,
        "step_trainer_landing": sl,
        "customer_trusted": ct,
        "accelerometer_trusted": at,
        "customer_curated": cc,
        "step_trainer_trusted": st,
        "machine_learning_curated": ml,
    }


# Jobs ----------------------------------------------------------------------


def _root(spark: SparkSession, root: str | None) -> str:
    return root or fresh_dir(spark, "lake")


def customer_landing_to_trusted(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Publish customer_trusted and check that no saved row lacks a consent date."""
    root, customers = _root(spark, root), tables.customer_landing(spark, folder)
    trusted = without_erased(customer_trusted(customers), customers, root)
    saved = publish_rows(trusted, root, "customer_trusted", database)
    assert_no_nulls(saved, CONSENT, "customer_trusted")
    return saved


def accelerometer_landing_to_trusted(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Publish accelerometer_trusted: readings of consenting customers."""
    t = zone_tables(spark, folder)
    return publish_rows(t["accelerometer_trusted"], _root(spark, root), "accelerometer_trusted", database)


def customer_trusted_to_curated(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Publish customer_curated: consenting customers with phone readings."""
    t = zone_tables(spark, folder)
    return publish_rows(t["customer_curated"], _root(spark, root), "customer_curated", database)


def step_trainer_landing_to_trusted(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Publish step_trainer_trusted: readings of curated customers' devices."""
    t = zone_tables(spark, folder)
    return publish_rows(t["step_trainer_trusted"], _root(spark, root), "step_trainer_trusted", database)


def machine_learning_curated_job(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Publish machine_learning_curated: readings paired on equal time."""
    t = zone_tables(spark, folder)
    return publish_rows(t["machine_learning_curated"], _root(spark, root), "machine_learning_curated", database)


def build_lake_tables(
    spark: SparkSession,
    landing: dict[str, DataFrame],
    root: str,
    database: str = DEFAULT_DATABASE,
) -> dict[str, DataFrame]:
    """Run the five jobs in order, each reading by table name what the previous ones saved.

    People whom an erasure removed from the lake at ``root`` stay out until they consent again.
    """

    def named(table: str) -> DataFrame:
        return spark.table(f"{database}.{table}")

    customers, phone = landing["customer_landing"], landing["accelerometer_landing"]
    publish_rows(without_erased(customer_trusted(customers), customers, root), root, "customer_trusted", database)
    trusted = named("customer_trusted")
    assert_no_nulls(trusted, CONSENT, "customer_trusted")
    publish_rows(accelerometer_trusted(phone, trusted), root, "accelerometer_trusted", database)
    publish_rows(customer_curated(trusted, phone), root, "customer_curated", database)
    publish_rows(step_trainer_trusted(landing["step_trainer_landing"], named("customer_curated")), root, "step_trainer_trusted", database)
    # Readings that incremental runs appended are paired once a refresh takes in their files.
    step, phone = (
        saved_rows(spark, root, t).where(F.col(BATCH_COLUMN) <= BUILT_BATCH).select(*names(BUILT_COLUMNS[t]))
        for t in ("step_trainer_trusted", "accelerometer_trusted")
    )
    pairs = machine_learning_curated(step, phone)
    publish_rows(pairs, root, "machine_learning_curated", database)
    return {table: named(table) for table in BUILT_TABLES}


def build_lake(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Build, save and register the five tables; ``(zone, table_name, n_rows)`` of each."""
    landing = {
        "customer_landing": tables.customer_landing(spark, folder),
        "accelerometer_landing": tables.accelerometer_landing(spark, folder),
        "step_trainer_landing": tables.step_trainer_landing(spark, folder),
    }
    built = build_lake_tables(spark, landing, _root(spark, root), database)
    return row_counts([(ZONE_OF[n], n, built[n]) for n in BUILT_TABLES])


def customer_curated_literal(spark: SparkSession, folder: str) -> DataFrame:
    """customer_curated as the literal inner join: one copy per matching phone reading."""
    cl = tables.customer_landing(spark, folder)
    al = tables.accelerometer_landing(spark, folder)
    return customer_curated(customer_trusted(cl), al, fanout=True)


def step_trainer_trusted_literal(spark: SparkSession, folder: str) -> DataFrame:
    """step_trainer_trusted as the literal joins, rows multiplied by the curated copies."""
    cl = tables.customer_landing(spark, folder)
    al = tables.accelerometer_landing(spark, folder)
    sl = tables.step_trainer_landing(spark, folder)
    return step_trainer_trusted(sl, customer_curated(customer_trusted(cl), al, fanout=True), fanout=True)


def align_on_owner_and_time(spark: SparkSession, folder: str) -> DataFrame:
    """Device readings paired with their owners' phone readings at the same time."""
    t = zone_tables(spark, folder)
    return owner_aligned(t["step_trainer_landing"], t["accelerometer_landing"], t["customer_curated"])
