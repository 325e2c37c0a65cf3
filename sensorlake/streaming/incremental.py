"""Incremental consent gating of newly landed sensor files.

Each run moves only the files that landed since the last run through the gate
and appends the passing rows to the lake's trusted table, beside the rows that
full builds save there; bad lines are set aside. A table needs one checkpoint
folder for its whole life: it numbers the appended batches.
The keys of the customer side are saved once per run, so a customer who
withdraws between runs keeps the rows already appended (a full rebuild or
``purge_withdrawn_readings`` removes them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.operators.joins import join_anti, join_semi
from sensorlake.plans.erasure import without_erased
from sensorlake.plans.zones import customer_curated, customer_trusted
from sensorlake.schemas import SOURCE_COLUMNS
from sensorlake.sources.catalog import (
    BATCH_COLUMN, BUILT_BATCH, DEFAULT_DATABASE, FILES_TAKEN, part_key, read_batches, register_rows, write_batch,
    write_rows, zone_path,
)
from sensorlake.sources.landed_json import STATUS_BLANK, STATUS_GOOD, parse_landed_lines
from sensorlake.streaming.feeds import each_batch_once, landed_line_stream, run_available
from sensorlake.workspace import saved

LINE_KEEP = ["line_id", "source", "path", "line_number", "landed_at", "line"]
BAD_SCHEMA = "line_id bigint, source string, path string, line_number int, reason string"


def _gate_stream(
    spark: SparkSession,
    feed: str,
    source: str,
    keys: DataFrame,
    line_key: str,
    key: str,
    root: str,
    bad: str,
    checkpoint: str,
    max_files_per_trigger: int,
    database: str,
) -> DataFrame:
    columns, table = SOURCE_COLUMNS[source], f"{source}_trusted"
    out, taken = zone_path(root, "trusted", table), zone_path(root, "landing", FILES_TAKEN)
    keys = saved(keys, "gate-keys").hint("merge")  # a broadcast in each batch would send all keys through Spark's driver
    lines = landed_line_stream(spark, feed, max_files_per_trigger).where(F.col("source") == source)
    parsed = parse_landed_lines(lines, columns, keep=LINE_KEEP)
    names = [n for n, _ in columns]

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = join_anti(batch, read_batches(spark, taken, "path string"), ["path"], ["path"])  # a refresh has those
        good = batch.where(F.col("status") == STATUS_GOOD).select("line_id", *names)
        write_rows(join_semi(good, keys, [line_key], [key]), out, batch_id, part_key(table))
        rejected = batch.where(~F.col("status").isin(STATUS_GOOD, STATUS_BLANK)).select(
            "line_id", "source", "path", "line_number", F.col("status").alias("reason")
        )
        write_batch(rejected, bad, batch_id)

    run_available(parsed, each_batch_once(handle), checkpoint)
    rows = register_rows(spark, root, table, database)
    return rows.where(F.col(BATCH_COLUMN) > BUILT_BATCH).select("line_id", *names)


def trusted_emails(customers: DataFrame, root: str) -> DataFrame:
    """The emails whose phone readings pass: those of consenting customer records not erased from the lake at ``root``."""
    return without_erased(customer_trusted(customers), customers, root).select("email").where(F.col("email").isNotNull()).dropDuplicates()


def curated_serials(customers: DataFrame, accel_landing: DataFrame, root: str) -> DataFrame:
    """The serials whose device readings pass: those of consenting customers with phone readings."""
    curated = customer_curated(without_erased(customer_trusted(customers), customers, root), accel_landing.hint("merge"))
    return curated.select("serialnumber").where(F.col("serialnumber").isNotNull()).dropDuplicates()


def gate_accelerometer_files(
    spark: SparkSession,
    feed: str,
    customers: DataFrame,
    root: str,
    bad: str,
    checkpoint: str,
    max_files_per_trigger: int = 4,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Append readings of consenting customers from new files to ``accelerometer_trusted``; return all appended rows."""
    return _gate_stream(
        spark, feed, "accelerometer", trusted_emails(customers, root), "user", "email", root, bad, checkpoint,
        max_files_per_trigger, database,
    )


def gate_step_trainer_files(
    spark: SparkSession,
    feed: str,
    customers: DataFrame,
    accel_landing: DataFrame,
    root: str,
    bad: str,
    checkpoint: str,
    max_files_per_trigger: int = 4,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Append readings of curated customers' devices from new files to ``step_trainer_trusted``; return all appended rows."""
    return _gate_stream(
        spark, feed, "step_trainer", curated_serials(customers, accel_landing, root), "serialnumber", "serialnumber", root,
        bad, checkpoint, max_files_per_trigger, database,
    )


def bad_lines(spark: SparkSession, bad: str) -> DataFrame:
    return read_batches(spark, bad, BAD_SCHEMA)
