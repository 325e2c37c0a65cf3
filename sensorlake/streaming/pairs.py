"""Training pairs of device and phone readings, made as both kinds of files land.

Every batch saves its readings that pass the consent gates, then pairs its device
readings with all phone readings so far and its phone readings with earlier device
readings. So each pair is made once, by the batch that brings its second half,
however far apart the two land. Of the earlier readings only the files whose times
overlap the batch are read. The joins ask for a merge of sorted readings: a broadcast
would send a batch's readings, or the keys of all customers, through Spark's driver.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.joins import join_semi
from sensorlake.schemas import SOURCE_COLUMNS, SOURCE_EVENT_TIME, ddl
from sensorlake.sources.catalog import (
    BATCH_COLUMN, DEFAULT_DATABASE, numbered_batches, read_batches, register_table, write_batch, zone_path,
)
from sensorlake.sources.landed_json import parse_source, split_parsed
from sensorlake.streaming.feeds import each_batch_once, landed_line_stream, run_available
from sensorlake.streaming.incremental import curated_serials, trusted_emails
from sensorlake.workspace import saved

TABLE = "training_pairs"
PAIR_SCHEMA = (
    "step_line_id bigint, phone_line_id bigint, sensorreadingtime bigint, serialnumber string, distancefromobject int, "
    "x float, y float, z float"
)


def paired(step: DataFrame, phone: DataFrame) -> DataFrame:
    """Device and phone readings of equal times, with the ids of their lines."""
    step, phone = step.withColumnRenamed("line_id", "step_line_id"), phone.withColumnRenamed("line_id", "phone_line_id")
    return step.hint("merge").join(phone, F.col("sensorreadingtime") == F.col("timestamp")).select(
        "step_line_id", "phone_line_id", "sensorreadingtime", "serialnumber", "distancefromobject", "x", "y", "z"
    )


def training_pairs(
    spark: SparkSession,
    feed: str,
    customers: DataFrame,
    accel_landing: DataFrame,
    root: str,
    checkpoint: str,
    max_files_per_trigger: int = 4,
    database: str = DEFAULT_DATABASE,
) -> DataFrame:
    """Append the pairs that newly landed files complete to the lake's ``training_pairs``; return the whole table.

    Bad lines are set aside under ``<root>/quarantine``.
    """
    gates = {
        "step_trainer": ("serialnumber", saved(curated_serials(customers, accel_landing, root), "gate-serials"), "serialnumber"),
        "accelerometer": ("user", saved(trusted_emails(customers, root), "gate-emails"), "email"),
    }
    out = zone_path(root, "curated", TABLE)
    lines = landed_line_stream(spark, feed, max_files_per_trigger).where(F.col("source").isin(*gates))

    def passed(source: str) -> DataFrame:
        columns = "line_id bigint, " + ddl(SOURCE_COLUMNS[source])
        return numbered_batches(spark, zone_path(root, "trusted", f"{source}_passed"), columns)

    def earlier(source: str, batch_id: int, partners: DataFrame, their_time: str) -> DataFrame:
        """Readings of earlier batches within the time span of ``partners``."""
        first, last = partners.agg(F.min(their_time), F.max(their_time)).first()
        time = F.col(SOURCE_EVENT_TIME[source])
        return passed(source).where((F.col(BATCH_COLUMN) < batch_id) & time.between(F.lit(first), F.lit(last)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        for source, (key, allowed, allowed_key) in gates.items():
            parsed = parse_source(batch, source).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                good, bad = split_parsed(parsed, source)
                write_batch(join_semi(good, allowed.hint("merge"), [key], [allowed_key]), zone_path(root, "trusted", f"{source}_passed"), batch_id)
                write_batch(bad, zone_path(root, "quarantine", f"{source}_bad_lines"), batch_id)
            finally:
                parsed.unpersist()
        step, phone = (passed(source).where(F.col(BATCH_COLUMN) == batch_id) for source in gates)
        old_phone = earlier("accelerometer", batch_id, step, "sensorreadingtime")
        old_step = earlier("step_trainer", batch_id, phone, "timestamp")
        write_batch(paired(step, phone.unionByName(old_phone)).unionByName(paired(old_step, phone)), out, batch_id)

    run_available(lines, each_batch_once(handle), checkpoint)
    register_table(spark, database, TABLE, out, StructType.fromDDL(PAIR_SCHEMA))
    return read_batches(spark, out, PAIR_SCHEMA)
