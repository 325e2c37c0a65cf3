"""Devices that stop sending, reported while they are still silent.

Each batch keeps one number per device, the landing time of its last good line, and saves
the silences that its lines end. A device is still silent if the newest landing time of any
line is too long after its last one, so a silence is reported although nothing more comes
from that device. Files must come in the order in which they landed.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorlake.functions.columns import floor_to
from sensorlake.sources.catalog import BATCH_COLUMN, numbered_batches, read_batches, write_batch
from sensorlake.sources.landed_json import STATUS_GOOD, parse_source
from sensorlake.streaming.feeds import landed_line_stream, run_available

WEEK_MS = 7 * 86_400_000
SEEN = "device string, first long, last long"
SILENCES = "device string, silent_from long, resumed_at long"


def ended_silences(seen: DataFrame, max_silence_ms: int) -> DataFrame:
    """The silences between the stretches of time, ``first`` to ``last``, in which devices were seen."""
    earlier = Window.partitionBy("device").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    return seen.withColumn("silent_from", F.max("last").over(earlier)).where(
        F.col("first") - F.col("silent_from") > max_silence_ms * 1000
    ).select("device", "silent_from", F.col("first").alias("resumed_at"))


def silent_devices(
    spark: SparkSession, feed: str, out: str, checkpoint: str, max_silence_ms: int = WEEK_MS, max_files_per_trigger: int = 4
) -> DataFrame:
    """Take in the files that landed since the last run; return all silences so far.

    A device is silent if more than ``max_silence_ms`` pass after one of its good lines landed
    without another. ``resumed_at`` is null as long as it stays silent.
    """
    lines = landed_line_stream(spark, feed, max_files_per_trigger)
    width = max(max_silence_ms * 1000, 1)  # no silence fits between two landings of one stretch

    def handle(batch: DataFrame, batch_id: int) -> None:
        device = F.when(F.col("status") == STATUS_GOOD, F.col("serialnumber")).alias("device")
        landed = parse_source(batch, "step_trainer").select(device, F.unix_micros("landed_at").alias("landed"))
        new = landed.groupBy("device", floor_to(F.col("landed"), width).alias("stretch")).agg(
            F.min("landed").alias("first"), F.max("landed").alias("last")
        ).drop("stretch").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_batch(new.agg(F.max("last").alias("newest")), f"{out}/clock", batch_id)
            before = last_seen(spark, out, batch_id).select("device", F.col("last").alias("first"), "last")
            seen = new.where("device is not null").unionByName(before)
            write_batch(ended_silences(seen, max_silence_ms), f"{out}/silences", batch_id)
            write_batch(seen.groupBy("device").agg(F.max("first").alias("first"), F.max("last").alias("last")), f"{out}/seen", batch_id)
        finally:
            new.unpersist()

    run_available(lines, handle, checkpoint)
    return current_silences(spark, out, max_silence_ms)


def last_seen(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """When each device was last seen, after the last batch or after the last one ``before`` a batch."""
    clock = numbered_batches(spark, f"{out}/clock", "newest long")  # has a row for every batch
    if before is not None:
        clock = clock.where(F.col(BATCH_COLUMN) < before)
    last = clock.agg(F.max(BATCH_COLUMN)).first()[0]
    return numbered_batches(spark, f"{out}/seen", SEEN).where(F.col(BATCH_COLUMN) == F.lit(last)).drop(BATCH_COLUMN)


def current_silences(spark: SparkSession, out: str, max_silence_ms: int = WEEK_MS) -> DataFrame:
    """One row per silence; one that has ended never changes, and each device has at most one that has not."""
    newest = read_batches(spark, f"{out}/clock", "newest long").agg(F.max("newest")).first()[0]
    lasting = last_seen(spark, out).where(F.lit(newest).cast("bigint") - F.col("last") > max_silence_ms * 1000)
    found = read_batches(spark, f"{out}/silences", SILENCES).unionByName(
        lasting.select("device", F.col("last").alias("silent_from"), F.lit(None).cast("bigint").alias("resumed_at"))
    )
    return found.select(
        F.col("device").alias("serialnumber"), F.timestamp_micros("silent_from").alias("silent_from"), F.timestamp_micros("resumed_at").alias("resumed_at")
    )
