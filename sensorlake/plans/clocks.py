"""Device clocks that run ahead of or behind their owner's phone, and pairs with the clock put right."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.columns import floor_to
from sensorlake.operators.series import dealt_by
from sensorlake.sources.catalog import DEFAULT_DATABASE, publish
from sensorlake.workspace import fresh_dir

MOST_MS = 60_000
OFFSETS = "device_clock_offsets"


def clock_offsets(step: DataFrame, phone: DataFrame, owners: DataFrame, most_ms: int = MOST_MS) -> DataFrame:
    """``(owner_serial, owner_email, offset_ms)``: what to add to a device's times to get its owner's phone times.

    Every device reading votes for the distance to each phone reading within ``most_ms``; the
    distance that most distinct device times share wins. If several tie, or no reading is
    near enough, the clock can't be judged and offset_ms is null. Readings are paired
    stretch by stretch and counted before they are shuffled, so busy devices are spread out.
    """
    width = most_ms + 1
    stretch = floor_to(F.col("t"), width)
    times = step.where("sensorreadingtime is not null").select("serialnumber", F.col("sensorreadingtime").alias("t")).distinct()
    device = times.join(owners, F.col("serialnumber") == F.col("owner_serial")).select(
        "owner_serial", "owner_email", "t", F.explode(F.array(stretch - width, stretch, stretch + width)).alias("stretch")
    )
    near = phone.where("timestamp is not null").select(F.col("user").alias("owner_email"), F.col("timestamp").alias("p"))
    near = dealt_by(near.withColumn("stretch", floor_to(F.col("p"), width)), "owner_email", "stretch").distinct()
    distance = F.col("p") - F.col("t")
    votes = (
        device.join(near, ["owner_email", "stretch"]).where(F.abs(distance) <= most_ms)
        .groupBy("owner_serial", "owner_email", distance.alias("offset")).agg(F.count(F.lit(1)).alias("n"))
    )
    # As a number, votes weigh more than any distance. Of plain numbers Spark keeps the largest; structs it would sort first.
    weight = 2 * most_ms + 1
    score = F.col("n") * weight
    best = votes.groupBy("owner_serial", "owner_email").agg(F.max(score + F.col("offset")).alias("high"), F.max(score - F.col("offset")).alias("low"))
    only_one = (F.col("high") + F.col("low")) % weight == 0  # else the rest is how far the tied distances lie apart
    offset = F.when(only_one, F.expr("(high - low) div 2"))
    return owners.join(best, ["owner_serial", "owner_email"], "left").select("owner_serial", "owner_email", offset.alias("offset_ms"))


def align_corrected(step: DataFrame, phone: DataFrame, offsets: DataFrame) -> DataFrame:
    """Device readings paired with their owners' phone readings at the same corrected time, with the ``offset_ms`` used."""
    judged = offsets.where("offset_ms is not null")
    corrected = step.join(judged, F.col("serialnumber") == F.col("owner_serial")).withColumn("phone_time", F.col("sensorreadingtime") + F.col("offset_ms"))
    return corrected.join(phone, (F.col("owner_email") == F.col("user")) & (F.col("phone_time") == F.col("timestamp"))).select(
        *[step[c] for c in step.columns], "timestamp", "x", "y", "z", "offset_ms"
    )


def align_with_clock_correction(
    step: DataFrame, phone: DataFrame, owners: DataFrame, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Save the clock offset of every device and owner, then pair their readings by it.

    Owners whose clock can't be judged are in the saved table with a null offset, and have no pairs.
    """
    root = root or fresh_dir(step.sparkSession, "lake")
    return align_corrected(step, phone, publish(clock_offsets(step, phone, owners), root, "curated", OFFSETS, database))
