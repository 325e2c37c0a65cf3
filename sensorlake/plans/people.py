"""People counted once: customers entered twice with typing errors, and who was active in any range of days."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import epoch_ms_date
from sensorlake.sources import tables
from sensorlake.sources.catalog import DEFAULT_DATABASE, publish
from sensorlake.workspace import fresh_dir, saved

FIELDS = ["name", "email", "phone"]
LEVELS = 4  # the same, up to two letters changed (one typing error), up to four, more
SKETCH_SIZE = 14  # log2 of a sketch's buckets: a standard error of about 0.8%


# Table transformations -----------------------------------------------------


def comparable(customers: DataFrame) -> DataFrame:
    """Serial numbers with name and email in lower case and the phone's digits."""
    return customers.select(
        F.col("serialnumber").alias("serial"), F.trim(F.lower("customername")).alias("name"),
        F.trim(F.lower("email")).alias("email"), F.regexp_replace("phone", "[^0-9]", "").alias("phone"),
    )


def alikeness(column: str) -> Column:
    distance = F.levenshtein(F.col(f"a.{column}"), F.col(f"b.{column}"), 4)  # -1 if above
    return F.when(distance == 0, 0).when(distance.between(1, 2), 1).when(distance.between(3, 4), 2).otherwise(3)


def compared(pairs: DataFrame) -> DataFrame:
    """``pairs`` (a, b) of records with the level of alikeness of each field."""
    return pairs.select(F.col("a.serial").alias("one"), F.col("b.serial").alias("other"), *[alikeness(f).alias(f) for f in FIELDS])


def candidate_pairs(records: DataFrame) -> DataFrame:
    """Pairs of records that agree in one end of the email or name and one end of the phone number.

    A typing error changes one end only, so records with an error in every field still share
    such a key, while a key of two fields is rare among strangers.
    """
    start, end = (lambda c: F.substring(c, 1, 5)), (lambda c: F.right(F.col(c), F.lit(5)))
    local = records.withColumn("local", F.substring_index("email", "@", 1))
    keys = [F.concat_ws("|", F.lit(f"{i}{j}"), text, digits) for i, text in enumerate([start("local"), end("local"), start("name"), end("name")])
            for j, digits in enumerate([start("phone"), end("phone")])]
    blocks = local.select(F.struct(*records.columns).alias("record"), F.explode(F.array(*keys)).alias("key"))
    one, other = blocks.select("key", F.col("record").alias("a")), blocks.select("key", F.col("record").alias("b"))
    return one.join(other, "key").where("a.serial < b.serial").select("a", "b").distinct()


def chance_levels(records: DataFrame) -> np.ndarray:
    """How often each field is alike between strangers, a row per field, from pairs dealt at random."""
    dealt = records.select(F.struct(*records.columns).alias("a"), F.pmod(F.xxhash64(F.lit(7), "serial"), F.lit(max(records.count() // 4, 1))).alias("deal"))
    pairs = dealt.join(dealt.withColumnRenamed("a", "b"), "deal").where("a.serial < b.serial")
    counts = compared(pairs).agg(*[F.count_if(F.col(f) == k).alias(f"{f}{k}") for f in FIELDS for k in range(LEVELS)]).first()
    table = np.array([[counts[f"{f}{k}"] for k in range(LEVELS)] for f in FIELDS], float)
    return (table + [0.01, 0.01, 0.01, 1]) / (table.sum(axis=1, keepdims=True) + 1.03)


def fit_matches(patterns: np.ndarray, counts: np.ndarray, chance: np.ndarray, rounds: int = 100) -> tuple[np.ndarray, float]:
    """How often each field is alike between records of one person, and the share of such pairs, by expectation-maximisation.

    ``patterns`` has a row for each combination of levels that occurs; ``chance`` stays fixed.
    """
    same = np.tile([0.4, 0.4, 0.15, 0.05], (len(chance), 1))
    share, fields = 0.5, np.arange(len(chance))
    for _ in range(rounds):
        match = share * same[fields, patterns].prod(axis=1)
        posterior = match / (match + (1 - share) * chance[fields, patterns].prod(axis=1))
        weight = posterior * counts
        for f in fields:
            same[f] = (np.bincount(patterns[:, f], weight, LEVELS) + 0.01) / (weight.sum() + 0.01 * LEVELS)
        share = float(np.clip(weight.sum() / max(counts.sum(), 1), 1e-6, 1 - 1e-6))
    return same, share


def link_retyped(customers: DataFrame) -> DataFrame:
    """``(serial_a, serial_b, match_probability)`` for pairs of records that are more likely one person than not.

    ``customers`` has one record per serial. Records that are equal in all three fields are
    linked to the first of them only, with probability 1, and compared with others once.
    """
    records = comparable(customers).where("serial is not null and name is not null and email is not null and phone is not null")
    firsts = records.groupBy(*FIELDS).agg(F.min("serial").alias("first"))
    copies = records.join(firsts, FIELDS).where("serial <> first").select(F.col("first").alias("serial_a"), F.col("serial").alias("serial_b"), F.lit(1.0).alias("match_probability"))
    records = saved(firsts.select(F.col("first").alias("serial"), *FIELDS), "records")
    pairs = saved(compared(candidate_pairs(records)), "record-pairs")
    patterns = pairs.groupBy(*FIELDS).agg(F.count(F.lit(1)).alias("n")).collect()  # one row per combination of levels
    if not patterns:
        return copies
    levels, counts = np.array([r[:3] for r in patterns]), np.array([r.n for r in patterns], float)
    chance = chance_levels(records)
    same, share = fit_matches(levels, counts, chance)
    odds = F.lit(float(np.log(share / (1 - share))))
    for i, f in enumerate(FIELDS):
        odds += F.element_at(F.array(*[F.lit(float(x)) for x in np.log(same[i] / chance[i])]), F.col(f) + 1)
    linked = pairs.select(F.col("one").alias("serial_a"), F.col("other").alias("serial_b"), (1 / (1 + F.exp(-odds))).alias("match_probability"))
    return linked.where("match_probability >= 0.5").unionByName(copies)


def daily_sketches(phone: DataFrame, step: DataFrame) -> DataFrame:
    """``(day, users, devices)``: sketches of the distinct users and devices with readings on each UTC day."""
    users = phone.where("user is not null and timestamp is not null").select(epoch_ms_date(F.col("timestamp")).alias("day"), "user", F.lit(None).cast("string").alias("device"))
    devices = step.where("serialnumber is not null and sensorreadingtime is not null").select(
        epoch_ms_date(F.col("sensorreadingtime")).alias("day"), F.lit(None).cast("string").alias("user"), F.col("serialnumber").alias("device")
    )
    return users.unionByName(devices).where("day is not null").groupBy("day").agg(
        F.hll_sketch_agg("user", SKETCH_SIZE).alias("users"), F.hll_sketch_agg("device", SKETCH_SIZE).alias("devices")
    )


def active_in_windows(sketches: DataFrame, windows: tuple[int, ...] = (7, 28)) -> DataFrame:
    """Estimated users and devices in the ``window_days`` days that end with each day of ``sketches``, from the sketches alone."""
    days = sketches.select(F.col("day").alias("last"), F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    covered = days.select("last", "window_days", F.explode(F.sequence(F.expr("date_sub(last, window_days - 1)"), "last")).alias("day"))
    return covered.join(sketches, "day").groupBy(F.col("last").alias("day"), F.col("window_days").cast("int").alias("window_days")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("approx_users"),
        F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("approx_devices"),
    )


# Jobs ----------------------------------------------------------------------


def rolling_active_people(spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Save a summary of each day's people and devices, then count the weeks and four weeks up to each day from it."""
    sketches = daily_sketches(tables.accelerometer_landing(spark, folder), tables.step_trainer_landing(spark, folder))
    return active_in_windows(publish(sketches, root or fresh_dir(spark, "lake"), "curated", "daily_active_people", database))
