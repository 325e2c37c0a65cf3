"""Landing-zone jobs over landed JSON lines: typed ingest, strict checks, file reports.

Input is the line-level record of landed files (line_id, source, path,
line_number, landed_at, line), as produced by
:func:`sensorlake.sources.landed_json.read_landed_files` from a landing folder
tree or kept as a table by the landing service.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.functions.columns import landed_ms
from sensorlake.plans.zones import build_lake_tables
from sensorlake.schemas import SOURCE_COLUMNS, STEP_TRAINER_COLUMNS, names
from sensorlake.sources import landed_json, tables
from sensorlake.sources.catalog import DEFAULT_DATABASE, append_evolving, publish, zone_path
from sensorlake.sources.landed_json import STATUS_BLANK, STATUS_GOOD
from sensorlake.workspace import fresh_dir

FIRMWARE_COLUMN = ("firmwareversion", "string")


def ingest_source(
    lines: DataFrame, source: str, root: str, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Typed good lines of ``source`` saved as ``<root>/landing/<source>_landing``.

    Bad lines are set aside with their path and line number under
    ``<root>/quarantine/<source>_bad_lines``. Returns the saved good rows.
    """
    parsed = landed_json.parse_source(lines, source).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good, bad = landed_json.split_parsed(parsed, source)
        publish(bad, root, "quarantine", f"{source}_bad_lines", database)
        return publish(good, root, "landing", f"{source}_landing", database)
    finally:
        parsed.unpersist()


def build_lake_from_files(
    spark: SparkSession, folder: str, root: str, database: str = DEFAULT_DATABASE
) -> dict[str, DataFrame]:
    """The five zone tables from the JSON-lines folders ``customer``, ``accelerometer`` and ``step_trainer``.

    Files may lie in subfolders of these. Typed landing tables and bad lines are
    saved on the way, as by :func:`ingest_source`.
    """
    landing = {}
    for source in SOURCE_COLUMNS:
        lines = landed_json.read_landed_files(spark, f"{folder.rstrip('/')}/{source}", source)
        landing[f"{source}_landing"] = ingest_source(lines, source, root, database).drop("line_id")
    return build_lake_tables(spark, landing, root, database)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Every line that would make a strict load of its source fail."""
    parsed = landed_json.parse_all_sources(lines)
    return parsed.where(~F.col("status").isin(STATUS_GOOD, STATUS_BLANK)).select(
        "line_id", "source", "path", "line_number"
    )


def file_inventory(lines: DataFrame) -> DataFrame:
    parsed = landed_json.parse_all_sources(lines)
    good = F.col("status") == STATUS_GOOD
    return parsed.groupBy("path").agg(
        F.min("source").alias("source"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("status") == STATUS_BLANK).alias("n_blank"),
        F.count_if(~F.col("status").isin(STATUS_GOOD, STATUS_BLANK)).alias("n_bad"),
        F.min(F.when(good, F.col("event_time"))).alias("min_event"),
        F.max(F.when(good, F.col("event_time"))).alias("max_event"),
    )


def delay_profile(lines: DataFrame) -> DataFrame:
    sensor = lines.where(F.col("source").isin("accelerometer", "step_trainer"))
    parsed = landed_json.parse_all_sources(sensor)
    rows = parsed.where((F.col("status") == STATUS_GOOD) & F.col("event_time").isNotNull())
    hours = F.floor((landed_ms(F.col("landed_at")) - F.col("event_time")) / F.lit(3_600_000))
    return rows.groupBy("source", hours.cast("bigint").alias("delay_hours")).agg(
        F.count(F.lit(1)).alias("n_lines")
    )


def widened_step_readings(step_landing: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The old step table and the landed step lines with the firmware column."""
    good, _ = landed_json.ingest(lines, "step_trainer", extra_columns=[FIRMWARE_COLUMN])
    return step_landing.select(*names(STEP_TRAINER_COLUMNS)), good.drop("line_id")


# Jobs ----------------------------------------------------------------------


def ingest_accelerometer_json(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return ingest_source(tables.landing_lines(spark, folder), "accelerometer", root or fresh_dir(spark, "lake"))


def ingest_step_trainer_json(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return ingest_source(tables.landing_lines(spark, folder), "step_trainer", root or fresh_dir(spark, "lake"))


def ingest_customer_json(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    return ingest_source(tables.landing_lines(spark, folder), "customer", root or fresh_dir(spark, "lake"))


def strict_json_validation(spark: SparkSession, folder: str) -> DataFrame:
    return bad_lines(tables.landing_lines(spark, folder))


def landing_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return file_inventory(tables.landing_lines(spark, folder))


def arrival_delay_profile(spark: SparkSession, folder: str) -> DataFrame:
    return delay_profile(tables.landing_lines(spark, folder))


def step_trainer_schema_evolution(
    spark: SparkSession, folder: str, root: str | None = None, database: str = DEFAULT_DATABASE
) -> DataFrame:
    """Register the step table, then append landed lines that carry a firmware field.

    The append adds ``firmwareversion`` to the registered table first; old rows
    read it as null. An append that changes an existing column's type is refused.
    A second run replaces the rows of the first.
    """
    root = root or fresh_dir(spark, "lake")
    old, new = widened_step_readings(tables.step_trainer_landing(spark, folder), tables.landing_lines(spark, folder))
    path = zone_path(root, "landing", "step_trainer_firmware")
    append_evolving(old, database, "step_trainer_firmware", path, "table")
    widened = append_evolving(new, database, "step_trainer_firmware", path, "landed-lines")
    return widened.select(*names(STEP_TRAINER_COLUMNS), FIRMWARE_COLUMN[0])
