"""Reading landing and zone tables from folders, files and the catalog."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.schemas import LANDED_LINE_COLUMNS, LANDING_TABLES, ddl


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Select ``columns`` in order, matching names ignoring case, cast to their types.

    A column missing from ``df`` reads as null, as an absent JSON key would.
    """
    by_lower = {c.lower(): c for c in df.columns}
    out = []
    for name, kind in columns:
        src = by_lower.get(name.lower())
        expr = df[src].cast(kind) if src is not None else F.lit(None).cast(kind)
        out.append(expr.alias(name))
    return df.select(*out)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A Parquet table stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_landing(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the three landing tables, with its lower-case typed columns."""
    return typed(read_table(spark, folder, name), LANDING_TABLES[name])


def customer_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, folder, "customer_landing")


def accelerometer_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, folder, "accelerometer_landing")


def step_trainer_landing(spark: SparkSession, folder: str) -> DataFrame:
    return read_landing(spark, folder, "step_trainer_landing")


def landing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The line-level record of landed JSON files, typed."""
    return typed(read_table(spark, folder, "landing_lines"), LANDED_LINE_COLUMNS)


def scan_parquet(spark: SparkSession, paths: Sequence[str], recurse: bool = True) -> DataFrame:
    """Parquet from several folders and their subfolders.

    ``recurse`` turns off partition discovery; read partitioned output without it.
    """
    return spark.read.option("recursiveFileLookup", recurse).parquet(*paths)


def scan_json_lines(
    spark: SparkSession,
    paths: Sequence[str],
    schema: str | None = None,
    recurse: bool = True,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """One JSON object per line from several folders and their subfolders.

    Without a schema Spark infers one (an extra pass over the files). The reader
    matches keys by exact case; for landing files whose writers vary the key
    case, read lines with :mod:`sensorlake.sources.landed_json` instead.
    """
    reader = spark.read.option("recursiveFileLookup", recurse).option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(list(paths), multiLine=False)


def scan_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """A whole catalog table by name (``database.table``)."""
    return spark.table(name)


def landed_line_schema() -> str:
    return ddl(LANDED_LINE_COLUMNS)
