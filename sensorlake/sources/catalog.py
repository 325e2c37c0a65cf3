"""Zone sinks and catalog registration.

Zone tables live at ``<root>/<zone>/<table>`` as Parquet and are registered as
external tables of a catalog database, so jobs can read each other by name.
The five built tables are kept in batches: one that full builds replace, and one for
each run of a refresh or an incremental job. Each batch is dealt into parts by person,
device or day.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.functions.columns import MS_PER_DAY
from sensorlake.schemas import BUILT_COLUMNS, ZONE_OF, ddl, names
from sensorlake.workspace import saved

DEFAULT_DATABASE = "sensor_lake"
BATCH_COLUMN = "batch_id"
BUILT_BATCH = -1  # the batch of the rows that a full build saved; those of refreshes have lower numbers
PART_COLUMN = "part"
PARTS = 16
FILES_TAKEN = "files_taken"  # the landed files that refreshes took in


def zone_path(root: str, zone: str, table: str) -> str:
    return f"{root.rstrip('/')}/{zone}/{table}"


def sink_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` as Parquet; batch builds overwrite so a re-run never doubles rows."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def exists(spark: SparkSession, path: str) -> bool:
    """True if a file or folder ``path`` exists on the file system it names."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _located_at(spark: SparkSession, name: str, path: str) -> bool:
    """True if the table ``name`` is registered over the folder ``path``."""
    if not spark.catalog.tableExists(name):
        return False
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    wanted = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    wanted = wanted.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(wanted)
    return any(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(r["data_type"]).equals(wanted) for r in rows)


def register_table(
    spark: SparkSession, database: str, table: str, path: str, schema: StructType, partition_by: Sequence[str] = ()
) -> str:
    """Register the Parquet folder ``path`` as ``database.table`` with the columns of ``schema``.

    An entry with the same folder and columns stays, so readers never find it
    missing. Partitions are brought in line with the folders that exist.
    """
    name = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    fields = sorted(schema.fields, key=lambda f: f.name in partition_by)
    if spark.catalog.tableExists(name) and not (
        _located_at(spark, name, path)
        and [(f.name, f.dataType) for f in spark.table(name).schema.fields] == [(f.name, f.dataType) for f in fields]
    ):
        spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    parts = "OPTIONS (recursiveFileLookup 'true')"  # finds the rows of all batches
    if partition_by:
        parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet {parts} LOCATION '{path}'")
    if partition_by and exists(spark, path):
        spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return name


def publish(
    df: DataFrame,
    root: str,
    zone: str,
    table: str,
    database: str = DEFAULT_DATABASE,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Save a zone table, register it, and return it as read back from storage."""
    spark = df.sparkSession
    path = zone_path(root, zone, table)
    sink_parquet(df, path, "overwrite", partition_by)
    register_table(spark, database, table, path, df.schema, partition_by)
    return spark.read.schema(df.schema).parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows to ``<folder>/batch_id=<n>``, replacing a retry."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def numbered_batches(spark: SparkSession, folder: str, schema: str, more: str = "") -> DataFrame:
    """All rows written by :func:`write_batch` into ``folder`` (none if it does not exist), and their ``batch_id``."""
    columns = f"{schema}, {BATCH_COLUMN} bigint{more}"
    if not exists(spark, folder):
        return spark.createDataFrame([], columns)
    return spark.read.schema(columns).parquet(folder)


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """The rows of :func:`numbered_batches` without the number of their batch."""
    return numbered_batches(spark, folder, schema).drop(BATCH_COLUMN)


def table_files(spark: SparkSession, path: str) -> set[str]:
    """The Parquet files below the folder ``path``."""
    if not exists(spark, path):
        return set()
    return set(spark.read.schema("any int").option("recursiveFileLookup", True).parquet(path).inputFiles())


def write_rows(df: DataFrame, path: str, batch_id: int, key: Column, parts: int = PARTS) -> None:
    """Write one batch of a zone table, replacing a retry; a new built batch also replaces all that refreshes added.

    Rows lie in parts by ``key``, so that deleting some of them rewrites little. New files
    are swapped in when all are written, so a failed write leaves the old rows as they were.
    """
    spark, folder = df.sparkSession, f"{path.rstrip('/')}/{BATCH_COLUMN}={batch_id}"
    replaced = f"/{BATCH_COLUMN}={'-' if batch_id == BUILT_BATCH else f'{batch_id}/'}"
    old = {f for f in table_files(spark, path) if replaced in f}
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    df.withColumn(PART_COLUMN, part).hint("rebalance", PART_COLUMN).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(PART_COLUMN).parquet(folder)
    files = table_files(spark, path)
    emptied = {f.rsplit("/", 1)[0] for f in old & files}
    if not files:
        emptied.add(f"{folder}/{PART_COLUMN}=0")
    nothing = spark.createDataFrame([], df.schema)
    for left in emptied:
        nothing.write.mode("overwrite").parquet(left)


def saved_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A built zone table: its columns, ``line_id`` (null for built rows), and the batch and part of each row."""
    path, columns = zone_path(root, ZONE_OF[table], table), f"line_id bigint, {ddl(BUILT_COLUMNS[table])}"
    return numbered_batches(spark, path, columns, f", {PART_COLUMN} int")


def register_rows(spark: SparkSession, root: str, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Register a built zone table over all its batches and return :func:`saved_rows`.

    By name it has its own columns only.
    """
    register_table(spark, database, table, zone_path(root, ZONE_OF[table], table), StructType.fromDDL(ddl(BUILT_COLUMNS[table])))
    return saved_rows(spark, root, table)


def part_key(table: str) -> Column:
    """What the rows of a built zone table are dealt into parts by: people, devices, or days for the training table."""
    if table == "machine_learning_curated":
        return F.floor(F.col("sensorreadingtime") / MS_PER_DAY)
    return F.col({"accelerometer_trusted": "user", "step_trainer_trusted": "serialnumber"}.get(table, "email"))


def publish_rows(df: DataFrame, root: str, table: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Save the built rows of a zone table, register it and return the whole table as read back.

    A build replaces only what earlier builds and refreshes saved. Rows that incremental
    runs appended from landed files lie in batches of their own and stay.
    """
    columns = names(BUILT_COLUMNS[table])
    write_rows(df.select(*columns), zone_path(root, ZONE_OF[table], table), BUILT_BATCH, part_key(table))
    return register_rows(df.sparkSession, root, table, database).select(*columns)


def matching(rows: DataFrame, keys: DataFrame, on: Sequence[str], how: str = "left_semi") -> DataFrame:
    """``rows`` with (or, by ``left_anti``, without) a match among ``keys`` in the columns ``on``; null matches null."""
    keys = keys.select(*[F.col(c).alias(f"_{c}") for c in on]).distinct()
    same = F.lit(True)
    for c in on:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(keys, same, how)


def delete_keys(
    table: DataFrame, keys: DataFrame, on: Sequence[str], path: str, partition: Sequence[str], found: DataFrame | None = None
) -> None:
    """Delete the rows of ``table`` that match ``keys`` from the partitioned Parquet table at ``path``.

    A caller that has looked these rows up already gives their partitions in ``found``, and they are not searched again.
    """
    found = matching(table, keys, on) if found is None else found
    touched = saved(found.select(*partition).distinct(), "touched-partitions")
    if not touched.isEmpty():
        _rewrite(matching(matching(table, touched, partition), keys, on, "left_anti"), touched, path, partition)


def delete_rows(table: DataFrame, kept: DataFrame, path: str, partition: Sequence[str]) -> None:
    """Delete from the partitioned Parquet table at ``path`` the rows of ``table`` that are not in ``kept``, a part of it."""
    before = table.groupBy(*partition).agg(F.count(F.lit(1)).alias("n"))
    after = kept.groupBy(*partition).agg((-F.count(F.lit(1))).alias("n"))
    changed = before.unionByName(after).groupBy(*partition).agg(F.sum("n").alias("n")).where("n > 0").drop("n")
    touched = saved(changed, "touched-partitions")
    if not touched.isEmpty():
        _rewrite(matching(kept, touched, partition), touched, path, partition)


def _rewrite(rest: DataFrame, touched: DataFrame, path: str, partition: Sequence[str]) -> None:
    """Leave only ``rest`` in the ``touched`` partitions.

    The rows are first saved in scratch space, so that a lost executor never costs any. No
    other job may write those partitions meanwhile.
    """
    rest = saved(rest, "kept-rows")
    rest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition).parquet(path)
    nothing = rest.drop(*partition).limit(0)
    for row in matching(touched, rest, partition, "left_anti").collect():  # an overwrite leaves partitions without new rows alone
        values = ["__HIVE_DEFAULT_PARTITION__" if v is None else v for v in row]
        nothing.write.mode("overwrite").parquet("/".join([path, *(f"{c}={v}" for c, v in zip(partition, values, strict=True))]))


def create_external_table(
    spark: SparkSession,
    database: str,
    table: str,
    columns: Sequence[tuple[str, str]],
    path: str,
    fmt: str = "json",
    properties: Mapping[str, str] | None = None,
) -> str:
    """Declare a typed table over existing files; does nothing if it already exists."""
    cols = ", ".join(f"`{n}` {t}" for n, t in columns)
    props = ""
    if properties:
        props = " TBLPROPERTIES (" + ", ".join(f"'{k}' = '{v}'" for k, v in properties.items()) + ")"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {database}.{table} ({cols}) USING {fmt} "
        f"OPTIONS (path '{path}', recursiveFileLookup 'true'){props}"
    )
    return f"{database}.{table}"


def append_evolving(df: DataFrame, database: str, table: str, path: str, load: str) -> DataFrame:
    """Append ``df`` to a registered Parquet table as the load ``load``, widening its schema first.

    Columns new to the table are added at the end (old rows read them as null);
    table columns missing from ``df`` read as null. A column whose type differs
    from the table's is refused. Repeating a load replaces its rows. Returns the
    table as read back, without the column ``load`` that it is partitioned by.
    """
    spark = df.sparkSession
    name = f"{database}.{table}"
    if not _located_at(spark, name, path):
        register_table(spark, database, table, path, df.withColumn("load", F.lit("")).schema, ["load"])
    current = {f.name.lower(): f for f in spark.table(name).schema.fields}
    changed = [
        f.name for f in df.schema.fields if f.name.lower() in current and current[f.name.lower()].dataType != f.dataType
    ]
    if changed:
        raise ValueError(f"refusing append to {name}: column types change for {changed}")
    added = [f for f in df.schema.fields if f.name.lower() not in current]
    if added:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in added)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")
    df.write.mode("overwrite").parquet(f"{path}/load={load}")
    spark.sql(f"MSCK REPAIR TABLE {name} SYNC PARTITIONS")
    spark.catalog.refreshTable(name)
    return spark.table(name).drop("load")
