"""Keeping a saved lake current by differences: new files, new consents, withdrawals.

The lake's landing tables are kept in batches: the first holds what the lake started
with, and each run adds one. A run finds which people and devices gained or lost their
last supporting row, and changes only what follows from that: rows of those who lost it
are deleted, rows of those who gained it and new readings are added as a batch of their
own, and training pairs are made anew only at times at which a reading went away.

Whatever a run decides from the tables' old state is saved before the tables change, and
its files count as taken only at the end. So a run that failed half-way is finished by
the next one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sensorlake.operators.audit import row_counts
from sensorlake.operators.joins import distinct_keys, join_semi
from sensorlake.plans.erasure import ERASED, PERSON, allowed_customers, without_erased
from sensorlake.plans.release import DATED_COLUMNS, DATED_TABLE
from sensorlake.plans.zones import BUILT_TABLES, build_lake_tables, customer_trusted, machine_learning_curated
from sensorlake.schemas import (
    ACCELEROMETER_COLUMNS, BUILT_COLUMNS, LANDED_LINE_COLUMNS, LANDING_TABLES, SOURCE_COLUMNS, SOURCE_EVENT_TIME,
    STEP_TRAINER_COLUMNS, ZONE_OF, ddl, names,
)
from sensorlake.sources import landed_json
from sensorlake.sources.catalog import (
    BATCH_COLUMN, BUILT_BATCH, DEFAULT_DATABASE, FILES_TAKEN, PART_COLUMN, delete_keys, exists, matching, numbered_batches,
    part_key, read_batches, register_rows, register_table, saved_rows, write_batch, write_rows, zone_path,
)
from sensorlake.streaming.pairs import PAIR_SCHEMA, TABLE as LIVE_PAIRS
from sensorlake.workspace import saved

WHERE = [BATCH_COLUMN, PART_COLUMN]


def save_landing(df: DataFrame, root: str, table: str, batch: int, database: str = DEFAULT_DATABASE) -> None:
    """Save a batch of a landing table and register the table over all its batches."""
    path, columns = zone_path(root, "landing", table), LANDING_TABLES[table]
    write_batch(df.select(*names(columns)), path, batch)
    register_table(df.sparkSession, database, table, path, StructType.fromDDL(ddl(columns)))


def start_lake(
    spark: SparkSession, landing: dict[str, DataFrame], root: str, database: str = DEFAULT_DATABASE
) -> dict[str, DataFrame]:
    """Save the landing tables and build the five tables from them."""
    for table in LANDING_TABLES:
        save_landing(landing[table], root, table, BUILT_BATCH, database)
    users = distinct_keys(landing["accelerometer_landing"], ["user"])
    write_batch(users, zone_path(root, "landing", "phone_users"), BUILT_BATCH)
    return build_lake_tables(spark, {t: spark.table(f"{database}.{t}") for t in LANDING_TABLES}, root, database)


class Run:
    """One run of changes to a saved lake."""

    def __init__(self, spark: SparkSession, root: str, database: str, number: int):
        self.spark, self.root, self.database, self.number = spark, root, database, number
        self.batch = BUILT_BATCH - number  # of the rows it adds to built tables
        self.folder = zone_path(root, "landing", f"changes/run={number}")

    def once(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        """``rows()`` as first saved in this run, also if the run is repeated."""
        path = f"{self.folder}/{name}"
        if not exists(self.spark, f"{path}/_SUCCESS"):
            rows().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def lines(self) -> DataFrame:
        """The landed lines that this run takes in."""
        return self.spark.read.schema(ddl(LANDED_LINE_COLUMNS)).parquet(f"{self.folder}/lines")

    def landing(self, table: str, new: bool = False) -> DataFrame:
        rows = numbered_batches(self.spark, zone_path(self.root, "landing", table), ddl(LANDING_TABLES[table]))
        return rows.where(F.col(BATCH_COLUMN) == self.number) if new else rows

    def built(self, table: str) -> DataFrame:
        return saved_rows(self.spark, self.root, table)

    def added(self, table: str) -> DataFrame:
        """The rows that this run added to a built table; read from their own files only, so Spark knows how few they are."""
        folder = f"{zone_path(self.root, ZONE_OF[table], table)}/{BATCH_COLUMN}={self.batch}"
        return read_batches(self.spark, folder, ddl(BUILT_COLUMNS[table]))

    def change(self, table: str, gone: DataFrame, on: list[str], added: DataFrame | None = None, found: DataFrame | None = None) -> None:
        """Delete the rows of a built table that match ``gone`` and lie where ``found`` says, if given; then add rows as this run's batch."""
        path = zone_path(self.root, ZONE_OF[table], table)
        delete_keys(self.built(table), gone, on, path, WHERE, found)
        if added is not None:
            write_rows(added.select(*names(BUILT_COLUMNS[table])), path, self.batch, part_key(table))
        register_rows(self.spark, self.root, table, self.database)


def difference(old: DataFrame, new: DataFrame, on: list[str]) -> DataFrame:
    """``(*on, change)``: how many more rows each key has in ``new`` than in ``old``, where not as many."""
    counted = old.select(*on, F.lit(-1).alias("n")).unionByName(new.select(*on, F.lit(1).alias("n")))
    return counted.groupBy(*on).agg(F.sum("n").alias("change")).where("change <> 0")


def support(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``(key, gained)`` for each key that ``changes`` give a first row in ``table`` (true) or take the last (false)."""
    change = changes.where(F.col(key).isNotNull()).groupBy(key).agg(F.sum("change").alias("change"))
    before = matching(table, change, [key]).groupBy(F.col(key).alias("_before")).agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    counted = change.join(before, F.col(key) == F.col("_before"), "left").select(key, n.alias("n"), (n + F.col("change")).alias("after"))
    return counted.where("(n = 0) <> (after = 0)").select(key, (F.col("n") == 0).alias("gained"))


def apply_changes(run: Run, erase: bool, everyone: bool) -> dict[str, int]:
    """Bring the five tables in line with the landing tables; returns how many rows each lost.

    Only customers with new records are looked at, or ``everyone``. With ``erase``, those
    whose latest record no longer consents go.
    """
    customers = run.landing("customer_landing")
    serials = run.once("serials", lambda: run.landing("customer_landing", new=not everyone).select("serialnumber").distinct())
    mine = matching(customers, serials, ["serialnumber"])
    trusted = customer_trusted(mine)
    if erase:
        withdrawn = run.once("withdrawn", lambda: matching(trusted, allowed_customers(trusted, mine), PERSON, "left_anti").select(*PERSON).distinct())
        write_batch(withdrawn, zone_path(run.root, "landing", ERASED), run.number)
    trusted = saved(without_erased(trusted, mine, run.root), "trusted-customers")
    table = run.built("customer_trusted")
    people = run.once("people", lambda: difference(matching(table, serials, ["serialnumber"]), trusted, PERSON))
    emails = run.once("emails", lambda: support(table, people, "email")).withColumnRenamed("email", "user")
    run.change("customer_trusted", people, PERSON, matching(trusted, people, PERSON))
    phone_times = change_readings(run, "accelerometer", emails, "customer_trusted", "email")

    users = zone_path(run.root, "landing", "phone_users")
    earlier = numbered_batches(run.spark, users, "user string").where(F.col(BATCH_COLUMN) < run.number)
    with_phone = run.landing("accelerometer_landing", new=True).select("user").distinct()
    fresh = run.once("phone-users", lambda: matching(with_phone, earlier, ["user"], "left_anti"))
    write_batch(fresh, users, run.number)
    touched = people.select("email").unionByName(fresh.select(F.col("user").alias("email")))
    now = join_semi(matching(run.built("customer_trusted"), touched, ["email"]), read_batches(run.spark, users, "user string"), ["email"], ["user"])
    curated = run.built("customer_curated")
    owners = run.once("owners", lambda: difference(matching(curated, touched, ["email"]), now, PERSON))
    devices = run.once("devices", lambda: support(curated, owners, "serialnumber"))
    run.change("customer_curated", owners, PERSON, matching(now, owners, PERSON))
    device_times = change_readings(run, "step_trainer", devices, "customer_curated", "serialnumber")

    clean_copies(run, emails.where("not gained"), devices.where("not gained"))
    pairs = change_pairs(run, phone_times.unionByName(device_times))
    lost = {
        "customer_trusted": people.where("change < 0").agg(-F.sum("change")), "customer_curated": owners.where("change < 0").agg(-F.sum("change")),
        "accelerometer_trusted": phone_times.agg(F.sum("n")), "step_trainer_trusted": device_times.agg(F.sum("n")),
        "machine_learning_curated": pairs,
    }
    return {name: rows.first()[0] or 0 for name, rows in lost.items()}


def change_readings(run: Run, source: str, keys: DataFrame, people: str, their_key: str) -> DataFrame:
    """Change a trusted readings table; returns ``(time, batch_id, part, n)`` of the readings that went away.

    ``keys`` are the users or devices that gained or lost their place in ``people``.
    """
    table, landing, time = f"{source}_trusted", f"{source}_landing", SOURCE_EVENT_TIME[source]
    key = keys.columns[0]
    lost, trusted = keys.where("not gained"), run.built(table)
    gone = run.once(f"{source}-lost", lambda: matching(trusted, lost, [key]).groupBy(F.col(time).alias("time"), *WHERE).agg(F.count(F.lit(1)).alias("n")))
    older = run.landing(landing).where(F.col(BATCH_COLUMN) < run.number)
    new = matching(older, keys.where("gained"), [key]).unionByName(run.landing(landing, new=True))
    run.change(table, lost, [key], join_semi(new, run.built(people), [key], [their_key]), gone)
    appended = run.built(table).where(F.col(BATCH_COLUMN) > BUILT_BATCH)  # incremental runs may have had the same files
    delete_keys(appended, run.lines().where(F.col("source") == source), ["line_id"], zone_path(run.root, "trusted", table), WHERE)
    run.spark.catalog.refreshTable(f"{run.database}.{table}")
    return gone


def change_pairs(run: Run, gone: DataFrame) -> DataFrame:
    """Change the training table; returns the number of pairs that went away.

    Times at which a reading went away get all their pairs anew. Elsewhere new readings only add pairs.
    """
    table, time = "machine_learning_curated", ["sensorreadingtime"]
    lost = gone.where("time is not null").select(F.col("time").alias(*time)).distinct()
    step, phone = paired_tables(run)
    again = run.once("pairs-again", lambda: paired(saved(matching(step, lost, time), "device-readings"), phone))
    old = matching(run.built(table), lost, time).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fewer = run.once("lost-pairs", lambda: difference(old, again, names(BUILT_COLUMNS[table])).where("change < 0").agg(-F.sum("change")))
        run.change(table, lost, time, again.unionByName(new_pairs(run, lost)), old)
    finally:
        old.unpersist()
    return fewer


def new_pairs(run: Run, lost: DataFrame) -> DataFrame:
    """The pairs that this run's new readings add at other times than those in ``lost``.

    New readings are read on their own, so a whole table is not shuffled for a few of them
    and not read for none.
    """
    step, phone = paired_tables(run)
    new_step = matching(run.added("step_trainer_trusted"), lost, ["sensorreadingtime"], "left_anti")
    new_phone = matching(run.added("accelerometer_trusted"), lost.withColumnRenamed("sensorreadingtime", "timestamp"), ["timestamp"], "left_anti")
    return paired(new_step, phone).unionByName(paired(step.where(F.col(BATCH_COLUMN) != run.batch), new_phone))


def paired_tables(run: Run) -> list[DataFrame]:
    """The device and phone readings that the training table pairs: all but those that incremental runs appended."""
    return [run.built(t).where(F.col(BATCH_COLUMN) <= BUILT_BATCH) for t in ("step_trainer_trusted", "accelerometer_trusted")]


def paired(step: DataFrame, phone: DataFrame) -> DataFrame:
    return machine_learning_curated(step.select(*names(STEP_TRAINER_COLUMNS)), phone.select(*names(ACCELEROMETER_COLUMNS)))


def clean_copies(run: Run, emails: DataFrame, devices: DataFrame) -> None:
    """Delete the readings of people and devices that lost their consent from the further tables that other jobs keep."""
    spark, root = run.spark, run.root
    by_date = zone_path(root, "trusted", DATED_TABLE)
    if exists(spark, by_date):
        dated = spark.read.schema(ddl(DATED_COLUMNS)).parquet(by_date)
        delete_keys(dated, emails, ["user"], by_date, ["reading_date"])
        register_table(spark, run.database, DATED_TABLE, by_date, dated.schema, ["reading_date"])
    pairs = zone_path(root, "curated", LIVE_PAIRS)
    for source, keys, key, line in (("accelerometer", emails, "user", "phone_line_id"), ("step_trainer", devices, "serialnumber", "step_line_id")):
        path = zone_path(root, "trusted", f"{source}_passed")
        passed = numbered_batches(spark, path, "line_id bigint, " + ddl(SOURCE_COLUMNS[source]))
        gone = run.once(f"{source}-passed", lambda: matching(passed, keys, [key]).select(F.col("line_id").alias(line)))
        if exists(spark, path):
            delete_keys(numbered_batches(spark, pairs, PAIR_SCHEMA), gone, [line], pairs, [BATCH_COLUMN])
            delete_keys(passed, keys, [key], path, [BATCH_COLUMN])


def save_new_lines(run: Run, lines: DataFrame, taken: DataFrame) -> None:
    """Save the lines of files not yet ``taken`` for the run, dealt evenly to as many files as there are cores to parse them."""
    new = lines.select(*names(LANDED_LINE_COLUMNS)).join(taken, "path", "left_anti").select(*names(LANDED_LINE_COLUMNS))
    new.repartition(run.spark.sparkContext.defaultParallelism).write.mode("overwrite").parquet(f"{run.folder}/lines")


def take_lines(run: Run) -> None:
    """Save the run's lines as a batch of the landing tables; bad lines are set aside."""
    for source in SOURCE_COLUMNS:
        parsed = landed_json.parse_source(run.lines(), source).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            good, bad = landed_json.split_parsed(parsed, source)
            save_landing(good, run.root, f"{source}_landing", run.number, run.database)
            write_batch(bad, zone_path(run.root, "quarantine", f"{source}_bad_lines"), run.number)
        finally:
            parsed.unpersist()


def update_lake(
    spark: SparkSession, root: str, database: str, lines: DataFrame | None, erase: bool, everyone: bool = False
) -> dict[str, int]:
    """Take in the files of ``lines`` that the lake does not have yet and change its tables accordingly.

    Returns how many rows each built table lost. A run that was broken off is finished first.
    """
    taken_path, done_path = (zone_path(root, "landing", t) for t in (FILES_TAKEN, "runs_done"))
    done = numbered_batches(spark, done_path, "erase boolean, everyone boolean").agg(F.max(BATCH_COLUMN)).first()[0] or 0
    run = Run(spark, root, database, done + 1)
    broken_off = exists(spark, f"{run.folder}/request/_SUCCESS")
    if not broken_off:
        if lines is None:
            lines = spark.createDataFrame([], ddl(LANDED_LINE_COLUMNS))
        save_new_lines(run, lines, read_batches(spark, taken_path, "path string"))
        if not everyone and run.lines().isEmpty():
            return dict.fromkeys(BUILT_TABLES, 0)
    request = run.once("request", lambda: spark.createDataFrame([(erase, everyone)], "erase boolean, everyone boolean"))
    take_lines(run)
    lost = apply_changes(run, *request.first())
    write_batch(run.lines().select("path").distinct(), taken_path, run.number)
    write_batch(request, done_path, run.number)
    return update_lake(spark, root, database, lines, erase, everyone) if broken_off else lost


def saved_counts(spark: SparkSession, database: str) -> dict[str, int]:
    """The row counts of the five built tables."""
    counts = row_counts([(ZONE_OF[t], t, spark.table(f"{database}.{t}")) for t in BUILT_TABLES])
    return {r["table_name"]: r["n_rows"] for r in counts.collect()}  # five rows


def counted(spark: SparkSession, root: str, database: str, lines: DataFrame | None, erase: bool, everyone: bool = False) -> DataFrame:
    """:func:`update_lake` with a report: a row for each built table."""
    before = saved_counts(spark, database)
    lost = update_lake(spark, root, database, lines, erase, everyone)
    after = saved_counts(spark, database)
    return spark.createDataFrame(
        [(t, before[t], after[t], after[t] - before[t] + lost[t], lost[t]) for t in BUILT_TABLES],
        "table_name string, n_before bigint, n_after bigint, n_added bigint, n_removed bigint",
    )


def refresh_lake(spark: SparkSession, lines: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Take the files of ``lines`` that the lake does not have yet into all its tables.

    ``lines`` are landed lines; each file is taken in once, whole, however often it is
    given, also if an incremental job had it before. Bad lines are kept under
    ``<root>/quarantine``. A customer who consents only now brings in older readings too.
    People who were erased stay out until their latest record consents; who withdraws
    only now stays in until the next erasure. Returns each built table's row count before
    and after.
    """
    return counted(spark, root, database, lines, erase=False).select("table_name", "n_before", "n_after")


def erase_withdrawn_customers(spark: SparkSession, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Remove people whose latest record no longer consents, and their readings, from every saved table.

    Covers the five built tables, the readings and pairs that streaming jobs appended and
    the phone readings by date. Removed rows are gone from the files, too, and no later
    refresh or build brings them back before the person consents again. Returns each
    built table's row count before and after.
    """
    return counted(spark, root, database, None, erase=True, everyone=True).select("table_name", "n_before", "n_after")


def apply_lake_changes(spark: SparkSession, lines: DataFrame, root: str, database: str = DEFAULT_DATABASE) -> DataFrame:
    """:func:`refresh_lake` that erases at once whoever withdraws in the new files.

    On a lake from which all who withdrew were erased, this keeps it so. Returns each
    built table's row counts and how many rows it gained and lost.
    """
    return counted(spark, root, database, lines, erase=True)
