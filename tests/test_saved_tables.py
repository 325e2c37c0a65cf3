"""Saved tables: every row once by path and by name, whatever the order of builds, appends and purges."""

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.joins import join_semi
from sensorlake.plans import landing, release, upkeep, zones
from sensorlake.schemas import ACCELEROMETER_COLUMNS, CUSTOMER_COLUMNS, LANDED_LINE_COLUMNS, ddl, names
from sensorlake.sources import catalog, tables
from sensorlake.streaming import incremental
from tests import fixture

READINGS = names(ACCELEROMETER_COLUMNS)


def rows(df):
    return sorted((tuple(r) for r in df.select(*READINGS).collect()), key=str)


def land(spark, feed, first, users):
    """One file of made-up phone readings, a line per user."""
    lines = [
        (first + i, "accelerometer", f"landing/{first}.json", i + 1, None,
         f'{{"user": "{u}", "timeStamp": {first + i}, "x": 1.0, "y": 0.0, "z": 0.0}}')
        for i, u in enumerate(users)
    ]
    spark.createDataFrame(lines, ddl(LANDED_LINE_COLUMNS)).coalesce(1).write.mode("append").parquet(feed)


@pytest.fixture
def lake(spark, tmp_path):
    return fixture.write_folder(spark, f"{tmp_path}/in"), f"{tmp_path}/lake", f"{tmp_path}/feed"


def saved_both_ways(spark, root, database, table="accelerometer_trusted"):
    by_path = rows(spark.read.parquet(f"{root}/trusted/{table}"))
    assert rows(spark.table(f"{database}.{table}")) == by_path
    return by_path


def test_builds_and_appends_share_a_table(spark, lake, tmp_path):
    folder, root, feed = lake
    args = (spark, feed, tables.customer_landing(spark, folder), root, f"{tmp_path}/bad", f"{tmp_path}/ckpt", 1, "shared_db")
    built = rows(zones.zone_tables(spark, folder)["accelerometer_trusted"])
    zones.build_lake(spark, folder, root, "shared_db")
    assert saved_both_ways(spark, root, "shared_db") == built
    land(spark, feed, 9000, ["a@example.com", "b@example.com", "f@example.com"])
    first = rows(incremental.gate_accelerometer_files(*args))
    assert [r[:2] for r in first] == [("a@example.com", 9000), ("f@example.com", 9002)]
    assert saved_both_ways(spark, root, "shared_db") == sorted(built + first, key=str)
    zones.build_lake(spark, folder, root, "shared_db")
    land(spark, feed, 9100, ["a@example.com"])
    both = rows(incremental.gate_accelerometer_files(*args))
    assert len(both) == 3
    assert saved_both_ways(spark, root, "shared_db") == sorted(built + both, key=str)


def test_purge_leaves_no_withdrawn_reading(spark, lake, tmp_path):
    folder, root, feed = lake
    zones.accelerometer_landing_to_trusted(spark, folder, root, "purge_db")
    release.write_partitioned_readings(spark, folder, root, "purge_db")
    land(spark, feed, 9000, ["g@example.com"])  # g consented once and withdrew: its batch and day become empty
    incremental.gate_accelerometer_files(
        spark, feed, tables.customer_landing(spark, folder), root, f"{tmp_path}/bad", f"{tmp_path}/ckpt", 1, "purge_db"
    )
    assert [r[0] for r in saved_both_ways(spark, root, "purge_db")].count("g@example.com") == 2
    left = rows(release.purge_withdrawn_readings(spark, folder, root, "purge_db"))
    assert [r[0] for r in left] == ["a@example.com"] * 3 + ["f@example.com"] * 2
    assert saved_both_ways(spark, root, "purge_db") == left
    assert saved_both_ways(spark, root, "purge_db", "accelerometer_trusted_by_date") == left
    files = spark.read.option("recursiveFileLookup", True).schema("user string").parquet(f"{root}/trusted")
    assert files.where("user = 'g@example.com'").count() == 0


def test_lake_from_nested_json_files(spark, tmp_path):
    for source, df in zip(["customer", "accelerometer", "step_trainer"], fixture.frames(spark), strict=True):
        df.write.json(f"{tmp_path}/in/{source}/2025/01")
    built = landing.build_lake_from_files(spark, f"{tmp_path}/in", f"{tmp_path}/lake", "files_db")
    sizes = {
        "customer_trusted": 5, "accelerometer_trusted": 6, "customer_curated": 4, "step_trainer_trusted": 5,
        "machine_learning_curated": 6,
    }
    assert {name: df.count() for name, df in built.items()} == sizes
    assert {name: spark.table(f"files_db.{name}").count() for name in built} == sizes


def test_refresh_takes_each_file_once(spark, tmp_path):
    """Made-up lines: a customer who consents only now, a reading, a bad line and a device reading."""
    start = dict(zip(["customer_landing", "accelerometer_landing", "step_trainer_landing"], fixture.frames(spark), strict=True))
    lines = [
        (1, "customer", "c.json", 1, None, '{"email": "d@example.com", "serialNumber": "S4", "shareWithResearchAsOfDate": 7}'),
        (2, "accelerometer", "a.json", 1, None, '{"USER": "a@example.com", "TIMESTAMP": 9000, "x": 1.0, "y": 0.0, "z": 0.0}'),
        (3, "accelerometer", "a.json", 2, None, '{"user": '),
        (4, "step_trainer", "s.json", 1, None, '{"sensorReadingTime": 4000, "serialNumber": "S4", "distanceFromObject": 5}'),
    ]
    lines = spark.createDataFrame(lines, ddl(LANDED_LINE_COLUMNS))
    whole, parts = f"{tmp_path}/whole", f"{tmp_path}/parts"
    upkeep.start_lake(spark, start, whole, "whole_db")
    changed = {r[0]: (r[1], r[2]) for r in upkeep.refresh_lake(spark, lines, whole, "whole_db").collect()}
    assert changed == {
        "customer_trusted": (5, 6), "accelerometer_trusted": (6, 8), "customer_curated": (4, 5),
        "step_trainer_trusted": (5, 6), "machine_learning_curated": (6, 7),
    }
    bad = spark.read.parquet(f"{whole}/quarantine/accelerometer_bad_lines").select("path", "line_number").collect()
    assert [tuple(r) for r in bad] == [("a.json", 2)]
    again = upkeep.refresh_lake(spark, lines, whole, "whole_db").collect()
    assert all(r.n_before == r.n_after == changed[r.table_name][1] for r in again)
    upkeep.start_lake(spark, start, parts, "parts_db")
    upkeep.refresh_lake(spark, lines.where("path = 'a.json'"), parts, "parts_db")
    upkeep.refresh_lake(spark, lines, parts, "parts_db")
    for table in changed:
        one, other = spark.table(f"whole_db.{table}"), spark.table(f"parts_db.{table}")
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty()


def test_changes_at_shared_times_leave_what_a_full_build_gives(spark, tmp_path):
    """Made-up lines: a and S1 withdraw while others have readings, also repeated ones and some without time, at the same times."""
    start = dict(zip(["customer_landing", "accelerometer_landing", "step_trainer_landing"], fixture.frames(spark), strict=True))
    phone = '{"user": "%s", "timestamp": %s, "x": 2.0, "y": 0.0, "z": 0.0}'
    device = '{"sensorReadingTime": %s, "serialNumber": "%s", "distanceFromObject": 7}'
    texts = [("customer", '{"email": "a@example.com", "serialNumber": "S1", "lastUpdateDate": 99999999999999}')]
    texts += [("accelerometer", phone % (u, t)) for u in ("f@example.com", "a@example.com") for t in (1000, 1000, 2000, 3000, "null", 9000)]
    texts += [("step_trainer", device % (t, s)) for s in ("S1", "S6") for t in (1000, 2000, 2000, "null", 9000)]
    lines = spark.createDataFrame([(i, source, "new.json", i, None, text) for i, (source, text) in enumerate(texts)], ddl(LANDED_LINE_COLUMNS))
    root, whole = f"{tmp_path}/changed", f"{tmp_path}/whole"
    upkeep.start_lake(spark, start, root, "changed_db")
    upkeep.erase_withdrawn_customers(spark, root, "changed_db")
    report = upkeep.apply_lake_changes(spark, lines, root, "changed_db").collect()
    assert all(r.n_after == r.n_before + r.n_added - r.n_removed for r in report)
    assert {r.table_name: r.n_removed > 0 for r in report}["machine_learning_curated"]
    upkeep.start_lake(spark, {t: spark.table(f"changed_db.{t}") for t in start}, whole, "full_db")
    upkeep.erase_withdrawn_customers(spark, whole, "full_db")
    for table in zones.BUILT_TABLES:
        one, other = spark.table(f"changed_db.{table}"), spark.table(f"full_db.{table}")
        assert one.exceptAll(other).isEmpty() and other.exceptAll(one).isEmpty(), table
    # A run without readings of its own does not read the trusted tables to pair them.
    upkeep.update_lake(spark, root, "changed_db", None, erase=False, everyone=True)
    pairs = upkeep.new_pairs(upkeep.Run(spark, root, "changed_db", 3), spark.createDataFrame([], "sensorreadingtime bigint"))
    assert pairs.collect() == []
    assert "FileScan" not in pairs._jdf.queryExecution().executedPlan().executedPlan().toString()


def test_erased_people_leave_no_row_in_any_file(spark, lake, tmp_path):
    folder, root, feed = lake
    start = {t: tables.read_landing(spark, folder, t) for t in ("customer_landing", "accelerometer_landing", "step_trainer_landing")}
    upkeep.start_lake(spark, start, root, "erase_db")
    release.write_partitioned_readings(spark, folder, root, "erase_db")
    land(spark, feed, 9000, ["g@example.com", "a@example.com"])
    incremental.gate_accelerometer_files(
        spark, feed, start["customer_landing"], root, f"{tmp_path}/bad", f"{tmp_path}/ckpt", 1, "erase_db"
    )
    changed = {r[0]: (r[1], r[2]) for r in upkeep.erase_withdrawn_customers(spark, root, "erase_db").collect()}
    assert changed == {
        "customer_trusted": (5, 4), "accelerometer_trusted": (8, 6), "customer_curated": (4, 3),
        "step_trainer_trusted": (5, 4), "machine_learning_curated": (6, 5),
    }
    for zone in ("trusted", "curated"):
        files = spark.read.option("recursiveFileLookup", True).schema("user string, email string, serialnumber string")
        assert files.parquet(f"{root}/{zone}").where("'g@example.com' in (user, email) or serialnumber = 'S7'").isEmpty()
    again = upkeep.erase_withdrawn_customers(spark, root, "erase_db")
    assert again.where("n_before <> n_after").isEmpty()


def test_partitioned_table_may_be_empty(spark, tmp_path):
    folder = f"{tmp_path}/in"
    cl, al, sl = fixture.frames(spark)
    spark.createDataFrame([], ddl(CUSTOMER_COLUMNS)).write.parquet(f"{folder}/customer_landing.parquet")
    al.write.parquet(f"{folder}/accelerometer_landing.parquet")
    sl.write.parquet(f"{folder}/step_trainer_landing.parquet")
    assert release.write_partitioned_readings(spark, folder, f"{tmp_path}/lake", "empty_db").count() == 0
    assert spark.table("empty_db.accelerometer_trusted_by_date").count() == 0


def test_gate_splits_a_heavy_user(spark):
    """One made-up user holds most readings; without a broadcast the gate still spreads them over tasks."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        readings = spark.range(0, 200_000, 1, 16).select(
            F.when(F.col("id") % 10 > 0, "hot").otherwise(F.concat(F.lit("u"), F.col("id") % 500)).alias("user"),
            F.xxhash64("id").alias("timestamp"),
        )
        allowed = spark.range(0, 500, 1, 4).select(F.concat(F.lit("u"), "id").alias("email")).union(
            spark.createDataFrame([("hot",), ("hot",)], "email string")
        )
        gated = join_semi(readings, allowed, ["user"], ["email"])
        assert len(gated.collect()) == 200_000
        assert "skew=true" in gated._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_new_lines_are_dealt_to_all_cores(spark, tmp_path):
    run = upkeep.Run(spark, f"{tmp_path}/lake", "dealt_db", 1)
    lines = spark.range(0, 4000, numPartitions=1).selectExpr(
        "id line_id", "'accelerometer' source", "concat('f', id % 10) path", "int(id) line_number", "timestamp_seconds(id) landed_at", "'{}' line"
    )
    upkeep.save_new_lines(run, lines, spark.createDataFrame([("f3",)], "path string"))
    sizes = [r["count"] for r in run.lines().groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 3600 and run.lines().where("path = 'f3'").isEmpty()
    assert len(sizes) == spark.sparkContext.defaultParallelism and max(sizes) < 2 * min(sizes)


def test_rows_already_found_are_not_searched_again(spark, tmp_path):
    """Only the partitions given are rewritten, also one that loses all its rows."""
    path = f"{tmp_path}/parts"
    spark.createDataFrame([(1, 0), (2, 0), (1, 1), (1, 2)], "id int, part int").write.partitionBy("part").parquet(path)
    table = spark.read.schema("id int, part int").parquet(path)
    found = spark.createDataFrame([(0,), (0,), (1,)], "part int")
    catalog.delete_keys(table, spark.createDataFrame([(1,)], "id int"), ["id"], path, ["part"], found)
    left = spark.read.schema("id int, part int").parquet(path).collect()
    assert sorted(tuple(r) for r in left) == [(1, 2), (2, 0)]
