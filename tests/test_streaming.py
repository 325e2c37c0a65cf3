"""Streaming jobs: any split of files into runs, re-runs and restarts give one result."""

import tempfile

from pyspark.sql import functions as F

from sensorlake.sources import tables
from sensorlake.sources.landed_json import ingest
from sensorlake.streaming import incremental, pairs, upsert
from sensorlake.plans.zones import customer_trusted
from sensorlake.operators.joins import join_semi
from sensorlake.operators.dedup import latest_customer_versions


def _feed_parts(spark, odd, n):
    lines = tables.landing_lines(spark, odd)
    feed = tempfile.mkdtemp(prefix="feed-")
    parts = lines.repartitionByRange(n, "landed_at", "line_id")
    parts.write.parquet(feed + "/all")
    files = sorted(p for p in __import__("os").listdir(feed + "/all") if p.endswith(".parquet"))
    return lines, feed, files


def _copy(feed, files, target):
    import os
    import shutil

    os.makedirs(target, exist_ok=True)
    for f in files:
        shutil.copy(f"{feed}/all/{f}", f"{target}/{f}")


def test_incremental_runs_equal_one_batch(spark, odd):
    lines, feed, files = _feed_parts(spark, odd, 6)
    cl = tables.customer_landing(spark, odd)
    run = tempfile.mkdtemp(prefix="inc-")
    live_feed = f"{run}/feed"
    _copy(feed, files[:2], live_feed)
    args = (spark, live_feed, cl, f"{run}/lake", f"{run}/bad", f"{run}/ckpt", 1)
    incremental.gate_accelerometer_files(*args)
    incremental.gate_accelerometer_files(*args)  # an empty re-run
    _copy(feed, files[2:], live_feed)
    got = incremental.gate_accelerometer_files(*args)

    good, bad = ingest(lines, "accelerometer")
    emails = customer_trusted(cl).select("email")
    want = join_semi(good, emails, ["user"], ["email"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
    assert incremental.bad_lines(spark, f"{run}/bad").count() == bad.count()


def test_upsert_keeps_latest_consenting_versions(spark, odd):
    lines, feed, files = _feed_parts(spark, odd, 4)
    cl = tables.customer_landing(spark, odd)
    run = tempfile.mkdtemp(prefix="upsert-")
    _copy(feed, files, f"{run}/feed")
    got = upsert.upsert_customers(spark, cl, f"{run}/feed", f"{run}/lake", f"{run}/state", f"{run}/bad", f"{run}/ckpt", 1)
    good, _ = ingest(lines, "customer")
    both = cl.unionByName(good.drop("line_id"))
    want = latest_customer_versions(both).where(F.col("sharewithresearchasofdate") != 0)
    key = ["serialnumber", "lastupdatedate", "sharewithresearchasofdate"]
    assert sorted(map(tuple, got.select(*key).collect()), key=str) == sorted(
        map(tuple, want.select(*key).collect()), key=str
    )


def _drop_last_commit(checkpoint):
    import os

    commits = sorted((int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()))
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    crc = f"{checkpoint}/commits/.{commits[-1]}.crc"
    if os.path.exists(crc):
        os.remove(crc)
    return commits[-1]


def test_restart_after_crash_before_commit_repeats_nothing(spark, odd):
    lines, feed, files = _feed_parts(spark, odd, 4)
    cl = tables.customer_landing(spark, odd)
    run = tempfile.mkdtemp(prefix="crash-")
    _copy(feed, files, f"{run}/feed")
    args = (spark, f"{run}/feed", cl, f"{run}/lake", f"{run}/bad", f"{run}/ckpt", 1)
    before = sorted(map(tuple, incremental.gate_accelerometer_files(*args).collect()), key=str)
    replayed = _drop_last_commit(f"{run}/ckpt")
    after = sorted(map(tuple, incremental.gate_accelerometer_files(*args).collect()), key=str)
    assert replayed >= 1 and before == after


def test_upsert_restart_after_crash_before_commit(spark, odd):
    lines, feed, files = _feed_parts(spark, odd, 4)
    cl = tables.customer_landing(spark, odd)
    run = tempfile.mkdtemp(prefix="upsert-crash-")
    _copy(feed, files, f"{run}/feed")
    args = (spark, cl, f"{run}/feed", f"{run}/lake", f"{run}/state", f"{run}/bad", f"{run}/ckpt", 1)
    before = sorted(map(tuple, upsert.upsert_customers(*args).collect()), key=str)
    _drop_last_commit(f"{run}/ckpt")
    after = sorted(map(tuple, upsert.upsert_customers(*args).collect()), key=str)
    assert before == after


def test_upsert_split_into_runs_equals_one_run(spark, odd):
    lines, feed, files = _feed_parts(spark, odd, 6)
    cl = tables.customer_landing(spark, odd)
    one = tempfile.mkdtemp(prefix="upsert-one-")
    _copy(feed, files, f"{one}/feed")
    whole = upsert.upsert_customers(spark, cl, f"{one}/feed", f"{one}/lake", f"{one}/state", f"{one}/bad", f"{one}/ckpt", 2)
    split = tempfile.mkdtemp(prefix="upsert-split-")
    args = (spark, cl, f"{split}/feed", f"{split}/lake", f"{split}/state", f"{split}/bad", f"{split}/ckpt", 1)
    _copy(feed, files[:3], f"{split}/feed")
    upsert.upsert_customers(*args)
    _copy(feed, files[3:], f"{split}/feed")
    parts = upsert.upsert_customers(*args)
    key = ["serialnumber", "lastupdatedate", "sharewithresearchasofdate"]
    assert sorted(map(tuple, whole.select(*key).collect()), key=str) == sorted(
        map(tuple, parts.select(*key).collect()), key=str
    )


def test_readings_and_gate_keys_are_not_broadcast(spark, tmp_path, capsys):
    ids = spark.range(9)
    step = ids.selectExpr("id line_id", "id sensorreadingtime", "'S' serialnumber", "1 distancefromobject")
    phone = ids.selectExpr("id line_id", "id timestamp", "string(id) user", "0f x", "0f y", "0f z")
    customers = ids.selectExpr("string(id) email", "string(id) serialnumber", "1L sharewithresearchasofdate", *[
        f"string(id) {c}" for c in ("sharewithpublicasofdate", "birthday", "registrationdate", "customername", "lastupdatedate", "phone", "sharewithfriendsasofdate")
    ])
    pairs.paired(step, phone).explain()
    incremental.curated_serials(customers, phone, str(tmp_path)).explain()
    plans = capsys.readouterr().out
    assert plans.count("SortMergeJoin") == 2 and "Broadcast" not in plans
