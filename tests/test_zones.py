"""Zone jobs on the hand-sized lake, with and without the literal fan-out."""

import tempfile

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.dedup import dedup_customers
from sensorlake.plans import zones
from tests import fixture


@pytest.fixture(scope="module")
def lake(spark):
    return fixture.frames(spark)


def _counts(cl, al, sl, fanout=False):
    ct = zones.customer_trusted(cl)
    at = zones.accelerometer_trusted(al, ct, fanout=fanout)
    cc = zones.customer_curated(ct, al, fanout=fanout)
    st = zones.step_trainer_trusted(sl, cc, fanout=fanout)
    ml = zones.machine_learning_curated(st, at)
    return [df.count() for df in (ct, at, cc, st, ml)], ml


def test_default_counts(lake):
    counts, ml = _counts(*lake)
    assert counts == [5, 6, 4, 5, 6]
    rows = sorted(tuple(r) for r in ml.collect())
    assert rows == [
        (1000, "S1", 10, 1000, 1.0, 0.0, 0.0),
        (2000, "S1", 20, 2000, 0.0, 0.0, 1.0),
        (2000, "S1", 20, 2000, 0.0, 1.0, 0.0),
        (2000, "S1", 20, 2000, 0.0, 1.0, 0.0),
        (3000, "S6", 50, 3000, 0.5, 0.5, 0.5),
        (5000, "S7", 60, 5000, 2.0, 0.0, 0.0),
    ]
    assert ml.columns == [
        "sensorreadingtime", "serialnumber", "distancefromobject", "timestamp", "x", "y", "z"
    ]


def test_fanout_counts(lake):
    counts, _ = _counts(*lake, fanout=True)
    assert counts == [5, 8, 8, 14, 24]


def test_latest_version_before_consent_gate(lake):
    cl, al, sl = lake
    counts, _ = _counts(dedup_customers(cl), al, sl)
    assert counts == [3, 5, 2, 4, 5]


def test_no_trusted_row_without_consent(lake):
    ct = zones.customer_trusted(lake[0])
    assert ct.where(F.col("sharewithresearchasofdate").isNull() | (F.col("sharewithresearchasofdate") == 0)).count() == 0


def test_owner_alignment_drops_cross_person_pair(lake):
    cl, al, sl = lake
    ct = zones.customer_trusted(cl)
    at = zones.accelerometer_trusted(al, ct)
    cc = zones.customer_curated(ct, al)
    st = zones.step_trainer_trusted(sl, cc)
    aligned = zones.owner_aligned(st, at, cc)
    assert aligned.count() == 5
    assert aligned.where((F.col("serialnumber") == "S1") & (F.col("z") == 1.0)).count() == 0


def test_build_lake_rerun_and_registration(spark):
    folder = fixture.write_folder(spark, tempfile.mkdtemp(prefix="lake-in-") + "/in")
    root = tempfile.mkdtemp(prefix="lake-out-")
    first = {r["table_name"]: r["n_rows"] for r in zones.build_lake(spark, folder, root, "fixture_lake").collect()}
    second = {r["table_name"]: r["n_rows"] for r in zones.build_lake(spark, folder, root, "fixture_lake").collect()}
    assert first == second == {
        "customer_trusted": 5,
        "accelerometer_trusted": 6,
        "customer_curated": 4,
        "step_trainer_trusted": 5,
        "machine_learning_curated": 6,
    }
    assert spark.table("fixture_lake.machine_learning_curated").count() == 6


def test_build_lake_with_no_consent_writes_empty_tables(spark):
    cl, al, sl = fixture.frames(spark)
    none = cl.withColumn("sharewithresearchasofdate", F.lit(0).cast("bigint"))
    root = tempfile.mkdtemp(prefix="lake-empty-")
    built = zones.build_lake_tables(
        spark,
        {"customer_landing": none, "accelerometer_landing": al, "step_trainer_landing": sl},
        root,
        "empty_lake",
    )
    for name, df in built.items():
        assert df.count() == 0, name
        assert spark.table(f"empty_lake.{name}").columns == df.columns
    assert built["machine_learning_curated"].columns == [
        "sensorreadingtime", "serialnumber", "distancefromobject", "timestamp", "x", "y", "z"
    ]
