"""Strict case-insensitive parse of landed lines, files on disk and catalog tables."""

import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorlake.schemas import SOURCE_COLUMNS
from sensorlake.sources import catalog, landed_json, tables
from tests.json_oracle import classify

ACCEL = SOURCE_COLUMNS["accelerometer"]

# Made-up landed lines, including deliberately broken ones.
CASES = [
    ('{"user": "a@x.org", "timeStamp": 5, "x": 0.5, "y": 1, "z": -2.25}', "good"),
    ('{"USER": "a@x.org", "TIMESTAMP": 5}', "good"),
    ('{"User": "caf\\u00e9", "Timestamp": 5, "note": "long extra text"}', "good"),
    ("", "blank"),
    ("   \t", "blank"),
    ('{"user": "a@x.org", "timeStamp": 5', "bad"),
    ('{"user": "a@x.org", "timeStamp": "n/a"}', "bad"),
    ('{"user": 12, "timeStamp": 5}', "bad"),
    ('{"user": "a", "timeStamp": 5.0}', "bad"),
    ('{"user": "a", "timeStamp": 99999999999999999999}', "bad"),
    ('{"user": "a", "timeStamp": 5, "TimeStamp": 6}', "bad"),
    ('{"user": "a", "x": "NaN"}', "bad"),
    ("[1, 2]", "bad"),
    ('{"user": "a"} trailing', "bad"),
    ('{"user": "a"}{"user": "b"}', "bad"),
    ('{"user": "a"}, {"user": "b"}', "bad"),
    ('{"user": "a"}], [{"user": "b"}', "bad"),
    ('{"user": "a"},1], [3', "bad"),
    ('  {"user": "a"}  ', "good"),
    ('{"user": null, "timeStamp": null}', "good"),
]


def _frame(spark, lines, source="accelerometer"):
    rows = [(i, source, f"landing/{source}/f.json", i + 1, None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, tables.landed_line_schema())


def test_hand_cases(spark):
    good, bad = landed_json.ingest(_frame(spark, [c for c, _ in CASES]), "accelerometer")
    good_ids = {r["line_id"] for r in good.collect()}
    bad_ids = {r["line_id"] for r in bad.collect()}
    for i, (line, want) in enumerate(CASES):
        got = "good" if i in good_ids else "bad" if i in bad_ids else "blank"
        assert got == want, line
    row = good.where("line_id = 2").first()
    assert row["user"] == "café" and row["timestamp"] == 5


def test_int_range_for_distance(spark):
    lines = ['{"sensorReadingTime": 1, "serialNumber": "s", "distanceFromObject": 3000000000}',
             '{"sensorReadingTime": 1, "serialNumber": "s", "distanceFromObject": 300}']
    good, bad = landed_json.ingest(_frame(spark, lines, "step_trainer"), "step_trainer")
    assert [r["line_id"] for r in good.collect()] == [1]
    assert bad.first()["reason"] == "wrong_type:distancefromobject"


@pytest.mark.parametrize("source", ["accelerometer", "step_trainer", "customer"])
def test_matches_python_json_on_odd_lines(spark, odd, source):
    lines = tables.landing_lines(spark, odd)
    columns = SOURCE_COLUMNS[source]
    good, bad = landed_json.ingest(lines, source)
    good = {r["line_id"]: r for r in good.collect()}
    bad = {r["line_id"] for r in bad.collect()}
    for r in lines.where(F.col("source") == source).collect():
        status, values = classify(r["line"], columns)
        mine = "good" if r["line_id"] in good else "bad" if r["line_id"] in bad else "blank"
        assert mine == status, r["line"]
        if status == "good":
            for name, kind in columns:
                want = values[name]
                if kind == "float" and want is not None:
                    want = float(np.float32(want))
                got = good[r["line_id"]][name]
                assert got == want or (isinstance(got, float) and math.isnan(got) and math.isnan(want))


def test_strict_load_names_a_bad_line(spark):
    with pytest.raises(ValueError, match="line"):
        landed_json.strict_load(_frame(spark, ['{"user": "a"}', '{"user": "a"']), "accelerometer")
    assert landed_json.strict_load(_frame(spark, ['{"user": "a"}', ""]), "accelerometer").count() == 1


def test_files_in_nested_folders(spark):
    root = tempfile.mkdtemp(prefix="landed-")
    os.makedirs(f"{root}/2025/01/02")
    with open(f"{root}/top.json", "w") as f:
        f.write('{"user": "a", "timeStamp": 1}\n{"USER": "b", "TIMESTAMP": 2}\n')
    with open(f"{root}/2025/01/02/deep.json", "w") as f:
        f.write('\n{"user": "c", "timestamp": 3}\n{"user": "c", "timestamp": \n')
    lines = landed_json.read_landed_files(spark, root, "accelerometer")
    assert lines.count() == 5
    good, bad = landed_json.ingest(lines, "accelerometer")
    assert sorted(r["timestamp"] for r in good.collect()) == [1, 2, 3]
    assert [(r["line_number"], r["path"].endswith("deep.json")) for r in bad.collect()] == [(3, True)]

    name = landed_json.register_landed_table(spark, "landed_files", "accelerometer_landing", root, "accelerometer")
    assert sorted(r["user"] for r in spark.table(name).collect()) == ["a", "b", "c"]
    landed_json.register_landed_table(spark, "landed_files", "accelerometer_landing", root, "accelerometer")
    assert spark.table(name).count() == 3


def test_append_widens_schema_and_refuses_type_change(spark):
    root = tempfile.mkdtemp(prefix="evolve-")
    path = f"{root}/t"
    catalog.append_evolving(spark.createDataFrame([(1,)], "a bigint"), "evolve_db", "t", path, "one")
    out = catalog.append_evolving(spark.createDataFrame([(2, "x")], "a bigint, b string"), "evolve_db", "t", path, "two")
    assert out.columns == ["a", "b"]
    assert sorted((r["a"], r["b"]) for r in out.collect()) == [(1, None), (2, "x")]
    with pytest.raises(ValueError, match="types change"):
        catalog.append_evolving(spark.createDataFrame([("3",)], "a string"), "evolve_db", "t", path, "three")


def test_create_external_table_twice(spark):
    root = tempfile.mkdtemp(prefix="ext-")
    with open(f"{root}/a.json", "w") as f:
        f.write('{"a": 1}\n')
    for _ in range(2):
        catalog.create_external_table(spark, "ext_db", "t", [("a", "bigint")], root, "json", {"k": "v"})
    assert spark.table("ext_db.t").count() == 1
