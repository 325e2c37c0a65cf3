"""Operators checked against brute-force versions on small made-up rows."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from sensorlake.functions.columns import epoch_ms_date
from sensorlake.functions.predicates import filter_python_predicate
from sensorlake.operators import dedup, joins, series
from sensorlake.operators.graph import serial_email_components
from sensorlake.operators.privacy import deidentify, drop_fields
from sensorlake.plans import training, zones
from tests import fixture

import pytest


def _brute_sessions(rows, gap):
    out = []
    by_key = {}
    for k, t in rows:
        if t is not None:
            by_key.setdefault(k, []).append(t)
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 0
        for t in ts:
            if t - prev > gap:
                out.append((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((k, start, prev, n))
    return sorted(out, key=lambda r: (str(r[0]), r[1]))


def test_components_match_union_find(spark):
    rng = random.Random(5)
    rows = [(f"s{rng.randrange(40):02d}", f"e{rng.randrange(30)}") for _ in range(50)]
    rows += [("lonely", None), (None, "e1"), ("s00", "e0")]
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            a = parent[a]
        return a

    for s, e in rows:
        if s is not None:
            find(("s", s))
            if e is not None:
                ra, rb = find(("s", s)), find(("e", e))
                parent[ra] = rb
    groups = {}
    for node in list(parent):
        if node[0] == "s":
            groups.setdefault(find(node), []).append(node[1])
    want = {s: (min(members), len(members)) for members in groups.values() for s in members}
    df = spark.createDataFrame(rows, "serialnumber string, email string")
    got = {r[0]: (r[1], r[2]) for r in serial_email_components(df).collect()}
    assert got == want


def test_linear_fit_matches_least_squares(spark):
    rng = np.random.default_rng(1)
    X = rng.normal(size=(200, 3))
    y = 3 + X @ np.array([1.5, -2.0, 0.25]) + rng.normal(scale=0.1, size=200)
    rows = [tuple(map(float, (*x, t))) for x, t in zip(X, y)] + [(float("nan"), 0.0, 0.0, 1.0), (None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "x double, y double, z double, d double")
    got = training.linear_fit(df, "d", ["x", "y", "z"]).first()
    A = np.column_stack([np.ones(200), X])
    coef, *_ = np.linalg.lstsq(A, y, rcond=None)
    assert got["n_rows"] == 200
    assert np.allclose([got["intercept"], got["coef_x"], got["coef_y"], got["coef_z"]], coef, atol=1e-8)
    resid = y - A @ coef
    assert got["r2"] == pytest.approx(1 - resid @ resid / ((y - y.mean()) @ (y - y.mean())), abs=1e-9)


def test_linear_fit_collinear_is_null(spark):
    rows = [(float(i), 2.0 * i, 1.0, float(i)) for i in range(10)]
    got = training.linear_fit(spark.createDataFrame(rows, "x double, y double, z double, d double"), "d", ["x", "y", "z"]).first()
    assert got["n_rows"] == 10 and got["coef_x"] is None and got["r2"] is None


def test_dedup_customers_idempotent_and_keeps_null_serials(spark):
    cl, _, _ = fixture.frames(spark)
    extra = spark.createDataFrame([(None, None, None, None, 5, None, "n@example.com", 1, None, None)] * 2, cl.schema)
    once = dedup.dedup_customers(cl.unionByName(extra))
    twice = dedup.dedup_customers(once)
    assert once.count() == 9 and sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)
    g = once.where(F.col("serialnumber") == "S7").first()
    assert g["lastupdatedate"] == 2 and g["sharewithresearchasofdate"] == 0


def test_python_predicate_equals_column_filter(spark):
    cl, _, _ = fixture.frames(spark)

    def consent_predicate(record):
        consented_at = record.get("sharewithresearchasofdate")
        return consented_at is not None and consented_at != 0

    by_udf = filter_python_predicate(cl, consent_predicate)
    by_column = zones.customer_trusted(cl)
    assert sorted(map(tuple, by_udf.collect()), key=str) == sorted(map(tuple, by_column.collect()), key=str)


def test_drop_and_deidentify_refuse_missing_columns(spark):
    cl, _, _ = fixture.frames(spark)
    with pytest.raises(ValueError):
        drop_fields(cl, ["emial"])
    with pytest.raises(ValueError, match="refusing"):
        deidentify(cl.drop("phone"), ["phone"], {"serialnumber": "serial_token"}, "k")
    out = deidentify(cl, ["email", "phone", "customername", "birthday"], {"serialnumber": "serial_token"}, "k")
    assert out.columns[0] == "serial_token" and "email" not in out.columns


def test_python_predicate_sees_exact_integers_and_nan(spark):
    df = spark.createDataFrame([(9007199254740993, float("nan")), (None, 1.0), (9007199254740992, None)], "n bigint, v double")
    assert [r.n for r in filter_python_predicate(df, lambda r: r.get("N") == 9007199254740993).collect()] == [9007199254740993]
    assert [r.n for r in filter_python_predicate(df, lambda r: "v" in r).collect()] == [9007199254740993, None]


def test_dates_of_times_out_of_range_are_null(spark):
    times = [(0,), (-1,), (1736121600000000000,), (-(1 << 63),), (None,)]
    got = spark.createDataFrame(times, "t bigint").select(epoch_ms_date(F.col("t")).cast("string"))
    assert [r[0] for r in got.collect()] == ["1970-01-01", "1969-12-31", None, None, None]


def test_literal_join_makes_copies_in_stretches(spark, monkeypatch):
    monkeypatch.setattr(joins, "COPIES_AT_ONCE", 3)
    left = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3), (None, 4)], "k string, v int")
    right = spark.createDataFrame([("a",)] * 7 + [("b",)] * 3 + [(None,)] * 2, "q string")
    found = Counter(map(tuple, joins.join_semi(left, right, ["k"], ["q"], fanout=True).collect()))
    assert found == {("a", 1): 14, ("b", 2): 3}


def test_readings_of_one_person_are_shared_by_tasks(spark):
    rows = series.dealt_by(spark.range(2000).select(F.lit("a").alias("user"), "id"), "user", "id")
    assert rows.select(F.spark_partition_id()).distinct().count() > 100
