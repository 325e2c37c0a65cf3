"""Clock offsets of made-up devices against a count of every offset in plain Python."""

import random
from collections import Counter

from sensorlake.plans import clocks
from sensorlake.schemas import ACCELEROMETER_COLUMNS, STEP_TRAINER_COLUMNS, ddl


def by_hand(step, phone, owners, most):
    found = {}
    for serial, email in owners:
        device, times = {t for t, s, _ in step if s == serial and t is not None}, {t for u, t, *_ in phone if u == email}
        votes = Counter(p - t for t in device for p in times if p is not None and abs(p - t) <= most).most_common(2)
        found[serial, email] = votes[0][0] if votes and (len(votes) == 1 or votes[0][1] > votes[1][1]) else None
    return found


def test_offsets_and_pairs(spark, tmp_path):
    rng = random.Random(3)
    shift = {"S1": 1234, "S2": -59_999, "S3": 60_000, "S4": 0}
    owners = [("S1", "a"), ("S2", "b"), ("S3", "b"), ("S4", "c"), ("S4", "a"), ("S5", "d")]
    phone = [(u, 10_000_000 + k * 200 + rng.choice([0, 0, 3]), 1.0, float(k), 0.0) for u in "abc" for k in range(60)] + [("d", None, 0.0, 0.0, 0.0), (None, 5, 0.0, 0.0, 0.0)]
    step = [(t - shift[s], s, k) for s, e in owners[:4] for k, (u, t, *_) in enumerate(phone) if u == e and k % 3]
    step += step[:9] + [(None, "S1", 1), (5, None, 1), (7, "S5", 1)]
    tables = spark.createDataFrame(step, ddl(STEP_TRAINER_COLUMNS)), spark.createDataFrame(phone, ddl(ACCELEROMETER_COLUMNS))
    pairs = spark.createDataFrame(owners, "owner_serial string, owner_email string")
    aligned = clocks.align_with_clock_correction(*tables, pairs, f"{tmp_path}/lake", "clocks_db")
    want = by_hand(step, phone, owners, 60_000)
    assert {(r[0], r[1]): r[2] for r in spark.table(f"clocks_db.{clocks.OFFSETS}").collect()} == want
    assert [want[p] for p in owners[:4]] == [1234, -59_999, 60_000, 0] and want["S5", "d"] is None
    expected = Counter(
        (t, s, d, p, x, y, z, want[s, e]) for t, s, d in step for o, e in owners for u, p, x, y, z in phone
        if o == s and u == e and want[s, e] is not None and t is not None and p == t + want[s, e]
    )
    assert Counter(map(tuple, aligned.collect())) == expected


def test_tied_distances_and_plan(spark):
    """Ties leave a clock unjudged, wherever they lie; distances are counted and ranked without sorting them."""
    device = {"one": [0, 1000, 1000], "tied": [0, 7], "far": [0], "edge": [100_000]}
    phone = {"one": [-1, 999, 5000], "tied": [-60_000, -60_000, 60_007], "far": [60_001], "edge": [40_000]}
    step = spark.createDataFrame([(t, s, 1) for s, times in device.items() for t in times], ddl(STEP_TRAINER_COLUMNS))
    readings = spark.createDataFrame([(s, t, 0.0, 0.0, 0.0) for s, times in phone.items() for t in [*times, None]], ddl(ACCELEROMETER_COLUMNS))
    owners = spark.createDataFrame([(s, s) for s in device], "owner_serial string, owner_email string")
    offsets = clocks.clock_offsets(step, readings, owners)
    assert {r.owner_serial: r.offset_ms for r in offsets.collect()} == {"one": -1, "tied": None, "far": None, "edge": -60_000}
    assert "SortAggregate" not in offsets._jdf.queryExecution().executedPlan().toString()
    assert dict(offsets.dtypes)["offset_ms"] == "bigint"
