"""Landing-line reports and stream outputs against Python brute force over the odd tables."""

import math
import tempfile
from collections import Counter, defaultdict

import numpy as np
import pytest

from sensorlake.plans import landing
from sensorlake.schemas import SOURCE_COLUMNS, SOURCE_EVENT_TIME
from sensorlake.sources import tables
from tests.json_oracle import classify


@pytest.fixture(scope="module")
def landed(spark, odd):
    rows = tables.landing_lines(spark, odd).collect()
    out = []
    for r in rows:
        status, values = classify(r["line"], SOURCE_COLUMNS[r["source"]])
        event = values[SOURCE_EVENT_TIME[r["source"]]] if status == "good" else None
        out.append((r, status, event))
    return out


def _ms(ts):
    return int(round(ts.timestamp() * 1000))


def test_strict_json_validation(spark, odd, landed):
    got = sorted(tuple(r) for r in landing.strict_json_validation(spark, odd).collect())
    want = sorted((r["line_id"], r["source"], r["path"], r["line_number"]) for r, s, _ in landed if s == "bad")
    assert got == want and want


def test_landing_file_inventory(spark, odd, landed):
    want = defaultdict(lambda: [None, None, 0, 0, 0, None, None])
    for r, status, event in landed:
        w = want[r["path"]]
        w[0], w[1] = r["source"], _ms(r["landed_at"])
        w[2] += 1
        w[3] += status == "blank"
        w[4] += status == "bad"
        if event is not None:
            w[5] = event if w[5] is None else min(w[5], event)
            w[6] = event if w[6] is None else max(w[6], event)
    got = {
        r["path"]: [r["source"], _ms(r["landed_at"]), r["n_lines"], r["n_blank"], r["n_bad"], r["min_event"], r["max_event"]]
        for r in landing.landing_file_inventory(spark, odd).collect()
    }
    assert got == dict(want)


def test_arrival_delay_profile(spark, odd, landed):
    want = Counter(
        (r["source"], math.floor((_ms(r["landed_at"]) - event) / 3_600_000))
        for r, status, event in landed
        if status == "good" and event is not None and r["source"] != "customer"
    )
    got = {(r["source"], r["delay_hours"]): r["n_lines"] for r in landing.arrival_delay_profile(spark, odd).collect()}
    assert got == dict(want)


def test_schema_evolution_appends_firmware(spark, odd, landed):
    root = tempfile.mkdtemp(prefix="evolve-lake-")
    out = landing.step_trainer_schema_evolution(spark, odd, root, "evolve_lake")
    assert out.columns == ["sensorreadingtime", "serialnumber", "distancefromobject", "firmwareversion"]
    old = tables.step_trainer_landing(spark, odd).count()
    columns = SOURCE_COLUMNS["step_trainer"] + [("firmwareversion", "string")]
    good_lines = [
        r for r, _, _ in landed
        if r["source"] == "step_trainer" and classify(r["line"], columns)[0] == "good"
    ]
    assert out.count() == old + len(good_lines)
    assert out.where("firmwareversion IS NOT NULL").count() == sum(
        classify(r["line"], columns)[1]["firmwareversion"] is not None for r in good_lines
    )
    table = spark.table("evolve_lake.step_trainer_firmware")
    assert table.drop("load").columns == out.columns
    landing.step_trainer_schema_evolution(spark, odd, root, "evolve_lake")  # a second run changes nothing
    assert spark.table("evolve_lake.step_trainer_firmware").count() == old + len(good_lines)


def _minute_brute(landed, source, key, measures):
    seen = set()
    groups = defaultdict(list)
    for r, status, event in landed:
        if r["source"] != source or status != "good":
            continue
        values = classify(r["line"], SOURCE_COLUMNS[source])[1]
        if values[key] is None or event is None or _ms(r["landed_at"]) - event > 3_600_000:
            continue
        if r["line"] in seen:
            continue
        seen.add(r["line"])
        groups[(values[key], event - event % 60_000)].append(values)
    out = {}
    for k, vals in groups.items():
        means = []
        for m in measures:
            xs = [float(np.float32(v[m])) if isinstance(v[m], float) else v[m] for v in vals if v[m] is not None]
            means.append(round(sum(xs) / len(xs), 6) if xs else None)
        out[k] = (len(vals), *means)
    return out
