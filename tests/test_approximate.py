"""Approximate jobs stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from sensorlake.plans import activity, zones
from sensorlake.sources import tables


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_users_per_day_within_five_percent(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    exact = defaultdict(set)
    for r in tables.accelerometer_landing(spark, folder).select("user", "timestamp").collect():
        if r["user"] is not None and r["timestamp"] is not None:
            exact[r["timestamp"] // 86_400_000].add(r["user"])
    got = activity.approx_distinct_users_per_day(spark, folder).collect()
    assert len(got) == len(exact)
    for r in got:
        day = (r["day"] - __import__("datetime").date(1970, 1, 1)).days
        n = len(exact[day])
        assert abs(r["approx_users"] - n) <= 0.05 * n


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distance_quantiles_within_rank_tolerance(spark, data_dir, folder_name):
    folder = f"{data_dir}/{folder_name}"
    values = defaultdict(list)
    for r in zones.zone_tables(spark, folder)["step_trainer_trusted"].collect():
        if r["distancefromobject"] is not None:
            values[r["serialnumber"]].append(r["distancefromobject"])
    got = {r["serialnumber"]: r for r in activity.approx_distance_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for serial, xs in values.items():
        xs.sort()
        n = len(xs)
        assert got[serial]["n_values"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(xs) if v == got[serial][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n, (serial, q)
