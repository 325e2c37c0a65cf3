"""Silences of devices against a pass over all lines at once, for made-up landings."""

import datetime as dt
import random

import pytest

from sensorlake.schemas import LANDED_LINE_COLUMNS, ddl
from sensorlake.streaming import silence

HOUR = 3_600_000_000
START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def by_hand(landings, newest, most):
    found = set()
    for device in {d for _, d in landings if d}:
        times = sorted({t for t, d in landings if d == device})
        found |= {(device, a, b) for a, b in zip(times, times[1:]) if b - a > most}
        if newest - times[-1] > most:
            found.add((device, times[-1], None))
    return found


@pytest.mark.parametrize("cuts", [[40], [7, 8, 20, 40]])
def test_runs_and_batches_do_not_matter(spark, tmp_path, cuts):
    """Devices come and go; the last hours hold only a broken line, and one gap is exactly the limit."""
    rng, most = random.Random(9), 5 * HOUR
    landings = [(h * HOUR + rng.randrange(3) * 1000 + 1, f"S{rng.randrange(6)}") for h in range(38) for _ in range(rng.randrange(3))]
    landings += [(0, "edge"), (5 * HOUR, "edge"), (10 * HOUR + 1, "edge"), (2 * HOUR, None), (39 * HOUR + 9, None), (34 * HOUR + 9, "last"), (34 * HOUR + 8, "gone")]
    landings.sort(key=lambda x: x[0])
    line = lambda d: f'{{"serialNumber": "{d}", "sensorReadingTime": 1, "distanceFromObject": 2}}' if d else '{"serialNumber": '
    rows = [(k, "step_trainer", f"f{k}", 1, START + dt.timedelta(microseconds=t), line(d)) for k, (t, d) in enumerate(landings)]
    first, feed = 0, f"{tmp_path}/feed"
    for cut in cuts:
        end = len(rows) if cut == cuts[-1] else next(i for i, (t, _) in enumerate(landings) if t >= cut * HOUR)
        spark.createDataFrame(rows[first:end], ddl(LANDED_LINE_COLUMNS)).coalesce(1).write.mode("append").parquet(feed)
        found = silence.silent_devices(spark, feed, f"{tmp_path}/out", f"{tmp_path}/checkpoint", most // 1000, 1).collect()
        micros = lambda t: t and round((t.astimezone(dt.timezone.utc) - START) / dt.timedelta(microseconds=1))
        got = [(r.serialnumber, micros(r.silent_from), micros(r.resumed_at)) for r in found]
        assert len(got) == len(set(got)) and set(got) == by_hand(landings[:end], landings[end - 1][0], most)
        first = end
