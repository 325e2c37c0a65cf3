"""Retyped customers, anonymous releases and active people against plain Python, on made-up people."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import anonymous, people
from sensorlake.schemas import ACCELEROMETER_COLUMNS, CUSTOMER_COLUMNS, CUSTOMER_DATE_COLUMNS, STEP_TRAINER_COLUMNS, ddl, names


def record(**given):
    return tuple(given.get(n) for n in names(CUSTOMER_COLUMNS))


def test_typing_errors_are_linked_and_strangers_are_not(spark):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("abcdefghijklmnoprstuvw") for _ in range(n))
    rows, twins = [], set()
    for k in range(150):
        name, email, phone = f"{word(5)} {word(8)}", f"{word(9)}@example.com", "".join(rng.choice("0123456789") for _ in range(10))
        rows.append(record(serialnumber=f"S{k:03}", customername=name, email=email, phone=phone))
        if k % 2:
            at = rng.randrange(8)
            wrong = [name[:at] + name[at + 1 :], email[:at] + email[at] * 2 + email[at + 1 :], phone[:at] + "7" + phone[at + 1 :]]
            rows.append(record(serialnumber=f"T{k:03}", customername=wrong[0], email=wrong[1], phone=wrong[2]))
            twins.add((f"S{k:03}", f"T{k:03}"))
    same = [record(serialnumber=f"Z{k}", customername="Same Person", email="same@example.com", phone="555-0100") for k in range(30)]
    odd = [record(serialnumber="N1", customername=None, email="x", phone="1"), record(serialnumber=None, customername="a", email="b", phone="c")]
    odd.append(record(serialnumber="E1", customername="", email="", phone=""))
    table = spark.createDataFrame(rows + same + odd, ddl(CUSTOMER_COLUMNS)).repartition(5)
    found = {(r.serial_a, r.serial_b): r.match_probability for r in people.link_retyped(table).collect()}
    assert all(a < b and 0.5 <= p <= 1 for (a, b), p in found.items())
    assert {k for k in found if k[0][0] == "Z"} == {("Z0", f"Z{k}") for k in range(1, 30)}
    linked = {k for k in found if k[0][0] != "Z"}
    assert len(linked & twins) >= 0.95 * len(twins) and linked <= twins
    assert people.link_retyped(table.limit(0)).isEmpty()


def boxes(rows):
    return Counter(tuple(r) for r in rows)


@pytest.mark.parametrize("whole_group", [40, 20_000])
def test_released_groups_are_as_small_as_can_be(spark, whole_group):
    """Dates with ties and nulls; small groups only, or cuts over the whole table first."""
    rng = random.Random(5)
    dates = [tuple(rng.choice([None, *range(rng.choice([2, 40]))]) for _ in CUSTOMER_DATE_COLUMNS) for _ in range(400)]
    rows = [record(email=f"p{k}@example.com", **dict(zip(CUSTOMER_DATE_COLUMNS, d, strict=True))) for k, d in enumerate(dates)]
    rows += rows[:50] + [record(email=None, registrationdate=1)]
    released = anonymous.anonymous_ranges(spark.createDataFrame(rows, ddl(CUSTOMER_COLUMNS)), 5, whole_group)
    anonymous.assert_anonymous(released)
    groups = boxes(released.collect())
    assert sum(groups.values()) == 400
    low = lambda v: -1 if v is None else v
    inside = defaultdict(list)
    for d in dates:
        mine = [g for g in groups if all(low(g[2 * i]) <= low(v) <= low(g[2 * i + 1]) for i, v in enumerate(d))]
        assert len(mine) == 1
        inside[mine[0]].append([low(v) for v in d])
    for group, members in inside.items():
        assert len(members) == groups[group]
        for column in zip(*members, strict=True):
            for value in set(column):
                below = sum(v <= value for v in column)
                assert below < 5 or len(column) - below < 5


def test_release_of_few_or_equal_people(spark):
    one = record(email="a", registrationdate=3)
    few = spark.createDataFrame([one, record(email="b")], ddl(CUSTOMER_COLUMNS))
    assert anonymous.anonymous_ranges(few).isEmpty()
    alike = spark.range(3000).select(F.concat(F.lit("p"), "id").alias("email"), *[F.lit(7).cast("bigint").alias(c) for c in CUSTOMER_DATE_COLUMNS])
    assert boxes(anonymous.anonymous_ranges(alike, whole_group=100).collect()) == {(7,) * 10: 3000}
    with pytest.raises(ValueError, match="refused"):
        anonymous.assert_anonymous(spark.createDataFrame([(1,)] * 4 + [(2,)] * 5, "a int"))


def test_active_people_in_any_window(spark):
    day = 86_400_000
    phone = [(f"u{k % 17}", d * day + k, 0.0, 0.0, 0.0) for d in (0, 3, 9, 40) for k in range(d, d + 20)] + [(None, 5, 0.0, 0.0, 0.0), ("u", None, 0.0, 0.0, 0.0)]
    step = [(d * day, f"s{d % 3}", 1) for d in (1, 3, 9)] + [(5 * day, None, 1)]
    sketches = people.daily_sketches(spark.createDataFrame(phone, ddl(ACCELEROMETER_COLUMNS)), spark.createDataFrame(step, ddl(STEP_TRAINER_COLUMNS)))
    found = {((r.day.toordinal() - 719_163), r.window_days): (r.approx_users, r.approx_devices) for r in people.active_in_windows(sketches).collect()}
    used = lambda rows, i, t, last, n: len({r[i] for r in rows if r[i] and r[t] is not None and last - n < r[t] // day <= last})
    assert found == {(d, n): (used(phone, 0, 1, d, n), used(step, 1, 0, d, n)) for d in (0, 1, 3, 9, 40) for n in (7, 28)}
