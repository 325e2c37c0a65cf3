"""One person's data can be read alone, and nobody gets what may be someone else's."""

from collections import Counter

from sensorlake.plans import subject_access
from sensorlake.sources import tables


def test_people_get_their_own_rows_only(spark, odd, tmp_path):
    landing = [tables.customer_landing(spark, odd), tables.accelerometer_landing(spark, odd), tables.step_trainer_landing(spark, odd)]
    report = subject_access.export_people(*landing, str(tmp_path), parts=3).collect()
    customers, phone, device = ([r.asDict() for r in df.collect()] for df in landing)
    holders = {}
    for r in customers:
        if r["email"] is not None and r["serialnumber"] is not None:
            holders.setdefault(r["serialnumber"], set()).add(r["email"])
    most = {t: max((r for r in report if r.table_name == t), key=lambda r: r.n_rows).email for t in {r.table_name for r in report}}
    wanted = {
        "customer_landing": [r for r in customers if r["email"] == most["customer_landing"]],
        "accelerometer_landing": [r for r in phone if r["user"] == most["accelerometer_landing"]],
        "step_trainer_landing": [r for r in device if holders.get(r["serialnumber"]) == {most["step_trainer_landing"]}],
    }
    for table, rows in wanted.items():
        found = subject_access.rows_of_person(spark, str(tmp_path), table, most[table], parts=3)
        assert rows and Counter(repr(r.asDict()) for r in found.collect()) == Counter(map(repr, rows))
    given = sum(r.n_rows for r in report if r.table_name == "step_trainer_landing")
    assert given + spark.read.parquet(f"{tmp_path}/set_aside").count() == len(device)


def test_shared_devices_and_unknown_people(spark, tmp_path):
    """All people here are made up for the test."""
    customers = spark.createDataFrame(
        [("s1", "a@x", 1), ("s1", None, 2), ("s2", "a@x", 3), ("s2", "b@x", 4), (None, "c@x", None)],
        "serialnumber string, email string, lastupdatedate long",
    )
    phone = spark.createDataFrame([("a@x", 5), ("A@x", 6), (None, 7)], "user string, timestamp long")
    device = spark.createDataFrame([("s1", 8), ("s1", 8), ("s2", 9), (None, 9)], "serialnumber string, sensorreadingtime long")
    found = {(r.email, r.table_name.split("_")[0]): tuple(r[2:]) for r in subject_access.export_people(customers, phone, device, str(tmp_path)).collect()}
    assert found == {
        ("a@x", "customer"): (2, 1, 3), ("a@x", "accelerometer"): (1, 5, 5), ("a@x", "step"): (2, 8, 8),
        ("b@x", "customer"): (1, 4, 4), ("b@x", "accelerometer"): (0, None, None), ("b@x", "step"): (0, None, None),
        ("c@x", "customer"): (1, None, None), ("c@x", "accelerometer"): (0, None, None), ("c@x", "step"): (0, None, None),
    }
