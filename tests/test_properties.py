"""Zone tables on random small lakes against a pure-Python version of the same rules."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from sensorlake.plans import zones
from sensorlake.schemas import ACCELEROMETER_COLUMNS, CUSTOMER_COLUMNS, STEP_TRAINER_COLUMNS, ddl

# Made-up identities; a few differ only by case or a trailing space.
EMAILS = st.sampled_from(["a@x.org", "A@x.org", "b@x.org", "b@x.org ", None])
SERIALS = st.sampled_from(["S1", "S2", "s1", None])
CONSENT = st.sampled_from([None, 0, 5, -3])
TIMES = st.sampled_from([None, 1000, 2000, 3000])

customers = st.lists(st.tuples(SERIALS, EMAILS, CONSENT, st.integers(0, 3)), max_size=8)
readings = st.lists(st.tuples(EMAILS, TIMES, st.sampled_from([0.0, 1.5, float("nan")])), max_size=12)
steps = st.lists(st.tuples(TIMES, SERIALS, st.sampled_from([None, 10, 20])), max_size=10)


def _frames(spark, cs, rs, ss):
    def customer(serial, email, consent, last):
        row = {n: None for n, _ in CUSTOMER_COLUMNS}
        row.update(serialnumber=serial, email=email, sharewithresearchasofdate=consent, lastupdatedate=last)
        return tuple(row[n] for n, _ in CUSTOMER_COLUMNS)

    return (
        spark.createDataFrame([customer(*c) for c in cs], ddl(CUSTOMER_COLUMNS)),
        spark.createDataFrame([(u, t, x, 0.0, 0.0) for u, t, x in rs], ddl(ACCELEROMETER_COLUMNS)),
        spark.createDataFrame(ss, ddl(STEP_TRAINER_COLUMNS)),
    )


def _key(row):
    return tuple("NaN" if isinstance(v, float) and v != v else v for v in row)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(customers, readings, steps)
def test_zone_tables_match_python(spark, cs, rs, ss):
    cl, al, sl = _frames(spark, cs, rs, ss)
    ct = zones.customer_trusted(cl)
    at = zones.accelerometer_trusted(al, ct)
    cc = zones.customer_curated(ct, al)
    st_ = zones.step_trainer_trusted(sl, cc)
    ml = zones.machine_learning_curated(st_, at)

    trusted = [c for c in cs if c[2] is not None and c[2] != 0]
    emails = {c[1] for c in trusted if c[1] is not None}
    want_at = [(u, t, x, 0.0, 0.0) for u, t, x in rs if u in emails]
    users = {u for u, _, _ in rs if u is not None}
    curated = [c for c in trusted if c[1] in users]
    serials = {c[0] for c in curated if c[0] is not None}
    want_st = [s for s in ss if s[1] in serials]
    want_ml = [(*s, t, x, y, z) for s in want_st for (_, t, x, y, z) in want_at if s[0] is not None and s[0] == t]

    assert ct.count() == len(trusted)
    assert Counter(_key(r) for r in at.collect()) == Counter(_key(r) for r in want_at)
    assert cc.count() == len(curated)
    assert Counter(map(tuple, st_.collect())) == Counter(want_st)
    assert Counter(_key(r) for r in ml.collect()) == Counter(_key(r) for r in want_ml)
