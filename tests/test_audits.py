"""Audits that must stop a job: made-up rows that break each rule."""

import pytest
from pyspark.sql import functions as F

from sensorlake.operators.audit import assert_no_nulls, null_counts, reconcile
from sensorlake.plans.release import assert_clean_release, pii_hits
from tests import fixture


def test_a_missing_consent_date_stops_the_audit(spark):
    cl, _, _ = fixture.frames(spark)
    with pytest.raises(ValueError, match="customer_trusted.sharewithresearchasofdate has 2 null"):
        assert_no_nulls(cl, "sharewithresearchasofdate", "customer_trusted")
    assert_no_nulls(cl, "email", "customer_trusted")


def test_a_personal_value_stops_the_release(spark):
    cl, _, _ = fixture.frames(spark)
    leaking = cl.select(F.col("email").alias("contact"), "lastupdatedate").where("email = 'f@example.com'")
    audit = pii_hits({"release": leaking}, cl)
    assert {r.column_name: r.n_pii_values for r in audit.collect()} == {"contact": 2, "lastupdatedate": 0}
    with pytest.raises(ValueError, match="release.contact=2"):
        assert_clean_release(audit)
    assert_clean_release(pii_hits({"release": leaking.drop("contact")}, cl))


def test_counts_worked_out_by_hand(spark):
    cl, al, _ = fixture.frames(spark)
    nulls = {r.column_name: (r.n_rows, r.n_null) for r in null_counts(al, "readings").collect()}
    assert nulls == {"user": (10, 1), "timestamp": (10, 0), "x": (10, 0), "y": (10, 0), "z": (10, 0)}
    orphans = reconcile(al, "user", cl, "email", "user>email").first()
    assert (orphans.n_rows, orphans.n_orphans) == (10, 2)  # z@example.com and the null user
