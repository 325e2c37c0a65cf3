"""Physical plans: no pair-all joins, no Python evaluation, filters reach the scan."""

import pytest

from sensorlake.plans import activity, landing, quality, release, zones
from tests.test_oracles import JOBS

EXTRA = {
    "ingest_accelerometer_json": landing.ingest_accelerometer_json,
    "strict_json_validation": landing.strict_json_validation,
    "landing_file_inventory": landing.landing_file_inventory,
    "arrival_delay_profile": landing.arrival_delay_profile,
    "approx_distinct_users_per_day": activity.approx_distinct_users_per_day,
    "approx_distance_quantiles": activity.approx_distance_quantiles,
    "dedup_customers": quality.dedup_customers,
    "release_pii_audit": release.release_pii_audit,
}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted({**JOBS, **EXTRA}))
def test_no_pair_all_join_or_python(spark, small, name):
    plan = _plan({**JOBS, **EXTRA}[name](spark, small))
    for op in FORBIDDEN:
        assert op not in plan, f"{name} uses {op}"


def test_consent_filter_reaches_the_scan(spark, small):
    plan = _plan(zones.zone_tables(spark, small)["customer_trusted"])
    assert "Not(EqualTo(sharewithresearchasofdate,0))" in plan
    assert "IsNotNull(sharewithresearchasofdate)" in plan


def test_gated_readings_prune_columns(spark, small):
    plan = _plan(zones.zone_tables(spark, small)["accelerometer_trusted"])
    assert "ReadSchema: struct<email:string,sharewithresearchasofdate:bigint>" in plan or (
        "ReadSchema: struct<sharewithresearchasofdate:bigint,email:string>" in plan
    )


SUMMARIES = {
    "daily_user_activity": "timestamp",
    "device_daily_activity": "distancefromobject",
    "device_coverage": "sensorreadingtime",
    "motion_magnitude_stats": "z:float",
    "approx_distance_quantiles": "distancefromobject",
}


@pytest.mark.parametrize("name", sorted(SUMMARIES))
def test_readings_are_summed_before_the_gate(spark, small, name):
    """Between the scan of the readings and the next shuffle there is a partial sum and no join."""
    lines = _plan(getattr(activity, name)(spark, small)).splitlines()
    scan = next(k for k, x in enumerate(lines) if "FileScan" in x and SUMMARIES[name] in x)
    shuffle = max(k for k in range(scan) if "Exchange" in lines[k])
    between = "\n".join(lines[shuffle + 1 : scan])
    assert "Aggregate" in between and "Join" not in between


@pytest.mark.parametrize("report", [landing.strict_json_validation, landing.landing_file_inventory, landing.arrival_delay_profile])
def test_landing_reports_scan_the_lines_once(spark, small, report):
    assert _plan(report(spark, small)).count("FileScan") == 1


def test_a_heavy_device_is_split(spark):
    """Made-up readings, most of them of one device, paired with those of its owner."""
    from pyspark.sql import functions as F

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    times = spark.range(0, 60_000, 1, 8)
    device = F.when(F.col("id") % 10 < 8, 0).otherwise(F.col("id") % 50).cast("string")
    step = times.select(F.col("id").alias("sensorreadingtime"), device.alias("serialnumber"), F.lit(1).alias("distancefromobject"))
    phone = times.select(F.concat(F.lit("u"), device).alias("user"), F.col("id").alias("timestamp"), *[F.lit(0.5).alias(c) for c in "xyz"])
    curated = spark.range(50).select(F.col("id").cast("string").alias("serialnumber"), F.concat(F.lit("u"), "id").alias("email"))
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = zones.owner_aligned(step, phone, curated)
        assert len(pairs.collect()) == 60_000
        assert "skew=true" in _plan(pairs)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
