"""Each job with oracle SQL must return the same rows as DuckDB running that SQL."""

import pytest

from sensorlake.plans import activity, consent, motion, quality, release, subject_access, training, zones
from sensorlake.plans.sql import oracle_queries
from tests.compare import assert_same

JOBS = {
    "customer_landing_to_trusted": zones.customer_landing_to_trusted,
    "accelerometer_landing_to_trusted": zones.accelerometer_landing_to_trusted,
    "customer_trusted_to_curated": zones.customer_trusted_to_curated,
    "step_trainer_landing_to_trusted": zones.step_trainer_landing_to_trusted,
    "machine_learning_curated": zones.machine_learning_curated_job,
    "build_lake": zones.build_lake,
    "customer_curated_literal": zones.customer_curated_literal,
    "step_trainer_trusted_literal": zones.step_trainer_trusted_literal,
    "align_on_owner_and_time": zones.align_on_owner_and_time,
    "dedup_customers": quality.dedup_customers,
    "dedup_device_readings": quality.dedup_device_readings,
    "dedup_accelerometer_exact": quality.dedup_accelerometer_exact,
    "dedup_step_exact": quality.dedup_step_exact,
    "audit_row_counts": quality.audit_row_counts,
    "audit_consistency": quality.audit_consistency,
    "consent_status_summary": quality.consent_status_summary,
    "withdrawn_but_trusted": quality.withdrawn_but_trusted,
    "readings_before_consent": quality.readings_before_consent,
    "unknown_sensor_users": quality.unknown_sensor_users,
    "unknown_devices": quality.unknown_devices,
    "shared_devices": quality.shared_devices,
    "duplicate_report": quality.duplicate_report,
    "consent_funnel": quality.consent_funnel,
    "audit_nulls": quality.audit_nulls,
    "identity_clusters": quality.identity_clusters,
    "release_pii_audit": release.release_pii_audit,
    "daily_user_activity": activity.daily_user_activity,
    "device_daily_activity": activity.device_daily_activity,
    "accelerometer_sessions": activity.accelerometer_sessions,
    "step_trainer_sessions": activity.step_trainer_sessions,
    "device_coverage": activity.device_coverage,
    "owner_alignment_rate": activity.owner_alignment_rate,
    "distance_histogram": activity.distance_histogram,
    "motion_magnitude_stats": activity.motion_magnitude_stats,
    "motion_anomaly_flags": activity.motion_anomaly_flags,
    "top_active_users": activity.top_active_users,
    "aggregate_by_time": activity.aggregate_by_time,
    "aggregate_by_time_bucket": activity.aggregate_by_time_bucket,
    "customer_balance_metrics": activity.customer_balance_metrics,
    "time_join_fanout_by_day": activity.time_join_fanout_by_day,
    "consent_to_first_reading": activity.consent_to_first_reading,
    "session_alignment_quality": activity.session_alignment_quality,
    "deidentify_customers": release.deidentify_customers,
    "training_table_release": release.training_table_release,
    "write_partitioned_readings": release.write_partitioned_readings,
    "purge_withdrawn_readings": release.purge_withdrawn_readings,
    "consent_history": consent.consent_history,
    "readings_under_consent": consent.readings_under_consent,
    "drop_fields": release.readings_without_customer_fields,
    "align_nearest_reading": activity.align_nearest_reading,
    "weekly_balance_trend": activity.weekly_balance_trend,
    "clean_training_table": training.clean_training_table,
    "training_feature_windows": training.training_feature_windows,
    "subject_access_export": subject_access.subject_access_export,
    "sway_by_session": motion.sway_by_session,
    "regular_training_series": motion.regular_training_series,
}

SQL = oracle_queries()


def test_every_sql_file_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle_sql_small(spark, small, name):
    assert_same(JOBS[name](spark, small), small, SQL[name])


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_oracle_sql_odd(spark, odd, name):
    assert_same(JOBS[name](spark, odd), odd, SQL[name])
