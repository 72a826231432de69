"""Every job that has a reference SQL statement gives the same rows as DuckDB."""

import importlib
import os

import pytest

from conftest import data_dir
from oracle import assert_same_rows

# (module, job, reference SQL constant)
CASES = [
    ("security", "suspicious_logins_report", "SUSPICIOUS_LOGINS_SQL"),
    ("security", "credential_stuffing_report", "CREDENTIAL_STUFFING_SQL"),
    ("security", "success_after_failures_report", "SUCCESS_AFTER_FAILURES_SQL"),
    ("security", "top_targeted_accounts_report", "TOP_TARGETED_ACCOUNTS_SQL"),
    ("security", "failed_logins_hourly_report", "FAILED_LOGINS_HOURLY_SQL"),
    ("security", "sliding_window_report", "SLIDING_WINDOW_SQL"),
    ("security", "login_dedup_report", "LOGIN_DEDUP_SQL"),
    ("security", "latest_login_attempts_report", "LATEST_LOGIN_ATTEMPTS_SQL"),
    ("security", "daily_security_summary_report", "DAILY_SECURITY_SUMMARY_SQL"),
    ("security", "shared_ip_clusters_report", "SHARED_IP_CLUSTERS_SQL"),
    ("security", "approx_distinct_ips_report", "APPROX_DISTINCT_IPS_SQL"),
    ("security", "approx_top_failing_ips_report", "APPROX_TOP_FAILING_IPS_SQL"),
    ("hospital", "active_stays_report", "ACTIVE_STAYS_SQL"),
    ("hospital", "day_schedule_report", "DAY_SCHEDULE_SQL"),
    ("hospital", "status_counts_report", "STATUS_COUNTS_SQL"),
    ("hospital", "table_row_counts_report", "TABLE_ROW_COUNTS_SQL"),
    ("hospital", "seed_series_report", "SEED_SERIES_SQL"),
    ("hospital", "bed_slot_report", "BED_SLOT_SQL"),
    ("hospital", "free_bed_report", "FREE_BED_SQL"),
    ("hospital", "prescription_rows_report", "PRESCRIPTION_ROWS_SQL"),
    ("hospital", "masked_preview_report", "MASKED_PREVIEW_SQL"),
    ("hospital", "surrogate_id_report", "SURROGATE_ID_SQL"),
    ("hospital", "double_booked_beds_report", "DOUBLE_BOOKED_BEDS_SQL"),
    ("hospital", "constraint_violations_report", "CONSTRAINT_VIOLATIONS_SQL"),
    ("hospital", "unique_key_violations_report", "UNIQUE_KEY_VIOLATIONS_SQL"),
    ("hospital", "orphan_rows_report", "ORPHAN_ROWS_SQL"),
    ("hospital", "duplicate_patients_report", "DUPLICATE_PATIENTS_SQL"),
    ("hospital", "validated_load_report", "VALIDATED_LOAD_SQL"),
    ("hospital", "dependent_rows_report", "DEPENDENT_ROWS_SQL"),
    ("hospital", "reachable_closure_report", "FK_CLOSURE_SQL"),
    ("hospital", "cascade_delete_report", "CASCADE_DELETE_SQL"),
    ("hospital", "close_stale_report", "CLOSE_STALE_SQL"),
    ("hospital", "delete_returning_report", "DELETE_RETURNING_SQL"),
    ("hospital", "update_from_source_report", "UPDATE_FROM_SOURCE_SQL"),
    ("company", "email_normalization_report", "EMAIL_NORMALIZATION_SQL"),
    ("company", "email_collision_report", "EMAIL_COLLISION_SQL"),
    ("company", "fill_defaults_report", "FILL_DEFAULTS_SQL"),
    ("company", "salary_validation_report", "SALARY_VALIDATION_SQL"),
    ("company", "typed_load_report", "TYPED_LOAD_SQL"),
    ("company", "ordered_page_report", "ORDERED_PAGE_SQL"),
    ("company", "authorize_report", "AUTHORIZE_SQL"),
    ("company", "compliance_report", "COMPLIANCE_SQL"),
    ("company", "row_policy_report", "ROW_POLICY_SQL"),
    ("company", "public_view_report", "PUBLIC_VIEW_SQL"),
    ("company", "protected_publish_report", "PROTECTED_PUBLISH_SQL"),
    ("company", "decrypt_report", "DECRYPT_SQL"),
    ("company", "raise_salary_report", "RAISE_SALARY_SQL"),
    ("company", "bound_lookup_report", "BOUND_LOOKUP_SQL"),
    ("company", "audit_summary_report", "AUDIT_SUMMARY_SQL"),
    ("company", "latest_audit_report", "LATEST_AUDIT_SQL"),
    ("recovery", "current_state_report", "CURRENT_STATE_SQL"),
    ("recovery", "point_in_time_report", "PITR_SQL"),
    ("recovery", "restore_marks_report", "RESTORE_MARKS_SQL"),
    ("recovery", "differential_report", "DIFFERENTIAL_SQL"),
    ("backup", "backup_exposure_report", "BACKUP_EXPOSURE_SQL"),
    ("backup", "selected_snapshot_report", "SELECTED_SNAPSHOT_SQL"),
    ("backup", "restore_full_report", "RESTORE_FULL_SQL"),
    ("backup", "scheduled_backup_report", "SCHEDULED_BACKUP_SQL"),
    ("backup", "gzip_export_report", "GZIP_EXPORT_SQL"),
    ("backup", "insert_export_report", "INSERT_EXPORT_SQL"),
    ("backup", "recent_export_report", "RECENT_EXPORT_SQL"),
    ("backup", "csv_roundtrip_report", "CSV_ROUNDTRIP_SQL"),
    ("backup", "encrypted_snapshot_report", "ENCRYPTED_SNAPSHOT_SQL"),
    ("backup", "restore_drill_report", "RESTORE_DRILL_SQL"),
    ("backup", "retention_plan_report", "RETENTION_PLAN_SQL"),
    ("hospital", "cascade_blockers_report", "CASCADE_BLOCKERS_SQL"),
    ("hospital", "merge_patients_report", "MERGE_PATIENTS_SQL"),
    ("backup", "synthetic_full_report", "SYNTHETIC_FULL_SQL"),
    ("privacy", "purge_report", "PURGE_SQL"),
    ("recovery", "version_history_report", "VERSION_HISTORY_SQL"),
    ("recovery", "undo_actor_report", "UNDO_ACTOR_SQL"),
    ("backup", "reinstate_rules_report", "REINSTATE_RULES_SQL"),
    ("backup", "recovery_chain_report", "RECOVERY_CHAIN_SQL"),
    ("streams", "continuous_archive_report", "CONTINUOUS_ARCHIVE_SQL"),
    ("streams", "streaming_audit_report", "STREAMING_AUDIT_SQL"),
    ("streams", "suspicious_stream_report", "SUSPICIOUS_STREAM_SQL"),
]

SCALES = [s for s in ("sf0.001", "odd") if os.path.isdir(data_dir(s))]


def test_sql_detector_matches_batch_detector(spark):
    from tableguard.plans import security, streams

    root = data_dir("sf0.001")
    assert_same_rows(streams.sql_detector_report(spark, root), root, security.SUSPICIOUS_LOGINS_SQL)


# Timestamp-bearing statements give the same rows whatever DuckDB's session zone.
ZONED = ["seed_series_report", "insert_export_report", "recent_export_report", "current_state_report",
         "point_in_time_report", "retention_plan_report", "active_stays_report", "day_schedule_report",
         "double_booked_beds_report", "differential_report"]
