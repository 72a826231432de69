"""Streaming jobs and SQL-callable functions over the change log and login attempts.

Each streaming job drains the table once (``availableNow``) from a fresh
checkpoint and returns what its sink holds afterwards.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from tableguard.functions.crypto import KEY_COLUMN, key_row
from tableguard.plans.company import passphrase
from tableguard.session import new_run_dir, use_utc
from tableguard.sources import catalog
from tableguard.sources.catalog import read_table, table_path
from tableguard.sources.store import write_parquet
from tableguard.streaming import jobs

DETECTOR_AS_OF = _dt.datetime(2026, 7, 1)


def continuous_archive_report(spark: SparkSession, root: str) -> DataFrame:
    """Archive the change log as a stream; the archive holds each log position once."""
    use_utc(spark)
    run = new_run_dir(spark, "continuous_log_archive")
    schema = catalog.SCHEMAS["audit_log"]
    jobs.archive_log(spark, table_path(root, "audit_log"), schema, f"{run}/archive", f"{run}/checkpoint")
    return jobs.read_batches(spark, f"{run}/archive", schema).drop("batch_id")


CONTINUOUS_ARCHIVE_SQL = "SELECT DISTINCT * FROM audit_log"

AUDIT_RESULT_SCHEMA = jobs.AUDIT_RESULT_SCHEMA


def streaming_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Normalise and validate employee images from the change stream, batch by batch."""
    use_utc(spark)
    run = new_run_dir(spark, "streaming_audit_ingest")
    jobs.audit_ingest(spark, table_path(root, "audit_log"), catalog.SCHEMAS["audit_log"], f"{run}/out",
                      f"{run}/checkpoint")
    return jobs.read_batches(spark, f"{run}/out/results", AUDIT_RESULT_SCHEMA).drop("batch_id")


STREAMING_AUDIT_SQL = r"""
SELECT log_id, operation, TRY_CAST(new_data->>'employee_id' AS BIGINT) AS employee_id,
       lower(replace(trim(new_data->>'email'), 'İ', 'i' || chr(775))) AS email,
       CASE WHEN new_data->>'salary' IS NULL THEN true
            WHEN regexp_full_match(new_data->>'salary', '-?[0-9]+(\.[0-9]{1,2})?')
                 AND TRY_CAST(new_data->>'salary' AS DECIMAL(38, 2)) > 0 THEN true
            ELSE false END AS salary_valid
FROM (SELECT DISTINCT * FROM audit_log)
WHERE table_name = 'employees' AND operation IN ('INSERT', 'UPDATE')
"""


def suspicious_stream_report(spark: SparkSession, root: str) -> DataFrame:
    """Failed logins per 30-minute window, user and address, computed as a stream; at least 3.

    Closed windows go to the alert table. Those that are still open when the log ends are written apart from it.
    """
    use_utc(spark)
    run = new_run_dir(spark, "suspicious_logins_stream")
    jobs.failure_alerts(spark, table_path(root, "login_attempts"), catalog.SCHEMAS["login_attempts"], f"{run}/alerts", f"{run}/checkpoint")
    still_open = write_parquet(jobs.open_windows(spark, f"{run}/checkpoint"), f"{run}/open_windows")
    return jobs.closed_windows(spark, f"{run}/alerts").unionByName(still_open)


SUSPICIOUS_STREAM_SQL = """
WITH f AS (SELECT DISTINCT attempt_id, username, ip_address, attempted_at FROM login_attempts
           WHERE success = false AND attempted_at IS NOT NULL)
SELECT time_bucket(INTERVAL 30 MINUTE, attempted_at) AS window_start,
       time_bucket(INTERVAL 30 MINUTE, attempted_at) + INTERVAL 30 MINUTE AS window_end,
       username, ip_address, count(*) AS failures
FROM f GROUP BY ALL HAVING count(*) >= 3
"""


def register_sql_functions(spark: SparkSession, attempts_view: str = "login_attempts", secret: str | None = None) -> None:
    """Make the detector, encryption and decryption callable from SQL in this session.

    ``suspicious_login_activity(minutes, threshold, as_of)`` reads ``attempts_view``; its window ends at
    ``as_of``, which is the time of each call (in UTC) if left out.  ``encrypt_field(value)``
    and ``decrypt_field(value)`` use AES-256-GCM with the key of ``secret``
    (default: the process's column passphrase), which the DataFrame operators
    share.  The key is in a temporary view, so no SQL text holds it.
    """
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION suspicious_login_activity(
  minutes INT DEFAULT 30, threshold INT DEFAULT 3, as_of TIMESTAMP_NTZ DEFAULT NULL)
RETURNS TABLE (username STRING, ip_address STRING, attempt_count BIGINT,
               first_attempt TIMESTAMP_NTZ, last_attempt TIMESTAMP_NTZ)
RETURN
  SELECT username, ip_address, count(*) AS attempt_count, min(attempted_at) AS first_attempt,
         max(attempted_at) AS last_attempt
  FROM (SELECT DISTINCT attempt_id, username, ip_address, attempted_at FROM {attempts_view}
        WHERE success = false
          AND attempted_at >= coalesce(as_of, CAST(to_utc_timestamp(current_timestamp(), current_timezone()) AS TIMESTAMP_NTZ))
                              - make_dt_interval(0, 0, minutes))
  GROUP BY username, ip_address
  HAVING count(*) >= threshold
""")
    key_row(spark, secret or passphrase()).createOrReplaceTempView("tableguard_column_key")
    key = f"(SELECT max({KEY_COLUMN}) FROM tableguard_column_key)"
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION encrypt_field(value STRING) RETURNS STRING
RETURN base64(aes_encrypt(CAST(value AS BINARY), {key}, 'GCM', 'DEFAULT'))
""")
    spark.sql(f"""
CREATE OR REPLACE TEMPORARY FUNCTION decrypt_field(value STRING) RETURNS STRING
RETURN CAST(aes_decrypt(unbase64(value), {key}, 'GCM', 'DEFAULT') AS STRING)
""")


def sql_detector_report(spark: SparkSession, root: str) -> DataFrame:
    """Register the SQL functions and call the detector for a week's failures, as of a fixed time."""
    use_utc(spark)
    read_table(spark, root, "login_attempts").createOrReplaceTempView("login_attempts")
    register_sql_functions(spark, "login_attempts")
    return spark.sql(f"SELECT * FROM suspicious_login_activity(10080, 3, TIMESTAMP_NTZ'{DETECTOR_AS_OF}')")
