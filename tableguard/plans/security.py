"""Login-security jobs over ``login_attempts`` (and ``audit_log`` for the daily report).

Each job reads its tables from ``root`` with the declared schemas and applies
the operator with the parameters of the standing security report.  The SQL
constants state the same results in plain SQL over views named after the
tables; the test suite compares each job with its SQL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.operators import logins as L
from tableguard.session import new_run_dir, use_utc
from tableguard.sources.catalog import read_table

REPORT_AS_OF = _dt.datetime(2026, 7, 1)
DETECTOR_MINUTES = 10080
DETECTOR_THRESHOLD = 3


def _attempts(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "login_attempts")


def suspicious_logins_report(spark: SparkSession, root: str) -> DataFrame:
    """Brute-force suspects: failures per (user, address) in the last week before as_of."""
    return L.suspicious_logins(_attempts(spark, root), REPORT_AS_OF, DETECTOR_MINUTES,
                               DETECTOR_THRESHOLD)


SUSPICIOUS_LOGINS_SQL = """
WITH f AS (
  SELECT DISTINCT attempt_id, username, ip_address, attempted_at
  FROM login_attempts
  WHERE success = false AND attempted_at >= TIMESTAMP '2026-06-24 00:00:00'
)
SELECT username, ip_address, count(*) AS attempt_count,
       min(attempted_at) AS first_attempt, max(attempted_at) AS last_attempt
FROM f GROUP BY username, ip_address HAVING count(*) >= 3
ORDER BY attempt_count DESC, username, ip_address
"""


def credential_stuffing_report(spark: SparkSession, root: str) -> DataFrame:
    """Addresses failing against at least 10 distinct usernames on one day."""
    return L.credential_stuffing_sources(_attempts(spark, root), min_usernames=10)


CREDENTIAL_STUFFING_SQL = """
WITH f AS (
  SELECT DISTINCT attempt_id, username, ip_address, attempted_at FROM login_attempts
  WHERE success = false AND ip_address IS NOT NULL AND username IS NOT NULL
    AND attempted_at IS NOT NULL
)
SELECT ip_address, CAST(attempted_at AS DATE) AS day,
       count(DISTINCT username) AS distinct_usernames, count(*) AS failures
FROM f GROUP BY ALL HAVING count(DISTINCT username) >= 10
"""


def success_after_failures_report(spark: SparkSession, root: str) -> DataFrame:
    """Successes after at least 3 failures of the same user and address in 30 minutes."""
    return L.success_after_failures(_attempts(spark, root), minutes=30, min_failures=3)


SUCCESS_AFTER_FAILURES_SQL = """
WITH a AS (
  SELECT DISTINCT * FROM login_attempts
  WHERE username IS NOT NULL AND ip_address IS NOT NULL AND attempted_at IS NOT NULL
)
SELECT s.attempt_id, s.username, s.ip_address, s.attempted_at, count(*) AS failures_before
FROM a s JOIN a f
  ON f.username = s.username AND f.ip_address = s.ip_address
 AND f.attempted_at >= s.attempted_at - INTERVAL 30 MINUTE AND f.attempted_at < s.attempted_at
WHERE s.success = true AND f.success = false
GROUP BY ALL HAVING count(*) >= 3
"""


def top_targeted_accounts_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 usernames receiving most failed logins."""
    return L.top_targeted_accounts(_attempts(spark, root), k=20)


TOP_TARGETED_ACCOUNTS_SQL = """
WITH f AS (
  SELECT DISTINCT attempt_id, username, ip_address FROM login_attempts
  WHERE success = false AND username IS NOT NULL
), u AS (
  SELECT username, count(*) AS failures, count(DISTINCT ip_address) AS distinct_ips
  FROM f GROUP BY username
)
SELECT CAST(row_number() OVER (ORDER BY failures DESC, username) AS INTEGER) AS rank,
       username, failures, distinct_ips
FROM u ORDER BY failures DESC, username LIMIT 20
"""


def approx_distinct_ips_report(spark: SparkSession, root: str) -> DataFrame:
    """Distinct source addresses per username (exact, so within any stated error)."""
    return L.approx_distinct_ips_per_account(_attempts(spark, root))


APPROX_DISTINCT_IPS_SQL = """
SELECT username, CAST(count(DISTINCT ip_address) AS DOUBLE) AS distinct_ips_estimate
FROM login_attempts WHERE username IS NOT NULL GROUP BY username
"""


def approx_failure_quantiles_report(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, p90 and p99 of daily failures per username."""
    return L.approx_failure_quantiles(_attempts(spark, root))


def approx_top_failing_ips_report(spark: SparkSession, root: str) -> DataFrame:
    """The 10 source addresses with most failures."""
    return L.top_failing_ips(_attempts(spark, root), k=10)


APPROX_TOP_FAILING_IPS_SQL = """
SELECT ip_address, count(*) AS failures_estimate
FROM (SELECT DISTINCT attempt_id, ip_address FROM login_attempts WHERE success = false AND ip_address IS NOT NULL)
GROUP BY ip_address ORDER BY failures_estimate DESC, ip_address LIMIT 10
"""


def failed_logins_hourly_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly failures per source address with distinct usernames tried."""
    return L.failed_logins_hourly_by_ip(_attempts(spark, root))


FAILED_LOGINS_HOURLY_SQL = """
WITH f AS (
  SELECT DISTINCT attempt_id, username, ip_address, attempted_at FROM login_attempts
  WHERE success = false AND attempted_at IS NOT NULL
)
SELECT ip_address, date_trunc('hour', attempted_at) AS hour, count(*) AS failures,
       count(DISTINCT username) AS distinct_usernames
FROM f GROUP BY ALL
"""


def sliding_window_report(spark: SparkSession, root: str) -> DataFrame:
    """Failures per user and address in 10-minute windows every 5 minutes, at least 5."""
    return L.sliding_window_failures(_attempts(spark, root), 10, 5, 5)


SLIDING_WINDOW_SQL = """
WITH f AS (
  SELECT DISTINCT attempt_id, username, ip_address, attempted_at FROM login_attempts
  WHERE success = false AND attempted_at IS NOT NULL
), w AS (
  SELECT username, ip_address,
         time_bucket(INTERVAL 5 MINUTE, attempted_at) AS b FROM f
), x AS (
  SELECT username, ip_address, b AS window_start FROM w
  UNION ALL
  SELECT username, ip_address, b - INTERVAL 5 MINUTE FROM w
)
SELECT window_start, username, ip_address, count(*) AS failures
FROM x GROUP BY ALL HAVING count(*) >= 5
"""


def login_dedup_report(spark: SparkSession, root: str) -> DataFrame:
    """The login log without redelivered copies, with late arrivals flagged.

    The cleaned log is written partitioned by day, and the stored rows are returned.
    """
    cleaned = L.flag_late_rows(_attempts(spark, root))
    daily = cleaned.withColumn("attempted_day", F.to_date("attempted_at"))
    out = f"{new_run_dir(spark, 'cleaned_logins')}/login_log"
    daily.write.partitionBy("attempted_day").parquet(out)
    return spark.read.schema(daily.schema).parquet(out).select(cleaned.columns)


LOGIN_DEDUP_SQL = """
WITH a AS (SELECT DISTINCT * FROM login_attempts)
SELECT attempt_id, username, ip_address, success, attempted_at,
       coalesce(attempted_at < max(attempted_at) OVER (
         ORDER BY attempt_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_late
FROM a
"""


def latest_login_attempts_report(spark: SparkSession, root: str) -> DataFrame:
    """The 15 newest login attempts."""
    return L.latest_login_attempts(_attempts(spark, root), n=15)


LATEST_LOGIN_ATTEMPTS_SQL = """
SELECT DISTINCT attempt_id, username, ip_address, success, attempted_at
FROM login_attempts
ORDER BY attempted_at DESC NULLS FIRST, attempt_id DESC LIMIT 15
"""


def daily_security_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per day of login activity and audited writes."""
    use_utc(spark)
    return L.daily_security_summary(read_table(spark, root, "login_attempts"),
                                    read_table(spark, root, "audit_log"))


DAILY_SECURITY_SUMMARY_SQL = """
WITH a AS (
  SELECT CAST(attempted_at AS DATE) AS day, count(*) AS attempts,
         count(*) FILTER (WHERE success = false) AS failures,
         count(*) FILTER (WHERE success = true) AS successes,
         count(DISTINCT username) AS distinct_users
  FROM (SELECT DISTINCT * FROM login_attempts) WHERE attempted_at IS NOT NULL GROUP BY 1
), l AS (
  SELECT CAST(changed_at AS DATE) AS day,
         count(*) FILTER (WHERE operation = 'INSERT') AS audit_inserts,
         count(*) FILTER (WHERE operation = 'UPDATE') AS audit_updates,
         count(*) FILTER (WHERE operation = 'DELETE') AS audit_deletes
  FROM (SELECT DISTINCT * FROM audit_log) WHERE changed_at IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.day, l.day) AS day,
       coalesce(attempts, 0) AS attempts, coalesce(failures, 0) AS failures,
       coalesce(successes, 0) AS successes, coalesce(distinct_users, 0) AS distinct_users,
       coalesce(audit_inserts, 0) AS audit_inserts, coalesce(audit_updates, 0) AS audit_updates,
       coalesce(audit_deletes, 0) AS audit_deletes
FROM a FULL OUTER JOIN l ON a.day = l.day
"""


def shared_ip_clusters_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts grouped transitively by successful logins from shared addresses."""
    from tableguard.operators.graph import shared_address_clusters
    from tableguard.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return shared_address_clusters(_attempts(spark, root), min_size=2)


SHARED_IP_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT username, ip_address FROM login_attempts
  WHERE success = true AND username IS NOT NULL AND ip_address IS NOT NULL
), uu AS (
  SELECT DISTINCT a.username AS u, b.username AS v FROM e a JOIN e b ON a.ip_address = b.ip_address
), reach(u, v) AS (
  SELECT u, v FROM uu
  UNION
  SELECT r.u, uu.v FROM reach r JOIN uu ON r.v = uu.u
), c AS (SELECT u AS username, min(v) AS cluster FROM reach GROUP BY u),
s AS (SELECT username, cluster, count(*) OVER (PARTITION BY cluster) AS cluster_size FROM c)
SELECT username, cluster, cluster_size FROM s WHERE cluster_size >= 2
"""

# History before this time trains the login profiles; later attempts are scored.
ANOMALY_SPLIT = _dt.datetime(2026, 6, 1)


def login_anomaly_report(spark: SparkSession, root: str) -> DataFrame:
    """Score June's attempts against each account's login profile learned before June."""
    from tableguard.operators.anomaly import score_attempts

    return score_attempts(_attempts(spark, root), ANOMALY_SPLIT)
