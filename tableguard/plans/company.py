"""Company-database jobs: write rules, access control, protection and audit.

Encryption jobs take their passphrase from the environment variable
``TABLEGUARD_PASSPHRASE``; when it is unset a random one is drawn for the
process, so no secret is ever written in code.
"""

from __future__ import annotations

import datetime as _dt
import os
import secrets
from functools import lru_cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.operators import access, audit, mutate, protect, reports, rules
from tableguard.operators.logins import latest_n
from tableguard.session import new_run_dir, use_utc
from tableguard.sources import catalog
from tableguard.sources.catalog import read_table
from tableguard.sources.store import write_parquet, write_tables

AS_OF = _dt.datetime(2026, 7, 1)
AS_OF_DATE = _dt.date(2026, 7, 1)
PASSPHRASE_VARIABLE = "TABLEGUARD_PASSPHRASE"
PUBLIC_EMPLOYEE_COLUMNS = ["employee_id", "first_name", "last_name", "email", "department", "job_title",
                           "hire_date"]
HOSPITAL_WRITE_TABLES = ("appointments", "patients", "treatments", "prescriptions", "stays", "doctors")

# Standing grants of the company and hospital databases (default deny).
GRANTS = [
    access.Grant("db_owner", "ALL TABLES", "ALL"),
    access.Grant("admin", "ALL TABLES", "ALL"),
    access.Grant("hr_manager", "ALL TABLES", ("SELECT",)),
    access.Grant("hr_manager", ("employees",), ("INSERT", "UPDATE", "DELETE")),
    access.Grant("app_service", HOSPITAL_WRITE_TABLES, ("SELECT", "INSERT", "UPDATE", "DELETE")),
    access.Grant("app_service", ("user_accounts",), ("SELECT",)),
    access.Grant("app_service", ("user_accounts",), ("INSERT", "UPDATE", "DELETE"), revoke=True),
    access.Grant("backup_agent", "ALL TABLES", ("SELECT",)),
    access.Grant("finance_analyst", ("employees",), ("SELECT",)),
    access.Grant("customer_service", ("user_accounts",), ("SELECT",)),
]

# Row policies on employees: two roles read every row, the read-only role
# reads only its session department.
EMPLOYEE_POLICIES = [
    access.RowPolicy("full_access", ("admin", "hr_manager"), access.everything),
    access.RowPolicy("own_department", ("readonly_user",), access.equals_setting("department", "department")),
]

# Row-policy cases of the access report: (case, role, session settings).
POLICY_CASES = [
    ("all_admin", "admin", {}),
    ("all_hr", "hr_manager", {}),
    ("ro_finance", "readonly_user", {"department": "Finance"}),
    ("ro_lower", "readonly_user", {"department": "finance"}),
    ("ro_unset", "readonly_user", {}),
    ("analyst", "finance_analyst", {}),
]


def passphrase() -> str:
    """The column passphrase from the environment of the submitting process, or one drawn for this process.

    It never becomes a Spark setting: those are written to the event log.
    """
    return os.environ.get(PASSPHRASE_VARIABLE) or _drawn_passphrase()


@lru_cache(maxsize=1)
def _drawn_passphrase() -> str:
    return secrets.token_urlsafe(24)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, name)


# --- write rules ----------------------------------------------------------------------

def email_normalization_report(spark: SparkSession, root: str) -> DataFrame:
    """Normalised e-mails of employees and accounts, flagging rows that then collide."""
    emp = rules.normalize_and_flag(_t(spark, root, "employees"), "employees", "employee_id")
    acc = rules.normalize_and_flag(_t(spark, root, "user_accounts"), "user_accounts", "account_id")
    return emp.unionByName(acc)


# Reference SQL spells out the Unicode default lower-case mapping of U+0130
# (capital I with dot above -> i + combining dot above), which DuckDB's
# lower() maps to a plain i.
_NORM = "lower(replace(trim({c}), 'İ', 'i' || chr(775)))"

EMAIL_NORMALIZATION_SQL = f"""
WITH e AS (SELECT 'employees' AS table_name, employee_id AS row_id, {_NORM.format(c='email')} AS email FROM employees
           UNION ALL
           SELECT 'user_accounts', account_id, {_NORM.format(c='email')} FROM user_accounts)
SELECT table_name, row_id, email,
       coalesce(count(*) OVER (PARTITION BY table_name, email) > 1 AND email IS NOT NULL, false) AS collides
FROM e
"""


def email_collision_report(spark: SparkSession, root: str) -> DataFrame:
    """Employee e-mails that collide once normalised, with the employee ids."""
    return rules.email_collisions(_t(spark, root, "employees"))


EMAIL_COLLISION_SQL = f"""
SELECT {_NORM.format(c='email')} AS email, list_sort(list(employee_id)) AS employee_ids, count(*) AS occurrences
FROM employees WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""


def fill_defaults_report(spark: SparkSession, root: str) -> DataFrame:
    """Insert defaults: as_of for a missing hire date, 'user' for a missing role."""
    emp = _t(spark, root, "employees")
    acc = _t(spark, root, "user_accounts")
    e = rules.fill_defaults(emp.withColumn("filled", F.col("hire_date").isNull()),
                            {"hire_date": F.lit(AS_OF_DATE)})
    a = rules.fill_defaults(acc.withColumn("filled", F.col("role").isNull()), {"role": F.lit("user")})
    return e.select(F.lit("employees").alias("table_name"), F.col("employee_id").alias("row_id"),
                    F.date_format("hire_date", "yyyy-MM-dd").alias("value"), "filled").unionByName(
        a.select(F.lit("user_accounts").alias("table_name"), F.col("account_id").alias("row_id"),
                 F.col("role").alias("value"), "filled"))


FILL_DEFAULTS_SQL = """
SELECT 'employees' AS table_name, employee_id AS row_id,
       strftime(coalesce(hire_date, DATE '2026-07-01'), '%Y-%m-%d') AS value, hire_date IS NULL AS filled
FROM employees
UNION ALL
SELECT 'user_accounts', account_id, coalesce(role, 'user'), role IS NULL FROM user_accounts
"""


def salary_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Parsed salary amounts; zero, negative and malformed values are rejected."""
    return rules.validate_amount(_t(spark, root, "employees"), "salary", "employee_id")


SALARY_VALIDATION_SQL = r"""
WITH p AS (
  SELECT employee_id, salary,
         CASE WHEN regexp_full_match(salary, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST(salary AS DECIMAL(10, 2)) END AS amount
  FROM employees
), v AS (
  SELECT *, NOT (coalesce(amount <= 0, false) OR (salary IS NOT NULL AND amount IS NULL)) AS valid FROM p
)
SELECT employee_id, amount, valid, CASE WHEN NOT valid THEN salary END AS rejected_value FROM v
"""


def typed_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Load employees into the declared typed schema; accepted rows and rejects are written."""
    emp = _t(spark, root, "employees")
    accepted, rejects = rules.load_typed(emp, catalog.EMPLOYEE_SPEC)
    out = new_run_dir(spark, "typed_load_with_rejects")
    write_parquet(accepted, f"{out}/employees")
    write_parquet(rejects, f"{out}/quarantine")
    return rules.load_outcome(emp, catalog.EMPLOYEE_SPEC)


TYPED_LOAD_SQL = r"""
SELECT employee_id, reason IS NULL AS accepted, reason FROM (
  SELECT employee_id, CASE
    WHEN length(first_name) > 50 THEN 'first_name'
    WHEN length(last_name) > 50 THEN 'last_name'
    WHEN length(email) > 100 THEN 'email'
    WHEN length(department) > 50 THEN 'department'
    WHEN length(job_title) > 100 THEN 'job_title'
    WHEN salary IS NOT NULL AND (NOT regexp_full_match(salary, '-?[0-9]+(\.[0-9]{1,2})?')
         OR TRY_CAST(salary AS DECIMAL(10, 2)) IS NULL) THEN 'salary'
  END AS reason FROM employees)
"""

EMPLOYEE_IMAGE_SCHEMA = ("employee_id long, first_name string, last_name string, email string, "
                         "department string, job_title string, salary string, hire_date date")


def append_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Append the employee inserts of the change log through the write rules.

    Writes the new employees version (existing plus appended rows) and the
    audit rows of the appended ones, committed by one manifest.
    """
    emp = _t(spark, root, "employees")
    log = _t(spark, root, "audit_log")
    ins = audit.distinct_log(log.filter((F.col("table_name") == "employees") & (F.col("operation") == "INSERT")))
    incoming = ins.select("log_id", F.from_json("new_data", EMPLOYEE_IMAGE_SCHEMA).alias("r")).select("log_id", "r.*")
    decided = rules.append_outcomes(incoming, emp, "employee_id", "log_id", "email", "salary", "hire_date", AS_OF_DATE)
    out = new_run_dir(spark, "append_with_rules")
    stored = write_parquet(decided, f"{out}/_decided")
    appended = stored.filter(F.col("outcome") == "appended")
    new_version = emp.unionByName(appended.select(*emp.columns))
    trail = audit.audit_changes(appended, "employees", "employee_id", "INSERT", emp.columns, "app_service", AS_OF,
                                old_prefix=None, new_prefix="")
    write_tables(spark, out, {"employees": new_version, "audit_rows": trail})
    return stored.select("log_id", "employee_id", "email", "hire_date", "outcome")


def ordered_page_report(spark: SparkSession, root: str) -> DataFrame:
    """Employees at positions 20-29 by department (NULL last), last name, id."""
    emp = _t(spark, root, "employees")
    order = [F.asc_nulls_last("department"), F.asc("last_name"), F.asc("employee_id")]
    return reports.ordered_page(emp, order, 20, 10).select("employee_id", "department", "last_name")


ORDERED_PAGE_SQL = """
SELECT employee_id, department, last_name FROM employees
ORDER BY department ASC NULLS LAST, last_name, employee_id LIMIT 10 OFFSET 20
"""


# --- access control -------------------------------------------------------------------

def _requests(spark: SparkSession, root: str) -> DataFrame:
    """Each write once, without its row images."""
    return audit.distinct_log(_t(spark, root, "audit_log").select(
        "log_id", "changed_by", "changed_at", "table_name", "operation"))


def authorize_report(spark: SparkSession, root: str) -> DataFrame:
    """Each recorded write labelled allowed or denied under the grants."""
    grants = access.expand_grants(spark, GRANTS, catalog.ALL_TABLES)
    req = _requests(spark, root).select("log_id", "changed_by", "table_name", "operation")
    return access.authorize(req, grants, "changed_by", "table_name", "operation")


_ALL = ", ".join(f"'{t}'" for t in catalog.ALL_TABLES)
_HOSP = ", ".join(f"'{t}'" for t in HOSPITAL_WRITE_TABLES)
_DECISION = f"""CASE
    WHEN changed_by IN ('db_owner', 'admin') AND table_name IN ({_ALL})
         AND operation IN ('SELECT', 'INSERT', 'UPDATE', 'DELETE', 'TRUNCATE', 'REFERENCES', 'TRIGGER') THEN 'allowed'
    WHEN changed_by = 'hr_manager' AND table_name = 'employees' AND operation IN ('INSERT', 'UPDATE', 'DELETE') THEN 'allowed'
    WHEN changed_by = 'app_service' AND table_name IN ({_HOSP}) AND operation IN ('INSERT', 'UPDATE', 'DELETE') THEN 'allowed'
    ELSE 'denied' END"""

AUTHORIZE_SQL = f"""
SELECT log_id, changed_by, table_name, operation, {_DECISION} AS decision
FROM (SELECT DISTINCT log_id, changed_by, table_name, operation FROM audit_log)
"""


def compliance_report(spark: SparkSession, root: str) -> DataFrame:
    """Denied writes per actor, table and operation, with first and last time."""
    grants = access.expand_grants(spark, GRANTS, catalog.ALL_TABLES)
    req = _requests(spark, root).select("log_id", "changed_by", "table_name", "operation", "changed_at")
    decided = access.authorize(req, grants, "changed_by", "table_name", "operation")
    return decided.filter(F.col("decision") == "denied").groupBy("changed_by", "table_name", "operation").agg(
        F.count(F.lit(1)).alias("denied_rows"), F.min("changed_at").alias("first_at"), F.max("changed_at").alias("last_at")
    )


COMPLIANCE_SQL = f"""
SELECT changed_by, table_name, operation, count(*) AS denied_rows, min(changed_at) AS first_at, max(changed_at) AS last_at
FROM (SELECT DISTINCT log_id, changed_by, table_name, operation, changed_at FROM audit_log)
WHERE {_DECISION} = 'denied'
GROUP BY ALL
"""


def row_policy_report(spark: SparkSession, root: str) -> DataFrame:
    """Employees each role case may read under the row policies."""
    emp = _t(spark, root, "employees").select("employee_id", "department")
    parts = [access.row_policy_filter(emp, EMPLOYEE_POLICIES, role, settings).select(
        F.lit(case).alias("case_name"), "employee_id") for case, role, settings in POLICY_CASES]
    return reduce(DataFrame.unionByName, parts)


ROW_POLICY_SQL = """
SELECT 'all_admin' AS case_name, employee_id FROM employees
UNION ALL SELECT 'all_hr', employee_id FROM employees
UNION ALL SELECT 'ro_finance', employee_id FROM employees WHERE department = 'Finance'
UNION ALL SELECT 'ro_lower', employee_id FROM employees WHERE department = 'finance'
"""


def public_view_report(spark: SparkSession, root: str) -> DataFrame:
    """Employees through the allow-list projection (no salary)."""
    return access.public_view(_t(spark, root, "employees"), PUBLIC_EMPLOYEE_COLUMNS)


PUBLIC_VIEW_SQL = "SELECT " + ", ".join(PUBLIC_EMPLOYEE_COLUMNS) + " FROM employees"


def protected_publish_report(spark: SparkSession, root: str) -> DataFrame:
    """What the read-only role of Sales may see: row policy first, then the allow-list."""
    emp = _t(spark, root, "employees")
    visible = access.row_policy_filter(emp, EMPLOYEE_POLICIES, "readonly_user", {"department": "Sales"})
    out = new_run_dir(spark, "protected_employee_publish")
    return write_parquet(access.public_view(visible, PUBLIC_EMPLOYEE_COLUMNS), f"{out}/employees_public")


PROTECTED_PUBLISH_SQL = PUBLIC_VIEW_SQL + " WHERE department = 'Sales'"


# --- column protection ----------------------------------------------------------------

def encrypt_report(spark: SparkSession, root: str) -> DataFrame:
    """Employees with the salary column encrypted (AES-256-GCM, base64)."""
    emp = _t(spark, root, "employees")
    enc = protect.encrypt_columns(emp, ["salary"], passphrase())
    out = new_run_dir(spark, "encrypt_columns")
    stored = write_parquet(enc, f"{out}/employees")
    return stored.select("employee_id", "salary")


def decrypt_report(spark: SparkSession, root: str, role: str = "hr_manager") -> DataFrame:
    """Salaries decrypted again for a permitted role from the encrypted copy."""
    emp = _t(spark, root, "employees")
    key = passphrase()
    out = new_run_dir(spark, "decrypt_columns")
    enc = write_parquet(protect.encrypt_columns(emp, ["salary"], key), f"{out}/employees_encrypted")
    return protect.decrypt_columns(enc, ["salary"], key, role).select("employee_id", "salary")


DECRYPT_SQL = "SELECT employee_id, salary FROM employees"


def raise_salary_report(spark: SparkSession, root: str) -> DataFrame:
    """Raise encrypted Finance salaries by 10% without exposing plaintext outside tasks."""
    emp = _t(spark, root, "employees")
    key = passphrase()
    out = new_run_dir(spark, "raise_encrypted_salary")
    enc = write_parquet(protect.encrypt_columns(emp, ["salary"], key), f"{out}/employees_encrypted")
    raised = write_parquet(protect.update_encrypted(enc, "salary", F.col("department") == "Finance", "1.10", key),
                           f"{out}/employees_raised")
    return protect.decrypt_columns(raised, ["salary"], key, "hr_manager").select("employee_id", "salary", "changed")


RAISE_SALARY_SQL = r"""
SELECT employee_id,
       CASE WHEN department = 'Finance' AND regexp_full_match(salary, '-?[0-9]+(\.[0-9]{1,2})?')
            THEN CAST(round(CAST(salary AS DECIMAL(18, 2)) * 1.10, 2) AS DECIMAL(22, 2))::VARCHAR
            ELSE salary END AS salary,
       coalesce(department = 'Finance' AND regexp_full_match(salary, '-?[0-9]+(\.[0-9]{1,2})?'), false) AS changed
FROM employees
"""


def default_password_report(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that still accept their provisioning password."""
    return protect.default_password_accounts(_t(spark, root, "user_accounts"))


def bound_lookup_report(spark: SparkSession, root: str) -> DataFrame:
    """Attempted usernames looked up as bound data against the accounts."""
    return protect.bound_lookup(_t(spark, root, "login_attempts"), "username", _t(spark, root, "user_accounts"))


BOUND_LOOKUP_SQL = """
WITH v AS (SELECT DISTINCT username AS input_value FROM login_attempts WHERE username IS NOT NULL)
SELECT v.input_value, count(a.account_id) AS match_count, max(a.role) AS max_role
FROM v LEFT JOIN user_accounts a ON a.username = v.input_value GROUP BY v.input_value
"""


# --- audit ----------------------------------------------------------------------------

def audit_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Every audit row with a readable summary naming the changed row."""
    return audit.audit_summary(_t(spark, root, "audit_log"))


_SUMMARY = """CASE operation
    WHEN 'INSERT' THEN 'Added: ' || coalesce(new_data->>'email', new_data->>'username', '?')
    WHEN 'UPDATE' THEN 'Updated: ' || coalesce(new_data->>'email', '?')
    WHEN 'DELETE' THEN 'Deleted: ' || coalesce(old_data->>'email', old_data->>'username', '?') END"""

AUDIT_SUMMARY_SQL = f"""
SELECT log_id, table_name, operation, changed_by, changed_at, {_SUMMARY} AS summary
FROM (SELECT DISTINCT * FROM audit_log)
"""


def latest_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """The 10 newest audit rows with their summaries."""
    log = _t(spark, root, "audit_log")
    top = latest_n(log, [F.desc("changed_at"), F.desc("log_id")], 10, "log_id")
    return audit.audit_summary(top).orderBy(F.desc("changed_at"), F.desc("log_id"))


LATEST_AUDIT_SQL = f"""
SELECT log_id, table_name, operation, changed_by, changed_at, {_SUMMARY} AS summary
FROM (SELECT DISTINCT * FROM audit_log) ORDER BY changed_at DESC, log_id DESC LIMIT 10
"""


def field_changes_report(spark: SparkSession, root: str) -> DataFrame:
    """Each logged update exploded into its changed fields with old and new values."""
    return audit.field_changes(_t(spark, root, "audit_log"))


def audit_trail_report(spark: SparkSession, root: str, actor: str = "app_service",
                       exclude: tuple[str, ...] = ()) -> DataFrame:
    """Close stale appointments and delete old cancelled ones, auditing every changed row.

    The new appointments version and its audit rows are written side by side
    and committed together by one manifest.
    """
    from tableguard.plans.hospital import old_cancelled, stale_pending

    appts = _t(spark, root, "appointments")
    cols = appts.columns
    updated, changes = mutate.update_where(appts, stale_pending(AS_OF), {"status": F.lit("done")})
    updated = updated.drop("_changed")
    remaining, deleted = mutate.delete_where(updated, old_cancelled(AS_OF))
    trail = audit.audit_changes(changes, "appointments", "id", "UPDATE", cols, actor, AS_OF, exclude=exclude)
    trail = trail.unionByName(audit.audit_changes(deleted, "appointments", "id", "DELETE", cols, actor, AS_OF,
                                                  new_prefix=None, exclude=exclude))
    out = new_run_dir(spark, "audit_trail_from_changes")
    stored = write_tables(spark, out, {"appointments": remaining, "audit_rows": trail})["audit_rows"]
    return stored


def privilege_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """For each actor and table written in the audit log: privileges granted and actions used."""
    grants = access.expand_grants(spark, GRANTS, catalog.ALL_TABLES)
    return access.privilege_usage(_requests(spark, root), grants, "changed_by", "table_name", "operation")
