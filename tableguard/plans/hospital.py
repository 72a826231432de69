"""Hospital-database jobs: views, integrity checks, generators and mutations.

Every job takes ``(spark, root)``; mutating jobs write their new table
versions under a fresh folder of the shared work area (``spark.checkpoint.dir``)
and never touch the input.  The SQL constants restate each result in plain
SQL over views named after the tables.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.text import utc
from tableguard.operators import mutate, reports, rules
from tableguard.operators.bed_plan import bed_plan
from tableguard.session import new_run_dir, use_utc
from tableguard.sources import catalog
from tableguard.sources.catalog import read_table, read_tables
from tableguard.sources.store import write_parquet, write_tables

AS_OF = _dt.datetime(2026, 7, 1)
SCHEDULE_DAY = _dt.date(2026, 3, 16)


def root_patients():
    """The patients chosen as roots of the delete drills: ids divisible by 5."""
    return F.col("id") % 5 == 0


PATIENT_TREE = ["patients", "appointments", "stays", "treatments", "prescriptions"]


def _db(spark: SparkSession, root: str, names: list[str]) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_tables(spark, root, names)


def active_stays_report(spark: SparkSession, root: str) -> DataFrame:
    """Open stays with patient, doctor, department (through the bed), bed and elapsed seconds."""
    db = _db(spark, root, ["stays", "patients", "doctors", "beds", "departments"])
    return reports.active_stays(db["stays"], db["patients"], db["doctors"], db["beds"],
                                db["departments"], AS_OF)


ACTIVE_STAYS_SQL = """
SELECT s.id AS stay_id, p.first_name || ' ' || p.last_name AS patient,
       d.first_name || ' ' || d.last_name AS doctor, dep.name AS department, b.number AS bed,
       CAST(floor((epoch_us(TIMESTAMPTZ '2026-07-01 00:00:00+00') - epoch_us(s.admitted_at)) / 1000000.0)
            AS BIGINT) AS elapsed_seconds
FROM stays s JOIN patients p ON p.id = s.patient_id JOIN doctors d ON d.id = s.doctor_id
JOIN beds b ON b.id = s.bed_id JOIN departments dep ON dep.id = b.department_id
WHERE s.discharged_at IS NULL
"""


def day_schedule_report(spark: SparkSession, root: str) -> DataFrame:
    """Appointments of one UTC calendar day in time order with names and specialty."""
    db = _db(spark, root, ["appointments", "patients", "doctors"])
    return reports.day_schedule(db["appointments"], db["patients"], db["doctors"], SCHEDULE_DAY)


DAY_SCHEDULE_SQL = """
SELECT a.id, p.first_name || ' ' || p.last_name AS patient, d.first_name || ' ' || d.last_name AS doctor,
       d.specialty, a.scheduled_at, a.status
FROM appointments a JOIN patients p ON p.id = a.patient_id JOIN doctors d ON d.id = a.doctor_id
WHERE a.scheduled_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00' AND a.scheduled_at < TIMESTAMPTZ '2026-03-17 00:00:00+00'
ORDER BY a.scheduled_at, a.id
"""


def status_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Appointment counts per status, off-list and missing, in one scan."""
    return reports.status_counts(_db(spark, root, ["appointments"])["appointments"],
                                 catalog.APPOINTMENT_STATUSES)


STATUS_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE status = 'pending') AS pending,
       count(*) FILTER (WHERE status = 'done') AS done,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled,
       count(*) FILTER (WHERE status = 'no_show') AS no_show,
       count(*) FILTER (WHERE status IS NOT NULL
                        AND status NOT IN ('pending', 'done', 'cancelled', 'no_show')) AS off_list,
       count(*) FILTER (WHERE status IS NULL) AS missing
FROM appointments
"""


def table_row_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of all twelve tables, repeats included, 0 for an empty table."""
    return reports.table_counts(_db(spark, root, catalog.ALL_TABLES))


TABLE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in catalog.ALL_TABLES
)


def seed_series_report(spark: SparkSession, root: str) -> DataFrame:
    """Seed appointments generated from a number series (one per patient)."""
    db = _db(spark, root, ["patients", "doctors"])
    return reports.seed_appointments(spark, db["patients"], db["doctors"], _dt.datetime(2026, 7, 1, 12))


SEED_SERIES_SQL = """
WITH p AS (SELECT id, row_number() OVER (ORDER BY id) AS k FROM patients),
     d AS (SELECT id, row_number() OVER (ORDER BY id) AS k FROM doctors),
     n AS (SELECT count(*) AS np FROM patients), m AS (SELECT count(*) AS nd FROM doctors)
SELECT CAST(s.k AS BIGINT) AS s, pp.id AS patient_id, dd.id AS doctor_id,
       to_timestamp(epoch(TIMESTAMPTZ '2026-07-01 12:00:00+00') - (s.k % 90) * 86400 + (s.k % 8) * 3600)
         AS scheduled_at,
       CASE s.k % 6 WHEN 0 THEN 'pending' WHEN 4 THEN 'cancelled' WHEN 5 THEN 'no_show' ELSE 'done' END AS status
FROM p s, n, m
JOIN p pp ON pp.k = 1 + s.k % n.np
JOIN d dd ON dd.k = 1 + s.k % m.nd
"""

# Bed status odds of the seed data: free 0.60, occupied 0.34, maintenance 0.06.
BED_STATUS_ODDS = [("free", 0.60), ("occupied", 0.34), ("maintenance", 0.06)]


def weighted_status_report(spark: SparkSession, root: str, seed: int = 7) -> DataFrame:
    """A reproducible random status per bed with the seed-data odds."""
    beds = _db(spark, root, ["beds"])["beds"]
    return reports.weighted_category(beds, "id", BED_STATUS_ODDS, seed)


def bed_slot_report(spark: SparkSession, root: str) -> DataFrame:
    """Five labelled bed slots per department."""
    return reports.expand_slots(_db(spark, root, ["departments"])["departments"], 5)


BED_SLOT_SQL = """
SELECT id AS department_id, CAST(k AS INTEGER) AS slot,
       upper(substr(trim(name), 1, 3)) || '-' || lpad(CAST(k AS VARCHAR), 2, '0') AS number
FROM departments, range(1, 6) t(k)
"""


def free_bed_report(spark: SparkSession, root: str) -> DataFrame:
    """Stay s takes the free bed at offset s % 10 in bed order (beds may repeat)."""
    db = _db(spark, root, ["stays", "beds"])
    pool = db["beds"].filter(F.col("status") == "free")
    out = reports.pick_nth(db["stays"], "id", pool, "id", 10)
    return out.select(F.col("id").alias("stay_id"), F.col("picked").alias("bed_id"))


FREE_BED_SQL = """
WITH pool AS (SELECT id, row_number() OVER (ORDER BY id) - 1 AS off FROM beds WHERE status = 'free'),
     r AS (SELECT id, row_number() OVER (ORDER BY id) AS s FROM stays)
SELECT r.id AS stay_id, pool.id AS bed_id FROM r JOIN pool ON pool.off = r.s % 10
"""

# Prescription lengths in days picked by treatment id modulo 7.
PRESCRIPTION_DAYS = [7, 10, 14, 21, 30, 60, 90]


def prescription_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Seed prescriptions from treatments as a union of two filtered branches."""
    t = _db(spark, root, ["treatments"])["treatments"]
    days = F.element_at(F.array(*[F.lit(d) for d in PRESCRIPTION_DAYS]), (F.col("id") % 7 + 1).cast("int"))
    out = reports.union_branches(t, [
        ("first", F.col("id") % 3 != 0, [F.col("id").alias("treatment_id"), days.cast("short").alias("days")]),
        ("second", F.col("id") % 4 == 0, [F.col("id").alias("treatment_id"), F.lit(30).cast("short").alias("days")]),
    ])
    return out.select("treatment_id", "branch", "days")


PRESCRIPTION_ROWS_SQL = """
SELECT id AS treatment_id, 'first' AS branch,
       CAST([7, 10, 14, 21, 30, 60, 90][id % 7 + 1] AS SMALLINT) AS days
FROM treatments WHERE id % 3 <> 0
UNION ALL
SELECT id, 'second', CAST(30 AS SMALLINT) FROM treatments WHERE id % 4 = 0
"""


def masked_preview_report(spark: SparkSession, root: str) -> DataFrame:
    """First 40 characters of each patient address followed by '...'."""
    return reports.masked(_db(spark, root, ["patients"])["patients"], "id", "address", 40)


MASKED_PREVIEW_SQL = "SELECT id, substr(address, 1, 40) || '...' AS preview FROM patients"


def surrogate_id_report(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive ids from 1 in registration order (created_at, then id)."""
    p = _db(spark, root, ["patients"])["patients"].select("id", "created_at")
    return reports.ranked(p, ["created_at", "id"], "new_id").select("id", "new_id")


SURROGATE_ID_SQL = "SELECT id, row_number() OVER (ORDER BY created_at, id) AS new_id FROM patients"


def double_booked_beds_report(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of stays on the same bed whose occupancy overlaps (open stays end at as_of)."""
    s = _db(spark, root, ["stays"])["stays"].withColumn(
        "until", F.coalesce(F.col("discharged_at"), utc(AS_OF))
    )
    pairs = reports.overlapping_pairs(s, "bed_id", "id", "admitted_at", "until")
    return pairs.select("bed_id", F.col("id_a").alias("stay_id_a"), F.col("id_b").alias("stay_id_b"),
                        "overlap_start", "overlap_end")


DOUBLE_BOOKED_BEDS_SQL = """
WITH iv AS (
  SELECT id, bed_id, admitted_at AS s, coalesce(discharged_at, TIMESTAMPTZ '2026-07-01 00:00:00+00') AS e
  FROM stays
)
SELECT a.bed_id, a.id AS stay_id_a, b.id AS stay_id_b,
       greatest(a.s, b.s) AS overlap_start, least(a.e, b.e) AS overlap_end
FROM iv a JOIN iv b ON a.bed_id = b.bed_id AND a.id < b.id AND a.s < b.e AND b.s < a.e
WHERE a.e > a.s AND b.e > b.s
"""


def bed_plan_report(spark: SparkSession, root: str) -> DataFrame:
    """Turn double-booked stays into a plan without overlaps in which the fewest stays move.

    The plan is written with a list of the stays for which their department has no bed.
    """
    db = _db(spark, root, ["stays", "beds"])
    out = new_run_dir(spark, "resolve_bed_conflicts")
    plan = write_parquet(bed_plan(db["stays"], db["beds"], AS_OF), f"{out}/plan")
    write_parquet(plan.filter("bed_id IS NOT NULL AND new_bed_id IS NULL"), f"{out}/without_a_bed")
    return plan


def constraint_violations_report(spark: SparkSession, root: str) -> DataFrame:
    """Every (row, broken value rule) of the hospital tables."""
    db = _db(spark, root, catalog.HOSPITAL_TABLES)
    return rules.constraint_violations(db, catalog.hospital_rules())


CONSTRAINT_VIOLATIONS_SQL = """
SELECT 'departments' AS table_name, id, 'floor_range' AS rule FROM departments WHERE NOT (floor BETWEEN -2 AND 20)
UNION ALL SELECT 'departments', id, 'capacity_positive' FROM departments WHERE NOT (capacity > 0)
UNION ALL SELECT 'patients', id, 'sex_domain' FROM patients WHERE NOT (sex IN ('E', 'K'))
UNION ALL SELECT 'patients', id, 'blood_type_domain' FROM patients
  WHERE NOT (blood_type IN ('0+', '0-', 'A+', 'A-', 'B+', 'B-', 'AB+', 'AB-'))
UNION ALL SELECT 'beds', id, 'status_domain' FROM beds WHERE NOT (status IN ('free', 'occupied', 'maintenance'))
UNION ALL SELECT 'appointments', id, 'status_domain' FROM appointments
  WHERE NOT (status IN ('pending', 'done', 'cancelled', 'no_show'))
UNION ALL SELECT 'appointments', id, 'status_not_null' FROM appointments WHERE status IS NULL
UNION ALL SELECT 'stays', id, 'discharge_after_admission' FROM stays WHERE NOT (discharged_at > admitted_at)
UNION ALL SELECT 'prescriptions', id, 'days_positive' FROM prescriptions WHERE NOT (days > 0)
UNION ALL SELECT 'prescriptions', id, 'days_not_null' FROM prescriptions WHERE days IS NULL
"""


def unique_key_violations_report(spark: SparkSession, root: str) -> DataFrame:
    """Values of primary, single and composite unique keys held by two or more rows."""
    db = _db(spark, root, ["departments", "doctors", "patients", "beds", "user_accounts"])
    return rules.unique_key_violations(db, catalog.UNIQUE_KEYS)


UNIQUE_KEY_VIOLATIONS_SQL = """
SELECT 'departments' AS table_name, 'id' AS key_columns, CAST(id AS VARCHAR) AS key_value, count(*) AS occurrences
  FROM departments WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'departments', 'name', name, count(*) FROM departments WHERE name IS NOT NULL GROUP BY name HAVING count(*) > 1
UNION ALL SELECT 'doctors', 'id', CAST(id AS VARCHAR), count(*) FROM doctors WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'doctors', 'national_id', national_id, count(*) FROM doctors WHERE national_id IS NOT NULL
  GROUP BY national_id HAVING count(*) > 1
UNION ALL SELECT 'doctors', 'email', email, count(*) FROM doctors WHERE email IS NOT NULL GROUP BY email HAVING count(*) > 1
UNION ALL SELECT 'patients', 'id', CAST(id AS VARCHAR), count(*) FROM patients WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'patients', 'national_id', national_id, count(*) FROM patients WHERE national_id IS NOT NULL
  GROUP BY national_id HAVING count(*) > 1
UNION ALL SELECT 'beds', 'id', CAST(id AS VARCHAR), count(*) FROM beds WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'beds', 'department_id,number', CAST(department_id AS VARCHAR) || '|' || number, count(*) FROM beds
  WHERE department_id IS NOT NULL AND number IS NOT NULL GROUP BY department_id, number HAVING count(*) > 1
UNION ALL SELECT 'user_accounts', 'account_id', CAST(account_id AS VARCHAR), count(*) FROM user_accounts
  WHERE account_id IS NOT NULL GROUP BY account_id HAVING count(*) > 1
UNION ALL SELECT 'user_accounts', 'username', username, count(*) FROM user_accounts WHERE username IS NOT NULL
  GROUP BY username HAVING count(*) > 1
UNION ALL SELECT 'user_accounts', 'email', email, count(*) FROM user_accounts WHERE email IS NOT NULL
  GROUP BY email HAVING count(*) > 1
"""


def orphan_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose foreign key points to no parent, across all hospital keys."""
    db = _db(spark, root, catalog.HOSPITAL_TABLES)
    return rules.orphan_rows(db, catalog.HOSPITAL_FKS)


def _orphan_sql(child: str, col: str, parent: str) -> str:
    return (f"SELECT '{child}' AS child_table, '{col}' AS fk_column, c.id AS child_id, c.{col} AS missing_value "
            f"FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.id = c.{col})")


ORPHAN_ROWS_SQL = "\nUNION ALL\n".join([
    _orphan_sql("doctors", "department_id", "departments"),
    _orphan_sql("beds", "department_id", "departments"),
    _orphan_sql("appointments", "patient_id", "patients"),
    _orphan_sql("appointments", "doctor_id", "doctors"),
    _orphan_sql("stays", "patient_id", "patients"),
    _orphan_sql("stays", "doctor_id", "doctors"),
    _orphan_sql("stays", "bed_id", "beds"),
    _orphan_sql("treatments", "patient_id", "patients"),
    _orphan_sql("treatments", "doctor_id", "doctors"),
    _orphan_sql("prescriptions", "treatment_id", "treatments"),
])


def duplicate_patients_report(spark: SparkSession, root: str) -> DataFrame:
    """Patients sharing a national id: kept id, duplicate ids and record count."""
    return rules.duplicate_patients(_db(spark, root, ["patients"])["patients"])


DUPLICATE_PATIENTS_SQL = """
SELECT national_id, min(id) AS kept_id, list_sort(list(id))[2:] AS duplicate_ids, count(*) AS records
FROM patients GROUP BY national_id HAVING count(*) >= 2
"""


def validated_load_report(spark: SparkSession, root: str) -> DataFrame:
    """Load the hospital tables, split valid from quarantined rows, and report counts.

    Each table is written once, partitioned by ``load_outcome`` (``valid`` rows and
    ``quarantined`` rows with their reasons), all tables concurrently; the
    report is counted from the stored files in one job and written last.
    Rows are never dropped: valid plus quarantined equals read.
    """
    db = _db(spark, root, catalog.HOSPITAL_TABLES)
    out = new_run_dir(spark, "validated_hospital_load")
    table_rules = catalog.hospital_rules()
    tagged = {}
    for t in catalog.HOSPITAL_TABLES:
        rows = rules.quarantine_reasons(db, t, table_rules.get(t, []), catalog.HOSPITAL_FKS)
        if "load_outcome" in db[t].columns:
            raise ValueError(f"{t} has a column load_outcome, which marks the rows written")
        tagged[t] = rows.withColumn("load_outcome", F.when(F.size("reasons") == 0, "valid").otherwise("quarantined"))
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=8) as pool:
        for f in [pool.submit(write_parquet, df, f"{out}/tables/table_name={t}", "zstd", ["load_outcome"])
                  for t, df in tagged.items()]:
            f.result()
    stored = spark.read.parquet(f"{out}/tables")
    counts = stored.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("load_outcome") == "valid").alias("rows_valid"),
        F.count_if(F.col("load_outcome") == "quarantined").alias("rows_quarantined"),
    )
    names = spark.createDataFrame([(t,) for t in catalog.HOSPITAL_TABLES], "table_name string")
    report = names.join(counts, "table_name", "left").select(
        "table_name", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                        for c in ("rows_read", "rows_valid", "rows_quarantined")])
    return write_parquet(report.coalesce(1), f"{out}/report")


VALIDATED_LOAD_SQL = """
WITH bad AS (
  SELECT 'departments' AS t, id FROM departments WHERE NOT coalesce(floor BETWEEN -2 AND 20, true)
     OR NOT coalesce(capacity > 0, true)
  UNION ALL SELECT 'doctors', id FROM doctors c WHERE c.department_id IS NOT NULL
     AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.id = c.department_id)
  UNION ALL SELECT 'patients', id FROM patients WHERE NOT coalesce(sex IN ('E', 'K'), true)
     OR NOT coalesce(blood_type IN ('0+', '0-', 'A+', 'A-', 'B+', 'B-', 'AB+', 'AB-'), true)
  UNION ALL SELECT 'beds', id FROM beds c WHERE NOT coalesce(status IN ('free', 'occupied', 'maintenance'), true)
     OR (c.department_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM departments p WHERE p.id = c.department_id))
  UNION ALL SELECT 'appointments', id FROM appointments c
     WHERE NOT coalesce(status IN ('pending', 'done', 'cancelled', 'no_show'), true) OR status IS NULL
     OR (c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id))
     OR (c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors p WHERE p.id = c.doctor_id))
  UNION ALL SELECT 'stays', id FROM stays c WHERE NOT coalesce(discharged_at > admitted_at, true)
     OR (c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id))
     OR (c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors p WHERE p.id = c.doctor_id))
     OR (c.bed_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM beds p WHERE p.id = c.bed_id))
  UNION ALL SELECT 'treatments', id FROM treatments c WHERE
        (c.patient_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id))
     OR (c.doctor_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM doctors p WHERE p.id = c.doctor_id))
  UNION ALL SELECT 'prescriptions', id FROM prescriptions c WHERE NOT coalesce(days > 0, true) OR days IS NULL
     OR (c.treatment_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM treatments p WHERE p.id = c.treatment_id))
), n AS (
  SELECT 'departments' AS t, count(*) AS r FROM departments UNION ALL SELECT 'doctors', count(*) FROM doctors
  UNION ALL SELECT 'patients', count(*) FROM patients UNION ALL SELECT 'beds', count(*) FROM beds
  UNION ALL SELECT 'appointments', count(*) FROM appointments UNION ALL SELECT 'stays', count(*) FROM stays
  UNION ALL SELECT 'treatments', count(*) FROM treatments UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions
), q AS (SELECT t, count(*) AS b FROM bad GROUP BY t)
SELECT n.t AS table_name, n.r AS rows_read, n.r - coalesce(q.b, 0) AS rows_valid, coalesce(q.b, 0) AS rows_quarantined
FROM n LEFT JOIN q ON q.t = n.t
"""


def _patient_db(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return _db(spark, root, PATIENT_TREE)


def dependent_rows_report(spark: SparkSession, root: str) -> DataFrame:
    """Children and grandchildren of the chosen patients (ids divisible by 5)."""
    return mutate.dependent_rows(_patient_db(spark, root), catalog.HOSPITAL_FKS, "patients", root_patients())


_DEPENDENTS = """
WITH r AS (SELECT id FROM patients WHERE id % 5 = 0),
     t AS (SELECT id FROM treatments WHERE patient_id IN (SELECT id FROM r))
"""

DEPENDENT_ROWS_SQL = _DEPENDENTS + """
SELECT 'appointments' AS table_name, id FROM appointments WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'stays', id FROM stays WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'treatments', id FROM t
UNION ALL SELECT 'prescriptions', id FROM prescriptions WHERE treatment_id IN (SELECT id FROM t)
"""


def reachable_closure_report(spark: SparkSession, root: str) -> DataFrame:
    """Every row reachable from the chosen patients, with its smallest depth."""
    from tableguard.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    return mutate.reachable_closure(_patient_db(spark, root), catalog.HOSPITAL_FKS, "patients",
                                    root_patients()).select("table_name", "id", F.col("depth").cast("int"))


FK_CLOSURE_SQL = _DEPENDENTS + """
SELECT 'patients' AS table_name, id, 0 AS depth FROM r
UNION ALL SELECT 'appointments', id, 1 FROM appointments WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'stays', id, 1 FROM stays WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'treatments', id, 1 FROM t
UNION ALL SELECT 'prescriptions', id, 2 FROM prescriptions WHERE treatment_id IN (SELECT id FROM t)
"""


def write_version(spark: SparkSession, job: str, tables: dict[str, DataFrame], extra: dict | None = None) -> str:
    """Write tables side by side under a fresh folder and commit them with one manifest."""
    out = new_run_dir(spark, job)
    write_tables(spark, out, tables, extra=extra)
    return out


def cascade_delete_report(spark: SparkSession, root: str) -> DataFrame:
    """Delete the chosen patients and all their dependants; rows deleted per table.

    The five new table versions are written together under one manifest.
    """
    db = _patient_db(spark, root)
    new, report = mutate.cascade_delete(db, catalog.HOSPITAL_FKS, "patients", root_patients())
    write_version(spark, "cascade_delete_patients", {t: new[t] for t in PATIENT_TREE})
    return report


def cascade_blockers_report(spark: SparkSession, root: str) -> DataFrame:
    """Restrict mode: rows that block deleting the chosen patients."""
    db = _patient_db(spark, root)
    return mutate.cascade_delete(db, catalog.HOSPITAL_FKS, "patients", root_patients(), mode="restrict")[1]


CASCADE_DELETE_SQL = _DEPENDENTS + """
SELECT 'patients' AS table_name, count(*) AS deleted_rows FROM r
UNION ALL SELECT 'appointments', count(*) FROM appointments WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'stays', count(*) FROM stays WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'treatments', count(*) FROM t
UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions WHERE treatment_id IN (SELECT id FROM t)
"""


def stale_pending(as_of: _dt.datetime):
    return (F.col("status") == "pending") & (F.col("scheduled_at") < utc(as_of - _dt.timedelta(days=1)))


def close_stale_report(spark: SparkSession, root: str) -> DataFrame:
    """Pending appointments scheduled over a day before as_of become done.

    Writes the new table version and the changed rows for the audit trail.
    """
    appts = _db(spark, root, ["appointments"])["appointments"]
    new, changes = mutate.update_where(appts, stale_pending(AS_OF), {"status": F.lit("done")})
    out = write_version(spark, "close_stale_appointments",
                        {"appointments": new.drop("_changed"), "changes": changes})
    return spark.read.parquet(f"{out}/appointments").select("id", "status").join(
        spark.read.parquet(f"{out}/changes").select("id", F.lit(True).alias("changed")), "id", "left"
    ).select("id", "status", F.coalesce("changed", F.lit(False)).alias("changed"))


CLOSE_STALE_SQL = """
SELECT id,
       CASE WHEN status = 'pending' AND scheduled_at < TIMESTAMPTZ '2026-06-30 00:00:00+00' THEN 'done'
            ELSE status END AS status,
       coalesce(status = 'pending' AND scheduled_at < TIMESTAMPTZ '2026-06-30 00:00:00+00', false) AS changed
FROM appointments
"""


def old_cancelled(as_of: _dt.datetime):
    return (F.col("status") == "cancelled") & (F.col("scheduled_at") < utc(as_of - _dt.timedelta(days=30)))


def delete_returning_report(spark: SparkSession, root: str) -> DataFrame:
    """Delete cancelled appointments older than 30 days; return the deleted rows."""
    appts = _db(spark, root, ["appointments"])["appointments"]
    remaining, deleted = mutate.delete_where(appts, old_cancelled(AS_OF))
    out = write_version(spark, "delete_returning", {"appointments": remaining, "deleted": deleted})
    return spark.read.schema(appts.schema).parquet(f"{out}/deleted")


DELETE_RETURNING_SQL = """
SELECT * FROM appointments
WHERE status = 'cancelled' AND scheduled_at < TIMESTAMPTZ '2026-06-01 00:00:00+00'
"""


def update_from_source_report(spark: SparkSession, root: str) -> DataFrame:
    """Appointments take the status of their latest logged update, even NULL."""
    use_utc(spark)
    appts = read_table(spark, root, "appointments")
    log = read_table(spark, root, "audit_log")
    upd = log.filter((F.col("table_name") == "appointments") & (F.col("operation") == "UPDATE"))
    upd = upd.select("log_id", "new_data").distinct()
    src = (
        upd.withColumn("id", F.get_json_object("new_data", "$.id").cast("long"))
        .groupBy("id").agg(F.max_by("new_data", "log_id").alias("image"))
        .select("id", F.get_json_object("image", "$.status").alias("status"))
    )
    return mutate.update_from(appts, src, "id", ["status"]).select("id", "status", "matched")


UPDATE_FROM_SOURCE_SQL = """
WITH u AS (SELECT DISTINCT log_id, new_data FROM audit_log WHERE table_name = 'appointments' AND operation = 'UPDATE'),
     src AS (SELECT CAST(json_extract(new_data, '$.id') AS BIGINT) AS id, arg_max(new_data, log_id) AS nd FROM u GROUP BY 1)
SELECT a.id, CASE WHEN src.id IS NOT NULL THEN json_extract_string(src.nd, '$.status') ELSE a.status END AS status,
       src.id IS NOT NULL AS matched
FROM appointments a LEFT JOIN src ON a.id = src.id
"""


CASCADE_BLOCKERS_SQL = """
WITH r AS (SELECT id FROM patients WHERE id % 5 = 0)
SELECT 'appointments' AS table_name, 'patient_id' AS fk_column, count(*) AS blocking_rows
FROM appointments WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'stays', 'patient_id', count(*) FROM stays WHERE patient_id IN (SELECT id FROM r)
UNION ALL SELECT 'treatments', 'patient_id', count(*) FROM treatments WHERE patient_id IN (SELECT id FROM r)
"""


# Tables whose rows follow a patient record when it is merged into another.
PATIENT_REFERENCES = {"appointments": "patient_id", "stays": "patient_id", "treatments": "patient_id"}


def merge_patients_report(spark: SparkSession, root: str) -> DataFrame:
    """Merge patients that share a national id; new versions of all four tables are committed together."""
    db = _db(spark, root, ["patients", *PATIENT_REFERENCES])
    new, report = mutate.merge_duplicates(db, "patients", "national_id", PATIENT_REFERENCES)
    write_tables(spark, new_run_dir(spark, "merge_duplicate_patients"), new)
    return report


MERGE_PATIENTS_SQL = """
WITH m AS (
  SELECT id AS removed_id, min(id) OVER (PARTITION BY national_id) AS kept_id FROM patients WHERE national_id IS NOT NULL
)
SELECT removed_id, kept_id, (SELECT count(*) FROM appointments WHERE patient_id = removed_id) AS appointments,
       (SELECT count(*) FROM stays WHERE patient_id = removed_id) AS stays,
       (SELECT count(*) FROM treatments WHERE patient_id = removed_id) AS treatments
FROM m WHERE removed_id <> kept_id
"""
