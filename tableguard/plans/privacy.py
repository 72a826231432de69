"""Jobs that hand out data without naming anybody or showing a secret."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.operators.anonymise import pseudonymised, redacted_log
from tableguard.operators.purge import PURGED_TABLES, purge_patients
from tableguard.plans.company import passphrase
from tableguard.session import new_run_dir, use_utc
from tableguard.sources import catalog
from tableguard.sources.catalog import read_table, read_tables
from tableguard.sources.store import write_parquet, write_tables

PEOPLE = ["patients", "doctors"]
# Patients deleted before this moment are past the 30 days in which a mistake can be undone.
ERASE_BEFORE = _dt.datetime(2026, 6, 1)


def pseudonymised_copy_report(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write a copy of the hospital tables for restore tests; (table_name, id, national_id) of each person in it."""
    use_utc(spark)
    copy = pseudonymised(read_tables(spark, root, catalog.HOSPITAL_TABLES), PEOPLE, secret or passphrase())
    stored = write_tables(spark, new_run_dir(spark, "test_copy"), copy)
    return reduce(DataFrame.unionByName, (stored[t].select(F.lit(t).alias("table_name"), "id", "national_id") for t in PEOPLE))


def redacted_log_report(spark: SparkSession, root: str, secret: str | None = None) -> DataFrame:
    """Write the change log for reviewers, with tokens for password hashes, salaries and national ids."""
    use_utc(spark)
    return write_parquet(redacted_log(read_table(spark, root, "audit_log"), secret or passphrase()),
                         f"{new_run_dir(spark, 'redacted_log')}/audit_log")


def purge_report(spark: SparkSession, root: str) -> DataFrame:
    """Write the snapshot and the change log without the patients deleted over 30 days ago; returns what was erased."""
    use_utc(spark)
    tables, log, erased = purge_patients(read_tables(spark, root, PURGED_TABLES), read_table(spark, root, "audit_log"), ERASE_BEFORE)
    write_tables(spark, new_run_dir(spark, "purged"), {**tables, "audit_log": log})
    return erased


PURGE_SQL = """
WITH l AS (SELECT DISTINCT log_id, table_name, operation, old_data, new_data, changed_at FROM audit_log),
gone AS (
  SELECT TRY_CAST(coalesce(new_data->>'id', old_data->>'id') AS BIGINT) AS patient FROM l WHERE table_name = 'patients'
  GROUP BY 1 HAVING arg_max(operation, log_id) = 'DELETE' AND arg_max(changed_at, log_id) < TIMESTAMP '2026-06-01 00:00:00'
), image AS (
  SELECT 'old_data' AS place, table_name, log_id AS item_id, old_data AS d FROM l
  UNION ALL SELECT 'new_data', table_name, log_id, new_data FROM l
), item AS (
  SELECT place, table_name, item_id, TRY_CAST(d->>'id' AS BIGINT) AS id,
         TRY_CAST(CASE table_name WHEN 'patients' THEN d->>'id' ELSE d->>'patient_id' END AS BIGINT) AS patient,
         TRY_CAST(d->>'treatment_id' AS BIGINT) AS treatment
  FROM image WHERE table_name IN ('patients', 'appointments', 'stays', 'treatments', 'prescriptions')
  UNION ALL SELECT 'snapshot', 'patients', id, id, id, NULL FROM patients
  UNION ALL SELECT 'snapshot', 'appointments', id, id, patient_id, NULL FROM appointments
  UNION ALL SELECT 'snapshot', 'stays', id, id, patient_id, NULL FROM stays
  UNION ALL SELECT 'snapshot', 'treatments', id, id, patient_id, NULL FROM treatments
  UNION ALL SELECT 'snapshot', 'prescriptions', id, id, NULL, treatment_id FROM prescriptions
), theirs AS (
  SELECT * FROM item WHERE table_name <> 'prescriptions' AND patient IN (SELECT patient FROM gone WHERE patient IS NOT NULL)
)
SELECT place, table_name, item_id FROM theirs
UNION SELECT place, table_name, item_id FROM item
WHERE table_name = 'prescriptions' AND treatment IN (SELECT id FROM theirs WHERE table_name = 'treatments' AND id IS NOT NULL)
"""
