"""Backup jobs: snapshots, manifests, verification, restores and text dumps.

Snapshots go under a fresh folder of the shared work area per run, named by
the snapshot time; earlier snapshots are never touched.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.checksum import compare_tables
from tableguard.functions.text import utc
from tableguard.operators import backup, protect, reports, rules
from tableguard.operators.chain_plan import backup_exposure, recovery_chains
from tableguard.operators.replay import position_at
from tableguard.operators.synthetic import synthetic_full
from tableguard.plans.company import passphrase
from tableguard.session import new_run_dir, use_utc, work_root
from tableguard.sources import catalog, store
from tableguard.sources.catalog import read_table, read_tables

SNAPSHOT_TIME = _dt.datetime(2026, 7, 1, 2, 0, 0)
AS_OF = _dt.datetime(2026, 7, 1)
RETENTION_DAYS = 30
BACKUPS = "backups"


def _all(spark: SparkSession, root: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    use_utc(spark)
    return read_tables(spark, root, names or catalog.ALL_TABLES)


def full_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot all twelve tables into full_YYYYMMDD_HHMMSS and return the manifest rows."""
    db = _all(spark, root)
    _, manifest = backup.write_snapshot(spark, db, new_run_dir(spark, "full_snapshot"), "full", SNAPSHOT_TIME)
    return manifest.select("table_name", "row_count", "column_count", "content_checksum")


def selected_snapshot_report(spark: SparkSession, root: str,
                             names: list[str] = catalog.FREQUENTLY_CHANGING) -> DataFrame:
    """Snapshot only the frequently changing tables into diff_YYYYMMDD_HHMMSS."""
    db = _all(spark, root, list(names))
    _, manifest = backup.write_snapshot(spark, db, new_run_dir(spark, "selected_table_snapshot"), "diff",
                                        SNAPSHOT_TIME, names=list(names))
    return manifest.select("table_name", "row_count", "column_count")


def _count_sql(tables: list[str], extra: str = "") -> str:
    return "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS row_count{extra} FROM {t}" for t in tables)


SELECTED_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS row_count, CAST({len(catalog.SCHEMAS[t])} AS INTEGER) AS column_count "
    f"FROM {t}" for t in catalog.FREQUENTLY_CHANGING)


def snapshot_manifest_report(spark: SparkSession, root: str) -> DataFrame:
    """Take a full snapshot and describe it from its stored files."""
    db = _all(spark, root)
    folder, _ = backup.write_snapshot(spark, db, new_run_dir(spark, "snapshot_manifest"), "full", SNAPSHOT_TIME)
    return backup.describe_snapshot(spark, folder)


def restore_full_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot, then rebuild every table from the snapshot in a fresh location.

    The snapshot records each source table's digest as it is written; the
    restored files are read back and compared with it.
    """
    db = _all(spark, root)
    run = new_run_dir(spark, "restore_full_snapshot")
    folder, _ = backup.write_snapshot(spark, db, run, "full", SNAPSHOT_TIME)
    _, report = backup.restore_checked(spark, folder, f"{run}/restored")
    return report


RESTORE_FULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS source_rows, count(*) AS restored_rows, true AS content_equal FROM {t}"
    for t in catalog.ALL_TABLES)


def snapshot_inventory(spark: SparkSession, backup_root: str) -> DataFrame:
    """(snapshot_name, created_at) of every committed snapshot under ``backup_root``."""
    m = spark.read.schema(store.MANIFEST_SCHEMA).json(f"{backup_root}/*/*/{store.MANIFEST}")
    return m.groupBy("snapshot_name").agg(F.min(F.col("created_at").cast("timestamp")).alias("created_at"))


def reused_snapshots(spark: SparkSession, backup_root: str) -> DataFrame:
    """(snapshot_name) of the snapshots whose files others under ``backup_root`` refer to."""
    m = spark.read.schema(store.MANIFEST_SCHEMA).json(f"{backup_root}/*/*/{store.MANIFEST}")
    files = m.select(F.explode("reused_files").alias("file"))
    return files.select(F.regexp_extract("file", "([^/]+)/[^/]+/[^/]+$", 1).alias("snapshot_name")).distinct()


def due_for_expiry(inventory: DataFrame, reused: DataFrame | None = None) -> DataFrame:
    """Full snapshots over 30 whole days old, but for the newest one, which later deltas still need, and ``reused`` ones."""
    newest = inventory.filter(F.col("snapshot_name").startswith("full_") & (F.col("created_at") <= utc(SNAPSHOT_TIME))).agg(
        F.max("snapshot_name").alias("snapshot_name"))
    needed = newest if reused is None else newest.union(reused)
    return backup.retention_plan(inventory, SNAPSHOT_TIME, RETENTION_DAYS, pattern="^full_", needed=needed)


def scheduled_backup_report(spark: SparkSession, root: str) -> DataFrame:
    """The nightly job: full snapshot, verification by rereading, and the expiry list.

    Each run has its own folder under the shared ``backup_root``. The expiry
    list covers the snapshots of all runs there and is written next to the new
    snapshot; nothing is deleted.
    """
    db = _all(spark, root)
    run = new_run_dir(spark, BACKUPS)
    folder, manifest = backup.write_snapshot(spark, db, run, "full", SNAPSHOT_TIME)
    name = backup.snapshot_name("full", SNAPSHOT_TIME)
    pairs, unreadable = {}, []
    for e in store.manifest_entries(spark, folder):
        try:
            pairs[e["table_name"]] = (db[e["table_name"]], store.read_stored(spark, folder, e))
        except Exception:  # an unreadable table is recorded as not verified
            unreadable.append(e["table_name"])
    rows = [(name, r["table_name"], r["b_rows"], r["a_rows"] == r["b_rows"] and r["differing_rows"] == 0)
            for r in compare_tables(pairs).collect()] + [(name, t, None, False) for t in unreadable]
    backups = backup_root(spark)
    expiry = due_for_expiry(snapshot_inventory(spark, backups), reused_snapshots(spark, backups))
    store.write_parquet(expiry.coalesce(1), f"{folder}_expiry")
    return spark.createDataFrame(rows, "snapshot_name string, table_name string, row_count long, verified boolean")


SCHEDULED_BACKUP_SQL = "\nUNION ALL\n".join(
    f"SELECT 'full_20260701_020000' AS snapshot_name, '{t}' AS table_name, count(*) AS row_count, "
    f"true AS verified FROM {t}" for t in catalog.ALL_TABLES)


def gzip_export_report(spark: SparkSession, root: str) -> DataFrame:
    """gzip JSON-lines dump of every table, read back with the declared schemas and compared.

    ``row_count`` is the number of records read back (one JSON line each; the
    strict reader fails on a malformed line), so the dump is decompressed
    once, by the comparison.
    """
    db = _all(spark, root)
    paths = backup.export_json_gzip(db, new_run_dir(spark, "gzip_text_export"))
    cmp = compare_tables({t: (db[t], backup.read_json_dump(spark, p, catalog.SCHEMAS[t])) for t, p in paths.items()})
    return cmp.select(
        "table_name", F.col("b_rows").alias("row_count"),
        ((F.col("a_rows") == F.col("b_rows")) & (F.col("differing_rows") == 0)).alias("readback_equal"))


GZIP_EXPORT_SQL = _count_sql(catalog.ALL_TABLES, ", true AS readback_equal")


def insert_export_report(spark: SparkSession, root: str, table: str = "patients") -> DataFrame:
    """Every row of a table as one INSERT statement; the statements are written in id order."""
    df = _all(spark, root, [table])[table]
    key = df.columns[0]
    out = backup.export_inserts(df, table, key, f"{new_run_dir(spark, 'insert_statement_export')}/{table}.sql")
    return out.withColumnRenamed(key, "id")


def _sql_value(name: str, dtype) -> str:
    from pyspark.sql import types as T

    if isinstance(dtype, (T.ShortType, T.IntegerType, T.LongType)):
        v = f"CAST({name} AS VARCHAR)"
    elif isinstance(dtype, T.BooleanType):
        v = f"CASE WHEN {name} THEN 'true' ELSE 'false' END"
    elif isinstance(dtype, T.DateType):
        v = f"'''' || strftime({name}, '%Y-%m-%d') || ''''"
    elif isinstance(dtype, T.TimestampType):
        v = f"'''' || strftime({name} AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.%f') || ''''"
    elif isinstance(dtype, T.TimestampNTZType):
        v = f"'''' || strftime({name}, '%Y-%m-%d %H:%M:%S.%f') || ''''"
    else:
        v = f"'''' || replace({name}, '''', '''''') || ''''"
    return f"coalesce({v}, 'NULL')"


def insert_sql(table: str, filter_sql: str = "", with_table: bool = False) -> str:
    fields = catalog.SCHEMAS[table].fields
    cols = ", ".join(f.name for f in fields)
    values = " || ', ' || ".join(_sql_value(f.name, f.dataType) for f in fields)
    head = f"'{table}' AS table_name, " if with_table else ""
    return (f"SELECT {head}{fields[0].name} AS id, 'INSERT INTO {table} ({cols}) VALUES (' || {values} || ');' "
            f"AS statement FROM {table} {filter_sql}")


INSERT_EXPORT_SQL = insert_sql("patients")

# Tables of the fixed-window export and the column that dates their rows.
RECENT_EXPORT_TABLES = {"appointments": "created_at", "treatments": "treated_at", "stays": "admitted_at"}
RECENT_DAYS = 7


def recent_export_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows created in the 7 days before as_of, as INSERT statements, one text file per table."""
    db = _all(spark, root, list(RECENT_EXPORT_TABLES))
    since = utc(AS_OF - _dt.timedelta(days=RECENT_DAYS))
    out = new_run_dir(spark, "recent_rows_export")
    parts = []
    for t, ts in RECENT_EXPORT_TABLES.items():
        recent = db[t].filter(F.col(ts) >= since)
        stmts = backup.export_inserts(recent, t, "id", f"{out}/{t}.sql")
        parts.append(stmts.select(F.lit(t).alias("table_name"), "id", "statement"))
    return reduce(DataFrame.unionByName, parts)


RECENT_EXPORT_SQL = "\nUNION ALL\n".join(
    insert_sql(t, f"WHERE {ts} >= TIMESTAMPTZ '2026-06-24 00:00:00+00'", with_table=True)
    for t, ts in RECENT_EXPORT_TABLES.items())


def csv_roundtrip_report(spark: SparkSession, root: str) -> DataFrame:
    """Extract (id, status) of non-cancelled appointments to CSV and load it typed."""
    appts = _all(spark, root, ["appointments"])["appointments"]
    extract = appts.filter(F.col("status") != "cancelled").select("id", "status")
    schema = "id long, status string"
    from pyspark.sql.types import _parse_datatype_string

    staged = backup.csv_roundtrip(spark, extract, f"{new_run_dir(spark, 'csv_staging_roundtrip')}/extract",
                                  _parse_datatype_string(schema))
    return staged


CSV_ROUNDTRIP_SQL = "SELECT id, status FROM appointments WHERE status <> 'cancelled'"


def encrypted_snapshot_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the company tables with salaries encrypted; encrypted columns are in the manifest."""
    db = _all(spark, root, ["employees", "user_accounts"])
    protected = {"employees": protect.encrypt_columns(db["employees"], ["salary"], passphrase()),
                 "user_accounts": db["user_accounts"]}
    _, manifest = backup.write_snapshot(spark, protected, new_run_dir(spark, "encrypted_snapshot"), "full",
                                        SNAPSHOT_TIME)
    return manifest.select("table_name", "row_count", F.coalesce("encrypted_columns", F.lit("")).alias(
        "encrypted_columns"))


ENCRYPTED_SNAPSHOT_SQL = """
SELECT 'employees' AS table_name, count(*) AS row_count, 'salary' AS encrypted_columns FROM employees
UNION ALL SELECT 'user_accounts', count(*), '' FROM user_accounts
"""

# Views probed by the restore drill.
DRILL_VIEWS = ["active_stays", "day_schedule"]


def drill_checks(spark: SparkSession, source: dict[str, DataFrame], restored: dict[str, DataFrame],
                 counts: dict[str, tuple[int, int]] | None = None) -> DataFrame:
    """Restore-drill checks on a restored hospital copy, with totals.

    count:<table> pass/fail, orphans:<child>.<fk> pass/fail, rules:<table>
    pass/warn, view:<name> pass/warn; then total:pass, total:fail, total:warn.
    ``counts`` (table -> (source rows, restored rows)), when the restore
    already measured them, saves counting both sides again.
    """
    from tableguard.plans.hospital import AS_OF as H_AS_OF, SCHEDULE_DAY

    checks = []
    if counts is None:
        src_counts = store.count_rows({t: source[t] for t in catalog.HOSPITAL_TABLES})
        got_counts = store.count_rows({t: restored[t] for t in catalog.HOSPITAL_TABLES if t in restored})
    else:
        src_counts = {t: n for t, (n, _) in counts.items()}
        got_counts = {t: m for t, (_, m) in counts.items() if t in restored}
    for t in catalog.HOSPITAL_TABLES:
        ok = t in got_counts and got_counts[t] == src_counts[t]
        checks.append((f"count:{t}", "pass" if ok else "fail"))
    orphans = rules.orphan_rows(restored, catalog.HOSPITAL_FKS).groupBy("child_table", "fk_column").count().collect()
    bad = {(r["child_table"], r["fk_column"]) for r in orphans}
    for fk in catalog.HOSPITAL_FKS:
        checks.append((f"orphans:{fk.child}.{fk.column}", "fail" if (fk.child, fk.column) in bad else "pass"))
    broken = rules.constraint_violations(restored, catalog.hospital_rules()).groupBy("table_name").count().collect()
    broken_tables = {r["table_name"] for r in broken}
    for t in catalog.hospital_rules():
        checks.append((f"rules:{t}", "warn" if t in broken_tables else "pass"))
    views = {
        "active_stays": reports.active_stays(restored["stays"], restored["patients"], restored["doctors"],
                                             restored["beds"], restored["departments"], H_AS_OF),
        "day_schedule": reports.day_schedule(restored["appointments"], restored["patients"], restored["doctors"],
                                             SCHEDULE_DAY),
    }
    for v in DRILL_VIEWS:
        checks.append((f"view:{v}", "pass" if views[v].limit(1).count() > 0 else "warn"))
    totals = {s: sum(1 for _, st in checks if st == s) for s in ("pass", "fail", "warn")}
    checks += [(f"total:{s}", str(n)) for s, n in totals.items()]
    return spark.createDataFrame(checks, "check string, status string")


def restore_drill_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot and restore the hospital tables, then run the drill checks; the report is written."""
    db = _all(spark, root, catalog.HOSPITAL_TABLES)
    run = new_run_dir(spark, "restore_drill_report")
    folder, _ = backup.write_snapshot(spark, db, run, "full", SNAPSHOT_TIME)
    restored, checked = backup.restore_checked(spark, folder, f"{run}/restored")
    counts = {r["table_name"]: (r["source_rows"], r["restored_rows"]) for r in checked.collect()}
    report = drill_checks(spark, db, restored, counts)
    return store.write_parquet(report.coalesce(1), f"{run}/report")


def drill_exit_status(report: DataFrame) -> int:
    """Exit status of a drill: the number of failed checks."""
    row = report.filter(F.col("check") == "total:fail").first()
    return int(row["status"]) if row else 0


def backup_root(spark: SparkSession) -> str:
    """The folder under which every nightly run keeps its snapshot."""
    return f"{work_root(spark)}/tableguard/{BACKUPS}"


def _drill_sql() -> str:
    from tableguard.plans import hospital as H

    counts = "\n  UNION ALL ".join(f"SELECT 'count:{t}' AS \"check\", 'pass' AS status" for t in catalog.HOSPITAL_TABLES)
    edges = ", ".join(f"('{fk.child}', '{fk.column}')" for fk in catalog.HOSPITAL_FKS)
    rule_tables = ", ".join(f"('{t}')" for t in catalog.RULE_TABLES)
    return f"""
WITH o AS ({H.ORPHAN_ROWS_SQL}),
c AS ({H.CONSTRAINT_VIOLATIONS_SQL}),
edges(child, col) AS (VALUES {edges}),
rt(t) AS (VALUES {rule_tables}),
checks AS (
  {counts}
  UNION ALL
  SELECT 'orphans:' || e.child || '.' || e.col,
         CASE WHEN count(o.child_id) = 0 THEN 'pass' ELSE 'fail' END
  FROM edges e LEFT JOIN o ON o.child_table = e.child AND o.fk_column = e.col GROUP BY e.child, e.col
  UNION ALL
  SELECT 'rules:' || rt.t, CASE WHEN count(c.id) = 0 THEN 'pass' ELSE 'warn' END
  FROM rt LEFT JOIN c ON c.table_name = rt.t GROUP BY rt.t
  UNION ALL
  SELECT 'view:active_stays', CASE WHEN (SELECT count(*) FROM ({H.ACTIVE_STAYS_SQL})) > 0 THEN 'pass' ELSE 'warn' END
  UNION ALL
  SELECT 'view:day_schedule', CASE WHEN (SELECT count(*) FROM ({H.DAY_SCHEDULE_SQL})) > 0 THEN 'pass' ELSE 'warn' END
)
SELECT "check", status FROM checks
UNION ALL
SELECT 'total:' || s.status, CAST((SELECT count(*) FROM checks WHERE checks.status = s.status) AS VARCHAR)
FROM (VALUES ('pass'), ('fail'), ('warn')) s(status)
"""


RESTORE_DRILL_SQL = _drill_sql()


def retention_plan_report(spark: SparkSession, root: str) -> DataFrame:
    """Nightly full snapshots due for expiry as of the run time.

    The inventory is the nightly snapshot (02:00) of every day on which the
    change log recorded writes; snapshots more than 30 whole days old are due,
    except the newest full snapshot, which later deltas still need.
    """
    use_utc(spark)
    log = read_table(spark, root, "audit_log")
    days = log.select(F.to_date("changed_at").alias("day")).distinct()
    inventory = days.select(
        F.concat(F.lit("full_"), F.date_format("day", "yyyyMMdd"), F.lit("_020000")).alias("snapshot_name"),
        (F.col("day").cast("timestamp") + F.expr("INTERVAL 2 HOURS")).alias("created_at"))
    return due_for_expiry(inventory)


RETENTION_PLAN_SQL = """
WITH inv AS (
  SELECT DISTINCT 'full_' || strftime(CAST(changed_at AS DATE), '%Y%m%d') || '_020000' AS snapshot_name,
         CAST(CAST(changed_at AS DATE) AS TIMESTAMP) + INTERVAL 2 HOUR AS created_at
  FROM audit_log
), aged AS (
  SELECT snapshot_name, created_at,
         CAST(floor(date_diff('second', created_at, TIMESTAMP '2026-07-01 02:00:00') / 86400.0) AS BIGINT) AS age_days
  FROM inv
)
SELECT snapshot_name, timezone('UTC', created_at) AS created_at, age_days FROM aged
WHERE age_days > 30
  AND snapshot_name <> (SELECT max(snapshot_name) FROM inv WHERE created_at <= TIMESTAMP '2026-07-01 02:00:00')
"""


def reinstate_rules_report(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot the hospital tables with their rules, restore them and put back the rules that hold."""
    db = _all(spark, root, catalog.HOSPITAL_TABLES)
    run = new_run_dir(spark, "reinstate_table_rules")
    folder, _ = backup.write_snapshot(spark, db, run, "full", SNAPSHOT_TIME, rules={t: catalog.stored_rules(t) for t in db})
    restored = backup.restore_snapshot(spark, folder, f"{run}/restored")
    return backup.reinstate_rules(spark, folder, restored, f"{run}/restored")


def _reinstated_sql() -> str:
    from tableguard.plans import hospital as H

    checks = [(t, "check", r.name) for t, table_rules in catalog.hospital_rules().items() for r in table_rules]
    keys = [(t, "unique", ",".join(c)) for t, c in catalog.UNIQUE_KEYS if t in catalog.HOSPITAL_TABLES]
    references = [(fk.child, "reference", fk.column) for fk in catalog.HOSPITAL_FKS]
    return f"""
WITH broken AS (
  SELECT table_name, 'check' AS kind, rule, count(*) AS n FROM ({H.CONSTRAINT_VIOLATIONS_SQL}) GROUP BY ALL
  UNION ALL SELECT table_name, 'unique', key_columns, sum(occurrences) FROM ({H.UNIQUE_KEY_VIOLATIONS_SQL}) GROUP BY ALL
  UNION ALL SELECT child_table, 'reference', fk_column, count(*) FROM ({H.ORPHAN_ROWS_SQL}) GROUP BY ALL
), r(table_name, kind, rule) AS (VALUES {", ".join(map(str, checks + keys + references))})
SELECT table_name, kind, rule, CAST(coalesce(n, 0) AS BIGINT) AS broken_rows, n IS NULL AS enabled
FROM r LEFT JOIN broken USING (table_name, kind, rule)
"""


REINSTATE_RULES_SQL = _reinstated_sql()

RECOVERY_TARGET = _dt.datetime(2026, 6, 15, 12)


def recovery_chain_report(spark: SparkSession, root: str) -> DataFrame:
    """For every database, the backups to restore in order to get closest to noon on 15 June."""
    use_utc(spark)
    return recovery_chains(read_table(spark, root, "backup_runs"), RECOVERY_TARGET)


RECOVERY_CHAIN_SQL = """
WITH RECURSIVE runs AS (SELECT DISTINCT * FROM backup_runs), ok AS (
  SELECT run_id, database_name, taken_at FROM runs WHERE status = 'ok' AND kind = 'full'
  UNION ALL
  SELECT r.run_id, r.database_name, r.taken_at FROM runs r JOIN ok ON r.base_run_id = ok.run_id AND r.database_name = ok.database_name
  WHERE r.status = 'ok' AND r.kind IS DISTINCT FROM 'full'
), chosen AS (
  SELECT database_name, run_id FROM ok WHERE taken_at <= TIMESTAMPTZ '2026-06-15 12:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY taken_at DESC, run_id DESC) = 1
), chain AS (
  SELECT c.database_name, r.run_id, r.kind, r.taken_at, r.base_run_id, 0 AS distance FROM chosen c JOIN runs r USING (run_id)
  UNION ALL
  SELECT c.database_name, r.run_id, r.kind, r.taken_at, r.base_run_id, c.distance + 1
  FROM chain c JOIN runs r ON r.run_id = c.base_run_id WHERE c.kind IS DISTINCT FROM 'full'
)
SELECT database_name, CAST(row_number() OVER (PARTITION BY database_name ORDER BY distance DESC) AS INTEGER) AS step, run_id, kind, taken_at
FROM chain
UNION ALL
SELECT DISTINCT database_name, 0, NULL, NULL, NULL FROM runs
WHERE NOT EXISTS (SELECT 1 FROM chosen c WHERE c.database_name IS NOT DISTINCT FROM runs.database_name)
"""


def backup_exposure_report(spark: SparkSession, root: str) -> DataFrame:
    """For every database, the longest stretch of work that a disaster could have destroyed, and its longest restore chain."""
    use_utc(spark)
    return backup_exposure(read_table(spark, root, "backup_runs"), AS_OF)


BACKUP_EXPOSURE_SQL = """
WITH RECURSIVE runs AS (SELECT DISTINCT * FROM backup_runs), ok AS (
  SELECT run_id, database_name, taken_at, 1 AS length FROM runs WHERE status = 'ok' AND kind = 'full'
  UNION ALL
  SELECT r.run_id, r.database_name, r.taken_at, length + 1
  FROM runs r JOIN ok ON r.base_run_id = ok.run_id AND r.database_name = ok.database_name
  WHERE r.status = 'ok' AND r.kind IS DISTINCT FROM 'full'
), gaps AS (
  SELECT *, coalesce(lead(taken_at) OVER (PARTITION BY database_name ORDER BY taken_at, run_id), TIMESTAMPTZ '2026-07-01 00:00:00+00') AS gap_end
  FROM ok WHERE taken_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
), longest AS (
  SELECT database_name, taken_at AS gap_start, gap_end FROM gaps
  QUALIFY row_number() OVER (PARTITION BY database_name ORDER BY epoch_us(gap_end) - epoch_us(taken_at) DESC, taken_at) = 1
), totals AS (
  SELECT database_name, count(*) AS restorable_runs, max(taken_at) AS last_restorable_at, max(length) AS longest_chain FROM gaps GROUP BY ALL
)
SELECT database_name, coalesce(restorable_runs, 0) AS restorable_runs, last_restorable_at, gap_start, gap_end, longest_chain
FROM (SELECT DISTINCT database_name FROM runs) LEFT JOIN totals USING (database_name) LEFT JOIN longest USING (database_name)
"""


SYNTHETIC_TIME = _dt.datetime(2026, 5, 1)


def synthetic_full_report(spark: SparkSession, root: str) -> DataFrame:
    """Bring a full snapshot of the logged tables to 2026-05-01 00:00 from the change log alone.

    One row per table: how many of its rows the new snapshot keeps, replaces, adds and removes.
    """
    keys = catalog.LOGGED_TABLE_KEYS
    run = new_run_dir(spark, "synthetic_full_snapshot")
    base, _ = backup.write_snapshot(spark, _all(spark, root, list(keys)), f"{run}/base", "full", SYNTHETIC_TIME)
    log = read_table(spark, root, "audit_log")
    return synthetic_full(spark, base, log, keys, f"{run}/new", "full", SYNTHETIC_TIME, position_at(log, SYNTHETIC_TIME))[1]


_BASE_KEYS = " UNION ALL ".join(f"SELECT '{t}' AS t, {k} AS key FROM {t}" for t, k in catalog.LOGGED_TABLE_KEYS.items())
_LOG_KEY = " ".join(f"WHEN '{t}' THEN coalesce(new_data->>'{k}', old_data->>'{k}')" for t, k in catalog.LOGGED_TABLE_KEYS.items())

SYNTHETIC_FULL_SQL = f"""
WITH p AS (SELECT max(log_id) AS log_position FROM audit_log WHERE changed_at <= TIMESTAMP '2026-05-01 00:00:00'),
base AS ({_BASE_KEYS}),
changes AS (
  SELECT table_name AS t, TRY_CAST(CASE table_name {_LOG_KEY} END AS BIGINT) AS key, arg_max(operation, log_id) AS operation
  FROM audit_log WHERE operation IN ('INSERT', 'UPDATE', 'DELETE') AND log_id <= (SELECT log_position FROM p)
  GROUP BY 1, 2
), n AS (
  SELECT t, count(*) FILTER (WHERE operation IS NULL) AS rows_kept,
         count(*) FILTER (WHERE operation <> 'DELETE' AND b.key IS NOT NULL) AS rows_replaced,
         count(*) FILTER (WHERE operation <> 'DELETE' AND b.key IS NULL) AS rows_added,
         count(*) FILTER (WHERE operation = 'DELETE' AND b.key IS NOT NULL) AS rows_removed
  FROM base b FULL JOIN (SELECT * FROM changes WHERE key IS NOT NULL) c USING (t, key)
  WHERE t IN (SELECT t FROM base) GROUP BY t
)
SELECT t AS table_name, log_position, rows_kept, rows_replaced, rows_added, rows_removed,
       rows_kept + rows_replaced + rows_added AS row_count
FROM n, p
"""
