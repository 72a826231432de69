"""Snapshots, exports, verification and restores of whole tables.

A snapshot is a folder ``<prefix>_YYYYMMDD_HHMMSS`` with one Parquet folder
per table and a manifest written last (schemas, row counts, content
checksums, encrypted columns).  Executors write the rows; the driver only
handles manifest rows, one per table.
"""

from __future__ import annotations

import datetime as _dt
import json
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableguard.functions.checksum import checksum_text, compare_tables, row_hashes
from tableguard.functions.crypto import ENCRYPTED_FLAG
from tableguard.functions.text import insert_statement, utc
from tableguard.operators.rules import rule_report
from tableguard.session import ensure_checkpoint_dir
from tableguard.sources import store

# What reading a missing or damaged table raises.
UNREADABLE = (PySparkException, Py4JJavaError)

# Text formats of the portable JSON dump: dates as YYYY-MM-DD, instants as
# ISO-8601 with offset, zone-less timestamps without one, microseconds kept.
JSON_DUMP_OPTIONS = {
    "compression": "gzip",
    "ignoreNullFields": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# CSV settings that keep NULL, empty string, quotes, commas, blanks and
# newlines apart.  Values are quoted when needed with quotes doubled; NULL is
# written as an unquoted empty field and the empty string as "".  Spark's
# reader turns a value equal to its null marker into NULL, so the reader's
# marker is a NUL character (which text columns here never hold) and an
# unquoted empty field maps to it, while "" stays the empty string.
CSV_COMMON = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_WRITE = {**CSV_COMMON, "nullValue": "", "emptyValue": '""'}
CSV_READ = {**CSV_COMMON, "nullValue": "\u0000", "emptyValue": ""}


def snapshot_name(prefix: str, at: _dt.datetime) -> str:
    return f"{prefix}_{at.strftime('%Y%m%d_%H%M%S')}"


def encrypted_columns(df: DataFrame) -> str:
    return ",".join(f.name for f in df.schema.fields if f.metadata.get(ENCRYPTED_FLAG))


def write_snapshot(spark: SparkSession, db: dict[str, DataFrame], target: str, prefix: str,
                   at: _dt.datetime, names: list[str] | None = None, codec: str = "zstd",
                   rules: dict[str, dict] | None = None) -> tuple[str, DataFrame]:
    """Write ``names`` (default: all) of ``db`` into a new snapshot folder.

    Every name is checked before anything is written.  Counts and checksums
    are taken from the rows as they are written.  ``rules`` (table -> its
    rules) go into the manifest.  Returns (folder, manifest DataFrame).
    """
    names = list(db) if names is None else list(names)
    unknown = [n for n in names if n not in db]
    if unknown:
        raise KeyError(f"not tables of this database: {unknown}")
    folder = f"{target.rstrip('/')}/{snapshot_name(prefix, at)}"
    digests = write_observed({f"{folder}/{n}": db[n] for n in names}, codec)
    digests = {n: digests[f"{folder}/{n}"] for n in names}
    entries = []
    for n in names:
        entries.append({
            "table_name": n.lower(), "row_count": digests[n]["row_count"], "column_count": len(db[n].columns),
            "content_checksum": digests[n]["content_checksum"], "schema_json": db[n].schema.json(),
            "encrypted_columns": encrypted_columns(db[n]), "snapshot_name": snapshot_name(prefix, at),
            "created_at": at.isoformat(), "rules_json": json.dumps((rules or {}).get(n, {})),
        })
    return folder, store.write_manifest(spark, folder, entries)


def write_many(items: dict[str, DataFrame], codec: str = "zstd", workers: int = 8) -> dict[str, DataFrame]:
    """Write several tables at once: one Spark job per table, submitted concurrently.

    Small tables then share the cluster instead of running one after
    another.  Returns path -> stored rows.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        futures = {p: pool.submit(store.write_parquet, df, p, codec) for p, df in items.items()}
        return {p: f.result() for p, f in futures.items()}


def write_observed(items: dict[str, DataFrame], codec: str = "zstd", workers: int = 8) -> dict[str, dict]:
    """Write tables concurrently and take each one's row count and content
    checksum in the same pass, as observed metrics of the write job.

    The metrics come from the tasks that wrote the files (a retried task is
    counted once), so no second read is needed.  Returns path ->
    {row_count, content_checksum}.
    """
    from pyspark.sql import Observation

    from tableguard.functions.checksum import checksum_parts, checksum_text

    def one(path: str, df: DataFrame) -> dict:
        obs = Observation(f"digest_{abs(hash(path))}")
        observed = df.observe(obs, *checksum_parts(df))
        observed.write.mode("errorifexists").option("compression", codec).parquet(path)
        m = obs.get
        return {"row_count": int(m["row_count"]),
                "content_checksum": checksum_text(m["row_count"], m["_s1"], m["_s2"])}

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        futures = {p: pool.submit(one, p, df) for p, df in items.items()}
        return {p: f.result() for p, f in futures.items()}


def stored_file_stats(spark: SparkSession, folder: str, entry: dict) -> DataFrame:
    """(row_count, file_count, bytes) of one stored table, from its files."""
    df = store.with_source_file(store.read_stored(spark, folder, entry).select(F.lit(1).alias("_one")))
    per_file = df.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"), F.first("_file_size").alias("_size"))
    return per_file.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("file_count"),
        F.coalesce(F.sum("_size"), F.lit(0)).cast("long").alias("bytes"),
    )


def stored_digests(spark: SparkSession, folder: str, entries: list[dict]) -> dict[str, dict]:
    """Row count, content checksum and stored bytes of several stored tables.

    One job reads each table once: rows are counted and hashed per file,
    with the file's size taken once, and the per-file sums are added up per
    table.  Returns table -> {row_count, content_checksum, bytes}.
    """
    parts = []
    for e in entries:
        df = store.read_stored(spark, folder, e)
        h1, h2 = row_hashes(df)
        per_file = df.select(h1.cast("decimal(38,0)").alias("_h1"), h2.cast("decimal(38,0)").alias("_h2"),
                             F.col("_metadata.file_path").alias("_file"),
                             F.col("_metadata.file_size").alias("_size")).groupBy("_file").agg(
            F.count(F.lit(1)).alias("_n"), F.sum("_h1").alias("_s1"), F.sum("_h2").alias("_s2"),
            F.first("_size").alias("_size"))
        parts.append(per_file.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("row_count"),
            F.coalesce(F.sum("_s1"), F.lit(0).cast("decimal(38,0)")).alias("_s1"),
            F.coalesce(F.sum("_s2"), F.lit(0).cast("decimal(38,0)")).alias("_s2"),
            F.coalesce(F.sum("_size"), F.lit(0)).cast("long").alias("bytes"),
        ).select(F.lit(e["table_name"]).alias("table_name"), "*"))
    found = {}
    for r in reduce(DataFrame.unionByName, parts).collect():
        found[r["table_name"]] = {"row_count": r["row_count"], "bytes": r["bytes"],
                                  "content_checksum": checksum_text(r["row_count"], r["_s1"], r["_s2"])}
    return found


def readable_digests(spark: SparkSession, folder: str, entries: list[dict]) -> dict[str, dict]:
    """``stored_digests`` without the tables that can't be read.

    All tables are read in one job; only if that fails is each read alone.
    """
    try:
        return stored_digests(spark, folder, entries)
    except UNREADABLE:
        found = {}
        for e in entries:
            try:
                found.update(stored_digests(spark, folder, [e]))
            except UNREADABLE:
                continue
        return found


def describe_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Tables, schemas, row counts, files and bytes of a snapshot, read from its files."""
    parts = []
    for e in store.manifest_entries(spark, folder):
        stats = stored_file_stats(spark, folder, e)
        parts.append(stats.select(
            F.lit(e["table_name"]).alias("table_name"), F.lit(e["column_count"]).cast("int").alias("column_count"),
            F.lit(e["schema_json"]).alias("schema_json"), "row_count", "file_count", "bytes"))
    return reduce(DataFrame.unionByName, parts)


def verify_snapshot(spark: SparkSession, folder: str, min_tables: int = 8, min_bytes: int = 1024) -> DataFrame:
    """Readable, complete and plausibly sized? One (check, status) row per check.

    ``rows:<table>`` passes when the stored rows are readable and their count
    and content checksum equal the manifest.  All tables are checked in one
    job; only if that fails is each table checked alone, so one unreadable
    table fails its own check instead of the whole report.
    """
    entries = store.manifest_entries(spark, folder)
    found = readable_digests(spark, folder, entries)
    checks = []
    for e in entries:
        m = found.get(e["table_name"])
        ok = m is not None and m["row_count"] == e["row_count"] and m["content_checksum"] == e["content_checksum"]
        checks.append((f"rows:{e['table_name']}", "pass" if ok else "fail"))
    total_bytes = sum(m["bytes"] for m in found.values())
    checks = [("table_count", "pass" if len(found) >= min_tables else "fail"),
              ("size", "pass" if total_bytes > min_bytes else "fail")] + checks
    return spark.createDataFrame(checks, "check string, status string")


def restore_snapshot(spark: SparkSession, folder: str, target: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Rebuild tables of a snapshot in a fresh location, with the stored schemas.

    A folder without a manifest is refused.  Returns name -> restored table
    (read back from the new location).
    """
    entries = _chosen_entries(spark, folder, names)
    stored = write_many({f"{target}/{e['table_name']}": store.read_stored(spark, folder, e) for e in entries})
    return {e["table_name"]: stored[f"{target}/{e['table_name']}"] for e in entries}


def _chosen_entries(spark: SparkSession, folder: str, names: list[str] | None) -> list[dict]:
    entries = store.manifest_entries(spark, folder)
    if names is not None:
        known = {e["table_name"] for e in entries}
        missing = [n for n in names if n not in known]
        if missing:
            raise KeyError(f"not in the snapshot: {missing}")
        entries = [e for e in entries if e["table_name"] in names]
    return entries


def restore_checked(spark: SparkSession, folder: str, target: str,
                    names: list[str] | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """``restore_snapshot`` that also checks every table against its manifest entry.

    Returns (name -> restored table, report of ``check_restored``).
    """
    restored = restore_snapshot(spark, folder, target, names)
    return restored, check_restored(spark, folder, target, names)


def check_restored(spark: SparkSession, folder: str, target: str, names: list[str] | None = None) -> DataFrame:
    """Read restored tables back and compare them with the digests their snapshot recorded.

    One row per table: table_name, source_rows (as the snapshot recorded
    them), restored_rows (NULL when the table can't be read) and content_equal.
    """
    entries = _chosen_entries(spark, folder, names)
    found = readable_digests(spark, target, entries)
    rows = []
    for e in entries:
        got = found.get(e["table_name"], {"row_count": None, "content_checksum": None})
        rows.append((e["table_name"], int(e["row_count"]), got["row_count"],
                     got["row_count"] == e["row_count"] and got["content_checksum"] == e["content_checksum"]))
    return spark.createDataFrame(rows, "table_name string, source_rows long, restored_rows long, content_equal boolean")


def reinstate_rules(spark: SparkSession, folder: str, restored: dict[str, DataFrame], target: str) -> DataFrame:
    """Judge restored tables by the rules their snapshot kept; those that hold are stored with the tables.

    Returns the report of ``rules.rule_report``; enabled rules are written to ``target``/_rules.
    """
    ensure_checkpoint_dir(spark)
    kept = {e["table_name"]: json.loads(e["rules_json"]) for e in store.manifest_entries(spark, folder)}
    report = rule_report(restored, {t: r for t, r in kept.items() if r}).checkpoint()
    report.filter("enabled").coalesce(1).write.json(f"{target}/_rules")
    return report


def restore_report(source: dict[str, DataFrame], restored: dict[str, DataFrame]) -> DataFrame:
    """(table_name, source_rows, restored_rows, content_equal) per restored table.

    Content equality is the exact multiset comparison of all columns, for
    all tables in one job.
    """
    cmp = compare_tables({n: (source[n], df) for n, df in restored.items()})
    return cmp.select("table_name", F.col("a_rows").alias("source_rows"), F.col("b_rows").alias("restored_rows"),
                      (F.col("differing_rows") == 0).alias("content_equal"))


def restore_tables(db: dict[str, DataFrame], snapshot: dict[str, DataFrame], names: list[str],
                   mode: str = "both") -> tuple[dict[str, DataFrame], list[tuple[str, int, int]]]:
    """Bring back dropped tables from a snapshot: ``schema``, ``data`` or ``both``.

    ``data`` appends the snapshot rows into an existing (empty) live table.
    Returns the new database and (table, restored_rows, column_count) rows.
    """
    missing = [n for n in names if n not in snapshot]
    if missing:
        raise KeyError(f"not in the snapshot: {missing}")
    new = dict(db)
    report = []
    for n in names:
        snap = snapshot[n]
        if mode == "schema":
            new[n] = snap.limit(0)
        elif mode == "data":
            if n not in db:
                raise KeyError(f"data mode needs an existing table {n}")
            new[n] = db[n].unionByName(snap.select(*db[n].columns))
        elif mode == "both":
            new[n] = snap
        else:
            raise ValueError(f"unknown restore mode {mode}")
        report.append((n, 0 if mode == "schema" else None, len(snap.columns)))
    return new, report


def restore_deleted(live: dict[str, DataFrame], snapshot: dict[str, DataFrame], order: list[str],
                    key: str = "id") -> tuple[dict[str, DataFrame], DataFrame]:
    """Copy rows missing from live tables back from a snapshot, parents first.

    Live rows are never replaced: only snapshot rows whose key is absent from
    the live table are added.  Returns (new tables, restored rows per table).
    """
    new = dict(live)
    parts = []
    for t in order:
        back = snapshot[t].join(live[t].select(key), key, "left_anti")
        new[t] = live[t].unionByName(back)
        parts.append(back.agg(F.count(F.lit(1)).alias("restored_rows")).select(
            F.lit(t).alias("table_name"), "restored_rows"))
    return new, reduce(DataFrame.unionByName, parts)


def readable_counts(spark: SparkSession, db: dict[str, DataFrame], workers: int = 8) -> DataFrame:
    """(table_name, row_count) per table, counted side by side; NULL for a table that can't be read."""
    def count(df: DataFrame) -> int | None:
        try:
            return df.count()
        except UNREADABLE:
            return None

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(db)))) as pool:
        rows = list(zip(db, pool.map(count, db.values())))
    return spark.createDataFrame(rows, "table_name string, row_count long")


def reconcile_counts(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """Expected against actual row counts per table; a missing table is a mismatch."""
    e = expected.select("table_name", F.col("row_count").alias("expected_rows"))
    a = actual.select("table_name", F.col("row_count").alias("actual_rows"))
    j = e.join(a, "table_name", "full_outer")
    verdict = F.when(F.col("expected_rows").isNotNull() & F.col("actual_rows").isNotNull()
                     & (F.col("expected_rows") == F.col("actual_rows")), F.lit("match")).otherwise(F.lit("mismatch"))
    return j.select("table_name", "expected_rows", "actual_rows", verdict.alias("verdict"))


def retention_plan(inventory: DataFrame, as_of: _dt.datetime, days: int = 30, pattern: str | None = None,
                   needed: DataFrame | None = None) -> DataFrame:
    """Snapshots due for expiry: older than ``days`` whole days, optionally matching ``pattern``.

    ``inventory``: (snapshot_name, created_at).  Snapshots listed in
    ``needed`` (bases that live deltas depend on) are kept.  Nothing is deleted.
    """
    age_days = F.floor((F.unix_seconds(utc(as_of)) - F.unix_seconds(F.col("created_at"))) / 86400)
    due = inventory.filter(age_days > days)
    if pattern:
        due = due.filter(F.col("snapshot_name").rlike(pattern))
    if needed is not None:
        due = due.join(needed.select("snapshot_name"), "snapshot_name", "left_anti")
    return due.select("snapshot_name", "created_at", age_days.cast("long").alias("age_days"))


def export_json_gzip(db: dict[str, DataFrame], target: str, names: list[str] | None = None) -> dict[str, str]:
    """Write each table as gzip JSON lines; returns name -> folder."""
    paths = {n: f"{target}/{n}" for n in names or list(db)}

    def write(n: str) -> None:
        db[n].write.mode("errorifexists").options(**JSON_DUMP_OPTIONS).json(paths[n])

    with ThreadPoolExecutor(max_workers=max(1, min(8, len(paths)))) as pool:
        for f in [pool.submit(write, n) for n in paths]:
            f.result()
    return paths


def read_json_dump(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    opts = {k: v for k, v in JSON_DUMP_OPTIONS.items() if k not in ("compression", "ignoreNullFields")}
    return spark.read.schema(schema).options(mode="FAILFAST", **opts).json(path)


def export_inserts(df: DataFrame, table: str, key: str, path: str | None = None) -> DataFrame:
    """(key, statement) per row: ``INSERT INTO t (cols) VALUES (...);``.

    When ``path`` is given the statements are also written as text, one per
    line, in key order (range-partitioned files that are in order).
    """
    out = df.select(F.col(key), insert_statement(df, table).alias("statement"))
    if path:
        out.orderBy(key).select("statement").write.mode("errorifexists").text(path)
    return out


def csv_roundtrip(spark: SparkSession, df: DataFrame, path: str, schema: T.StructType) -> DataFrame:
    """Write ``df`` as CSV and load it back into a typed staging table."""
    df.write.mode("errorifexists").options(**CSV_WRITE).csv(path)
    return spark.read.schema(schema).options(**CSV_READ).csv(path)



def repair_column(damaged: DataFrame, snapshot: DataFrame, key: str, col: str, keep_from_snapshot,
                  stage_path: str | None = None) -> DataFrame:
    """Undo a bad mass update of ``col`` from a snapshot.

    Snapshot rows passing ``keep_from_snapshot`` are staged (written to
    ``stage_path`` when given) and joined back by key: matched rows take the
    snapshot value, all others keep the damaged one.  Adds ``repaired``.
    """
    from tableguard.operators.mutate import update_from

    extract = snapshot.filter(F.coalesce(keep_from_snapshot, F.lit(False))).select(key, col)
    if stage_path:
        extract = store.write_parquet(extract, stage_path)
    return update_from(damaged, extract, key, [col]).withColumnRenamed("matched", "repaired")


def archive_increment(spark: SparkSession, log: DataFrame, archive_path: str, key: str = "log_id") -> DataFrame:
    """Incremental backup of a change log: append the rows not yet archived.

    The archive is a Parquet folder partitioned by ``increment``.  Rows whose
    ``key`` is already archived are skipped (de-duplication by log position,
    not by file), so a rerun or a restart after a crash adds nothing twice:
    the append is committed atomically as one job.  An archive that can't be
    read raises, and nothing is appended.  Returns one row:
    first_log_id, last_log_id (NULL when nothing was added) and rows_added.
    """
    try:
        existing = spark.read.parquet(archive_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        existing = None  # the first run archives everything
    last = None if existing is None else existing.agg(F.max("increment")).first()[0]
    increment = 0 if last is None else int(last) + 1
    new = log.distinct()
    if existing is not None:
        # Only archived keys within the incoming key range can match; the
        # range filter reaches the Parquet scan and skips older files.
        lo, hi = log.agg(F.min(key), F.max(key)).first()
        archived = existing.filter(F.col(key).between(lo, hi)).select(key)
        new = new.join(archived, key, "left_anti")
    new.withColumn("increment", F.lit(increment)).write.mode("append").partitionBy("increment").parquet(archive_path)
    added = spark.read.parquet(archive_path).filter(F.col("increment") == increment)
    return added.agg(F.min(key).alias(f"first_{key}"), F.max(key).alias(f"last_{key}"),
                     F.count(F.lit(1)).alias("rows_added"))


def restore_dropped(spark: SparkSession, folder: str, live: dict[str, DataFrame], names: list[str], mode: str,
                    target: str) -> tuple[dict[str, DataFrame], DataFrame]:
    """Bring back dropped tables from a committed snapshot folder.

    Schemas come from the manifest; ``schema`` mode restores an empty table,
    ``data`` appends rows into an existing table, ``both`` restores schema and
    rows.  Returns (new database, report of table_name, restored_rows, column_count).
    """
    entries = {e["table_name"]: e for e in store.manifest_entries(spark, folder)}
    missing = [n for n in names if n not in entries]
    if missing:
        raise KeyError(f"not in the snapshot: {missing}")
    snap = {n: store.read_stored(spark, folder, entries[n]) for n in names}
    new, _ = restore_tables(live, snap, names, mode)
    written = write_many({f"{target}/{n}": new[n] for n in names})
    new.update({n: written[f"{target}/{n}"] for n in names})
    parts = []
    for n in names:
        restored = 0 if mode == "schema" else None
        cnt = F.lit(0).cast("long") if restored == 0 else F.count(F.lit(1))
        src = snap[n] if mode != "schema" else new[n]
        parts.append(src.agg(cnt.alias("restored_rows")).select(
            F.lit(n).alias("table_name"), F.col("restored_rows").cast("long"),
            F.lit(entries[n]["column_count"]).cast("int").alias("column_count")))
    return new, reduce(DataFrame.unionByName, parts)
