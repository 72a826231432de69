"""New full snapshots from an old one and the change log, without reading the live tables.

Most rows of a large database don't change between two snapshots. Files of the old snapshot that hold no
changed row become part of the new one by reference; only the others are written anew. The old snapshot
stays as it is, and must be kept for as long as a newer one refers to its files.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.functions.checksum import checksum_parts, checksum_text
from tableguard.operators.backup import snapshot_name, write_observed
from tableguard.operators.replay import CHANGES_SCHEMA, apply_changes, latest_changes_of_tables
from tableguard.sources import store

REPORT = ("table_name string, log_position long, rows_kept long, rows_replaced long, rows_added long, "
          "rows_removed long, row_count long")


def _changed_files(rows: DataFrame, changes: DataFrame, key: str, low: int, high: int) -> tuple[list[str], int, int]:
    """Files of ``rows`` that hold a changed key, with the numbers of rows replaced and removed.

    Only keys are read, and only from row groups within the range of the changed ones. Files travel as
    hashes of their names, which are unique, so a row is 16 bytes wide.
    """
    keys = rows.filter(F.col(key).between(low, high)).select(
        F.col(key).cast("long").alias("_key"), F.xxhash64("_metadata.file_name").alias("file"))
    hits = keys.join(changes.select("_key", "operation"), "_key").groupBy("file").agg(
        F.count_if(F.col("operation") != "DELETE").alias("replaced"), F.count_if(F.col("operation") == "DELETE").alias("removed")).collect()
    paths = rows.sparkSession.createDataFrame([(p,) for p in rows.inputFiles()], "path string")
    path = {r.file: r.path for r in paths.select("path", F.xxhash64(F.substring_index("path", "/", -1)).alias("file")).collect()}
    return [path[r.file] for r in hits], sum(r.replaced for r in hits), sum(r.removed for r in hits)


def _less(total: str, part: str) -> list[int]:
    """Row count and hash sums of the rows that are left when those of ``part`` go."""
    return [int(a) - int(b) for a, b in zip(total.split(":")[1:], part.split(":")[1:], strict=True)]


def synthetic_full(spark: SparkSession, base: str, log: DataFrame, keys: dict[str, str], target: str, prefix: str,
                   at: _dt.datetime, position: int | None) -> tuple[str, DataFrame]:
    """Write the snapshot that a full one at log position ``position`` would be; returns (folder, report).

    ``base`` is the folder of a full snapshot taken before; ``keys`` names the unique key of each logged
    table. Other tables are taken over whole, and so are all without a position. The report has a row per
    table: the rows kept, replaced, added and removed, and how many there are now. Row counts and checksums
    of the new manifest follow from the old ones, so that kept files aren't read.
    """
    folder = f"{target.rstrip('/')}/{snapshot_name(prefix, at)}"
    entries = store.manifest_entries(spark, base)
    latest = latest_changes_of_tables(log if position is not None else log.limit(0), keys, position)
    latest.write.mode("errorifexists").partitionBy("table_name").parquet(f"{folder}_changes")
    latest = spark.read.schema(CHANGES_SCHEMA).parquet(f"{folder}_changes")
    written = F.count_if(F.col("operation") != "DELETE").alias("written")
    totals = {r.table_name: r for r in latest.groupBy("table_name").agg(written, F.min("_key").alias("low"), F.max("_key").alias("high")).collect()}

    def renewed(entry: dict) -> tuple[dict, tuple]:
        name, rows = entry["table_name"], store.read_stored(spark, base, entry)
        files, total = rows.inputFiles(), totals.get(name)
        changed, replaced, removed, added = [], 0, 0, 0
        digest = entry["content_checksum"]
        fresh = spark.createDataFrame([], rows.schema)
        if total is not None:
            key, changes = keys[name], latest.filter(F.col("table_name") == name).drop("table_name")
            changed, replaced, removed = _changed_files(rows, changes, key, total.low, total.high)
            added = total.written - replaced
            old = spark.read.schema(rows.schema).parquet(*map(unquote, changed)) if changed else fresh
            left = _less(digest, checksum_text(*old.agg(*checksum_parts(old)).first()))
            fresh = apply_changes(old, changes, key).select(rows.columns).repartitionByRange(key)
        path = f"{folder}/{name}"
        new = write_observed({path: fresh})[path]["content_checksum"]
        if total is not None:
            digest = checksum_text(*(a + int(b) for a, b in zip(left, new.split(":")[1:], strict=True)))
        count = entry["row_count"] - removed + added
        kept = sorted(unquote(f) for f in set(files) - set(changed))
        made = {**entry, "row_count": count, "content_checksum": digest, "snapshot_name": snapshot_name(prefix, at),
                "created_at": at.isoformat(), "log_position": position, "reused_files": kept}
        return made, (name, position, entry["row_count"] - replaced - removed, replaced, added, removed, count)

    with ThreadPoolExecutor(max_workers=8) as pool:
        done = list(pool.map(renewed, entries))
    store.write_manifest(spark, folder, [made for made, _ in done])
    return folder, spark.createDataFrame([row for _, row in done], REPORT)
