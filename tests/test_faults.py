"""Cases that once lost rows, repeated ids, leaked a secret or never ended."""

import datetime as dt
import json
import os
import subprocess
import sys

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from tableguard.functions.ordering import consecutive_ids
from tableguard.functions.text import parse_decimal_text
from tableguard.operators import backup, graph, logins, rules
from tableguard.session import new_run_dir
from tableguard.sources import catalog

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_validated_load_keeps_every_column(spark):
    from tableguard.plans import hospital

    root = data_dir("sf0.001")
    started = {p.name for p in _runs(spark, "validated_hospital_load")}
    hospital.validated_load_report(spark, root)
    (folder,) = [p for p in _runs(spark, "validated_hospital_load") if p.name not in started]
    for name in ("appointments", "beds", "patients"):
        source = catalog.read_table(spark, root, name)
        written = spark.read.parquet(f"{folder}/tables/table_name={name}").select(source.columns)
        assert sorted(map(repr, written.collect())) == sorted(map(repr, source.collect()))


def _runs(spark, job):
    from pathlib import Path

    folder = Path(new_run_dir(spark, job).removeprefix("file:")).parent
    return list(folder.iterdir()) if folder.exists() else []


def test_a_long_chain_is_one_component(spark):
    links = spark.range(250).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = graph.connected_components(links, "a", "b")
    assert found.count() == 251 and found.filter("component != 0").isEmpty()


def test_ids_have_no_gaps_whatever_else_the_frame_holds(spark):
    rows = spark.range(300_000).select("id", F.hash("id").alias("x"), F.sha2(F.col("id").cast("string"), 256).alias("y"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        ids = consecutive_ids(rows, ["x", "id"]).agg(F.min("new_id"), F.max("new_id"), F.count_distinct("new_id")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert tuple(ids) == (1, 300_000, 300_000)


def test_decimal_text_ends_where_the_number_ends(spark):
    got = spark.createDataFrame([("100.00\n",), ("100.00",)], "v string").select(parse_decimal_text(F.col("v")).alias("n")).collect()
    assert got[0].n is None and str(got[1].n) == "100.00"


def test_a_damaged_archive_raises_and_stays_as_it_is(spark):
    from pathlib import Path

    log = spark.range(20).withColumnRenamed("id", "log_id")
    path = f"{new_run_dir(spark, 'archive_test')}/archive"
    assert backup.archive_increment(spark, log, path).first().rows_added == 20
    files = list(Path(path.removeprefix("file:")).rglob("part-*.parquet"))
    for file in files:
        file.write_bytes(b"damaged for the test")
    with pytest.raises(Exception):
        backup.archive_increment(spark, log, path).first()
    assert list(Path(path.removeprefix("file:")).rglob("part-*.parquet")) == files


def test_age_of_snapshots_ignores_the_zone_of_the_driver(spark):
    inventory = spark.sql("SELECT 's' AS snapshot_name, TIMESTAMP'2026-05-31 03:00:00Z' AS created_at")
    code = backup.retention_plan(inventory, dt.datetime(2026, 7, 1, 2), 30)
    assert code.count() == 0
    assert "2026-07-01T02:00:00" in code._jdf.queryExecution().logical().toString()


def test_many_failures_of_one_pair_are_counted_once_each(spark):
    start = dt.datetime(2026, 1, 1, 0, 0, 5)
    failed = spark.range(100_000).select(
        F.col("id").alias("attempt_id"), F.lit("u").alias("username"), F.lit("1.1.1.1").alias("ip_address"), F.lit(False).alias("success"),
        F.expr("timestampadd(MICROSECOND, id * 1000, TIMESTAMP_NTZ'2026-01-01 00:00:05')").alias("attempted_at"))
    one = spark.createDataFrame([(-1, "u", "1.1.1.1", True, start + dt.timedelta(seconds=50)), (-2, "u", "1.1.1.1", True, start + dt.timedelta(minutes=30, seconds=60))],
                                failed.schema)
    got = {r.attempt_id: r.failures_before for r in logins.success_after_failures(failed.union(one), 30, 1).collect()}
    assert got == {-1: 50_000, -2: 40_000}


def test_the_event_log_holds_no_passphrase(tmp_path):
    secret = "made-up-secret-for-this-test"
    code = f"""
from pyspark.sql import SparkSession
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
         .config("spark.eventLog.compress", "false").config("spark.eventLog.dir", {json.dumps(tmp_path.as_uri())}).getOrCreate())
from tableguard.operators import protect
from tableguard.plans import company, streams
df = spark.createDataFrame([("42.00",)], "v string")
protect.encrypt_columns(df, ["v"], company.passphrase()).collect()
spark.sql("SELECT 1 AS attempt_id, 'u' AS username, '' AS ip_address, false AS success, TIMESTAMP_NTZ'2026-01-01' AS attempted_at").createOrReplaceTempView("login_attempts")
streams.register_sql_functions(spark)
assert spark.sql("SELECT decrypt_field(encrypt_field('7'))").first()[0] == "7"
spark.stop()
"""
    env = os.environ | {"TABLEGUARD_PASSPHRASE": secret, "PYTHONPATH": REPO + os.pathsep + os.environ.get("PYTHONPATH", "")}
    subprocess.run([sys.executable, "-c", code], check=True, env=env, timeout=200)
    logs = [p for p in tmp_path.rglob("*") if p.is_file()]
    assert logs and not any(secret.encode() in p.read_bytes() for p in logs)


def _damage(path):
    """Overwrite the data files of a table that the test itself wrote."""
    from pathlib import Path

    for file in Path(path.removeprefix("file:")).rglob("part-*.parquet"):
        file.write_bytes(b"damaged for the test")


def test_a_damaged_restore_is_reported(spark):
    run = new_run_dir(spark, "damaged_restore")
    db = {"a": spark.range(10), "b": spark.range(5)}
    folder, _ = backup.write_snapshot(spark, db, run, "full", dt.datetime(2026, 7, 1))
    _, report = backup.restore_checked(spark, folder, f"{run}/restored")
    assert all(r.content_equal for r in report.collect())
    _damage(f"{run}/restored/a")
    got = {r.table_name: (r.restored_rows, r.content_equal) for r in backup.check_restored(spark, folder, f"{run}/restored").collect()}
    assert got == {"a": (None, False), "b": (5, True)}


def test_an_unreadable_table_is_a_mismatch(spark):
    run = new_run_dir(spark, "unreadable_table")
    db = {}
    for name in "ab":
        spark.range(3).write.parquet(f"{run}/{name}")
        db[name] = spark.read.schema("id long").parquet(f"{run}/{name}")
    expected = backup.readable_counts(spark, db)
    expected = spark.createDataFrame(expected.collect(), expected.schema)
    _damage(f"{run}/a")
    got = {r.table_name: (r.actual_rows, r.verdict) for r in backup.reconcile_counts(expected, backup.readable_counts(spark, db)).collect()}
    assert got == {"a": (None, "mismatch"), "b": (3, "match")}


def test_quarantined_amounts_keep_their_rows(spark):
    df = spark.createDataFrame([(1, "5.00"), (2, "-1"), (3, "x"), (4, None), (5, "0"), (6, "")], "k long, s string")
    good, bad = rules.split_amounts(df, "s")
    assert sorted(r.k for r in good.collect()) == [1, 4] and sorted(r.k for r in bad.collect()) == [2, 3, 5, 6]
    assert good.columns == bad.columns == df.columns


def test_nightly_expiry_sees_the_snapshots_of_earlier_runs(spark):
    from tableguard.plans import backup as nightly

    for day in (dt.datetime(2026, 5, 1, 2), dt.datetime(2026, 7, 1, 2)):
        backup.write_snapshot(spark, {"t": spark.range(1)}, new_run_dir(spark, nightly.BACKUPS), "full", day)
    due = nightly.due_for_expiry(nightly.snapshot_inventory(spark, nightly.backup_root(spark)))
    assert [(r.snapshot_name, r.age_days) for r in due.collect()] == [("full_20260501_020000", 61)]
