"""Laws of the recovery, protection and streaming jobs, on small rows built here."""

import datetime as dt
import json
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from tableguard.functions import crypto
from tableguard.functions.checksum import compare_tables, content_checksum
from tableguard.operators import access, audit, backup, protect
from tableguard.sources import store

APPT = "id long, patient_id long, doctor_id long, scheduled_at timestamp, status string, notes string, created_at timestamp"
LOG = ("log_id long, table_name string, operation string, old_data string, new_data string, changed_by string, "
       "changed_at timestamp_ntz")


def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def image(i, status, notes=None):
    return json.dumps({"id": i, "patient_id": 1, "doctor_id": 2, "scheduled_at": "2026-03-01T10:15:00.123456",
                       "status": status, "notes": notes, "created_at": "2026-02-01T00:00:00"})


def small_log(spark):
    base = spark.createDataFrame([
        (1, 1, 2, dt.datetime(2026, 3, 1, 10), "pending", None, dt.datetime(2026, 2, 1)),
        (2, 1, 2, dt.datetime(2026, 3, 2, 10), "done", "x", dt.datetime(2026, 2, 1)),
        (3, 1, 2, dt.datetime(2026, 3, 3, 10), "pending", "", dt.datetime(2026, 2, 1)),
    ], APPT)
    t = dt.datetime(2026, 4, 1)
    rows = [
        (10, "appointments", "UPDATE", image(1, "pending"), image(1, "done"), "app", t),
        (11, "appointments", "DELETE", image(2, "done"), None, "app", t),
        (12, "appointments", "INSERT", None, image(9, "pending", "new\nline"), "app", t),
        (13, "appointments", "UPDATE", image(9, "pending"), image(9, "cancelled"), "app", t),
        (14, "patients", "DELETE", json.dumps({"id": 3}), None, "app", t),
        (15, "appointments", "INSERT", None, image(2, "no_show"), "app", t),
        (16, "appointments", "DELETE", image(2, "no_show"), None, "app", t),
    ]
    return base, rows


TRICKY = [(1, ""), (2, None), (3, 'say "hi", ok'), (4, "two\nlines"), (5, "  padded "), (6, "tab\there"),
          (7, "çığ İ"), (8, "back\\slash"), (9, "'quoted'")]


def test_csv_roundtrip_keeps_empty_null_quotes_and_newlines(spark):
    df = spark.createDataFrame(TRICKY, "id long, status string")
    back = backup.csv_roundtrip(spark, df, f"{run_dir()}/x", df.schema)
    assert sorted(back.collect()) == sorted(df.collect())


def test_json_dump_roundtrip(spark):
    df = spark.createDataFrame(
        [(i, s, dt.datetime(2026, 1, 1, 1, 2, 3, 456789), dt.date(2026, 1, 2), i % 2 == 0) for i, s in TRICKY],
        "id long, s string, t timestamp, d date, b boolean")
    paths = backup.export_json_gzip({"t": df}, run_dir())
    back = backup.read_json_dump(spark, paths["t"], df.schema)
    assert compare_tables({"t": (df, back)}).first()["differing_rows"] == 0


def test_snapshot_restore_is_identity_and_checksum_counts_repeats(spark):
    df = spark.createDataFrame(TRICKY + TRICKY[:2], "id long, status string")
    target = run_dir()
    folder, manifest = backup.write_snapshot(spark, {"t": df}, target, "full", dt.datetime(2026, 7, 1, 2))
    assert folder.endswith("full_20260701_020000")
    restored = backup.restore_snapshot(spark, folder, f"{target}/restored")
    assert compare_tables({"t": (df, restored["t"])}).first()["differing_rows"] == 0
    a = content_checksum(df).first()["content_checksum"]
    assert a == content_checksum(df.orderBy(F.desc("id"))).first()["content_checksum"]
    assert a != content_checksum(df.limit(len(TRICKY))).first()["content_checksum"]
    swapped = spark.createDataFrame([(None, "a")], "x string, y string")
    assert (content_checksum(swapped).first()[1]
            != content_checksum(spark.createDataFrame([("a", None)], "x string, y string")).first()[1])
    with pytest.raises(FileNotFoundError):
        store.manifest_entries(spark, f"{target}/no_such_snapshot")


def test_checked_restore_matches_the_manifest_and_catches_a_changed_file(spark):
    df = spark.createDataFrame(TRICKY + TRICKY[:2], "id long, status string")
    other = spark.createDataFrame([(1, "x"), (2, None)], "id long, status string")
    target = run_dir()
    folder, _ = backup.write_snapshot(spark, {"t": df, "u": other}, target, "full", dt.datetime(2026, 7, 1, 2))
    restored, report = backup.restore_checked(spark, folder, f"{target}/restored")
    assert compare_tables({"t": (df, restored["t"])}).first()["differing_rows"] == 0
    rows = {r.table_name: (r.source_rows, r.restored_rows, r.content_equal) for r in report.collect()}
    assert rows == {"t": (len(TRICKY) + 2, len(TRICKY) + 2, True), "u": (2, 2, True)}
    # One stored row is changed after the snapshot was committed.
    spark.createDataFrame([(1, "x"), (2, "y")], "id long, status string").write.mode("overwrite").parquet(f"{folder}/u")
    _, report = backup.restore_checked(spark, folder, f"{target}/again", names=["u"])
    assert [(r.table_name, r.restored_rows, r.content_equal) for r in report.collect()] == [("u", 2, False)]


def test_encryption_round_trip_and_refusals(spark):
    df = spark.createDataFrame([(1, "100.00"), (2, None), (3, "")], "k long, salary string")
    # made-up passphrases for the test
    enc = protect.encrypt_columns(df, ["salary"], "test-passphrase-1")
    rows = {r.k: r.salary for r in enc.collect()}
    assert rows[2] is None and rows[1] != "100.00" and rows[3] not in ("", None)
    again = {r.k: r.salary for r in protect.encrypt_columns(df, ["salary"], "test-passphrase-1").collect()}
    assert again[1] != rows[1]
    stored = store.write_parquet(enc, f"{run_dir()}/enc")
    assert crypto.is_marked_encrypted(stored, "salary")
    with pytest.raises(ValueError):
        protect.encrypt_columns(stored, ["salary"], "test-passphrase-1")
    dec = {r.k: r.salary for r in protect.decrypt_columns(stored, ["salary"], "test-passphrase-1", "admin").collect()}
    assert dec == {1: "100.00", 2: None, 3: ""}
    with pytest.raises(PermissionError):
        protect.decrypt_columns(stored, ["salary"], "test-passphrase-1", "readonly_user")
    with pytest.raises(Exception):
        protect.decrypt_columns(stored, ["salary"], "wrong-passphrase", "admin").collect()
    lenient = protect.decrypt_columns(stored, ["salary"], "wrong-passphrase", "admin", lenient=True)
    assert {r.salary for r in lenient.collect()} == {None}


def test_sql_functions_read_dataframe_ciphertexts(spark):
    from tableguard.plans.streams import register_sql_functions

    spark.createDataFrame([(1, "x", "1.1.1.1", False, dt.datetime(2026, 1, 1))],
                          "attempt_id long, username string, ip_address string, success boolean, "
                          "attempted_at timestamp_ntz").createOrReplaceTempView("tg_attempts")
    register_sql_functions(spark, "tg_attempts", "test-passphrase-2")
    enc = protect.encrypt_columns(spark.createDataFrame([("42.00",)], "v string"), ["v"], "test-passphrase-2")
    enc.createOrReplaceTempView("tg_enc")
    assert spark.sql("SELECT decrypt_field(v) AS p FROM tg_enc").first().p == "42.00"
    assert spark.sql("SELECT decrypt_field(encrypt_field('7')) AS p").first().p == "7"
    assert spark.sql("SELECT * FROM suspicious_login_activity(30, 1, TIMESTAMP_NTZ'2026-01-01 00:10:00')").count() == 1
    assert spark.sql("SELECT * FROM suspicious_login_activity(9, 1, as_of => TIMESTAMP_NTZ'2026-01-01 00:10:00')").count() == 0
    assert spark.sql("SELECT * FROM suspicious_login_activity(threshold => 1)").count() == 0
    now = "CAST(to_utc_timestamp(current_timestamp(), current_timezone()) AS TIMESTAMP_NTZ)"
    spark.sql(f"SELECT 2L AS attempt_id, 'y' AS username, '1.1.1.1' AS ip_address, false AS success, {now} AS attempted_at").createOrReplaceTempView("tg_attempts")
    register_sql_functions(spark, "tg_attempts", "test-passphrase-2")
    assert spark.sql("SELECT * FROM suspicious_login_activity(threshold => 1)").count() == 1


def test_raise_encrypted_salary_leaves_other_ciphertexts(spark):
    df = spark.createDataFrame([(1, "Finance", "100.05"), (2, "Finance", "n/a"), (3, "IT", "100.00")],
                               "k long, department string, salary string")
    enc = store.write_parquet(protect.encrypt_columns(df, ["salary"], "test-passphrase-3"), f"{run_dir()}/e")
    raised = protect.update_encrypted(enc, "salary", F.col("department") == "Finance", "1.10", "test-passphrase-3")
    before = {r.k: r.salary for r in enc.collect()}
    after = {r.k: (r.salary, r.changed) for r in raised.collect()}
    assert after[2] == (before[2], False) and after[3] == (before[3], False) and after[1][1]
    plain = protect.decrypt_columns(raised.drop("changed"), ["salary"], "test-passphrase-3", "admin")
    assert {r.k: r.salary for r in plain.collect()}[1] == "110.06"


def test_hashes_verify_and_differ(spark):
    # made-up secrets for the test
    df = spark.createDataFrame([(1, "Welcome-a"), (2, "Welcome-a")], "k long, secret string")
    hashed = protect.hash_secrets(df, "secret", "h", 50).collect()
    assert hashed[0].h != hashed[1].h
    assert all(crypto.check_hash("Welcome-a", r.h) for r in hashed)
    assert not crypto.check_hash("Welcome-b", hashed[0].h)
    assert not crypto.check_hash("Welcome-a", "bcrypt$whatever")


def test_login_verification_hides_unknown_users(spark):
    # made-up accounts and passwords for the test
    accounts = spark.createDataFrame(
        [(1, "ann", "a@x", crypto.make_hash("pw-ann", 20), "admin"), (2, "bob", "b@x", crypto.make_hash("pw-bob", 20), None)],
        "account_id long, username string, email string, password_hash string, role string")
    long_name = "x" * 60
    req = spark.createDataFrame(
        [(1, "ann", "pw-ann", None), (2, "ann", "bad", "9.9.9.9"), (3, "zed", "pw-ann", "9.9.9.9"),
         (4, "bob", None, "9.9.9.9"), (5, long_name, "pw", "9.9.9.9")],
        "attempt_id long, username string, password string, ip_address string")
    out = {r.attempt_id: r for r in protect.verify_logins(req, accounts).collect()}
    assert out[1].success and out[1].role == "admin" and out[1].ip_address == "127.0.0.1"
    assert out[2].message == out[3].message == "Invalid username or password"
    assert not out[4].success and len(out[5].username) == 50
    assert "password" not in protect.verify_logins(req, accounts).columns


def test_field_changes_compare_json_values(spark):
    rows = [(1, "t", "UPDATE", '{"a": 1, "b": "1", "c": null, "d": "x"}', '{"a": 1.0, "b": 1, "d": "x", "e": true}',
             "u", dt.datetime(2026, 1, 1))]
    out = {r.field: (r.old_value, r.new_value) for r in audit.field_changes(spark.createDataFrame(rows, LOG)).collect()}
    assert out == {"b": ("1", "1"), "e": (None, "true")}


def test_summary_labels_fall_back_as_declared(spark):
    t = dt.datetime(2026, 1, 1)
    rows = [(1, "t", "INSERT", None, '{"username": "u1"}', "a", t), (2, "t", "UPDATE", None, '{"username": "u2"}', "a", t),
            (3, "t", "DELETE", '{"email": null, "username": "u3"}', None, "a", t), (4, "t", "TRUNCATE", None, None, "a", t)]
    out = {r.log_id: r.summary for r in audit.audit_summary(spark.createDataFrame(rows, LOG)).collect()}
    assert out == {1: "Added: u1", 2: "Updated: ?", 3: "Deleted: u3", 4: None}


def test_grants_default_deny_and_revoke_wins(spark):
    grants = access.expand_grants(spark, [access.Grant("svc", "ALL TABLES", "ALL"),
                                          access.Grant("svc", ("secret",), ("DELETE",), revoke=True)], ["a", "secret"])
    req = spark.createDataFrame([(1, "svc", "a", "DELETE"), (2, "svc", "secret", "DELETE"), (3, "svc", "secret", "UPDATE"),
                                 (4, "other", "a", "INSERT"), (5, "svc", "missing", "INSERT")],
                                "id long, actor string, obj string, action string")
    out = {r.id: r.decision for r in access.authorize(req, grants, "actor", "obj", "action").collect()}
    assert out == {1: "allowed", 2: "denied", 3: "allowed", 4: "denied", 5: "denied"}


def test_row_policy_without_setting_shows_nothing(spark):
    from tableguard.plans.company import EMPLOYEE_POLICIES

    df = spark.createDataFrame([(1, "Sales"), (2, None), (3, "sales")], "employee_id long, department string")
    assert access.row_policy_filter(df, EMPLOYEE_POLICIES, "readonly_user", {}).count() == 0
    assert [r.employee_id for r in access.row_policy_filter(
        df, EMPLOYEE_POLICIES, "readonly_user", {"department": "Sales"}).collect()] == [1]
    assert access.row_policy_filter(df, EMPLOYEE_POLICIES, "customer_service", {"department": "Sales"}).count() == 0
    with pytest.raises(ValueError):
        access.public_view(df, ["employee_id", "salary"])


def test_archive_increment_rerun_adds_nothing(spark):
    _, rows = small_log(spark)
    log = spark.createDataFrame(rows + rows[:2], LOG)
    path = f"{run_dir()}/archive"
    first = backup.archive_increment(spark, log, path).first()
    assert (first.first_log_id, first.last_log_id, first.rows_added) == (10, 16, 7)
    second = backup.archive_increment(spark, log, path).first()
    assert second.rows_added == 0 and second.first_log_id is None
    assert spark.read.parquet(path).groupBy("log_id").count().filter("count > 1").count() == 0


def test_privilege_matrix_and_usage(spark):
    grants = access.expand_grants(spark, [access.Grant("hr", ("employees",), ("UPDATE", "INSERT")),
                                          access.Grant("hr", ("employees",), ("INSERT",), revoke=True)], ["employees"])
    m = {(r.grantee, r.object): r.privileges for r in access.privilege_matrix(grants).collect()}
    assert m == {("hr", "employees"): "UPDATE"}
    req = spark.createDataFrame([("hr", "employees", "INSERT"), ("hr", "employees", "UPDATE"), ("x", "t", "DELETE")],
                                "a string, o string, op string")
    out = {(r.actor, r.table_name): (r.granted_privileges, r.used_actions)
           for r in access.privilege_usage(req, grants, "a", "o", "op").collect()}
    assert out == {("hr", "employees"): ("UPDATE", "INSERT, UPDATE"), ("x", "t"): ("", "DELETE")}


def test_compare_tables_finds_every_difference(spark):
    rows = [(i % 50, None if i % 7 == 0 else f"v{i % 13}") for i in range(600)]
    a = spark.createDataFrame(rows, "k long, v string")
    changed = rows[:-3] + [(1, "new"), (2, None), (2, None)] + rows[:5]
    b = spark.createDataFrame(changed, "k long, v string")
    want = 0
    from collections import Counter

    ca, cb = Counter(rows), Counter(changed)
    want = sum(abs(ca[x] - cb[x]) for x in set(ca) | set(cb))
    got = compare_tables({"t": (a, b), "same": (a, a.orderBy("v"))}, buckets=16).collect()
    out = {r.table_name: (r.a_rows, r.b_rows, r.differing_rows) for r in got}
    assert out == {"t": (600, len(changed), want), "same": (600, 600, 0)}
