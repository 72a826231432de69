"""Test copies and redacted logs keep what equals what, and nothing else. All persons and secrets are made up."""

import hashlib
import hmac
import json

from pyspark.sql import functions as F

from tableguard.functions.tokens import keyed_digest, with_pads
from tableguard.operators.anonymise import pseudonymised, pseudonyms, redacted_log
from tableguard.operators.audit import field_changes


def test_keyed_digest_is_an_hmac(spark):
    row = with_pads(spark.createDataFrame([("12345678901",)], "t string"), "word").select(keyed_digest(F.col("t"))).first()
    assert row[0] == hmac.new(hashlib.sha256(b"word").digest(), b"12345678901", "sha256").hexdigest()


def test_pseudonyms_are_drawn_until_none_clash(spark):
    ids = spark.createDataFrame([(f"{k:x}",) for k in range(700)] + [("1",), (None,)], "national_id string")
    draw = lambda secret: {r.national_id: r.pseudonym for r in pseudonyms(ids, "national_id", secret, digits=4).collect()}
    first = draw("one")
    assert len(first) == len(set(first.values())) == 700 and not set(first) & set(first.values())
    assert all(1 <= len(p) <= 11 for p in first.values())
    assert draw("one") == first and draw("two") != first


def test_copy_names_nobody_and_keeps_joins(spark):
    patients = spark.createDataFrame([(1, "111", "Zoe", None, "x"), (2, "111", "Zoé", "5", None), (3, "222", "Max", "6", "y")],
                                     "id long, national_id string, first_name string, phone string, notes string")
    doctors = spark.createDataFrame([(1, "222", "Max", "z@z.org")], "id long, national_id string, first_name string, email string")
    copy = pseudonymised({"patients": patients, "doctors": doctors, "beds": doctors.select("id")}, ["patients", "doctors"], "s")
    p = {r.id: r for r in copy["patients"].collect()}
    d = copy["doctors"].first()
    assert p[1].national_id == p[2].national_id != p[3].national_id == d.national_id
    assert p[1].phone is None and {p[2].phone, p[3].phone}.isdisjoint({"5", "6"}) and all(r.notes is None for r in p.values())
    assert {r.first_name for r in p.values()}.isdisjoint({"Zoe", "Zoé", "Max"}) and d.email != "z@z.org"
    assert copy["patients"].columns == patients.columns and copy["beds"].count() == 1


def test_redacted_log_shows_changes_but_no_secret(spark):
    images = [({"id": 1, "salary": "10.00", "x": [1, None]}, {"id": 1, "salary": "11.00", "x": [1, None]}), ({"salary": 5}, {"salary": 5.0}),
              ({"salary": None, "national_id": "10.00"}, {"national_id": "10.00"}), ({"salary": "5"}, {"salary": 5})]
    rows = [(k, "employees", "UPDATE", json.dumps(a), json.dumps(b), "hr") for k, (a, b) in enumerate(images)]
    rows += [(8, "employees", "INSERT", None, "[1]", "hr"), (9, "employees", "DELETE", "no json", None, "hr"), rows[0]]
    log = spark.createDataFrame(rows, "log_id long, table_name string, operation string, old_data string, new_data string, changed_by string")
    got = redacted_log(log, "s")
    held = {r.log_id: r for r in got.collect()}
    assert got.columns == [*log.columns, "redacted_values"] and got.count() == 6
    assert [held[k].redacted_values for k in (0, 1, 2, 3, 8, 9)] == [2, 2, 2, 2, 0, 0]
    assert held[8].new_data is held[9].old_data is None
    changed = lambda df: {(r.log_id, r.field) for r in field_changes(df).collect()}
    assert changed(got) == changed(log) == {(0, "salary"), (3, "salary")}
    old = json.loads(held[0].old_data)
    assert old["id"] == 1 and old["x"] == [1, None] and isinstance(old["salary"], str) and "10.00" not in old["salary"]
    assert json.loads(held[2].old_data)["salary"] is None and old["salary"] != json.loads(held[2].old_data)["national_id"]
