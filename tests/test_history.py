"""Row histories, audit gaps, merged records, rotated keys and backup chains on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableguard.operators import history, mutate, protect
from tableguard.operators.chain_plan import recovery_chains

LOG = "log_id long, table_name string, operation string, old_data string, new_data string, changed_by string, changed_at timestamp_ntz"


def _log(spark, *rows):
    return spark.createDataFrame([(i, "t", op, old, new, "someone", at) for i, op, old, new, at in rows], LOG)


def test_gaps_compare_images_by_value(spark):
    at = dt.datetime(2026, 1, 1)
    log = _log(spark,
               (1, "INSERT", None, '{"id": 1, "a": 1, "b": "x"}', at),
               (2, "UPDATE", '{"b": "x", "a": 1.0, "id": 1, "c": null}', '{"id": 1, "a": "1"}', at),  # same values
               (3, "UPDATE", '{"id": 1, "a": 1}', '{"id": 1}', at),  # number for text
               (3, "UPDATE", '{"id": 1, "a": 1}', '{"id": 1}', at),  # delivered twice
               (4, "INSERT", None, '{"id": 1}', at),
               (5, "DELETE", '{"id": 1}', None, at),
               (6, "DELETE", '{"id": 1}', None, at),
               (7, "UPDATE", '{"x": 1}', '{"x": 1}', at))  # no key
    got = sorted((r.log_id, r.row_id, r.previous_log_id, r.problem) for r in history.audit_gaps(log, {}).collect())
    assert got == [(3, 1, 2, "mismatch"), (4, 1, 3, "exists"), (6, 1, 5, "absent")]


def test_a_version_counts_from_the_earliest_later_write(spark):
    log = _log(spark, (1, "UPDATE", None, '{"id": 1}', dt.datetime(2026, 1, 5)), (2, "DELETE", '{"id": 1}', None, dt.datetime(2026, 1, 3)))
    rows = history.version_history({"t": spark.range(1, 3)}, log, {"t": "id"}).orderBy("row_id", "version").collect()
    third = dt.datetime(2026, 1, 3)
    assert [(r.row_id, r.version, r.valid_from, r.valid_to) for r in rows] == [(1, 0, None, third), (1, 1, third, third), (2, 0, None, None)]


def test_merging_keeps_all_child_rows_and_settles(spark):
    people = spark.createDataFrame([(3, "x", "c"), (1, "x", None), (2, "x", "b"), (4, None, "d"), (5, None, "e"), (6, "y", None)], "id long, nid string, phone string")
    visits = spark.createDataFrame([(1, 3), (2, 2), (3, 1), (4, None), (5, 9)], "id long, who long")
    new, report = mutate.merge_duplicates({"people": people, "visits": visits}, "people", "nid", {"visits": "who"})
    assert sorted(map(tuple, report.collect())) == [(2, 1, 1), (3, 1, 1)]
    assert sorted(map(tuple, new["people"].collect())) == [(1, "x", "b"), (4, None, "d"), (5, None, "e"), (6, "y", None)]
    assert {r.id: r.who for r in new["visits"].collect()} == {1: 1, 2: 1, 3: 1, 4: None, 5: 9}
    assert mutate.merge_duplicates(new, "people", "nid", {"visits": "who"})[1].isEmpty()


def test_rotation_opens_with_the_new_key_only(spark):
    df = spark.createDataFrame([(1, "5.00"), (2, "5.00"), (3, ""), (4, None)], "k long, v string")
    before = protect.encrypt_columns(df, ["v"], "made-up old")
    after = protect.rotate_key(before, ["v"], "made-up old", "made-up new", "admin").checkpoint()
    got = {r.k: (r.v, r.old_key_refused) for r in protect.rotation_check(after, "k", "v", "made-up old", "made-up new").collect()}
    assert got == {1: ("5.00", True), 2: ("5.00", True), 3: ("", True), 4: (None, None)}
    assert after.filter("v IS NOT NULL").select("v").distinct().count() == 3
    with pytest.raises(Exception):
        protect.rotate_key(before, ["v"], "made-up wrong", "made-up new", "admin").collect()


def test_chains_may_be_long_broken_or_circular(spark):
    day = F.timestamp_seconds(F.col("run_id") * 60)
    long = spark.range(1, 301).select(F.col("id").alias("run_id"), F.lit("a").alias("database_name"),
                                      F.when(F.col("id") == 1, "full").otherwise("incremental").alias("kind"),
                                      F.when(F.col("id") > 1, F.col("id") - 1).alias("base_run_id"), F.lit("ok").alias("status"))
    odd = spark.createDataFrame([(401, "b", "incremental", 402, "ok"), (402, "b", "incremental", 401, "ok"),
                                 (403, "c", "full", None, "ok"), (404, "c", "incremental", 403, "failed"), (405, "c", "incremental", 404, "ok")], long.schema)
    rows = recovery_chains(long.unionByName(odd).withColumn("taken_at", day), dt.datetime(2026, 1, 1)).collect()
    assert sorted((r.step, r.run_id) for r in rows if r.database_name == "a") == [(i, i) for i in range(1, 301)]
    assert [(r.database_name, r.step, r.run_id) for r in sorted(rows) if r.database_name != "a"] == [("b", 0, None), ("c", 1, 403)]
