"""Hand-built rows for the NULL, boundary and ordering rules of the operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tableguard.functions.checksum import compare_tables
from tableguard.functions.ordering import consecutive_ids, running_max_before
from tableguard.functions.sizing import broadcast_if_small
from tableguard.functions.text import normalize_email, parse_decimal_text, sql_literal
from tableguard.operators import logins, mutate, reports, rules
from tableguard.sources.catalog import ForeignKey, Rule

T0 = dt.datetime(2026, 6, 30, 12, 0, 0)
ATTEMPTS = "attempt_id long, username string, ip_address string, success boolean, attempted_at timestamp_ntz"


def attempts(spark, rows):
    return spark.createDataFrame(rows, ATTEMPTS)


def test_detector_bound_is_inclusive_and_copies_count_once(spark):
    as_of = T0 + dt.timedelta(minutes=30)
    rows = [
        (1, "u", "1.1.1.1", False, T0),  # exactly at the bound: counts
        (1, "u", "1.1.1.1", False, T0),  # redelivered copy: counts once
        (2, "u", "1.1.1.1", False, T0 + dt.timedelta(minutes=5)),
        (3, "u", "1.1.1.1", False, T0 + dt.timedelta(hours=5)),  # after as_of: no upper bound
        (4, "u", "1.1.1.1", None, T0 + dt.timedelta(minutes=6)),  # NULL success is not a failure
        (5, "u", "1.1.1.1", False, T0 - dt.timedelta(seconds=1)),  # before the window
        (6, None, None, False, T0), (7, None, None, False, T0), (8, None, None, False, T0),
        (9, "U", "1.1.1.1", False, T0),  # case counts
    ]
    out = {(r.username, r.ip_address): r.attempt_count
           for r in logins.suspicious_logins(attempts(spark, rows), as_of, 30, 3).collect()}
    assert out == {("u", "1.1.1.1"): 3, (None, None): 3}


def test_success_after_failures_window_is_half_open(spark):
    t = T0
    rows = [(i, "a", "x", False, t - dt.timedelta(minutes=m)) for i, m in enumerate([30, 10, 1], start=1)]
    rows += [(10, "a", "x", False, t), (11, "a", "x", True, t), (12, "a", "y", True, t)]
    out = logins.success_after_failures(attempts(spark, rows), 30, 3).collect()
    assert [(r.attempt_id, r.failures_before) for r in out] == [(11, 3)]


def test_late_rows_follow_arrival_order(spark):
    rows = [(1, "a", "x", True, T0), (2, "a", "x", True, T0 - dt.timedelta(hours=1)),
            (3, "a", "x", True, T0), (4, "a", "x", True, None), (5, "a", "x", True, T0 - dt.timedelta(seconds=1)),
            (5, "a", "x", True, T0 - dt.timedelta(seconds=1))]
    out = {r.attempt_id: r.is_late for r in logins.flag_late_rows(attempts(spark, rows)).collect()}
    assert out == {1: False, 2: True, 3: False, 4: False, 5: True}


def test_running_max_matches_brute_force_over_many_buckets(spark):
    import random

    rnd = random.Random(3)
    data = [(i, rnd.randint(0, 1000) if rnd.random() > 0.1 else None) for i in rnd.sample(range(10_000), 600)]
    df = spark.createDataFrame(data, "k long, v long")
    got = {r.k: r._prev_max for r in running_max_before(df, "k", "v", buckets=7).collect()}
    best, want = None, {}
    for k, v in sorted(data):
        want[k] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == want


def test_consecutive_ids_have_no_gaps_under_skew(spark):
    # A third of the rows share one timestamp: the order still splits them by id.
    rows = [(i, dt.datetime(2026, 1, 1) if i % 3 == 0 else dt.datetime(2026, 1, 1) + dt.timedelta(seconds=i))
            for i in range(900)]
    df = spark.createDataFrame(rows, "id long, created_at timestamp")
    got = sorted((r.created_at, r.id, r.new_id) for r in consecutive_ids(df, ["created_at", "id"], buckets=5).collect())
    assert [g[2] for g in got] == list(range(1, 901))


def test_latest_n_widens_past_copies(spark):
    rows = [(9, "a", "x", True, T0)] * 40 + [(i, "a", "x", True, T0 - dt.timedelta(minutes=i)) for i in range(1, 20)]
    out = logins.latest_login_attempts(attempts(spark, rows), n=5).collect()
    assert [r.attempt_id for r in out] == [9, 1, 2, 3, 4]


def test_null_passes_check_rules_but_not_not_null_rules(spark):
    df = spark.createDataFrame([(1, None), (2, 0), (3, 5)], "id long, days short")
    rules_ = [Rule("days_positive", F.col("days") > 0), Rule("days_not_null", F.col("days").isNotNull(), True)]
    out = sorted((r.id, r.rule) for r in rules.constraint_violations({"t": df}, {"t": rules_}).collect())
    assert out == [(1, "days_not_null"), (2, "days_positive")]


def test_unique_keys_ignore_null_parts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, None), (1, None), (None, "a"), (None, "a")], "d long, n string")
    out = rules.unique_key_violations({"t": df}, [("t", ("d", "n"))]).collect()
    assert [(r.key_value, r.occurrences) for r in out] == [("1|a", 2)]


def test_orphans_skip_null_keys_and_repeated_parents(spark):
    parent = spark.createDataFrame([(1,), (1,)], "id long")
    child = spark.createDataFrame([(10, 1), (11, None), (12, 2)], "id long, pid long")
    out = rules.orphan_rows({"p": parent, "c": child}, [ForeignKey("c", "pid", "p")]).collect()
    assert [(r.child_id, r.missing_value) for r in out] == [(12, 2)]


def test_email_normalisation_is_idempotent_and_unicode_default(spark):
    df = spark.createDataFrame([(" \tİpek@X.COM \n",), ("ipek@x.com",)], "e string")
    once = df.select(normalize_email(F.col("e")).alias("e"))
    twice = once.select(normalize_email(F.col("e")).alias("e"))
    assert once.collect() == twice.collect()
    assert once.collect()[0].e == "i̇pek@x.com" and once.collect()[1].e == "ipek@x.com"


@pytest.mark.parametrize("text,value", [("12.50", "12.50"), ("-3", "-3.00"), ("1.5", "1.50"), ("45.000,00", None),
                                        ("n/a", None), ("", None), ("1.234", None), (None, None)])
def test_decimal_text(spark, text, value):
    got = spark.createDataFrame([(text,)], "s string").select(parse_decimal_text(F.col("s")).cast("string")).first()[0]
    assert got == value


def test_validate_amount_flags_and_fail_mode(spark):
    df = spark.createDataFrame([(1, "10.00"), (2, "0"), (3, "x"), (4, None)], "k long, s string")
    out = {r.k: (r.valid, r.rejected_value) for r in rules.validate_amount(df, "s", "k").collect()}
    assert out == {1: (True, None), 2: (False, "0"), 3: (False, "x"), 4: (True, None)}
    with pytest.raises(Exception, match="invalid amount"):
        rules.validate_amount(df, "s", "k", on_error="fail").collect()


def test_insert_literals_quote_and_keep_characters(spark):
    df = spark.createDataFrame([("O'Neil\n\tç", None, True, dt.date(2026, 1, 2))], "s string, n long, b boolean, d date")
    row = df.select(*[sql_literal(F.col(f.name), f.dataType).alias(f.name) for f in df.schema.fields]).first()
    assert row.s == "'O''Neil\n\tç'" and row.n == "NULL" and row.b == "true" and row.d == "'2026-01-02'"


def test_delete_keeps_rows_whose_predicate_is_unknown(spark):
    df = spark.createDataFrame([(1, "cancelled"), (2, None), (3, "done")], "id long, status string")
    remaining, deleted = mutate.delete_where(df, F.col("status") == "cancelled")
    assert sorted(r.id for r in remaining.collect()) == [2, 3] and [r.id for r in deleted.collect()] == [1]


def test_update_from_takes_null_and_rejects_duplicate_sources(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "id long, status string")
    src = spark.createDataFrame([(1, None)], "id long, status string")
    out = {r.id: (r.status, r.matched) for r in mutate.update_from(df, src, "id", ["status"]).collect()}
    assert out == {1: (None, True), 2: ("b", False)}
    with pytest.raises(ValueError):
        mutate.update_from(df, src.unionByName(src), "id", ["status"])


def test_cascade_leaves_no_orphans_and_restrict_reports_blockers(spark):
    p = spark.createDataFrame([(5,), (6,)], "id long")
    t = spark.createDataFrame([(50, 5), (60, 6), (70, None)], "id long, patient_id long")
    rx = spark.createDataFrame([(500, 50), (600, 60), (700, 99)], "id long, treatment_id long")
    fks = [ForeignKey("t", "patient_id", "p"), ForeignKey("rx", "treatment_id", "t", on_delete="cascade")]
    db = {"p": p, "t": t, "rx": rx}
    new, report = mutate.cascade_delete(db, fks, "p", F.col("id") == 5)
    assert {r.table_name: r.deleted_rows for r in report.collect()} == {"p": 1, "t": 1, "rx": 1}
    assert rules.orphan_rows(new, fks).filter(F.col("missing_value") != 99).count() == 0
    _, blockers = mutate.cascade_delete(db, fks, "p", F.col("id") == 5, mode="restrict")
    assert [(r.table_name, r.blocking_rows) for r in blockers.collect()] == [("t", 1)]


def test_overlapping_pairs_match_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows = []
    for i in range(300):
        s = dt.datetime(2026, 1, 1) + dt.timedelta(hours=rnd.randint(0, 24 * 40))
        rows.append((i, rnd.randint(1, 4), s, s + dt.timedelta(hours=rnd.randint(-2, 24 * 6))))
    df = spark.createDataFrame(rows, "id long, bed long, s timestamp, e timestamp")
    got = {(r.id_a, r.id_b) for r in reports.overlapping_pairs(df, "bed", "id", "s", "e").collect()}
    want = {(a[0], b[0]) for a in rows for b in rows
            if a[1] == b[1] and a[0] < b[0] and a[3] > a[2] and b[3] > b[2] and a[2] < b[3] and b[2] < a[3]}
    assert got == want


def test_weighted_draw_is_stable_and_close_to_the_odds(spark):
    df = spark.range(0, 20000)
    odds = [("free", 0.60), ("occupied", 0.34), ("maintenance", 0.06)]
    a = reports.weighted_category(df, "id", odds, seed=11)
    b = reports.weighted_category(df, "id", odds, seed=11)
    assert compare_tables({"t": (a, b)}).first()["differing_rows"] == 0
    share = {r.status: r["count"] / 20000 for r in a.groupBy("status").count().collect()}
    for label, p in odds:
        assert abs(share[label] - p) < 0.01 + 3 * (p * (1 - p) / 20000) ** 0.5


def test_pick_nth_drops_requests_without_a_pool_row(spark):
    # Requests 1..12 are s = 1..12; a three-bed pool has offsets 0..2 only, so
    # s = 1, 2, 10, 11, 12 get a bed and the others are dropped.
    req = spark.createDataFrame([(i,) for i in range(1, 13)], "id long")
    pool = spark.createDataFrame([(100,), (101,), (102,)], "id long")
    out = {r.id: r.picked for r in reports.pick_nth(req, "id", pool, "id", 10).collect()}
    assert out == {1: 101, 2: 102, 10: 100, 11: 101, 12: 102}


def test_broadcast_only_below_the_row_bound(spark):
    dim = spark.createDataFrame([(i, f"d{i}") for i in range(3)], "id long, name string")
    facts = spark.range(10).select((F.col("id") % 3).alias("id"))
    assert broadcast_if_small(dim, max_rows=2) is dim
    marked = broadcast_if_small(dim, max_rows=3)
    assert marked is not dim
    assert facts.join(marked, "id").count() == 10
