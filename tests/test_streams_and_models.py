"""Streams against their batch definitions and restarts; clusters and scores against brute force."""

import datetime as dt
import math
import os
import random
import tempfile

from pyspark.sql import functions as F

from conftest import data_dir
from tableguard.functions.checksum import compare_tables
from tableguard.operators import anomaly, graph
from tableguard.sources import catalog
from tableguard.sources.catalog import read_table, table_path
from tableguard.streaming import jobs

ATTEMPTS = "attempt_id long, username string, ip_address string, success boolean, attempted_at timestamp_ntz"


def run_dir():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_archive_restart_adds_no_duplicates(spark):
    root = data_dir("sf0.001")
    src = f"{run_dir()}/log"
    log = read_table(spark, root, "audit_log")
    half = log.filter(F.col("log_id") % 2 == 0)
    half.write.parquet(f"{src}/part=1")
    run = run_dir()
    schema = catalog.SCHEMAS["audit_log"]
    jobs.archive_log(spark, src, schema, f"{run}/archive", f"{run}/cp")
    log.write.parquet(f"{src}/part=2")  # the whole log arrives again, with every row redelivered
    jobs.archive_log(spark, src, schema, f"{run}/archive", f"{run}/cp")
    jobs.archive_log(spark, src, schema, f"{run}/archive", f"{run}/cp")  # a restart with nothing new
    archived = jobs.read_batches(spark, f"{run}/archive", schema).drop("batch_id")
    assert archived.count() == log.select("log_id").distinct().count()
    assert compare_tables({"t": (archived, log.distinct())}).first()["differing_rows"] == 0


def test_each_closed_window_is_reported_once_over_restarts(spark):
    schema = catalog.SCHEMAS["login_attempts"]
    run, start = run_dir(), dt.datetime(2026, 1, 1)
    # Made-up attempts: (hour, minute, username); one file a step, in order of arrival.
    steps = [
        [(0, 1, "ann"), (0, 2, "ann"), (0, 40, "bob"), (0, 41, "bob")],
        [(0, 29, "ann"), (0, 2, "ann"), (20, 0, "ann"), (0, 42, "bob")],  # late rows of open windows
        [(72, 0, "cy"), (72, 1, "cy"), (72, 2, "cy")],  # closes the first day
        [(0, 3, "ann"), (72, 3, "cy"), (30, 0, "bob")],  # too late for ann and bob
        [(200, 0, "dee")] * 3,
    ]
    seen, number = [], 0
    for rows in steps:
        held = [(number + k, user, "1.1.1.1", False, start + dt.timedelta(hours=h, minutes=m)) for k, (h, m, user) in enumerate(rows)]
        number += len(rows)
        spark.createDataFrame([*held, held[0]], schema).coalesce(1).write.mode("append").parquet(f"{run}/in")
        jobs.failure_alerts(spark, f"{run}/in", schema, f"{run}/alerts", f"{run}/checkpoint")  # each call is a restart
        closed = [(r.window_start, r.username, r.failures) for r in jobs.closed_windows(spark, f"{run}/alerts").collect()]
        seen.append((sorted(closed), sorted((r.username, r.failures) for r in jobs.open_windows(spark, f"{run}/checkpoint").collect())))
    day = [(start, "ann", 4), (start + dt.timedelta(minutes=30), "bob", 3)]
    cy = [(start + dt.timedelta(hours=72), "cy", 4)]
    assert seen == [([], []), ([], [("ann", 4), ("bob", 3)]), (day, [("cy", 3)]), (day, [("cy", 4)]), (day + cy, [("dee", 3)])]


def test_alerts_equal_the_batch_result_over_several_batches(spark):
    attempts = read_table(spark, data_dir("sf0.001"), "login_attempts")
    run = run_dir()
    low, high = attempts.agg(F.min("attempt_id"), F.max("attempt_id")).first()
    step = (high - low) // 3 + 1
    for at in range(low, high + 1, step):  # files arrive in the order of the log
        attempts.filter(F.col("attempt_id").between(at, at + step - 1)).coalesce(1).write.mode("append").parquet(f"{run}/in")
    jobs.failure_alerts(spark, f"{run}/in", catalog.SCHEMAS["login_attempts"], f"{run}/alerts", f"{run}/checkpoint", max_files=1)
    streamed = jobs.closed_windows(spark, f"{run}/alerts").union(jobs.open_windows(spark, f"{run}/checkpoint"))
    fails = attempts.filter((F.col("success") == F.lit(False)) & F.col("attempted_at").isNotNull()).dropDuplicates(["attempt_id"])
    batch = fails.groupBy(F.window("attempted_at", "30 minutes").alias("w"), "username", "ip_address").agg(
        F.count(F.lit(1)).alias("failures")).filter("failures >= 3").select("w.start", "w.end", "username", "ip_address", "failures")
    assert sorted(map(tuple, streamed.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)
    assert len(jobs.closed_windows(spark, f"{run}/alerts").take(1)) == 1


def test_audit_stream_replay_overwrites_its_batch(spark):
    root = data_dir("sf0.001")
    run = run_dir()
    schema = catalog.SCHEMAS["audit_log"]
    jobs.audit_ingest(spark, table_path(root, "audit_log"), schema, f"{run}/out", f"{run}/cp")
    jobs.audit_ingest(spark, table_path(root, "audit_log"), schema, f"{run}/out", f"{run}/cp")
    out = jobs.read_batches(spark, f"{run}/out/results", "log_id long, operation string, employee_id long, "
                            "email string, salary_valid boolean")
    batch = jobs.employee_changes(read_table(spark, root, "audit_log").dropDuplicates(["log_id"]))
    assert compare_tables({"t": (out.drop("batch_id"), batch)}).first()["differing_rows"] == 0


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in edges:
        find(n)
        by_value.setdefault(v, []).append(n)
    for nodes in by_value.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_clusters_match_union_find(spark):
    rnd = random.Random(9)
    rows, i = [], 0
    for _ in range(400):
        i += 1
        rows.append((i, f"user{rnd.randint(0, 120):03d}", f"10.0.0.{rnd.randint(0, 90)}", rnd.random() < 0.7,
                     dt.datetime(2026, 1, 1)))
    rows.append((i + 1, "chain_a", "c1", True, dt.datetime(2026, 1, 1)))
    rows.append((i + 2, "chain_b", "c1", True, dt.datetime(2026, 1, 1)))
    rows.append((i + 3, "chain_b", "c2", True, dt.datetime(2026, 1, 1)))
    rows.append((i + 4, "chain_c", "c2", True, dt.datetime(2026, 1, 1)))
    df = spark.createDataFrame(rows, ATTEMPTS)
    got = {r.username: (r.cluster, r.cluster_size) for r in graph.shared_address_clusters(df).collect()}
    want = {n: c for n, c in _components([(u, ip) for _, u, ip, ok, _ in rows if ok]).items() if c[1] >= 2}
    assert got == want and got["chain_c"] == ("chain_a", 3)


def test_anomaly_scores_match_brute_force(spark):
    rnd = random.Random(4)
    split = dt.datetime(2026, 6, 1)
    rows = []
    for i in range(500):
        t = split + dt.timedelta(hours=rnd.randint(-24 * 20, 24 * 5))
        rows.append((i, rnd.choice(["a", "b", "c", None]), rnd.choice(["1.1.1.1", "2.2.2.2", None]),
                     rnd.choice([True, True, False, None]), t))
    got = {r.attempt_id: r for r in anomaly.score_attempts(spark.createDataFrame(rows, ATTEMPTS), split).collect()}
    hist = [r for r in rows if r[4] < split and r[1] is not None]
    for aid, u, ip, ok, t in rows:
        if t < split or u is None:
            assert aid not in got
            continue
        mine = [r for r in hist if r[1] == u]
        hour_p = (sum(1 for r in mine if r[4].hour == t.hour) + 1) / (len(mine) + 24)
        outs = [r for r in mine if r[3] is not None]
        fail_p = (sum(1 for r in outs if r[3] is False) + 1.0) / (len(outs) + 10)
        out_p = 1.0 if ok is None else (fail_p if ok is False else 1 - fail_p)
        new_ip = ip is not None and not any(r[2] == ip for r in mine)
        want = -math.log2(hour_p) - math.log2(out_p) + (4.0 if new_ip else 0.0)
        assert got[aid].new_address == new_ip
        assert abs(got[aid].anomaly_score - want) < 1e-9


def test_detector_plan_pushes_filters_to_the_scan(spark):
    from tableguard.plans import security

    df = security.suspicious_logins_report(spark, data_dir("sf0.001"))
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert ("PushedFilters: [IsNotNull(success), IsNotNull(attempted_at), Not(EqualTo(success,true)), "
            "GreaterThanOrEqual(attempted_at,2026-06-24T00:00)]") in plan
    assert "ReadSchema: struct<attempt_id:bigint,username:string,ip_address:string,success:boolean,attempted_at" in plan


def test_no_test_data_path_in_library():
    lib = os.path.join(os.path.dirname(os.path.dirname(os.path.abspath(__file__))), "tableguard")
    for folder, _, files in os.walk(lib):
        for f in files:
            if f.endswith(".py"):
                assert "/root/testdata" not in open(os.path.join(folder, f)).read(), f


def test_failure_quantiles_within_rank_error(spark):
    from tableguard.plans import security

    root = data_dir("sf0.01")
    got = security.approx_failure_quantiles_report(spark, root).first()
    import duckdb

    values = sorted(r[0] for r in duckdb.sql(
        f"SELECT count(*) FROM (SELECT DISTINCT attempt_id, username, attempted_at FROM '{root}/login_attempts.parquet' "
        "WHERE success = false AND username IS NOT NULL AND attempted_at IS NOT NULL) "
        "GROUP BY username, CAST(attempted_at AS DATE)").fetchall())
    n = len(values)
    assert got.pairs == n
    for q, v in ((0.5, got.p50), (0.9, got.p90), (0.99, got.p99)):
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks), (q, v)


def test_not_yet_written_skips_earlier_batches_but_not_its_own(spark):
    out = f"{run_dir()}/out"
    spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string").write.parquet(f"{out}/batch_id=0")
    spark.createDataFrame([(3, "c")], "k long, v string").write.parquet(f"{out}/batch_id=1")
    rows = spark.createDataFrame([(2, "b"), (3, "c"), (4, "d")], "k long, v string")
    replayed = jobs.not_yet_written(rows, out, "k long, v string", "k", batch_id=1)
    assert sorted(r.k for r in replayed.collect()) == [3, 4]
    later = jobs.not_yet_written(rows, out, "k long, v string", "k", batch_id=2)
    assert sorted(r.k for r in later.collect()) == [4]
    first = jobs.not_yet_written(rows, f"{run_dir()}/none", "k long, v string", "k", batch_id=0)
    assert first.count() == 3
