"""Failed-login detection and login-log reports over an attempts table.

Input columns: attempt_id, username, ip_address, success, attempted_at
(timestamp_ntz).  Redelivered rows are identical copies sharing an
attempt_id; every operator collapses them before counting.  A failure is
``success = false``; a NULL success is neither failure nor success.

Scale notes: filters come first so Parquet pushes them down, copies are
collapsed by one hash distinct on the row (uniform), and grouped counts rely on
Spark's partial aggregation, so a hot user or address is pre-counted
map-side before it is shuffled.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableguard.functions.ordering import running_max_before
from tableguard.functions.text import ntz

ATTEMPT_COLUMNS = ["attempt_id", "username", "ip_address", "success", "attempted_at"]


def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per attempt_id.

    Redelivered rows are identical copies, so any projection that keeps
    attempt_id is de-duplicated by a plain ``distinct``: a hash aggregate
    on the row, cheaper than keeping the first of each attempt_id (which
    needs a sort-based aggregate over the text columns).
    """
    if "attempt_id" not in attempts.columns:
        raise ValueError("attempt_id is needed to collapse redelivered copies")
    return attempts.distinct()


def is_failure() -> Column:
    return F.col("success") == F.lit(False)


def failures(attempts: DataFrame, *cols: str) -> DataFrame:
    """Distinct failed attempts, projected to ``cols`` (plus attempt_id)."""
    keep = ["attempt_id"] + [c for c in cols if c != "attempt_id"]
    return distinct_attempts(attempts.filter(is_failure()).select(*keep))


def suspicious_logins(attempts: DataFrame, as_of: _dt.datetime, minutes: int = 30,
                      threshold: int = 3) -> DataFrame:
    """(user, address) pairs with at least ``threshold`` failures since ``as_of - minutes``.

    The bound is inclusive with no upper limit; usernames and addresses are
    grouped exactly as stored, NULL forming its own group.  Largest first.
    """
    since = ntz(as_of - _dt.timedelta(minutes=minutes))
    recent = attempts.filter(is_failure() & (F.col("attempted_at") >= since))
    fails = distinct_attempts(recent.select("attempt_id", "username", "ip_address", "attempted_at"))
    return (
        fails.groupBy("username", "ip_address")
        .agg(
            F.count(F.lit(1)).alias("attempt_count"),
            F.min("attempted_at").alias("first_attempt"),
            F.max("attempted_at").alias("last_attempt"),
        )
        .filter(F.col("attempt_count") >= threshold)
        .orderBy(F.desc("attempt_count"), "username", "ip_address")
    )


def credential_stuffing_sources(attempts: DataFrame, min_usernames: int = 10) -> DataFrame:
    """Addresses whose failures on one calendar day name many distinct usernames."""
    fails = failures(
        attempts.filter(
            F.col("ip_address").isNotNull() & F.col("username").isNotNull()
            & F.col("attempted_at").isNotNull()
        ),
        "username", "ip_address", "attempted_at",
    ).withColumn("day", F.to_date("attempted_at"))
    # Distinct (address, day, user) first: a burst against one name collapses
    # to one row before the per-address count.
    per_user = fails.groupBy("ip_address", "day", "username").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.groupBy("ip_address", "day")
        .agg(F.count(F.lit(1)).alias("distinct_usernames"), F.sum("n").alias("failures"))
        .filter(F.col("distinct_usernames") >= min_usernames)
    )


def success_after_failures(attempts: DataFrame, minutes: int = 30,
                           min_failures: int = 3) -> DataFrame:
    """Successes preceded by at least ``min_failures`` failures of the same user
    and address in ``[t - minutes, t)``.

    The window is evaluated per (user, address, time bucket of ``minutes``);
    each failure is also copied into the following bucket, so a bucket holds
    every failure a success in it can see.  This splits a hot (user, address)
    pair into time slices instead of one huge window partition.
    """
    width_us = minutes * 60 * 1_000_000
    base = distinct_attempts(
        attempts.filter(
            F.col("success").isNotNull() & F.col("username").isNotNull()
            & F.col("ip_address").isNotNull() & F.col("attempted_at").isNotNull()
        )
    ).withColumn("t_us", F.unix_micros(F.col("attempted_at").cast("timestamp")))
    b = F.floor(F.col("t_us") / F.lit(width_us))
    # A failure counts from the next microsecond until the window has passed: one event adds it and
    # one takes it back, so a single running sum serves every success, however many failures precede.
    # Failures go to their own bucket and the next, successes to their own.
    def event(bucket: Column, at: Column, change: int) -> Column:
        return F.struct(bucket.alias("bucket"), at.alias("at"), F.lit(change).alias("change"))

    t = F.col("t_us")
    failed = F.array(*(event(k, at, change) for k in (b, b + 1) for at, change in ((t + 1, 1), (t + width_us + 1, -1))))
    both = base.withColumn("event", F.explode(F.when(F.col("success"), F.array(event(b, t, 0))).otherwise(failed)))
    w = (
        Window.partitionBy("username", "ip_address", "event.bucket")
        .orderBy("event.at")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    counted = both.withColumn("failures_before", F.sum("event.change").over(w))
    return (
        counted.filter(F.col("success") & (F.col("failures_before") >= min_failures))
        .select("attempt_id", "username", "ip_address", "attempted_at",
                F.col("failures_before").cast("long").alias("failures_before"))
    )


def top_targeted_accounts(attempts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` usernames with most failures, with distinct source addresses."""
    fails = failures(attempts.filter(F.col("username").isNotNull()), "username", "ip_address")
    per_ip = fails.groupBy("username", "ip_address").agg(F.count(F.lit(1)).alias("n"))
    per_user = per_ip.groupBy("username").agg(
        F.sum("n").alias("failures"), F.count("ip_address").alias("distinct_ips")
    )
    top = per_user.orderBy(F.desc("failures"), F.asc("username")).limit(k)
    # The window runs over at most k rows after the limit.
    rank = F.row_number().over(Window.orderBy(F.desc("failures"), F.asc("username")))
    return top.select(rank.cast("int").alias("rank"), "username", "failures", "distinct_ips")


def approx_distinct_ips_per_account(attempts: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct source addresses per username, as an estimate column.

    By default the count is exact, from distinct (username, address) pairs
    counted per username: two hash aggregations whose state is one row per
    pair, cheaper than a HyperLogLog++ sketch accurate enough for a tight
    per-user bound (1% standard error needs 16k registers per username).
    Pass ``rsd`` to use the sketch instead (one aggregation, fixed memory
    per username, relative standard error ``rsd``).
    """
    named = attempts.filter(F.col("username").isNotNull())
    if rsd is not None:
        return named.groupBy("username").agg(
            F.approx_count_distinct("ip_address", rsd).cast("double").alias("distinct_ips_estimate"))
    pairs = named.groupBy("username", "ip_address").agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("username").agg(F.count("ip_address").cast("double").alias("distinct_ips_estimate"))


def approx_failure_quantiles(attempts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90, p99 of daily failures per username (rank error 1/accuracy)."""
    fails = failures(
        attempts.filter(F.col("username").isNotNull() & F.col("attempted_at").isNotNull()),
        "username", "attempted_at",
    )
    daily = fails.groupBy("username", F.to_date("attempted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return daily.agg(F.count(F.lit(1)).alias("pairs"), q.alias("q")).select(
        "pairs",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def top_failing_ips(attempts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` source addresses with most failures.

    Counts are exact (an estimate with zero overestimate): partial aggregation
    keeps one counter per address and task, and the final top-k keeps only
    ``k`` rows per task, so memory stays bounded by the number of addresses
    per partition rather than the number of failures.
    """
    fails = failures(attempts.filter(F.col("ip_address").isNotNull()), "ip_address")
    counts = fails.groupBy("ip_address").agg(F.count(F.lit(1)).alias("failures_estimate"))
    return counts.orderBy(F.desc("failures_estimate"), "ip_address").limit(k)


def failed_logins_hourly_by_ip(attempts: DataFrame) -> DataFrame:
    """Failures per (address, hour) with the number of distinct usernames tried."""
    fails = failures(attempts.filter(F.col("attempted_at").isNotNull()),
                     "username", "ip_address", "attempted_at")
    fails = fails.withColumn("hour", F.date_trunc("hour", "attempted_at").cast("timestamp_ntz"))
    per_user = fails.groupBy("ip_address", "hour", "username").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("ip_address", "hour").agg(
        F.sum("n").alias("failures"), F.count("username").alias("distinct_usernames")
    )


def sliding_window_failures(attempts: DataFrame, window_minutes: int = 10,
                            slide_minutes: int = 5, threshold: int = 5) -> DataFrame:
    """Failures per (user, address) in sliding, epoch-aligned windows."""
    fails = failures(attempts.filter(F.col("attempted_at").isNotNull()),
                     "username", "ip_address", "attempted_at")
    win = F.window("attempted_at", f"{window_minutes} minutes", f"{slide_minutes} minutes")
    return (
        fails.groupBy(win.alias("w"), "username", "ip_address")
        .agg(F.count(F.lit(1)).alias("failures"))
        .filter(F.col("failures") >= threshold)
        .select(F.col("w.start").alias("window_start"), "username", "ip_address", "failures")
    )


def flag_late_rows(attempts: DataFrame) -> DataFrame:
    """Distinct attempts with ``is_late``: attempted_at earlier than the latest
    attempted_at of any smaller attempt_id (arrival order)."""
    rows = distinct_attempts(attempts)
    # Split points and per-bucket maxima come from the raw rows: copies share
    # their values, so neither needs the de-duplicated table.
    prev = running_max_before(rows, order_col="attempt_id", value_col="attempted_at",
                              sample=attempts.select("attempt_id"),
                              summary=attempts.select("attempt_id", "attempted_at"))
    return prev.select(
        *ATTEMPT_COLUMNS,
        F.coalesce(F.col("attempted_at") < F.col("_prev_max"), F.lit(False)).alias("is_late"),
    )


def latest_n(df: DataFrame, order: list[Column], n: int, key: str) -> DataFrame:
    """The first ``n`` distinct rows (copies share ``key``) in ``order``.

    A top-k over the raw rows is cheap (each task keeps k rows); copies are
    adjacent in a total order, so widening k until it holds n distinct keys
    gives the exact answer without deduplicating the whole table.
    """
    k = n
    total = None
    while True:
        top = df.orderBy(*order).limit(k)
        distinct = top.select(key).distinct().count()
        if distinct >= n:
            break
        if total is None:
            total = df.count()
        if k >= total:
            break
        k *= 4
    return df.orderBy(*order).limit(k).dropDuplicates([key]).orderBy(*order).limit(n)


def latest_login_attempts(attempts: DataFrame, n: int = 15) -> DataFrame:
    """Newest attempts: time descending with NULL first, then attempt_id descending."""
    order = [F.desc_nulls_first("attempted_at"), F.desc("attempt_id")]
    return latest_n(attempts.select(*ATTEMPT_COLUMNS), order, n, "attempt_id")


def daily_security_summary(attempts: DataFrame, audit_log: DataFrame) -> DataFrame:
    """Per calendar day: attempts, failures, successes, distinct users, audited writes."""
    a = distinct_attempts(attempts.filter(F.col("attempted_at").isNotNull())).withColumn(
        "day", F.to_date("attempted_at")
    )
    per_user = a.groupBy("day", "username").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_failure()).alias("f"),
        F.count_if(F.col("success") == F.lit(True)).alias("s"),
    )
    logins = per_user.groupBy("day").agg(
        F.sum("n").alias("attempts"), F.sum("f").alias("failures"),
        F.sum("s").alias("successes"), F.count("username").alias("distinct_users"),
    )
    audits = (
        audit_log.filter(F.col("changed_at").isNotNull())
        .select("log_id", "operation", "changed_at")
        .distinct()
        .groupBy(F.to_date("changed_at").alias("day"))
        .agg(
            F.count_if(F.col("operation") == "INSERT").alias("audit_inserts"),
            F.count_if(F.col("operation") == "UPDATE").alias("audit_updates"),
            F.count_if(F.col("operation") == "DELETE").alias("audit_deletes"),
        )
    )
    out = logins.join(audits, "day", "full_outer")
    counts = ["attempts", "failures", "successes", "distinct_users", "audit_inserts",
              "audit_updates", "audit_deletes"]
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts])
