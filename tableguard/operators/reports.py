"""Hospital views, counts, paging and seed-data generators."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.functions.ordering import consecutive_ids
from tableguard.functions.sizing import broadcast_if_small
from tableguard.functions.text import full_name, mask_preview, strip_white_space, utc


def active_stays(stays: DataFrame, patients: DataFrame, doctors: DataFrame, beds: DataFrame,
                 departments: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Open stays with names, the department reached through the bed, and elapsed time."""
    open_stays = stays.filter(F.col("discharged_at").isNull()).select(
        F.col("id").alias("stay_id"), "patient_id", "doctor_id", "bed_id", "admitted_at"
    )
    p = patients.select(F.col("id").alias("patient_id"), full_name("first_name", "last_name").alias("patient"))
    d = doctors.select(F.col("id").alias("doctor_id"), full_name("first_name", "last_name").alias("doctor"))
    b = beds.select(F.col("id").alias("bed_id"), F.col("department_id"), F.col("number").alias("bed"))
    dep = broadcast_if_small(departments.select(F.col("id").alias("department_id"),
                                                F.col("name").alias("department")))
    joined = open_stays.join(p, "patient_id").join(d, "doctor_id").join(b, "bed_id").join(dep, "department_id")
    elapsed = F.floor((F.unix_micros(utc(as_of)) - F.unix_micros("admitted_at")) / F.lit(1_000_000))
    return joined.select("stay_id", "patient", "doctor", "department", "bed",
                         elapsed.cast("long").alias("elapsed_seconds"))


def day_schedule(appointments: DataFrame, patients: DataFrame, doctors: DataFrame,
                 day: _dt.date) -> DataFrame:
    """One UTC day's appointments in time order, any status, with names and specialty."""
    start = _dt.datetime(day.year, day.month, day.day)
    end = start + _dt.timedelta(days=1)
    a = appointments.filter((F.col("scheduled_at") >= utc(start)) & (F.col("scheduled_at") < utc(end)))
    p = patients.select(F.col("id").alias("patient_id"), full_name("first_name", "last_name").alias("patient"))
    d = doctors.select(F.col("id").alias("doctor_id"), full_name("first_name", "last_name").alias("doctor"),
                       "specialty")
    return (
        a.join(p, "patient_id").join(d, "doctor_id")
        .select("id", "patient", "doctor", "specialty", "scheduled_at", "status")
        .orderBy("scheduled_at", "id")
    )


def count_where(df: DataFrame, conditions: dict[str, Column]) -> DataFrame:
    """One row of counts, one per named condition, from a single scan."""
    return df.agg(*[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in conditions.items()])


def status_counts(appointments: DataFrame, statuses: list[str]) -> DataFrame:
    """Counts per listed status, off-list statuses and missing statuses."""
    s = F.col("status")
    conds = {v: s == v for v in statuses}
    conds["off_list"] = s.isNotNull() & ~s.isin(statuses)
    conds["missing"] = s.isNull()
    return count_where(appointments, conds)


def table_counts(db: dict[str, DataFrame]) -> DataFrame:
    """One (table_name, row_count) row per table; 0 for an empty table."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n, df in db.items()]
    return reduce(DataFrame.unionByName, parts)


def ranked(df: DataFrame, order_cols: list[str], rank_col: str, start: int = 1) -> DataFrame:
    """Consecutive positions ``start, start+1, ...`` in ``order_cols`` order."""
    return consecutive_ids(df, order_cols, rank_col, start)


def seed_appointments(spark: SparkSession, patients: DataFrame, doctors: DataFrame,
                      as_of: _dt.datetime, n: int | None = None) -> DataFrame:
    """Seed appointments from a number series with cyclic patient and doctor picks.

    Row s takes the (1 + s % P)-th patient and (1 + s % D)-th doctor by id, is
    scheduled ``s % 90`` days before ``as_of`` plus ``s % 8`` hours, and gets
    a status by ``s % 6`` (0 pending, 1-3 done, 4 cancelled, 5 no_show).
    """
    p = ranked(patients.select("id"), ["id"], "k").select(F.col("k").alias("pk"), F.col("id").alias("patient_id"))
    d = ranked(doctors.select("id"), ["id"], "k").select(F.col("k").alias("dk"), F.col("id").alias("doctor_id"))
    big_p, big_d = patients.count(), doctors.count()
    rows = n if n is not None else big_p
    if rows == 0 or big_p == 0 or big_d == 0:
        return spark.createDataFrame([], "s long, patient_id long, doctor_id long, scheduled_at timestamp, status string")
    s = spark.range(1, rows + 1).withColumnRenamed("id", "s")
    s = s.withColumn("pk", F.lit(1) + F.col("s") % big_p).withColumn("dk", F.lit(1) + F.col("s") % big_d)
    status = (
        F.when(F.col("s") % 6 == 0, "pending").when(F.col("s") % 6 <= 3, "done")
        .when(F.col("s") % 6 == 4, "cancelled").otherwise("no_show")
    )
    sched = (utc(as_of) - F.make_dt_interval(days=(F.col("s") % 90).cast("int"))
             + F.make_dt_interval(hours=(F.col("s") % 8).cast("int")))
    return (
        s.join(p, "pk").join(d, "dk")
        .select("s", "patient_id", "doctor_id", sched.alias("scheduled_at"), status.alias("status"))
    )


def uniform_from_key(key: Column, seed: int) -> Column:
    """A uniform value in [0, 1) from a hash of the key and seed; stable across retries."""
    h = F.xxhash64(key, F.lit(seed))
    return (F.pmod(h, F.lit(1 << 53))).cast("double") / float(1 << 53)


def weighted_category(df: DataFrame, key: str, weights: list[tuple[str, float]], seed: int,
                      out_col: str = "status") -> DataFrame:
    """Give each row a category with fixed odds, drawn once from its key and seed."""
    u = uniform_from_key(F.col(key), seed)
    expr = None
    acc = 0.0
    for i, (label, w) in enumerate(weights):
        acc += w
        cond = u < acc if i < len(weights) - 1 else F.lit(True)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return df.select(F.col(key), expr.alias(out_col))


def expand_slots(departments: DataFrame, n: int) -> DataFrame:
    """``n`` labelled slots per department: first three letters, dash, two digits."""
    prefix = F.upper(F.substring(strip_white_space(F.col("name")), 1, 3))
    slots = departments.select(F.col("id").alias("department_id"), prefix.alias("_prefix"),
                               F.explode(F.sequence(F.lit(1), F.lit(n))).alias("slot"))
    return slots.select(
        "department_id", F.col("slot").cast("int").alias("slot"),
        F.concat(F.col("_prefix"), F.lit("-"), F.lpad(F.col("slot").cast("string"), 2, "0")).alias("number"),
    )


def pick_nth(requests: DataFrame, request_key: str, pool: DataFrame, pool_key: str,
             modulo: int) -> DataFrame:
    """Request s (1-based, in key order) takes the pool row at zero-based offset s % modulo.

    Only the first ``modulo`` pool rows can ever be picked, so the pool is
    cut to them with a top-k and broadcast (at most ``modulo`` rows).
    Requests without such a pool row are dropped; pool rows may repeat.
    """
    top = pool.select(pool_key).orderBy(pool_key).limit(modulo)
    offs = top.select(F.col(pool_key).alias("picked"),
                      (F.row_number().over(Window.orderBy(pool_key)) - 1).alias("_off"))
    numbered = ranked(requests.select(request_key), [request_key], "_s")
    return numbered.withColumn("_off", F.col("_s") % modulo).join(F.broadcast(offs), "_off").select(
        request_key, "picked"
    )


def union_branches(df: DataFrame, branches: list[tuple[str, Column, list[Column]]]) -> DataFrame:
    """UNION ALL of filtered projections: (branch name, filter, projected columns)."""
    parts = [df.filter(cond).select(*cols, F.lit(name).alias("branch")) for name, cond, cols in branches]
    return reduce(DataFrame.unionByName, parts)


def ordered_page(df: DataFrame, order: list[Column], offset: int, limit: int) -> DataFrame:
    """Rows at zero-based positions offset .. offset+limit-1 of ``order``."""
    return df.orderBy(*order).offset(offset).limit(limit)


def masked(df: DataFrame, key: str, col: str, width: int) -> DataFrame:
    return df.select(F.col(key), mask_preview(F.col(col), width).alias("preview"))


def overlapping_pairs(df: DataFrame, group: str, key: str, start: str, end: str,
                      bucket_seconds: int = 86_400) -> DataFrame:
    """Pairs of rows of one group whose half-open intervals [start, end) overlap.

    Each interval is copied into every time bucket it touches, and pairs are
    joined on (group, bucket), so a busy group is split by time instead of
    pairing all of its rows.  A pair is kept only in the bucket holding its
    overlap start, so it is reported once.
    """
    w = bucket_seconds * 1_000_000
    iv = df.filter(F.col(end) > F.col(start)).select(
        F.col(group), F.col(key), F.col(start).alias("s"), F.col(end).alias("e"),
        F.unix_micros(start).alias("su"), F.unix_micros(end).alias("eu"),
    )
    iv = iv.withColumn(
        "bucket",
        F.explode(F.sequence(F.floor(F.col("su") / w), F.floor((F.col("eu") - 1) / w))),
    )
    a = iv.select(*[F.col(c).alias(f"a_{c}") for c in iv.columns])
    b = iv.select(*[F.col(c).alias(f"b_{c}") for c in iv.columns])
    cond = (
        (F.col(f"a_{group}") == F.col(f"b_{group}")) & (F.col("a_bucket") == F.col("b_bucket"))
        & (F.col(f"a_{key}") < F.col(f"b_{key}"))
        & (F.col("a_s") < F.col("b_e")) & (F.col("b_s") < F.col("a_e"))
    )
    pairs = a.join(b, cond).withColumn("ov_start_us", F.greatest("a_su", "b_su"))
    pairs = pairs.filter(F.floor(F.col("ov_start_us") / w) == F.col("a_bucket"))
    return pairs.select(
        F.col(f"a_{group}").alias(group),
        F.col(f"a_{key}").alias(f"{key}_a"), F.col(f"b_{key}").alias(f"{key}_b"),
        F.greatest("a_s", "b_s").alias("overlap_start"), F.least("a_e", "b_e").alias("overlap_end"),
    )
