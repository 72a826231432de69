"""Which backups to restore, in order, to reach a moment."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.functions.text import utc
from tableguard.session import ensure_checkpoint_dir


def ancestor_links(runs: DataFrame) -> list[DataFrame]:
    """Links (run_id, up) from usable runs to the run 1, 2, 4, ... steps below them; ``up`` is NULL past a full run.

    Runs whose chain breaks drop out as their links reach the gap, so the
    last frame holds the restorable runs only. Each round doubles the reach;
    links left when the reach exceeds the number of runs go in circles.
    """
    ensure_checkpoint_dir(runs.sparkSession)
    usable = runs.filter(F.col("status") == "ok")
    full = F.col("kind") == "full"
    base = usable.select(F.col("run_id").alias("base_run_id"), F.col("database_name").alias("_base_of"))
    links = usable.filter(F.coalesce(full, F.lit(False)) | F.col("base_run_id").isNotNull()).join(base, "base_run_id", "left").filter(
        F.coalesce(full, F.lit(False)) | F.col("_base_of").eqNullSafe(F.col("database_name")) & F.col("_base_of").isNotNull())
    levels = [links.select("run_id", F.when(full, F.lit(None)).otherwise(F.col("base_run_id")).cast("long").alias("up")).checkpoint()]
    reach, most = 1, levels[0].count()
    while reach <= most and not levels[-1].filter(F.col("up").isNotNull()).isEmpty():
        last = levels[-1]
        below = last.select(F.col("run_id").alias("up"), F.col("up").alias("_next"), F.lit(True).alias("_there"))
        levels.append(last.join(below, "up", "left").filter(F.col("up").isNull() | F.col("_there")).select(
            "run_id", F.col("_next").alias("up")).checkpoint())
        reach *= 2
    return levels[:-1] + [levels[-1].filter(F.col("up").isNull())]


def recovery_chains(runs: DataFrame, target: _dt.datetime) -> DataFrame:
    """Per database, the runs to restore in order to get closest to ``target`` without passing it.

    ``runs``: run_id, database_name, kind, base_run_id, taken_at, status. A
    database that can't be restored to any moment by then gets step 0.
    """
    runs = runs.select("run_id", "database_name", "kind", "base_run_id", "taken_at", "status").distinct()
    *links, restorable = ancestor_links(runs)
    in_time = F.col("_restorable") & (F.col("taken_at") <= utc(target))
    chosen = runs.join(restorable.select("run_id", F.lit(True).alias("_restorable")), "run_id", "left").groupBy("database_name").agg(
        F.max(F.when(in_time, F.struct("taken_at", "run_id")))["run_id"].alias("run_id"))
    chain = chosen.withColumn("_distance", F.lit(0)).checkpoint()
    for level, link in enumerate(links):
        below = chain.join(link.filter(F.col("up").isNotNull()), "run_id").select(
            "database_name", F.col("up").alias("run_id"), (F.col("_distance") + 2 ** level).alias("_distance"))
        chain = chain.unionByName(below).checkpoint()
    order = Window.partitionBy("database_name").orderBy(F.col("_distance").desc())
    step = F.when(F.col("run_id").isNull(), F.lit(0)).otherwise(F.row_number().over(order))
    return chain.withColumn("step", step).join(runs.select("run_id", "kind", "taken_at"), "run_id", "left").select(
        "database_name", "step", "run_id", "kind", "taken_at")


def chain_lengths(runs: DataFrame) -> DataFrame:
    """(run_id, length) of every restorable run: how many runs restoring it takes, itself and the full run included.

    Each run goes down its chain in jumps of falling powers of two, so a chain of any length takes few joins.
    """
    *links, restorable = ancestor_links(runs)
    walked = restorable.select("run_id", F.col("run_id").alias("at"), F.lit(1).alias("length"))
    for level in reversed(range(len(links))):
        jump = links[level].filter(F.col("up").isNotNull()).select(F.col("run_id").alias("at"), "up")
        walked = walked.join(jump, "at", "left").select(
            "run_id", F.coalesce("up", "at").alias("at"), (F.col("length") + F.when(F.col("up").isNotNull(), 2**level).otherwise(0)).alias("length"))
    return walked.select("run_id", "length")


def backup_exposure(runs: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Per database: the longest time between two restorable runs, or since the last one, and the longest restore chain.

    Work done in that time would have been lost in a disaster at its end. Failed runs and runs whose chain is broken
    don't shorten it. A database without a restorable run by ``as_of`` gets 0 runs and NULL.
    """
    runs = runs.select("run_id", "database_name", "kind", "base_run_id", "taken_at", "status").distinct()
    usable = runs.select("run_id", "database_name", "taken_at").filter(F.col("taken_at") <= utc(as_of)).join(chain_lengths(runs), "run_id")
    following = F.lead("taken_at").over(Window.partitionBy("database_name").orderBy("taken_at", "run_id"))
    gaps = usable.withColumn("gap_end", F.coalesce(following, utc(as_of)))
    length = F.unix_micros("gap_end") - F.unix_micros("taken_at")
    longest = F.max(F.struct(length.alias("gap"), (-F.unix_micros("taken_at")).alias("earlier"), F.col("taken_at").alias("gap_start"), "gap_end"))
    found = gaps.groupBy("database_name").agg(
        F.count(F.lit(1)).alias("restorable_runs"), F.max("taken_at").alias("last_restorable_at"), longest.alias("gap"),
        F.max("length").cast("int").alias("longest_chain"))
    return runs.select("database_name").distinct().join(found, "database_name", "left").select(
        "database_name", F.coalesce("restorable_runs", F.lit(0)).alias("restorable_runs"), "last_restorable_at", "gap.gap_start", "gap.gap_end", "longest_chain")
