"""Grants, request authorisation and row policies.

These jobs produce filtered or labelled datasets; they are not a security
boundary against anyone who can read the underlying files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WRITE_ACTIONS = ["INSERT", "UPDATE", "DELETE"]
ALL_ACTIONS = ["SELECT", "INSERT", "UPDATE", "DELETE", "TRUNCATE", "REFERENCES", "TRIGGER"]


@dataclass(frozen=True)
class Grant:
    """GRANT (or REVOKE, when ``revoke``) ``actions`` ON ``objects`` TO ``grantee``.

    ``objects`` may be ``"ALL TABLES"``; ``actions`` may be ``"ALL"``.  Later
    statements override earlier ones for the same (grantee, object, action).
    """

    grantee: str
    objects: tuple[str, ...] | str
    actions: tuple[str, ...] | str
    revoke: bool = False


def expand_grants(spark: SparkSession, grants: list[Grant], tables: list[str]) -> DataFrame:
    """One row per (grantee, object, action) with the final decision.

    Wildcards are expanded at grant time against ``tables`` (so ALL TABLES
    covers only tables that exist).  The result is bounded by grantees x
    tables x actions, a catalog-sized table that is safe to broadcast.
    """
    rows = []
    for seq, g in enumerate(grants):
        objs = tables if g.objects == "ALL TABLES" else list(g.objects)
        acts = ALL_ACTIONS if g.actions == "ALL" else list(g.actions)
        for o in objs:
            for a in acts:
                rows.append((g.grantee, o, a, not g.revoke, seq))
    schema = "grantee string, object string, action string, allowed boolean, seq int"
    df = spark.createDataFrame(rows, schema)
    return df.groupBy("grantee", "object", "action").agg(
        F.max_by("allowed", "seq").alias("allowed")
    )


def authorize(requests: DataFrame, grants: DataFrame, actor: str, obj: str, action: str) -> DataFrame:
    """Label each request ``allowed`` or ``denied`` (default deny, exact names)."""
    g = F.broadcast(grants.filter("allowed").select(
        F.col("grantee").alias("_g"), F.col("object").alias("_o"), F.col("action").alias("_a"),
        F.lit(True).alias("_ok")))
    cond = (F.col(actor) == F.col("_g")) & (F.col(obj) == F.col("_o")) & (F.col(action) == F.col("_a"))
    joined = requests.join(g, cond, "left")
    return joined.withColumn(
        "decision", F.when(F.col("_ok"), F.lit("allowed")).otherwise(F.lit("denied"))
    ).drop("_g", "_o", "_a", "_ok")


@dataclass(frozen=True)
class RowPolicy:
    """Roles in ``roles`` may read rows where ``using`` holds.

    ``using`` receives the session settings and returns a predicate; a
    missing setting should give a predicate that is never true.
    """

    name: str
    roles: tuple[str, ...]
    using: object  # Callable[[dict], Column]


def policy_predicate(policies: list[RowPolicy], role: str, settings: dict) -> Column:
    """OR of the policies that apply to ``role``; no policy means no rows."""
    preds = [p.using(settings) for p in policies if role in p.roles]
    if not preds:
        return F.lit(False)
    out = preds[0]
    for p in preds[1:]:
        out = out | p
    return F.coalesce(out, F.lit(False))


def row_policy_filter(df: DataFrame, policies: list[RowPolicy], role: str, settings: dict) -> DataFrame:
    """Rows ``role`` may read under ``policies`` given the session ``settings``."""
    return df.filter(policy_predicate(policies, role, settings))


def check_incoming(df: DataFrame, policies: list[RowPolicy], role: str, settings: dict) -> tuple[DataFrame, DataFrame]:
    """WITH CHECK: (rows ``role`` may write, rows it may not)."""
    ok = policy_predicate(policies, role, settings)
    return df.filter(ok), df.filter(~ok)


def public_view(df: DataFrame, allowed: list[str]) -> DataFrame:
    """Allow-list projection: only ``allowed`` columns, in that order."""
    missing = [c for c in allowed if c not in df.columns]
    if missing:
        raise ValueError(f"allowed columns not in table: {missing}")
    return df.select(*allowed)


def equals_setting(col: str, setting: str):
    """Policy body: ``col`` equals the session setting exactly; unset means no rows."""

    def using(settings: dict) -> Column:
        value = settings.get(setting)
        if value is None:
            return F.lit(False)
        return F.col(col) == F.lit(value)

    return using


def everything(settings: dict) -> Column:
    return F.lit(True)



def privilege_matrix(grants: DataFrame) -> DataFrame:
    """Sorted, comma-separated privileges per (grantee, object)."""
    return grants.filter("allowed").groupBy("grantee", "object").agg(
        F.array_join(F.sort_array(F.collect_set("action")), ", ").alias("privileges"))


def privilege_usage(requests: DataFrame, grants: DataFrame, actor: str, obj: str, action: str) -> DataFrame:
    """Per (actor, object) seen in the requests: granted privileges and the actions used.

    The grant matrix is catalog-sized (grantees x tables x actions), so it is
    broadcast; the requests are reduced to distinct (actor, object, action)
    before anything is joined.
    """
    used = requests.select(F.col(actor).alias("grantee"), F.col(obj).alias("object"), F.col(action).alias("action")) \
        .distinct().groupBy("grantee", "object").agg(
            F.array_join(F.sort_array(F.collect_set("action")), ", ").alias("used_actions"))
    matrix = F.broadcast(privilege_matrix(grants))
    out = used.join(matrix, ["grantee", "object"], "left")
    return out.select(F.col("grantee").alias("actor"), F.col("object").alias("table_name"),
                      F.coalesce(F.col("privileges"), F.lit("")).alias("granted_privileges"), "used_actions")
