"""Per-account login profiles and anomaly scores for new attempts.

A profile is learned from history (attempts before ``split``): how often the
account logs in at each hour of the day, which addresses it uses, and its
failure rate.  Each later attempt is scored by how surprising it is under
its account's profile, in bits:

* ``hour_score``: -log2 of the smoothed share of the account's history at
  that hour (Laplace smoothing with ``alpha`` per hour);
* ``new_address``: the (account, address) pair never occurred in history;
* ``outcome_score``: -log2 of the smoothed probability of the outcome
  (failure or success) under the account's failure rate (Beta prior);
* ``anomaly_score`` = hour_score + outcome_score + ``address_weight`` if new.

Accounts without history get the uniform hour score and the prior failure
rate.  All of it is grouped counts and equi-joins; a hot account is
pre-counted map-side before its shuffle.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.text import ntz


def _log2(c: Column) -> Column:
    return F.log(2.0, c)


def login_profiles(history: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(hour counts per account, known (account, address) pairs, outcome counts per account)."""
    h = history.filter(F.col("username").isNotNull() & F.col("attempted_at").isNotNull())
    hours = h.groupBy("username", F.hour("attempted_at").alias("hour")).agg(F.count(F.lit(1)).alias("n_hour"))
    known = h.filter(F.col("ip_address").isNotNull()).select("username", "ip_address").distinct()
    outcomes = h.filter(F.col("success").isNotNull()).groupBy("username").agg(
        F.count(F.lit(1)).alias("n_outcomes"), F.count_if(~F.col("success")).alias("n_failures"))
    return hours, known, outcomes


def score_attempts(attempts: DataFrame, split: _dt.datetime, alpha: float = 1.0, prior_fail: float = 0.1,
                   prior_weight: float = 10.0, address_weight: float = 4.0) -> DataFrame:
    """Score every distinct attempt at or after ``split`` against profiles learned before it."""
    rows = attempts.distinct()
    history = rows.filter(F.col("attempted_at") < ntz(split))
    new = rows.filter((F.col("attempted_at") >= ntz(split)) & F.col("username").isNotNull())
    hours, known, outcomes = login_profiles(history)
    totals = hours.groupBy("username").agg(F.sum("n_hour").alias("n_total"))
    scored = (
        new.withColumn("hour", F.hour("attempted_at"))
        .join(hours, ["username", "hour"], "left")
        .join(totals, "username", "left")
        .join(known.withColumn("_known", F.lit(True)), ["username", "ip_address"], "left")
        .join(outcomes, "username", "left")
    )
    n_hour = F.coalesce(F.col("n_hour"), F.lit(0))
    n_total = F.coalesce(F.col("n_total"), F.lit(0))
    hour_p = (n_hour + F.lit(alpha)) / (n_total + F.lit(24 * alpha))
    fail_p = ((F.coalesce(F.col("n_failures"), F.lit(0)) + F.lit(prior_fail * prior_weight))
              / (F.coalesce(F.col("n_outcomes"), F.lit(0)) + F.lit(prior_weight)))
    outcome_p = F.when(F.col("success").isNull(), F.lit(1.0)).when(~F.col("success"), fail_p).otherwise(1 - fail_p)
    new_address = F.col("ip_address").isNotNull() & F.col("_known").isNull()
    hour_score = -_log2(hour_p)
    outcome_score = -_log2(outcome_p)
    return scored.select(
        "attempt_id", "username", "ip_address", "success", "attempted_at",
        hour_score.alias("hour_score"), new_address.alias("new_address"), outcome_score.alias("outcome_score"),
        (hour_score + outcome_score + F.when(new_address, F.lit(address_weight)).otherwise(F.lit(0.0))).alias(
            "anomaly_score"),
    )


def uniform_hour_score() -> float:
    """Hour score of an account with no history (every hour equally likely)."""
    return math.log2(24)
