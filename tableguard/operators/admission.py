"""Rows admitted one after another under several unique keys, decided for the whole batch at once.

An insert sees only the rows that were let in before it, so whether a row gets in can hang on a long chain of
rivals. In each round every undecided row that comes first under all of its keys is let in, and its rivals
are turned away; the rest goes on. Few rows are left after few rounds, and one task ends with those.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.session import ensure_checkpoint_dir

LAST_ROWS = 100_000


def _one_by_one(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = sorted((row for batch in batches for row in zip(batch["turn"].to_pylist(), batch["claims"].to_pylist(), strict=True)))
    taken, admitted = set(), []
    for turn, claims in rows:
        if taken.isdisjoint(claims):
            taken.update(claims)
            admitted.append(turn)
    yield pa.record_batch({"turn": pa.array(admitted, pa.int64())})


def admitted_in_order(rows: DataFrame, order: str, keys: list[str], last_rows: int = LAST_ROWS) -> DataFrame:
    """The ``order`` values (unique longs) of the rows that get in when no two may share a value of any key.

    NULL never collides. Rows meet through partial minimums per value, so a value that many rows share costs
    no more than others. At most ``last_rows`` undecided rows are settled in a single task.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    claims = F.array_compact(F.array(*(F.concat(F.lit(f"{k}:"), F.col(c).cast("string")) for k, c in enumerate(keys))))
    left = rows.select(F.col(order).cast("long").alias("turn"), claims.alias("claims")).checkpoint()
    admitted = [left.filter(F.size("claims") == 0).select("turn")]
    left = left.filter(F.size("claims") > 0)
    while left.count() > last_rows:
        each = left.select("turn", F.size("claims").alias("needed"), F.explode("claims").alias("claim"))
        first = each.groupBy("claim").agg(F.min(F.struct("turn", "needed")).alias("first"))
        winners = first.groupBy("first.turn", "first.needed").agg(F.collect_list("claim").alias("taken")).filter(
            F.size("taken") == F.col("needed")).checkpoint()
        admitted.append(winners.select("turn"))
        decided = each.join(winners.select(F.explode("taken").alias("claim")), "claim", "left_semi").select("turn").distinct()
        left = left.join(decided, "turn", "left_anti").checkpoint()
    admitted.append(left.repartition(1).mapInArrow(_one_by_one, "turn long"))
    return reduce(DataFrame.unionByName, admitted).withColumnRenamed("turn", order)
