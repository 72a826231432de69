"""Exact top-k search by inner product: a kNN join over Voronoi cells.

Adding the coordinate sqrt(M^2 - |x|^2) to each data vector (M the greatest length) and 0 to each
query makes the largest inner product the smallest distance. Queries and data are grouped by
their nearest pivot. A query's distance to its pivot, the pivots' distances and the k smallest
distances inside each cell bound how far a cell's k-th neighbour can be; the triangle inequality
then tells which blocks of data a cell of queries needs, and only those are sent to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm.frames import mapped, stored, table
from tableguard.llm.vectors import BLOCK_ROWS, blocked, matrix, searched, usable

PIVOTS = 16


def _lifted(x: np.ndarray, longest: float) -> np.ndarray:
    return np.column_stack([x, np.sqrt(np.maximum(longest - (x * x).sum(1), 0))])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0))


def celled(rows: DataFrame, pivots: np.ndarray, longest: float | None) -> DataFrame:
    """Add cell (the nearest pivot) and away (the distance to it); ``longest`` is given for data, not for queries."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        x = matrix(batch["x"])
        far = _distances(np.column_stack([x, np.zeros(len(x))]) if longest is None else _lifted(x, longest), pivots)
        cell = far.argmin(1)
        return batch.append_column("cell", pa.array(cell)).append_column("away", pa.array(far[np.arange(len(x)), cell]))

    return mapped(rows, work, "vec_id long, x array<double>, cell long, away double")


def nearest_exact(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k largest inner products with rows other than its own.

    Both inputs are (vec_id, x) with arrays of one length. Ties go to the smaller vec_id; with fewer
    than k other rows all of them are returned; repeated rows are candidates each. Empty input gives
    no rows.
    """
    data = stored(data)
    longest = data.agg(F.max(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))).first()[0]
    sample = data.orderBy(F.xxhash64(F.lit(5), "vec_id"), "vec_id").limit(PIVOTS).collect()
    if not sample:
        return data.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    pivots = np.unique(_lifted(np.array([r.x for r in sample]), longest), axis=0)
    found = celled(data, pivots, longest)
    sizes = found.groupBy("cell").count()
    dealt = stored(found.join(F.broadcast(sizes), "cell").withColumn(  # one row for each pivot
        "block", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / BLOCK_ROWS))).drop("count"))
    asked = celled(queries, pivots, None)
    asked = stored(asked.join(F.broadcast(asked.groupBy("cell").count()), "cell").withColumn(
        "block", F.pmod(F.xxhash64("vec_id"), F.ceil(F.col("count") / BLOCK_ROWS))).drop("count"))

    # Summaries: the reach of each cell of queries, and each data cell's distances of the k + 1 nearest.
    reach = {r.cell: r.reach for r in asked.groupBy("cell").agg(F.max("away").alias("reach")).collect()}
    blocks = dealt.groupBy("cell", "block").agg(
        F.min("away").alias("nearest"), F.max("away").alias("farthest"),
        F.slice(F.sort_array(F.collect_list("away")), 1, k + 1).alias("first"))
    blocks = stored(blocks)
    near = {r.cell: r.first[: k + 1] for r in blocks.groupBy("cell").agg(F.sort_array(F.flatten(F.collect_list("first"))).alias("first")).collect()}
    between = _distances(pivots, pivots)
    bounds = {}
    for cell, most in reach.items():
        kth = np.sort(np.concatenate([most + between[cell, other] + np.array(first) for other, first in near.items()]))
        bounds[cell] = kth[k] if len(kth) > k else np.inf

    def needed(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for cell, block, nearest, farthest in zip(*(batch[c].to_pylist() for c in ("cell", "block", "nearest", "farthest")), strict=True):
            for query_cell, most in reach.items():
                apart = between[query_cell, cell]
                if max(apart - most - farthest, nearest - apart - most) <= bounds[query_cell] * (1 + 1e-9) + 1e-9:
                    rows.append((cell, block, query_cell))
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], ["cell", "block", "query_cell"]) if rows else None

    wanted = mapped(blocks.select("cell", "block", "nearest", "farthest"), needed, "cell long, block long, query_cell long")
    questions = blocked(asked, ["cell", "block"]).select(
        F.col("cell").alias("query_cell"), F.col("ids").alias("query_ids"), F.col("data").alias("query_data"))
    pairs = blocked(dealt, ["cell", "block"]).join(wanted, ["cell", "block"]).join(questions, "query_cell")
    return searched(pairs, lambda q, x: q @ x.T, k)


def exact_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest of every 20th vector, on coordinates in steps of 1/64."""
    rows = usable(table(spark, root, "embeddings")).withColumn("x", F.transform("x", lambda v: F.floor(v * 64).cast("double")))
    return nearest_exact(rows, rows.filter("vec_id % 20 = 0"), 20).withColumn("score", F.col("score").cast("long"))
