"""Blocks of vectors that Spark joins as rows and numpy scores.

A block is one row: the ids and the matrix of up to BLOCK_ROWS vectors. Searches join the blocks
of queries with the blocks of data they need; each pair gives at most k rows a query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.llm.frames import mapped

BLOCK_ROWS = 4096
QUERY_STEP = 256
HITS = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, x) of the rows whose vector is there, finite and of the most common length; x is an array of doubles."""
    limit = float("inf")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("x")).filter(
        F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))
    length = rows.agg(F.mode(F.size("x"))).first()[0]
    return rows.filter(F.size("x") == F.lit(length or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """Equally long arrays as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def blocked(rows: DataFrame, group: list[str]) -> DataFrame:
    """One row (group, ids, data) for the (vec_id, x) of each group, by ascending id. Groups are kept small by the caller."""

    def pack(part: pa.Table) -> pa.Table:
        part = part.sort_by("vec_id").combine_chunks()
        data = matrix(part["x"].combine_chunks()).astype("<f8").tobytes()
        ids = part["vec_id"].to_numpy().astype("<i8").tobytes()
        return pa.table({g: part[g].slice(0, 1) for g in group} | {"ids": [ids], "data": [data]})

    schema = ", ".join(f"{g} long" for g in group)
    return rows.select(*(F.col(g).cast("long") for g in group), "vec_id", "x").groupBy(*group).applyInArrow(
        pack, f"{schema}, ids binary, data binary")


def unpacked(ids: bytes, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(ids, "<i8")
    return ids, np.frombuffer(data, "<f8").reshape(len(ids), -1)


def best(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[int, int, float]]:
    """Each query's k highest scores, ties to the smaller id; ``ids`` ascend, -inf is no candidate."""
    scores = np.where(query_ids[:, None] == ids, -np.inf, scores)
    least = np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] > k else np.full(len(scores), -np.inf)
    hits = []
    for query, row, at in zip(query_ids.tolist(), scores, least, strict=True):
        above = np.flatnonzero(row > at)
        ties = np.flatnonzero(row == at)[: k - len(above)] if at > -np.inf else above[:0]
        hits += [(query, i, s) for i, s in zip(ids[above].tolist() + ids[ties].tolist(), row[above].tolist() + row[ties].tolist(), strict=True)]
    return hits


def searched(pairs: DataFrame, score: Callable[[np.ndarray, np.ndarray], np.ndarray], k: int) -> DataFrame:
    """(query_id, rank, vec_id, score) of the k best over all block pairs (query_ids, query_data, ids, data)."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        hits = []
        for row in range(batch.num_rows):
            query_ids, queries = unpacked(batch["query_ids"][row].as_py(), batch["query_data"][row].as_py())
            ids, data = unpacked(batch["ids"][row].as_py(), batch["data"][row].as_py())
            for at in range(0, len(query_ids), QUERY_STEP):
                part = slice(at, at + QUERY_STEP)
                hits += best(score(queries[part], data), query_ids[part], ids, k)
        names, kinds = ("query_id", "vec_id", "score"), (pa.int64(), pa.int64(), pa.float64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*hits, strict=True), kinds, strict=True)], names) if hits else None

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    hits = mapped(pairs.select("query_ids", "query_data", "ids", "data"), work, HITS)
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
