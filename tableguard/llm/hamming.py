"""Approximate nearest neighbours by multi-index hashing.

A rotation learned on a sample turns vectors into codes of 64 bits that keep their angles. Codes
are split into 8 substrings, each indexed. Two codes within r bits agree within r / 8 bits in at
least one substring, so probing the near values of each substring finds every code within r; the
vectors found are ranked by their true inner products. The index has a row for each vector and
substring; probes meet it by equality. The radius is the smallest one that holds nearly all true
neighbours of the sample. Queries that find too little within it, such as those far from all
clusters, are compared with all vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.llm.frames import mapped, stored, table
from tableguard.llm.vectors import BLOCK_ROWS, HITS, QUERY_STEP, matrix, usable

BITS = 64
SUBSTRINGS = BITS // 8
SAMPLE_ROWS = 8192
TARGET = 0.97
ROUNDS = 40
PAIRS = 1 << 19  # pairs of codes compared at once
_APART = np.bitwise_count(np.arange(256, dtype=np.uint8)[:, None] ^ np.arange(256, dtype=np.uint8))
_FIRST = np.arange(SUBSTRINGS) * 256  # the first index entry of each substring


@dataclass(frozen=True)
class HashModel:
    """Codes are the signs of (x - centre) @ rotation, with x lengthened to the longest vector; radius in bits."""

    centre: np.ndarray
    rotation: np.ndarray
    longest: float
    radius: int = BITS

    def codes(self, x: np.ndarray, data: bool) -> np.ndarray:
        """Eight bytes a vector. Queries (data=False) get 0 where data get what they lack in length."""
        lack = np.sqrt(np.maximum(self.longest - (x * x).sum(1), 0)) if data else np.zeros(len(x))
        bits = (np.column_stack([x, lack]) - self.centre) @ self.rotation > 0
        return np.packbits(np.pad(bits, ((0, 0), (0, BITS - bits.shape[1]))), axis=1)


def fit(sample: np.ndarray, longest: float, k: int) -> HashModel:
    """Alternate between the codes of the rotated sample and the rotation that fits them best."""
    full = np.column_stack([sample, np.sqrt(np.maximum(longest - (sample * sample).sum(1), 0))])
    centre = full.mean(0)
    _, _, axes = np.linalg.svd(full - centre, full_matrices=False)
    axes = axes[:BITS].T
    turned = (full - centre) @ axes
    spin, _ = np.linalg.qr(np.random.default_rng(11).normal(size=(axes.shape[1],) * 2))
    for _ in range(ROUNDS):
        left, _, right = np.linalg.svd(turned.T @ np.sign(turned @ spin))
        spin = left @ right
    model = HashModel(centre, axes @ spin, longest)
    asked = sample[: max(len(sample) // 20, 1)]
    scores = asked @ sample.T
    np.fill_diagonal(scores, -np.inf)
    true = np.argsort(-scores, axis=1)[:, :k]
    bits = np.bitwise_count(model.codes(asked, False)[:, None] ^ model.codes(sample, True)[true]).sum(2)
    return HashModel(centre, axes @ spin, longest, int(np.quantile(bits, TARGET, method="higher")))


def _packed(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as binary values."""
    return pa.array([row.tobytes() for row in values], pa.binary())


def _matrix(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def coded(rows: DataFrame, model: HashModel, sample: np.ndarray, sample_ids: np.ndarray, k: int, data: bool) -> DataFrame:
    """(vec_id, code, x, least) of (vec_id, x). A query's k best have a score of ``least`` or more: the sample alone has k such rows."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        x, ids = matrix(batch["x"]), batch["vec_id"].to_numpy()
        least = np.full(len(x), -np.inf)
        if not data and len(sample) > k:
            for at in range(0, len(x), QUERY_STEP):
                part = slice(at, at + QUERY_STEP)
                scores = np.where(ids[part, None] == sample_ids, -np.inf, x[part] @ sample.T)
                least[part] = np.partition(scores, -k, axis=1)[:, -k] - 1e-9 * model.longest  # products may round otherwise
        return pa.record_batch([batch["vec_id"], _packed(model.codes(x, data)), _packed(x.astype("<f8")), pa.array(least)],
                               ["vec_id", "code", "x", "least"])

    return stored(mapped(rows.select("vec_id", "x"), work, "vec_id long, code binary, x binary, least double"))


def value_counts(rows: DataFrame) -> np.ndarray:
    """How many rows have each value of each substring: SUBSTRINGS x 256 numbers, flat."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        at, many = np.unique(_matrix(batch["code"], "u1") + _FIRST, return_counts=True)
        return pa.record_batch([pa.array(at, pa.int64()), pa.array(many, pa.int64())], ["at", "many"])

    counts = np.zeros(SUBSTRINGS * 256, np.int64)
    for row in mapped(rows.select("code"), work, "at long, many long").groupBy("at").agg(F.sum("many").alias("many")).collect():
        counts[row["at"]] = row["many"]
    return counts


def listed(rows: DataFrame, reach: int, data: bool, own: np.ndarray, other: np.ndarray) -> DataFrame:
    """One row for each index entry that a vector is filed under (reach 0) or probes (all values within ``reach`` bits).

    Entries with many rows are cut: into own[entry] parts of this side and other[entry] of the other one, all
    of which a row has to meet.
    """
    near = np.array([np.flatnonzero(apart <= reach) for apart in _APART])

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        values = near[_matrix(batch["code"], "u1")] + _FIRST[:, None]
        values = values[:, :1] if reach >= 8 else values  # one substring finds all
        entry = values.reshape(len(values), -1)
        mixed = (batch["vec_id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64)
        part, many = mixed[:, None] % own[entry], other[entry]
        ends = np.cumsum(many)
        met = np.arange(ends[-1]) - np.repeat(ends - many.ravel(), many.ravel())
        entry, part = (np.repeat(v.ravel(), many.ravel()) for v in (entry, part))
        cells = entry << 48 | (part << 24 | met if data else met << 24 | part)
        offsets = np.concatenate([[0], np.cumsum(many.sum(1))]).astype(np.int32)
        return pa.record_batch([pa.ListArray.from_arrays(pa.array(offsets), pa.array(cells)), *batch.columns], ["cells", *batch.schema.names])

    made = mapped(rows, work, "cells array<long>, vec_id long, code binary, x binary, least double")
    return made.select(F.explode("cells").alias("cell"), "vec_id", "code", "x", *([] if data else ["least"]))


def probed(data: DataFrame, queries: DataFrame, radius: int, k: int) -> DataFrame:
    """The k best (query_id, rank, vec_id, score) of each query among the vectors whose codes are within ``radius``."""
    reach = radius // SUBSTRINGS
    asked = (_APART <= reach).astype(np.int64) @ value_counts(queries).reshape(SUBSTRINGS, 256).T
    data_parts = value_counts(data) // BLOCK_ROWS + 1
    query_parts = asked.T.ravel() // BLOCK_ROWS + 1

    def meet(held: pa.Table, asked: pa.Table) -> pa.Table:
        hits = []
        if held.num_rows and asked.num_rows:
            substring = held["cell"][0].as_py() >> 56
            ids, query_ids, least = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy(), asked["least"].to_numpy()
            x, y = _matrix(held["x"], "<f8"), _matrix(asked["x"], "<f8")
            codes, query_codes = _matrix(held["code"], "<u8")[:, 0], _matrix(asked["code"], "<u8")[:, 0]
            step = max(PAIRS // len(ids), 1)
            for at in range(0, len(query_ids), step):
                apart = query_codes[at : at + step, None] ^ codes
                row, column = np.nonzero(np.bitwise_count(apart) <= radius)
                near = np.bitwise_count(apart[row, column].view("u1").reshape(-1, SUBSTRINGS)) <= reach
                first = near.argmax(1) == substring  # other substrings may find the pair again
                row, column = row[first] + at, column[first]
                other = query_ids[row] != ids[column]
                row, column = row[other], column[other]
                score = np.einsum("ij,ij->i", y[row], x[column])
                good = score >= least[row]
                row, column, score = row[good], column[good], score[good]
                order = np.lexsort((ids[column], -score, row))
                row, column, score = row[order], column[order], score[order]
                top = np.arange(len(row)) - np.searchsorted(row, row) < k
                hits.append((query_ids[row[top]], ids[column[top]], score[top]))
        made = [np.concatenate(c) for c in zip(*hits, strict=True)] if hits else [[], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(made, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])

    index = listed(data, 0, True, data_parts, query_parts)
    if reach >= 8:  # queries then probe the first substring only
        index = index.filter(F.col("cell") < 256 << 48)
    hits = index.groupBy("cell").cogroup(listed(queries, reach, False, query_parts, data_parts).groupBy("cell")).applyInArrow(meet, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_hashed(data: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): the k largest inner products found among rows other than the query's own.

    Both inputs are (vec_id, x) with arrays of one length. Every row is indexed; the model is fitted to
    about SAMPLE_ROWS rows. A query that finds fewer than k vectors as near as the k nearest of the sample
    is compared with all. So every query gets k rows, or all others if there are fewer. Ties go to the
    smaller vec_id. Empty input gives no rows.
    """
    data = stored(data)
    count, longest = data.agg(F.count(F.lit(1)), F.max(F.aggregate("x", F.lit(0.0), lambda a, v: a + v * v))).first()
    draw = F.pmod(F.xxhash64(F.lit(9), "vec_id"), F.lit(1_000_000)) / 1_000_000
    drawn = data.filter(draw < min(1.0, SAMPLE_ROWS / max(count, 1))).select("vec_id", "x").orderBy("vec_id").collect()
    if not drawn:
        return data.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample, ids = np.array([r.x for r in drawn]), np.array([r.vec_id for r in drawn])
    model = fit(sample, longest, k)
    index, left = coded(data, model, sample, ids, k, True), coded(queries, model, sample, ids, k, False)
    found = []
    for radius in (model.radius, BITS):
        hits = stored(probed(index, left, radius, k))
        full = hits.filter(F.col("rank") == k).select("query_id")
        left = stored(left.join(full, F.col("vec_id") == F.col("query_id"), "left_anti"))
        if radius >= BITS or left.isEmpty():
            return reduce(DataFrame.union, [*found, hits])
        found.append(hits.join(full, "query_id", "left_semi").select(hits.columns))


def hashed_report(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest found of every 20th vector, by inner product."""
    rows = usable(table(spark, root, "embeddings")).filter(F.exists("x", lambda v: v != 0))
    return nearest_hashed(rows, rows.filter("vec_id % 20 = 0"), 20)
