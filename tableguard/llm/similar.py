"""Jaccard join of documents on word shingles with count-vector R-trees.

Each document's shingles are hashed into groups; the groups' counts are a point. Two documents
share at most the sum of their coordinates' minima, and a document shares at most the minima
with a box's upper corner with any point in the box, which prunes whole branches of a tree.

Two sets with a similarity of 0.8 or more also share n of the first fifth (and n) of their shingles
in any common order. Frequent shingles come last in it. Where few sets share such a shingle, two of
them meet if they share n; where many do, all meet in the neighbourhood of the smallest.
A tree for each neighbourhood finds which members can have a partner at all, and only their full
sets are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.functions.sizing import broadcast_if_small
from tableguard.llm.frames import mapped, stored, table
from tableguard.llm.shingles import shingle_sets
from tableguard.operators.graph import connected_components

WORDS = 5
GROUPS = 64
LEAF = 16
FREQUENT_SHARE = 2000
BLOCK_SETS = 2048
SIZE_STEPS = 8
SIZE_BITS = 9
#: Similar sets that differ have five shingles or more, and so share four at least. Long texts share more by chance.
LEAST_MET = 4
MET_SHARE = 100
FEW_SETS = 8


def counts(members: np.ndarray) -> np.ndarray:
    """How many of the shingles fall into each group: a power of two of groups, of four shingles or fewer on average."""
    groups = GROUPS
    while 4 * groups < len(members):
        groups *= 2
    while (point := np.bincount((members >> np.uint64(32)).astype(np.int64) % groups, minlength=groups)).max() > 255:
        groups *= 2
    return point.astype(np.uint8)


def least_shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shingles that sets of these sizes share at least if 100 * shared >= 80 * all."""
    return -(-4 * (a + b) // 9)


class CountTree:
    """An R-tree over count vectors, packed in order of set size. Finer vectors are folded to the coarsest one's groups."""

    def __init__(self, sizes: np.ndarray, points: list[np.ndarray]):
        self.groups = min(map(len, points))
        self.order = np.argsort(sizes, kind="stable")
        sizes, points = sizes[self.order], np.array([self.folded(points[k]) for k in self.order])
        self.levels = [(points, sizes, sizes)]
        while len(self.levels[-1][0]) > LEAF:
            corners, least, most = self.levels[-1]
            cuts = np.arange(0, len(corners), LEAF)
            self.levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(least, cuts), np.maximum.reduceat(most, cuts)))

    def folded(self, point: np.ndarray) -> np.ndarray:
        return point.reshape(-1, self.groups).sum(0, dtype=np.int32)

    def partners(self, size: int, point: np.ndarray) -> np.ndarray:
        """Positions of the sets that may be similar, itself included, from the top boxes down."""
        point, at = self.folded(point), np.arange(len(self.levels[-1][0]))
        for depth in range(len(self.levels) - 1, -1, -1):
            corners, least, most = self.levels[depth]
            at = at[(5 * most[at] >= 4 * size) & (4 * least[at] <= 5 * size)]
            at = at[np.minimum(corners[at], point).sum(1) >= least_shared(size, least[at])]
            if depth:
                at = (at[:, None] * LEAF + np.arange(LEAF)).ravel()
                at = at[at < len(self.levels[depth - 1][0])]
        return self.order[at]


def trees(sizes: np.ndarray, points: list[np.ndarray]) -> Iterator[tuple[np.ndarray, CountTree]]:
    """(positions, tree) for ranges of size that overlap so that sizes within a factor of 1.25 share one."""
    steps = np.floor(np.log(sizes) / np.log(1.26)).astype(np.int64)
    for step in np.unique(steps):
        run = np.flatnonzero((steps == step) | (steps == step + 1))
        if len(run) > 1:
            yield run, CountTree(sizes[run], [points[k] for k in run])


def set_id(members: np.ndarray) -> int:
    """A hash of the whole set below its size's class, so that ids ascend with the class; SIZE_STEPS classes are a factor of 1.25."""
    size_class = min(int(np.log(len(members)) / np.log(1.25) * SIZE_STEPS), (1 << SIZE_BITS) - 1)
    return size_class << (63 - SIZE_BITS) | int(np.bitwise_xor.reduce(members * (members | np.uint64(1)))) >> (SIZE_BITS + 1)


def frequent_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles of at least one document in FREQUENT_SHARE, ascending; so at most that many times a document's mean number.

    Counts below one in a batch of that many documents aren't gathered; they only set an order.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found, times = np.unique(np.concatenate(list(shingle_sets(batch["text"], WORDS))), return_counts=True)
        often = times >= max(2, batch.num_rows // (2 * FREQUENT_SHARE))
        return pa.record_batch([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["shingle", "times"])

    least = max(docs.count() // FREQUENT_SHARE, 4)
    sums = mapped(docs.select("text"), count, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    return np.sort(np.array([r.shingle for r in sums.filter(F.col("times") >= least).collect()], np.int64).view(np.uint64))


def profiles(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """(doc_id, n_shingles, set_id, point, first): set_id is NULL if the set is empty."""

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, sets, points, firsts = [], [], [], []
        for members in shingle_sets(batch["text"], WORDS):
            size = len(members)
            sizes.append(size)
            sets.append(set_id(members) if size else None)
            points.append(counts(members).tobytes())
            late = frequent[np.minimum(np.searchsorted(frequent, members), len(frequent) - 1)] == members if len(frequent) else np.zeros(size, bool)
            firsts.append(np.concatenate([members[~late], members[late]])[: size - -(-4 * size // 5) + max(LEAST_MET, size // MET_SHARE) if size else 0].view(np.int64))
        offsets = np.concatenate([[0], np.cumsum([len(f) for f in firsts])]).astype(np.int32)
        first = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(firsts)))
        return pa.record_batch([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(points), first],
                               ["doc_id", "n_shingles", "set_id", "point", "first"])

    return mapped(docs, work, "doc_id long, n_shingles long, set_id long, point binary, first array<long>")


def _in_blocks(members: DataFrame, nears: DataFrame) -> DataFrame:
    """Add part: neighbourhoods of more than BLOCK_SETS sets are cut into blocks, and each pair of blocks is a part."""
    many = stored(nears.groupBy("near").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks")).filter("blocks > 1"))
    block = F.pmod(F.xxhash64("set_id"), F.coalesce("blocks", F.lit(1)))
    other = F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)).cast("long") - 1)
    part = F.transform(other, lambda o: F.least(o, block) * F.lit(1 << 31) + F.greatest(o, block))
    return members.join(many, "near", "left").withColumn("part", F.explode(part)).drop("blocks")


def _gathered(members: DataFrame, *columns: str) -> DataFrame:
    rows = F.sort_array(F.collect_list(F.struct("set_id", *columns)))
    return members.groupBy("near", "part").agg(rows.alias("sets")).filter(F.size("sets") > 1)


def neighbourhoods(held: DataFrame) -> DataFrame:
    """(near, set_id): every set with smaller ones, by id, that it may be similar to, going by their first shingles.

    Most sets that share one shingle do so by chance, and the more sets there are, the more do. So of up to
    FEW_SETS sets with a shingle each two are counted as a pair, which takes LEAST_MET shingles to meet, or one
    in MET_SHARE of the smaller set. Larger groups would make too many pairs: there all meet the first set at once.

    Similar sets differ in size by a factor of 1.25 at most. So where the sizes of the sets with a shingle
    leave a wider gap, another neighbourhood begins.
    """
    same = Window.partitionBy("shingle").orderBy("set_id")
    first = held.filter("set_id is not null").select("set_id", F.explode("first").alias("shingle"))
    once = first.withColumn("before", F.lag("set_id").over(same)).filter("before is null or before != set_id")

    def size_class(column: str | Column) -> Column:
        return F.shiftright(column, 63 - SIZE_BITS)

    def apart(other: Column) -> Column:
        return size_class("set_id") - size_class(other) > SIZE_STEPS + 1

    begins = once.withColumn("begin", F.when(F.coalesce(apart(F.col("before")), F.lit(True)), F.col("set_id")))
    hub = F.last("begin", ignorenulls=True).over(same.rowsBetween(Window.unboundedPreceding, 0))
    sets = F.count(F.lit(1)).over(same.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    others = F.array(*(F.lag("set_id", k).over(same) for k in range(1, FEW_SETS)))
    grouped = begins.select("set_id", hub.alias("hub"), (sets > FEW_SETS).alias("many"), others.alias("others"))
    nears = F.when(F.col("many"), F.array("hub")).otherwise(F.filter("others", lambda o: ~apart(o)))
    least_size = F.pow(F.lit(1.25), size_class("near") / SIZE_STEPS)
    met = grouped.select("set_id", "many", F.explode(nears).alias("near")).filter("near != set_id").groupBy("near", "set_id").agg(
        F.count(F.lit(1)).alias("shared"), F.bool_or("many").alias("many"))
    enough = F.col("shared") >= F.greatest(F.lit(LEAST_MET), F.floor(least_size / MET_SHARE))
    return met.filter(F.col("many") | enough).select("near", F.explode(F.array("near", "set_id")).alias("set_id")).distinct()


def with_possible_partner(members: DataFrame, nears: DataFrame) -> DataFrame:
    """(near, set_id) of the members that the count vectors leave a partner, from (near, set_id, n_shingles, point).

    ``nears``: the same (near, set_id), which are cheaper to count.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for near, sets in zip(batch["near"].to_pylist(), batch["sets"], strict=True):
            rows = sets.values
            sizes = rows.field("n_shingles").to_numpy(zero_copy_only=False)
            points = [np.frombuffer(p, np.uint8) for p in rows.field("point").to_pylist()]
            ids = rows.field("set_id").to_pylist()
            found += [(near, ids[k]) for run, tree in trees(sizes, points) for k in run.tolist()
                      if len(tree.partners(int(sizes[k]), points[k])) > 1]
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["near", "set_id"]) if found else None

    return mapped(_gathered(_in_blocks(members, nears), "n_shingles", "point"), work, "near long, set_id long").distinct()


def links(members: DataFrame, nears: DataFrame) -> DataFrame:
    """(a, b): enough similar pairs to connect all sets of a neighbourhood that similar pairs connect.

    ``members``: (near, set_id, text), as a text takes fewer bytes than its shingles; ``nears``: the same without the texts. Each
    set is first compared with the earliest one that its counts allow; sets that are connected already aren't compared again.
    """

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = []
        for sets in batch["sets"]:
            ids = sets.values.field("set_id").to_pylist()
            full = list(shingle_sets(sets.values.field("text"), WORDS))
            points, top = [counts(m) for m in full], np.arange(len(ids))
            for run, tree in trees(np.array([len(m) for m in full]), points):
                for k in run.tolist():
                    near = run[tree.partners(len(full[k]), points[k])]
                    near = np.sort(near[near < k])
                    while len(near := near[top[near] != top[k]]):
                        first, near = int(near[0]), near[1:]
                        shared = len(np.intersect1d(full[k], full[first], assume_unique=True))
                        if 100 * shared >= 80 * (len(full[k]) + len(full[first]) - shared):
                            found.append((ids[first], ids[k]))
                            top[top == top[k]] = top[first]
        return pa.record_batch([pa.array(c, pa.int64()) for c in zip(*found, strict=True)], ["a", "b"]) if found else None

    return mapped(_gathered(_in_blocks(members, nears), "text"), work, "a long, b long").distinct()


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every row of ``docs`` (doc_id, text).

    Documents are linked if at least 0.8 of their joint five-word shingles are in both. component_id
    is the smallest doc_id that links reach, at least the document's own. NULL and empty texts have no
    shingles and no links. Equal sets are one set here, so copies cost one row each. Shingles are
    compared by 64-bit hashes, sets by their size's class and 54 bits. Rows that share a doc_id count as one document.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    held = stored(profiles(docs, frequent_shingles(docs)))
    labels = stored(held.filter("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))
    members = stored(neighbourhoods(held))
    # One document stands for each set from here on.
    chosen = members.join(labels, "set_id").join(held.select("doc_id", "n_shingles", "point"), "doc_id")
    possible = stored(with_possible_partner(chosen, members))
    wanted = possible.groupBy("set_id").agg(F.collect_list("near").alias("nears")).join(labels, "set_id")

    # Few sets are left by now; while their number is small, no text is shuffled to find them.
    sets = docs.join(broadcast_if_small(stored(wanted)), "doc_id").select("set_id", F.explode("nears").alias("near"), "text")
    joined = connected_components(links(sets, possible), "a", "b")
    # A component is named by its smallest document, not its smallest set.
    named = joined.join(labels, joined.node == labels.set_id).select("component", "set_id", "doc_id")
    least = named.groupBy("component").agg(F.min("doc_id").alias("least"))
    merged = stored(labels.join(named.join(least, "component").select("set_id", "least"), "set_id", "left").select(
        "set_id", F.coalesce("least", "doc_id").alias("least")))
    return held.select("doc_id", "n_shingles", "set_id").join(merged, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame) -> DataFrame:
    """All columns of one row for each document of ``docs`` that is the smallest of its component.

    Of rows that share a doc_id the one with the least text stays, in code point order. Rows whose doc_id is
    NULL can't be told apart, so all of them stay and none is compared.
    """
    known = docs.filter("doc_id is not null")
    decided = similar_documents(known).groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("least"), F.count(F.lit(1)).alias("copies"))
    # Most rows stay, so those that don't are looked up: as long as they are few, no text is shuffled.
    others = stored(decided.filter("not least or copies > 1").withColumnRenamed("doc_id", "other_id"))
    same = F.col("doc_id") == F.col("other_id")
    rows = known.join(broadcast_if_small(others), same, "left_anti").union(docs.filter("doc_id is null"))
    repeated = others.filter("least and copies > 1")
    if repeated.isEmpty():
        return rows
    first = F.min_by(F.struct(*docs.columns), F.coalesce("text", F.lit(""))).alias("first")
    return rows.union(known.join(repeated, same, "left_semi").groupBy(F.col("doc_id").alias("other_id")).agg(first).select("first.*"))


def similarity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near copies that it belongs to."""
    return similar_documents(table(spark, root, "documents"))
