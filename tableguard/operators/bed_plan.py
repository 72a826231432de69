"""A bed plan without double bookings in which as few stays as possible move.

On each bed the stays that keep it are chosen by their end: one after another, whichever is over first and
starts once the last one chosen has ended. No other choice keeps more of them. The rest goes, by its start,
into the tightest gap between the chosen stays of the same department. Both passes read sorted rows as a
stream and hold no more than one department's open gaps in memory.
"""

from __future__ import annotations

import datetime as _dt
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableguard.functions.text import utc
from tableguard.session import ensure_checkpoint_dir

# Stays inside one span of 30 days are placed apart from those of other spans, in microseconds.
SPAN = 30 * 86_400_000_000
NEVER = 1 << 62
TAKEN = "stay_id long, bed_id long, opens long, closes long"


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else ([],) * 4
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["stay_id", "bed_id", "opens", "closes"])


def _first_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of stays sorted by bed and end, those that start after the last one taken has ended."""
    current, free = None, -NEVER
    for batch in batches:
        taken = []
        for bed, closes, opens, stay in _rows(batch):
            if bed != current:
                current, free = bed, -NEVER
            if opens >= free:
                free = closes
                taken.append((stay, bed, opens, closes))
        yield _batch(taken)


def _tightest_gap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place stays, sorted by group and start among the gaps (rows without a stay), where the least time is left after them."""
    current, gaps, later = None, [], []
    for batch in batches:
        taken = []
        for department, span, opens, stay, closes, bed in _rows(batch):
            if (department, span) != current:
                current, gaps, later = (department, span), [], []
            if stay is None:
                insort(gaps, (closes, bed))
                continue
            while later and later[0][0] <= opens:
                insort(gaps, heappop(later)[1:])
            del gaps[: bisect_right(gaps, (opens, NEVER))]
            at = bisect_left(gaps, (closes, -NEVER))
            if at < len(gaps):
                until, bed = gaps.pop(at)
                heappush(later, (closes, until, bed))
                taken.append((stay, bed, opens, closes))
        yield _batch(taken)


def _kept(stays: DataFrame) -> DataFrame:
    """The largest set of stays without overlaps on each bed.

    Of stays that end together at most one can stay, best the shortest; likewise of those that start
    together. So a bed sends no more rows to its task than it has distinct times.
    """
    latest = stays.groupBy("bed_id", "closes").agg(F.max(F.struct("opens", (-F.col("stay_id")).alias("least"))).alias("one"))
    soonest = latest.groupBy("bed_id", F.col("one.opens").alias("opens")).agg(
        F.min(F.struct("closes", (-F.col("one.least")).alias("stay_id"))).alias("one"))
    rows = soonest.select("bed_id", "one.closes", "opens", "one.stay_id")
    return rows.repartition("bed_id").sortWithinPartitions("bed_id", "closes").mapInArrow(_first_over, TAKEN)


def _gaps(beds: DataFrame, taken: DataFrame) -> DataFrame:
    """(department_id, bed_id, opens, closes) of the times when nobody has the bed; ``taken`` has no overlaps."""
    edge = F.lit(-NEVER)
    rows = beds.select("department_id", "bed_id", edge.alias("opens"), edge.alias("closes")).unionByName(
        taken.join(beds, "bed_id").select("department_id", "bed_id", "opens", "closes"))
    following = F.lead("opens", 1, NEVER).over(Window.partitionBy("bed_id").orderBy("closes"))
    return rows.select("department_id", "bed_id", F.col("closes").alias("opens"), following.alias("closes")).filter("opens < closes")


def _placed(stays: DataFrame, gaps: DataFrame) -> DataFrame:
    columns = ("department_id", "span", "opens", "stay_id", "closes", "bed_id")
    none = F.lit(None).cast("long")
    rows = stays.withColumn("bed_id", none).select(*columns).union(gaps.withColumn("stay_id", none).select(*columns))
    return rows.repartition("department_id", "span").sortWithinPartitions(*columns[:4]).mapInArrow(_tightest_gap, TAKEN)


def bed_plan(stays: DataFrame, beds: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """(stay_id, bed_id, new_bed_id): every stay with its bed in the plan, NULL if its department has none free.

    ``stays`` (id, bed_id, admitted_at, discharged_at) have unique ids; open ones last until ``as_of``, and
    ends are exclusive. Stays without a bed, a start or any length occupy nothing and keep what they have.
    A stay on a bed that ``beds`` (id, department_id) doesn't list keeps it or gets NULL. The same input
    gives the same plan.

    Stays that cross the border of a span are placed first, one task a department; all others then find
    their gaps in parallel, one task a department and span.
    """
    ensure_checkpoint_dir(stays.sparkSession)
    opens, closes = F.unix_micros("admitted_at"), F.unix_micros(F.coalesce("discharged_at", utc(as_of)))
    given = stays.select(F.col("id").cast("long").alias("stay_id"), F.col("bed_id").cast("long").alias("bed_id"),
                         opens.alias("opens"), closes.alias("closes"))
    occupies = F.coalesce(F.col("bed_id").isNotNull() & (F.col("opens") < F.col("closes")), F.lit(False))
    beds = beds.filter("department_id IS NOT NULL").groupBy(F.col("id").cast("long").alias("bed_id")).agg(
        F.min("department_id").cast("long").alias("department_id"))

    kept = _kept(given.filter(occupies)).checkpoint()
    first, last = F.floor(F.col("opens") / SPAN), F.floor((F.col("closes") - 1) / SPAN)
    moving = given.filter(occupies).join(kept.select("stay_id"), "stay_id", "left_anti").join(beds, "bed_id").select(
        "stay_id", "department_id", "opens", "closes", F.when(first == last, first).alias("span")).checkpoint()

    across = _placed(moving.filter("span IS NULL"), _gaps(beds, kept).filter(first < last).withColumn("span", F.lit(None).cast("long")))
    across = across.checkpoint()
    inside = moving.filter("span IS NOT NULL")
    low, high = inside.agg(F.min("span"), F.max("span")).first()
    taken = kept.unionByName(across)
    if low is not None:
        spans = F.sequence(F.greatest(first, F.lit(low)), F.least(last, F.lit(high)))
        gaps = _gaps(beds, taken).filter((first <= high) & (last >= low)).withColumn("span", F.explode(spans))
        taken = taken.unionByName(_placed(inside, gaps))
    new = taken.select("stay_id", F.col("bed_id").alias("new_bed_id"))
    return given.join(new, "stay_id", "left").select(
        "stay_id", "bed_id", F.when(occupies, F.col("new_bed_id")).otherwise(F.col("bed_id")).alias("new_bed_id"))
