"""Bed plans of random double bookings, held against the laws of such a plan."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from tableguard.operators import bed_plan

START = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
AS_OF = dt.datetime(2026, 7, 1)


def _most_without_overlap(stays):
    """Size of the largest set of intervals without overlaps, by trying each interval as the next one."""
    def most(free):
        return max((1 + most(end) for start, end in stays if start >= free), default=0)
    return most(dt.datetime.min.replace(tzinfo=dt.timezone.utc))


@pytest.mark.parametrize("seed", range(3))
def test_plan_keeps_every_law(spark, seed):
    draw = random.Random(seed)
    beds = [(b, b % 3) for b in range(1, 10)]
    stays = []
    for k in range(90):
        start = START + dt.timedelta(hours=draw.randint(0, 24 * 170))
        end = draw.choice([start + dt.timedelta(days=draw.randint(-1, 45)), start + dt.timedelta(hours=draw.randint(1, 99)), None])
        stays.append((k, draw.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 9, 77, None]), start if k % 30 else None, end))
    table = spark.createDataFrame(stays, "id long, bed_id long, admitted_at timestamp, discharged_at timestamp")
    plan = bed_plan.bed_plan(table, spark.createDataFrame(beds, "id long, department_id long"), AS_OF)
    new = {r.stay_id: r.new_bed_id for r in plan.collect()}
    assert len(new) == len(stays) and plan.columns == ["stay_id", "bed_id", "new_bed_id"]
    assert new == {r.stay_id: r.new_bed_id for r in bed_plan.bed_plan(table.repartition(5), spark.createDataFrame(beds[::-1], "id long, department_id long"), AS_OF).collect()}

    department, given, planned = dict(beds), defaultdict(list), defaultdict(list)
    until = AS_OF.replace(tzinfo=dt.timezone.utc)
    for k, bed, start, end in stays:
        end = end or until
        if bed is None or start is None or end <= start:
            assert new[k] == bed
            continue
        assert new[k] in (bed, None) or department[new[k]] == department[bed]
        given[bed].append((start, end, k))
        planned[new[k]].append((start, end, k))
    for bed, rows in given.items():
        assert sum(new[k] == bed for *_, k in rows) == _most_without_overlap([r[:2] for r in rows])
    lost = planned.pop(None, [])
    for rows in planned.values():
        rows.sort()
        assert all(a[1] <= b[0] for a, b in zip(rows, rows[1:]))
    was = {k: bed for k, bed, *_ in stays}
    for start, end, k in lost:
        for bed, where in department.items():
            if where == department.get(was[k]):
                assert any(a < end and start < b for a, b, _ in planned[bed])
    assert lost


def test_plan_of_empty_tables(spark):
    stays = spark.createDataFrame([(1, 5, START, None)], "id long, bed_id long, admitted_at timestamp, discharged_at timestamp")
    beds = spark.createDataFrame([], "id long, department_id long")
    assert [tuple(r) for r in bed_plan.bed_plan(stays, beds, AS_OF).collect()] == [(1, 5, 5)]
    assert bed_plan.bed_plan(stays.limit(0), beds, AS_OF).count() == 0
