"""Batch appends under several unique keys against a loop that inserts row by row."""

import datetime as dt
import random

import pytest

from tableguard.operators.admission import admitted_in_order
from tableguard.operators.rules import append_outcomes


@pytest.mark.parametrize("last_rows", [0, 100], ids=["rounds only", "last rows in one task"])
def test_chains_of_rivals_are_decided_as_by_a_loop(spark, last_rows):
    draw = random.Random(last_rows)
    rows = [(k, draw.choice([None, *range(60)]), draw.choice([None, *"abcdefghijklmnopqrstuvwxyz"])) for k in draw.sample(range(1000), 200)]
    rows += [(1000 + k, 1000 + k // 2, str((k + 1) // 2)) for k in range(9)]  # each is a rival of the next
    taken, expected = set(), set()
    for turn, one, two in sorted(rows):
        claims = {("one", one), ("two", two)} - {("one", None), ("two", None)}
        if taken.isdisjoint(claims):
            taken |= claims
            expected.add(turn)
    got = admitted_in_order(spark.createDataFrame(rows, "turn long, one long, two string"), "turn", ["one", "two"], last_rows)
    assert sorted(r.turn for r in got.collect()) == sorted(expected)


def test_rejected_rows_block_nobody(spark):
    # Made-up employees: (log_id, employee_id, email, salary, hire_date).
    existing = [(0, 1, "ann@x.org ", "10.00", None)]
    incoming = [(1, 2, "bo@x.org", "-1", None), (2, 2, " BO@x.org", "5", None), (3, 3, "bo@x.org", "5", None), (4, 3, "cy@x.org", None, None),
                (5, 1, "dee@x.org", "5", None), (6, 5, "dee@x.org", "5", None), (7, 5, "ann@x.org", "5", None), (8, 6, "Ann@X.org", "5", None), (9, 7, None, "5", None), (10, 8, None, "5", None)]
    schema = "log_id long, employee_id long, email string, salary string, hire_date date"
    got = append_outcomes(spark.createDataFrame(incoming, schema), spark.createDataFrame(existing, schema),
                          "employee_id", "log_id", "email", "salary", "hire_date", dt.date(2026, 7, 1))
    assert {r.log_id: r.outcome for r in got.collect()} == {
        1: "bad_salary", 2: "appended", 3: "duplicate_email", 4: "appended", 5: "duplicate_key", 6: "appended", 7: "duplicate_key",
        8: "duplicate_email", 9: "appended", 10: "appended"}
