"""Erasing deleted patients from rows and log images. All records are made up."""

import datetime as dt
import json

from tableguard.operators.purge import PURGED_TABLES, purge_patients

LOG = "log_id long, table_name string, operation string, old_data string, new_data string, changed_at timestamp_ntz, note string"
EARLY, LATE = dt.datetime(2026, 1, 1), dt.datetime(2026, 5, 1)


def test_only_patients_deleted_long_ago_are_erased(spark):
    def change(k, table, operation, old, new, at=EARLY):
        return k, table, operation, old and json.dumps(old), new and json.dumps(new), at, "kept"

    log = [
        change(1, "patients", "DELETE", {"id": 1}, None), change(1, "patients", "DELETE", {"id": 1}, None),
        change(2, "patients", "DELETE", {"id": 2}, None, LATE),
        change(3, "patients", "DELETE", {"id": 3}, None), change(4, "patients", "INSERT", None, {"id": 3}),
        change(5, "appointments", "UPDATE", {"id": 7, "patient_id": 1}, {"id": 7, "patient_id": 4}),
        change(6, "treatments", "UPDATE", {"id": 70, "patient_id": 4}, {"id": 70, "patient_id": 1}),
        change(7, "prescriptions", "INSERT", None, {"id": 700, "treatment_id": 70}),
        change(8, "employees", "INSERT", None, {"id": 1, "patient_id": 1}),
        change(9, "patients", "UPDATE", None, None),
    ]
    people = spark.createDataFrame([(1,), (2,), (3,), (4,)], "id long")
    owned = spark.createDataFrame([(10, 1), (20, 2), (70, 4), (80, None)], "id long, patient_id long")
    prescriptions = spark.createDataFrame([(100, 10), (200, 20), (700, 70), (800, None)], "id long, treatment_id long")
    db = dict(zip(PURGED_TABLES, (people, owned, owned, owned, prescriptions), strict=True))

    tables, purged, erased = purge_patients(db, spark.createDataFrame(log, LOG), dt.datetime(2026, 3, 1))
    assert sorted(tuple(r) for r in erased.collect()) == [
        ("new_data", "prescriptions", 7), ("new_data", "treatments", 6), ("old_data", "appointments", 5), ("old_data", "patients", 1),
        ("snapshot", "appointments", 10), ("snapshot", "patients", 1), ("snapshot", "prescriptions", 100),
        ("snapshot", "prescriptions", 700), ("snapshot", "stays", 10), ("snapshot", "treatments", 10)]
    assert {t: sorted(r.id for r in tables[t].collect()) for t in PURGED_TABLES} == {
        "patients": [2, 3, 4], "appointments": [20, 70, 80], "stays": [20, 70, 80], "treatments": [20, 70, 80], "prescriptions": [200, 800]}
    emptied = {1: {3}, 5: {3}, 6: {4}, 7: {4}}
    expected = [tuple(None if at in emptied.get(row[0], ()) else v for at, v in enumerate(row)) for row in log]
    assert sorted(map(repr, map(tuple, purged.collect()))) == sorted(map(repr, expected))
    assert purge_patients(tables, purged, dt.datetime(2026, 3, 1))[2].isEmpty()
