"""Erasing people for good: from a snapshot, and from the row images in the change log.

A deleted patient comes back with any restore, and the log still shows the deleted rows. Purging takes
their rows out of the snapshot and empties their images in the log, while the log keeps all its rows, so
that positions and counts of changes stay as they were.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.functions.sizing import broadcast_if_small
from tableguard.functions.text import ntz
from tableguard.operators.replay import change_key
from tableguard.session import ensure_checkpoint_dir

# The column of each table that names the patient; prescriptions name a treatment instead.
PATIENT_COLUMNS = {"patients": "id", "appointments": "patient_id", "stays": "patient_id", "treatments": "patient_id"}
PURGED_TABLES = [*PATIENT_COLUMNS, "prescriptions"]
IMAGES = ["old_data", "new_data"]


def patients_to_erase(log: DataFrame, before: _dt.datetime) -> DataFrame:
    """(patient) whose last change in the log is a DELETE made before ``before``."""
    changes = log.filter("table_name = 'patients'").select(change_key("id").alias("patient"), "log_id", "operation", "changed_at")
    last = changes.filter("patient IS NOT NULL").groupBy("patient").agg(F.max_by(F.struct("operation", "changed_at"), "log_id").alias("last"))
    return last.filter((F.col("last.operation") == "DELETE") & (F.col("last.changed_at") < ntz(before))).select("patient")


def _items(db: dict[str, DataFrame], log: DataFrame) -> DataFrame:
    """Every row and image as (place, table_name, item_id, id, owner): the patient's id, for prescriptions the treatment's."""
    owners = {**PATIENT_COLUMNS, "prescriptions": "treatment_id"}
    rows = [db[t].select(F.lit("snapshot").alias("place"), F.lit(t).alias("table_name"), F.col("id").cast("long").alias("item_id"),
                         F.col("id").cast("long").alias("id"), F.col(c).cast("long").alias("owner")) for t, c in owners.items()]
    images = F.explode(F.array(*(F.struct(F.lit(c).alias("place"), F.col(c).alias("image")) for c in IMAGES)))
    found = log.filter(F.col("table_name").isin(list(owners))).select("table_name", "log_id", images.alias("i")).filter("i.image IS NOT NULL")
    field = lambda name: F.get_json_object("i.image", f"$.{name}").try_cast("long")
    owner = F.coalesce(*(F.when(F.col("table_name") == t, field(c)) for t, c in owners.items()))
    rows.append(found.select("i.place", "table_name", F.col("log_id").cast("long").alias("item_id"), field("id").alias("id"), owner.alias("owner")))
    return reduce(DataFrame.unionByName, rows)


def purge_patients(db: dict[str, DataFrame], log: DataFrame, before: _dt.datetime) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Erase the patients deleted before ``before``; returns (new tables, new log, what was erased).

    ``db`` holds the tables of PURGED_TABLES. Appointments, stays and treatments go with their patient,
    and prescriptions with a treatment that is the patient's in any row or image. Images are judged each
    by itself. Patients who were inserted again stay. The third frame has (place, table_name, item_id):
    a row's id for the place ``snapshot``, else the ``log_id`` of the image. A second run erases nothing.
    """
    ensure_checkpoint_dir(log.sparkSession)
    items = _items(db, log)
    people = broadcast_if_small(patients_to_erase(log, before).withColumnRenamed("patient", "owner").checkpoint())
    theirs = items.filter("table_name <> 'prescriptions'").join(people, "owner", "left_semi").checkpoint()
    treatments = theirs.filter("table_name = 'treatments' AND id IS NOT NULL").select(F.col("id").alias("owner")).distinct()
    prescribed = items.filter("table_name = 'prescriptions'").join(treatments, "owner", "left_semi")
    erased = theirs.select("place", "table_name", "item_id").union(prescribed.select("place", "table_name", "item_id")).distinct().checkpoint()

    def gone(table: str) -> DataFrame:
        return erased.filter((F.col("place") == "snapshot") & (F.col("table_name") == table)).select(F.col("item_id").alias("id"))

    emptied = erased.filter("place <> 'snapshot'").groupBy(F.col("item_id").alias("log_id")).agg(F.collect_set("place").alias("_emptied"))
    marked = log.join(broadcast_if_small(emptied), "log_id", "left")
    image = {c: F.when(~F.coalesce(F.array_contains("_emptied", c), F.lit(False)), F.col(c)) for c in IMAGES}
    return ({t: db[t].join(gone(t), "id", "left_anti").select(db[t].columns) for t in PURGED_TABLES},
            marked.withColumns(image).select(log.columns), erased)
