"""What the change log says about single rows: their dated versions, and gaps in their trail."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableguard.functions.ordering import consecutive_ids, running_max_before
from tableguard.functions.text import ntz
from tableguard.operators.audit import row_image
from tableguard.operators.replay import OPERATIONS, change_key

NUMBERS = ("BIGINT", "DOUBLE", "FLOAT")


def logged_key(keys: dict[str, str], default: str = "id") -> Column:
    """The changed row's key: the field its table names in ``keys``, else ``default``."""
    key = F.when(F.lit(False), F.lit(None).cast("long"))
    for table, field in keys.items():
        if field != default:
            key = key.when(F.col("table_name") == table, change_key(field))
    return key.otherwise(change_key(default))


def image_digest(image: str) -> Column:
    """Digest of a JSON object by value: field order, null fields and the way a number is written don't matter."""
    def value(v: Column) -> Column:
        kind = F.schema_of_variant(v)
        number = F.coalesce(F.try_variant_get(v, "$", "decimal(38,18)").cast("string"),
                            F.try_variant_get(v, "$", "double").cast("string"))
        return F.when(kind.isin(*NUMBERS) | kind.startswith("DECIMAL"), F.concat(F.lit("n"), number)).otherwise(F.to_json(v))

    fields = F.filter(F.map_entries(F.from_json(F.col(image), "map<string,variant>")),
                      lambda e: e["value"].isNotNull() & ~F.is_variant_null(e["value"]))
    return F.sha2(F.to_json(F.array_sort(F.transform(fields, lambda e: F.concat(e["key"], F.lit("\n"), value(e["value"]))))), 256)


def audit_gaps(log: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Log rows that don't follow from the row before them for the same table and key.

    ``exists``: an insert of a row that was there; ``absent``: a change of a
    deleted row; ``mismatch``: the old image isn't the last new image.
    Digests stand for the images in the shuffle, which also brings the copies
    of a log row together.
    """
    rows = log.select("log_id", "table_name", logged_key(keys).alias("row_id"), "operation",
                      image_digest("old_data").alias("_old"), image_digest("new_data").alias("_new"))
    rows = rows.filter(F.col("row_id").isNotNull()).repartition("table_name", "row_id").distinct()
    trail = Window.partitionBy("table_name", "row_id").orderBy("log_id")
    before = F.lag(F.struct("log_id", "operation", "_new")).over(trail)
    there = F.col("_before.operation").isin("INSERT", "UPDATE")
    change = F.col("operation").isin("UPDATE", "DELETE")
    problem = (
        F.when((F.col("operation") == "INSERT") & there, F.lit("exists"))
        .when(change & (F.col("_before.operation") == "DELETE"), F.lit("absent"))
        .when(change & there & ~F.coalesce(F.col("_old") == F.col("_before._new"), F.lit(False)), F.lit("mismatch"))
    )
    judged = rows.withColumn("_before", before).withColumn("problem", problem).filter(F.col("problem").isNotNull())
    return judged.select("log_id", "table_name", "row_id", F.col("_before.log_id").alias("previous_log_id"), "problem")


def with_effective_time(log: DataFrame) -> DataFrame:
    """Add ``effective_at``: the smallest ``changed_at`` among a log row and all rows after it.

    Restoring to a time takes every log row up to the last one written by
    then, so a row counts as soon as any later row does.
    """
    micros = F.unix_micros(F.col("changed_at").cast("timestamp"))
    turned = log.withColumn("_order", -F.col("log_id")).withColumn("_micros", -micros)
    later = running_max_before(turned, "_order", "_micros")
    earliest = F.timestamp_micros(-F.greatest("_prev_max", "_micros")).cast("timestamp_ntz")
    return later.withColumn("effective_at", earliest).drop("_order", "_micros", "_prev_max")


def version_history(bases: dict[str, DataFrame], log: DataFrame, keys: dict[str, str]) -> DataFrame:
    """Every version of every row with its content and the time it was valid.

    Rows of ``bases`` are version 0; each insert or update in the log opens
    the next one, and the key's next log row ends it (``valid_to`` is exclusive).
    """
    changes = with_effective_time(log.distinct()).filter(F.col("operation").isin(OPERATIONS)).select(
        "table_name", logged_key(keys).alias("row_id"), "log_id", "operation", "changed_by",
        F.col("effective_at").alias("valid_from"), F.col("new_data").alias("content")).filter(F.col("row_id").isNotNull())
    given = [df.select(F.lit(t).alias("table_name"), F.col(keys[t]).cast("long").alias("row_id"),
                       row_image([F.col(c) for c in df.columns]).alias("content")) for t, df in bases.items()]
    rows = changes.unionByName(reduce(DataFrame.unionByName, given), allowMissingColumns=True)
    trail = Window.partitionBy("table_name", "row_id").orderBy(F.col("log_id").asc_nulls_first())
    opened = F.count_if(F.col("operation").isin("INSERT", "UPDATE")).over(trail.rowsBetween(Window.unboundedPreceding, 0))
    dated = rows.withColumn("version", opened).withColumn("valid_to", F.lead("valid_from").over(trail))
    return dated.filter(F.col("operation").isNull() | (F.col("operation") != "DELETE")).select(
        "table_name", "row_id", "version", "log_id", "changed_by", "valid_from", "valid_to", "content")


def undo_plan(log: DataFrame, keys: dict[str, str], actor: str, start: _dt.datetime, end: _dt.datetime) -> DataFrame:
    """How to reverse what ``actor`` wrote from ``start`` until before ``end``: one row per changed row.

    ``remove`` a row the actor inserted, ``restore`` one to its image before
    the actor's first change, or ``conflict`` when somebody wrote it later or
    that image is missing. ``_last`` is the row's last change, to audit against.
    """
    theirs = F.coalesce((F.col("changed_by") == actor) & (F.col("changed_at") >= ntz(start)) & (F.col("changed_at") < ntz(end)), F.lit(False))
    rows = log.filter(F.col("table_name").isin(list(keys))).withColumn("row_id", logged_key(keys)).filter(F.col("row_id").isNotNull())
    per_key = rows.groupBy("table_name", "row_id").agg(
        F.min_by(F.struct("log_id", "operation", "old_data"), F.when(theirs, F.col("log_id"))).alias("_first"),
        F.max(F.when(~theirs, F.col("log_id"))).alias("_other"),
        F.max_by(F.struct("operation", "new_data"), "log_id").alias("_last")).filter(F.col("_first").isNotNull())
    inserted = F.coalesce(F.col("_first.operation") == "INSERT", F.lit(False))
    conflict = F.coalesce(F.col("_other") > F.col("_first.log_id"), F.lit(False)) | (~inserted & F.col("_first.old_data").isNull())
    action = F.when(conflict, "conflict").when(inserted, "remove").otherwise("restore")
    return per_key.select("table_name", "row_id", F.col("_first.log_id").alias("first_log_id"), action.alias("action"),
                          F.when(action == "restore", F.col("_first.old_data")).alias("restored_data"), "_last")


def reversal_rows(plan: DataFrame, log: DataFrame, actor: str, at: _dt.datetime) -> DataFrame:
    """Log rows that carry out an ``undo_plan``; replaying the log with them gives the corrected tables."""
    gone = F.col("_last.operation") == "DELETE"
    operation = F.when(F.col("action") == "remove", "DELETE").when(gone, "INSERT").otherwise("UPDATE")
    last = log.agg(F.max("log_id")).first()[0] or 0
    needed = (F.col("action") == "restore") | ((F.col("action") == "remove") & ~gone)
    rows = plan.filter(needed).select(
        "table_name", "row_id", operation.alias("operation"), F.when(~gone, F.col("_last.new_data")).alias("old_data"),
        F.col("restored_data").alias("new_data"), F.lit(actor).alias("changed_by"), ntz(at).alias("changed_at"))
    numbered = consecutive_ids(rows, ["table_name", "row_id"], "log_id", last + 1)
    return numbered.select(log.columns)
