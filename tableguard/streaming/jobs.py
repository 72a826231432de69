"""Continuous archiving, auditing and brute-force detection with Structured Streaming.

All three run from a checkpoint, so a stop and restart resumes where the
last committed micro-batch ended: the file sink and batch-keyed overwrites
make the output exactly-once.  ``available_now`` drains what is there and
stops (a one-off catch-up); without it the query keeps running.

State: copies of a log row are collapsed without streaming state.  Each
micro-batch is de-duplicated by log position and anti-joined with the
positions earlier batches wrote in the same range (a pushed-down range
filter, so files outside it are skipped), so memory does not grow with the
log.  Copies of a login attempt are dropped within the event-time watermark.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableguard.functions.text import is_decimal_text, normalize_email, parse_decimal_text


def read_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A file stream over a Parquet table stored as a folder or as a single file."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    local = path[7:] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        folder, name = os.path.split(local)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _run(writer, available_now: bool):
    q = (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
    if available_now:
        q.awaitTermination()
    return q


def not_yet_written(rows: DataFrame, folder: str, schema: str | T.StructType, key: str, batch_id: int) -> DataFrame:
    """Rows of a micro-batch whose ``key`` no earlier batch under ``folder`` wrote.

    Only keys written within this batch's key range are read (a range filter
    pushed to the Parquet scan), and this batch's own output is ignored, so a
    replayed batch rewrites all of it.  No per-key state is kept.
    """
    bounds = rows.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    if bounds["lo"] is None:
        return rows
    try:
        written = read_batches(rows.sparkSession, folder, schema)
    except AnalysisException:  # nothing written yet
        return rows
    earlier = written.filter((F.col("batch_id") != F.lit(batch_id))
                             & F.col(key).between(bounds["lo"], bounds["hi"])).select(key)
    return rows.join(earlier, key, "left_anti")


def archive_log(spark: SparkSession, source: str, schema: T.StructType, archive: str, checkpoint: str,
                key: str = "log_id", available_now: bool = True):
    """Continuously archive a change log to Parquet, one row per log position.

    Repeated deliveries collapse by ``key`` within a micro-batch and against
    what earlier batches archived (``not_yet_written``).  Each batch is
    written under ``batch_id=<n>`` with overwrite, so with the checkpoint a
    restart neither loses nor repeats rows.  Read the archive with
    ``read_batches``.
    """
    stream = read_stream(spark, source, schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates([key]).persist()
        try:
            new = not_yet_written(rows, archive, schema, key, batch_id)
            new.write.mode("overwrite").parquet(f"{archive}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


AUDIT_RESULT_SCHEMA = "log_id long, operation string, employee_id long, email string, salary_valid boolean"

EMPLOYEE_IMAGE = ("employee_id long, first_name string, last_name string, email string, department string, "
                  "job_title string, salary string, hire_date date")


def employee_changes(log: DataFrame) -> DataFrame:
    """Normalised, validated employee images from INSERT and UPDATE log rows."""
    rows = log.filter((F.col("table_name") == "employees") & F.col("operation").isin("INSERT", "UPDATE"))
    img = rows.select("log_id", "operation", F.from_json("new_data", EMPLOYEE_IMAGE).alias("r"))
    amount = parse_decimal_text(F.col("r.salary"), 38, 2)
    valid = F.coalesce(is_decimal_text(F.col("r.salary"), 38, 2) & (amount > 0), F.col("r.salary").isNull())
    return img.select("log_id", "operation", F.col("r.employee_id").alias("employee_id"),
                      normalize_email(F.col("r.email")).alias("email"), valid.alias("salary_valid"))


def audit_ingest(spark: SparkSession, source: str, schema: T.StructType, out: str, checkpoint: str,
                 available_now: bool = True):
    """Continuously normalise and validate employee row images of the change stream.

    Each micro-batch is written under ``batch_id=<n>`` with overwrite, so a
    replayed batch replaces its own output; invalid rows also go to a
    quarantine folder keyed the same way.  Copies of a log row are written
    once (``not_yet_written``).
    """
    stream = read_stream(spark, source, schema)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changes = employee_changes(batch.dropDuplicates(["log_id"])).persist()
        try:
            new = not_yet_written(changes, f"{out}/results", AUDIT_RESULT_SCHEMA, "log_id", batch_id)
            new.write.mode("overwrite").parquet(f"{out}/results/batch_id={batch_id}")
            new.filter(~F.col("salary_valid")).write.mode("overwrite").parquet(
                f"{out}/quarantine/batch_id={batch_id}")
        finally:
            changes.unpersist()

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def read_batches(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """All batch outputs under ``folder`` (``batch_id=<n>`` subfolders)."""
    if isinstance(schema, T.StructType):
        return spark.read.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.LongType())])).parquet(folder)
    return spark.read.schema(f"{schema}, batch_id long").parquet(folder)


WINDOW_COLUMNS = ["window_start", "window_end", "username", "ip_address", "failures"]
WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, username string, ip_address string, failures long"


def failure_alerts(spark: SparkSession, source: str, schema: T.StructType, alerts: str, checkpoint: str, threshold: int = 3,
                   window_minutes: int = 30, lateness: str = "48 hours", max_files: int | None = None, available_now: bool = True):
    """Write each window, user and address with at least ``threshold`` failed logins to ``alerts``, once and for good.

    A window is written when it closes: when attempts ``lateness`` after its end have been seen. Later rows
    for it may be dropped. Copies of an attempt count once within the watermark. Every micro-batch is
    written under ``batch_id=<n>`` with overwrite, so a restart neither loses nor repeats an alert. Windows that are
    still open are in the query's state: ``open_windows``.
    """
    stream = read_stream(spark, source, schema, max_files)
    fails = (stream.filter((F.col("success") == F.lit(False)) & F.col("attempted_at").isNotNull())
             .withColumn("ts", F.col("attempted_at").cast("timestamp"))
             .withWatermark("ts", lateness)
             .dropDuplicatesWithinWatermark(["attempt_id"]))
    counts = fails.groupBy(F.window("ts", f"{window_minutes} minutes").alias("w"), "username", "ip_address").agg(
        F.count(F.lit(1)).alias("failures"))
    closed = counts.filter(F.col("failures") >= threshold).select("w.start", "w.end", "username", "ip_address", "failures").toDF(*WINDOW_COLUMNS)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{alerts}/batch_id={batch_id}")

    writer = closed.writeStream.outputMode("append").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def _without_zone(windows: DataFrame) -> DataFrame:
    return windows.withColumns({c: F.col(c).cast("timestamp_ntz") for c in WINDOW_COLUMNS[:2]}).select(WINDOW_COLUMNS)


def closed_windows(spark: SparkSession, alerts: str) -> DataFrame:
    """All alerts written so far."""
    return _without_zone(read_batches(spark, alerts, WINDOW_SCHEMA))


def open_windows(spark: SparkSession, checkpoint: str, threshold: int = 3) -> DataFrame:
    """Windows that may still grow and have reached ``threshold``, as of the last finished micro-batch.

    They are read from the state that the query keeps, so the log isn't counted again.
    """
    operators = spark.read.format("state-metadata").load(checkpoint).filter("operatorName = 'stateStoreSave'")
    state = spark.read.format("statestore").option("operatorId", operators.first()["operatorId"]).load(checkpoint)
    rows = state.select("key.window.start", "key.window.end", "key.username", "key.ip_address", "value.count").toDF(*WINDOW_COLUMNS)
    return _without_zone(rows.filter(F.col("failures") >= threshold))
