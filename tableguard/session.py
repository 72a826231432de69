"""Session helpers: the UTC contract and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Hospital timestamps are instants and are rendered, truncated and compared
    in UTC; company timestamps carry no zone.  Every job calls this first so a
    cluster default zone can never shift a day boundary.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Snapshots, archives, quarantines and stream checkpoints default to a
    subfolder of it, so every executor of a cluster sees the same files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "snapshots, archives and stream checkpoints"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/tableguard/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point Dataset.checkpoint() at the shared work folder when unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/tableguard/_lineage")
