"""Helpers that the operators of this package share."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tableguard.session import ensure_checkpoint_dir

#: An executor holds a few copies of a batch for each of its Python workers.
BATCH_BYTES = "8m"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def mapped(df: DataFrame, work: Callable[[pa.RecordBatch], pa.RecordBatch | None], schema: str) -> DataFrame:
    """Apply ``work`` to Arrow batches of limited size: long texts make short batches."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows and (made := work(batch)) is not None and made.num_rows:
                yield made

    return df.mapInArrow(each, schema)


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The text of a tokenizer file in ``folder`` (default: TOKENIZER_DIR); a few MB that tasks get with their code."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
