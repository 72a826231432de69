"""Token counts of whole documents."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableguard.llm.bpe import counter_for
from tableguard.llm.frames import mapped, table, tokenizer_definition

CONTEXT_TOKENS = 1024


def token_counts(docs: DataFrame, definition: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) of each row of ``docs`` (doc_id, text), in one pass without a shuffle.

    A NULL text counts as empty, with 0 tokens. Repeated rows stay repeated; other columns are
    ignored. A text of any length is counted in chunks, so memory holds the text and one chunk.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = counter_for(definition)
        texts = pc.fill_null(batch["text"], "")
        tokens = pa.array([counter.count(t.as_py()) for t in texts], pa.int64())
        return pa.record_batch({
            "doc_id": batch["doc_id"], "n_bytes": pc.binary_length(texts).cast(pa.int64()),
            "n_tokens": tokens, "over_limit": pc.greater(tokens, limit)})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return mapped(rows, count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


def token_report(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which ones exceed a context of 1,024 tokens."""
    return token_counts(table(spark, root, "documents"), tokenizer_definition())
