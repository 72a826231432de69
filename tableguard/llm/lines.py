"""Line deduplication by overlapping windows of three lines.

A single line repeats by chance; three in a row rarely do. Every window of three consecutive
non-blank lines is hashed, the first place of each repeated window is found across all
documents, and the lines under its later places are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tableguard.llm.frames import stored, table

WINDOW_LINES = 3


@F.udf(StringType(), useArrow=True)
def _without(text: str | None, starts: list[int] | None) -> str | None:
    """Drop the lines that any of the windows covers; windows count non-blank lines only."""
    if text is None:
        return None
    covered = {k + j for k in starts for j in range(WINDOW_LINES)}
    kept, at = [], -1
    for line in text.split("\n"):
        at += bool(filled := line.strip(" "))
        if not filled or at not in covered:
            kept.append(line)
    return "\n".join(kept)


def line_windows(docs: DataFrame) -> DataFrame:
    """(window, doc_id, at): two 64-bit hashes of each window, and where it lies."""
    lines = F.filter(F.transform(F.split("text", "\n"), F.trim), lambda x: x != "")
    held = docs.select("doc_id", lines.alias("lines")).filter(F.size("lines") >= WINDOW_LINES)
    starts = F.sequence(F.lit(1), F.size("lines") - (WINDOW_LINES - 1))
    window = F.transform(starts, lambda k: F.struct(
        F.xxhash64(F.slice("lines", k, WINDOW_LINES)).alias("a"),
        F.xxhash64(F.lit(1), F.slice("lines", k, WINDOW_LINES)).alias("b")))
    return held.select("doc_id", F.posexplode(window).alias("at", "window"))


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, starts): the windows of each document that occurred before, by doc_id, then place."""
    windows = stored(line_windows(docs))
    place = F.struct("doc_id", "at")
    firsts = stored(windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).filter(
        "first != last").select("window", "first"))
    later = windows.join(firsts, "window").filter(place > F.col("first"))
    return later.groupBy("doc_id").agg(F.collect_set("at").alias("starts"))


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs`` (doc_id, text, ...), later occurrences of repeated windows removed.

    Blanks around a line don't count; blank lines stay. Documents with fewer than three lines stay
    as they are, and so do NULL and empty texts. Rows that share a doc_id are one document. Windows
    that overlap within a text are occurrences too: a line repeated over and over is kept once.
    """
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))
    found = repeated_windows(docs.select("doc_id", "text")).withColumnRenamed("doc_id", "key")
    joined = keyed.join(found, "key", "left")
    # Only texts that lose lines pass through Python.
    shorter = _without(F.when(F.col("starts").isNotNull(), F.col("row.text")), F.col("starts"))
    text = F.when(F.col("starts").isNull(), F.col("row.text")).otherwise(shorter)
    out = joined.select(*(text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def line_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that repeat, and how many characters went."""
    docs = table(spark, root, "documents").select("doc_id", "text", F.length("text").alias("chars_before"))
    return without_repeated_lines(docs).withColumn("chars_removed", F.col("chars_before") - F.length("text")).drop("chars_before")
