"""Reading SQL dumps: INSERT statements in plain text, back into typed tables.

A line break ends a line but not always a statement, since values may hold line breaks and semicolons. Whether a
piece of the text begins inside quotes depends on all text before it. So each piece first tells, for both
cases, in which state it ends and how many statements end in it; a scan over these reports settles the case
of every piece, and the pieces are then cut into statements side by side.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableguard.sources.store import write_parquet, write_tables

LITERAL = r"('(?:[^']++|'')*+'|[^\s,;()']++)"


def _cut(line: str, quoted: bool) -> tuple[list[str], bool]:
    """A line cut after each semicolon outside quotes, and whether it ends inside quotes; nothing for a comment line."""
    if not quoted and line.startswith("--"):
        return [], quoted
    parts, held = [], []
    for k, text in enumerate(line.split("'")):
        if k:
            quoted = not quoted
            held.append("'")
        if not quoted:
            *ended, text = text.split(";")
            for one in ended:
                parts.append("".join([*held, one, ";"]))
                held = []
        held.append(text)
    return [*parts, "".join(held)], quoted


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], Iterator[str]]]:
    """((file, start), lines) of each piece of text in a task."""
    rows = ((f, s, line) for b in batches for f, s, line in zip(b["file"].to_pylist(), b["start"].to_pylist(), b["value"].to_pylist(), strict=True))
    for piece, held in groupby(rows, lambda r: r[:2]):
        yield piece, (r[2] for r in held)


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for (file, start), lines in _pieces(batches):
        states, ends = [False, True], [0, 0]
        for line in lines:
            for case in (0, 1):
                parts, states[case] = _cut(line, states[case])
                ends[case] += max(len(parts) - 1, 0)
        yield pa.record_batch({"file": [file], "start": [start], "quoted": [states], "ends": [ends]})


def _settled(reports: DataFrame) -> dict[tuple[str, int], tuple[bool, int]]:
    """For each piece whether it begins inside quotes, and how many statements end before it; a few bytes a piece."""
    begins = {}
    for _, pieces in groupby(sorted(reports.collect()), lambda r: r.file):
        quoted, ends = False, 0
        for r in pieces:
            begins[r.file, r.start] = quoted, ends
            quoted, ends = r.quoted[quoted], ends + r.ends[quoted]
    return begins


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """(statement) for each statement in the text files under ``path``, from INSERT to semicolon.

    Comment lines are left out, and so is white space around statements; inside quotes everything is kept. A
    statement must end in the file in which it begins.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
    begins = _settled(lines.mapInArrow(_reports, "file string, start long, quoted array<boolean>, ends array<long>"))

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (file, start), lines in _pieces(batches):
            quoted, number = begins[file, start]
            # The first statement may have begun in an earlier piece, the last one may end in a later one.
            held, edge, rows = [], True, []
            for line in lines:
                parts, quoted = _cut(line, quoted)
                for k, part in enumerate(parts):
                    if k:
                        rows.append((file, number, start, edge, "\n".join(held)))
                        held, edge, number = [], False, number + 1
                    held.append(part)
                if len(rows) >= 4096:
                    yield made(rows)
                    rows = []
            yield made([*rows, (file, number, start, True, "\n".join(held))])

    def made(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], ["file", "number", "start", "edge", "text"])

    parts = lines.mapInArrow(work, "file string, number long, start long, edge boolean, text string")
    inner = parts.filter("NOT edge").select("text")
    # Only what touches a piece's edge is put together.
    joined = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("start", "text"))), lambda p: p["text"]), "\n")
    outer = parts.filter("edge").groupBy("file", "number").agg(joined.alias("text")).select("text")
    return inner.unionByName(outer).select(F.btrim("text", F.lit(" \t\r\n")).alias("statement")).filter("statement != ''")


def inserted_rows(statements: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """The rows that the INSERT statements put into ``table``, with its declared types; columns are matched by name.

    NULL and the empty string stay apart. A value that doesn't fit its type fails; a column that a statement doesn't name is NULL.
    """
    head = rf"(?is)^INSERT\s+INTO\s+{table}\s*\(([^)]*)\)\s*VALUES\s*\("
    own = statements.filter(F.col("statement").rlike(head))
    names = F.transform(F.split(F.regexp_extract("statement", head, 1), ","), lambda c: F.btrim(c))
    values = F.transform(F.regexp_extract_all(F.regexp_replace("statement", head, ""), F.lit(LITERAL), F.lit(1)), lambda v: F.when(
        v.startswith("'"), F.replace(F.substring(v, F.lit(2), F.length(v) - 2), F.lit("''"), F.lit("'"))).when(F.upper(v) != "NULL", v))
    row = own.select(F.map_from_arrays(names, values).alias("row"))
    return row.select(*(F.try_element_at("row", F.lit(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields))


def load_dump(spark: SparkSession, path: str, schemas: dict[str, T.StructType], folder: str) -> dict[str, DataFrame]:
    """Load the tables of a dump and commit them in a new ``folder``; the text is cut into statements once."""
    name = F.lower(F.regexp_extract("statement", r"(?i)^INSERT\s+INTO\s+(\w+)", 1))
    statements = write_parquet(read_statements(spark, path).withColumn("table", name), f"{folder}/_statements", partition_by=["table"])
    return write_tables(spark, folder, {t: inserted_rows(statements.filter(F.col("table") == t), t, s) for t, s in schemas.items()})
