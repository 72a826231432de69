"""Writing table versions: Parquet folders committed by a manifest written last.

A version folder holds one Parquet folder per table and a ``_manifest``
folder.  Readers treat a folder without a manifest as not existing, which
gives all-or-nothing visibility for multi-table changes without a
transactional table format.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"

MANIFEST_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("column_count", T.IntegerType()),
    T.StructField("content_checksum", T.StringType()),
    T.StructField("schema_json", T.StringType()),
    T.StructField("encrypted_columns", T.StringType()),
    T.StructField("snapshot_name", T.StringType()),
    T.StructField("created_at", T.StringType()),
    T.StructField("rules_json", T.StringType()),
    T.StructField("log_position", T.LongType()),
    T.StructField("reused_files", T.ArrayType(T.StringType())),
])


def write_parquet(df: DataFrame, path: str, codec: str = "zstd", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to a new folder (never overwriting) and return the stored rows."""
    w = df.write.mode("errorifexists").option("compression", codec)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path)


def write_manifest(spark: SparkSession, folder: str, rows: list[dict]) -> DataFrame:
    """Write the manifest of a version folder; this is the commit point."""
    full = [{f.name: r.get(f.name) for f in MANIFEST_SCHEMA.fields} for r in rows]
    df = spark.createDataFrame(full, MANIFEST_SCHEMA).coalesce(1)
    df.write.mode("errorifexists").json(f"{folder}/{MANIFEST}")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of a committed folder; fails when the folder has none."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{folder}/{MANIFEST}")
    except Exception as e:  # the reader raises when the path does not exist
        raise FileNotFoundError(f"{folder} has no manifest and is not a committed snapshot") from e


def manifest_entries(spark: SparkSession, folder: str) -> list[dict]:
    """Manifest rows as dicts (one per table: small, bounded by the table count)."""
    rows = read_manifest(spark, folder).collect()
    if not rows:
        raise FileNotFoundError(f"{folder} has an empty manifest")
    return [r.asDict() for r in rows]


def schema_of(entry: dict) -> T.StructType:
    return T.StructType.fromJson(json.loads(entry["schema_json"]))


def read_stored(spark: SparkSession, folder: str, entry: dict) -> DataFrame:
    """Read one table of a committed folder with the schema stored in its manifest.

    Files that the manifest takes over from an earlier snapshot are read where they lie.
    """
    return spark.read.schema(schema_of(entry)).parquet(f"{folder}/{entry['table_name']}", *(entry["reused_files"] or []))


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the stored file path and size of every row (hidden file metadata)."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"),
                     F.col("_metadata.file_size").alias("_file_size"))


def count_rows(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several tables in a single job."""
    from functools import reduce

    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("t"), "n") for name, df in tables.items()]
    return {r["t"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}


def write_tables(spark: SparkSession, folder: str, tables: dict[str, DataFrame], codec: str = "zstd",
                 extra: dict | None = None, workers: int = 8) -> dict[str, DataFrame]:
    """Write several tables side by side and commit them with one manifest.

    Writes run concurrently (one Spark job each), counts come from the stored
    files in one job, and the manifest is written last.  Returns name ->
    stored rows.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(tables)))) as pool:
        futures = {n: pool.submit(write_parquet, df, f"{folder}/{n}", codec) for n, df in tables.items()}
        stored = {n: f.result() for n, f in futures.items()}
    counts = count_rows(stored)
    write_manifest(spark, folder, [
        {"table_name": n, "row_count": counts[n], "column_count": len(df.columns), "schema_json": df.schema.json(),
         **(extra or {})} for n, df in tables.items()])
    return stored
