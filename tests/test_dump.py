"""SQL dumps read back wherever the text is cut. All rows are made up."""

import tempfile

import pytest
from pyspark.sql import functions as F

from tableguard.functions.text import insert_statement
from tableguard.operators.dump import load_dump, read_statements
from tableguard.sources import catalog

ODD = ["it's", "a;b", "two\nlines;\n-- no comment\n\n end", "", None, "''", "';", "\r\n tab\t", "NULL", "(1, 2)", "é水😀", "\n", "x" * 3000 + "'", " -- ", ");"]


@pytest.mark.parametrize("piece", [401, 10**7])
def test_dump_round_trip(spark, piece):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    schema = catalog.SCHEMAS["patients"]
    base = spark.createDataFrame([(k, t) for k, t in enumerate(ODD * 3)], "id long, notes string")
    tables = {
        "patients": base.select(*(F.col("id" if f.name == "id" else "notes").alias(f.name) if f.name in ("id", "address", "phone")
                                  else F.lit({"birth_date": "1970-01-02", "created_at": "2026-01-02 03:04:05.000006"}.get(f.name)).cast(f.dataType).alias(f.name) for f in schema)),
        "prescriptions": base.select("id", F.lit(None).cast("long").alias("treatment_id"), F.col("notes").alias("drug"), F.lit("2").alias("dose"),
                                     F.lit(-3).cast("short").alias("days"), "notes"),
    }
    lines = tables["patients"].select(insert_statement(tables["patients"], "patients").alias("value")).union(
        tables["prescriptions"].select(insert_statement(tables["prescriptions"], "prescriptions")))
    lines = lines.union(spark.createDataFrame([("-- it's a comment; really",), ("",), ("  ",)], "value string")).orderBy(F.xxhash64("value"))
    lines.coalesce(2).write.text(f"{work}/dump")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        assert read_statements(spark, f"{work}/dump").count() == 6 * len(ODD)
        loaded = load_dump(spark, f"{work}/dump", {t: catalog.SCHEMAS[t] for t in tables}, f"{work}/loaded")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, table in tables.items():
        assert loaded[name].columns == table.columns
        assert sorted(map(repr, loaded[name].collect())) == sorted(map(repr, table.collect()))
