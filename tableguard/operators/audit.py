"""Audit trail rows and their readable summaries.

An audit row records one changed row: table, operation, the whole row
before (``old_data``) and after (``new_data``) as JSON objects, the actor and
the time.  Old is NULL on INSERT and new is NULL on DELETE.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.functions.text import ntz

# JSON rendering of row images: every field present (NULL as null) and
# timestamps to the microsecond.
IMAGE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

AUDIT_COLUMNS = ["table_name", "operation", "row_id", "old_data", "new_data", "changed_by", "changed_at"]


def row_image(cols: list[Column]) -> Column:
    """JSON object of a whole row."""
    return F.to_json(F.struct(*cols), IMAGE_OPTIONS)


def audit_changes(changes: DataFrame, table: str, key: str, operation: str, columns: list[str],
                  actor: str, as_of: _dt.datetime, old_prefix: str = "", new_prefix: str | None = "new_",
                  exclude: tuple[str, ...] = ()) -> DataFrame:
    """Audit rows for changed rows.

    ``changes`` holds the old image under ``old_prefix + column`` and the new
    under ``new_prefix + column``; pass ``old_prefix=None`` for inserts and
    ``new_prefix=None`` for deletes.  Columns in ``exclude`` (secrets, for
    instance) are left out of both images.
    """
    kept = [c for c in columns if c not in exclude]
    old = (row_image([F.col(f"{old_prefix}{c}").alias(c) for c in kept]) if old_prefix is not None
           else F.lit(None).cast("string"))
    new = (row_image([F.col(f"{new_prefix}{c}").alias(c) for c in kept]) if new_prefix is not None
           else F.lit(None).cast("string"))
    key_col = F.col(f"{new_prefix}{key}") if old_prefix is None else F.col(f"{old_prefix}{key}")
    return changes.select(
        F.lit(table).alias("table_name"), F.lit(operation).alias("operation"),
        key_col.cast("long").alias("row_id"), old.alias("old_data"), new.alias("new_data"),
        F.lit(actor).alias("changed_by"), ntz(as_of).alias("changed_at"),
    )


def image_field(image: str, field: str) -> Column:
    """A field of a JSON image as text; NULL when missing or JSON null."""
    return F.get_json_object(F.col(image), f"$.{field}")


def summary_label() -> Column:
    """'Added: ', 'Updated: ' or 'Deleted: ' plus the row's e-mail or username.

    Updates fall back to '?' without trying the username; deletes read the
    old image.  Any other operation gives NULL.
    """
    op = F.col("operation")
    return (
        F.when(op == "INSERT", F.concat(F.lit("Added: "), F.coalesce(
            image_field("new_data", "email"), image_field("new_data", "username"), F.lit("?"))))
        .when(op == "UPDATE", F.concat(F.lit("Updated: "), F.coalesce(
            image_field("new_data", "email"), F.lit("?"))))
        .when(op == "DELETE", F.concat(F.lit("Deleted: "), F.coalesce(
            image_field("old_data", "email"), image_field("old_data", "username"), F.lit("?"))))
    )


def distinct_log(log: DataFrame) -> DataFrame:
    """One row per log_id: copies are identical rows, so a hash ``distinct`` collapses them."""
    if "log_id" not in log.columns:
        raise ValueError("log_id is needed to collapse redelivered copies")
    return log.distinct()


def audit_summary(log: DataFrame) -> DataFrame:
    """One labelled row per log_id; the images are read for the label and not shuffled."""
    return distinct_log(log.select("log_id", "table_name", "operation", "changed_by", "changed_at",
                                   summary_label().alias("summary")))


def field_changes(log: DataFrame) -> DataFrame:
    """One row per (UPDATE log row, field) whose JSON value changed.

    Values are compared as JSON values (parsed as variants): numbers by
    numeric value, strings exactly, a missing field equal to null.  Output
    values are the string itself for JSON strings and the JSON text
    otherwise.
    """
    upd = distinct_log(log.filter(F.col("operation") == "UPDATE")).select(
        "log_id", "table_name", "old_data", "new_data"
    )
    keys = F.array_union(F.coalesce(F.json_object_keys("old_data"), F.array().cast("array<string>")),
                         F.coalesce(F.json_object_keys("new_data"), F.array().cast("array<string>")))
    exploded = upd.select("log_id", "table_name", "old_data", "new_data", F.explode(keys).alias("field"))
    om = F.from_json("old_data", "map<string,variant>")
    nm = F.from_json("new_data", "map<string,variant>")
    with_v = exploded.withColumn("ov", F.element_at(om, F.col("field"))).withColumn(
        "nv", F.element_at(nm, F.col("field"))
    )

    def is_null(v: str) -> Column:
        return F.col(v).isNull() | F.is_variant_null(F.col(v))

    def kind(v: str) -> Column:
        t = F.schema_of_variant(F.col(v))
        return F.when(t.startswith("DECIMAL") | t.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
                      F.lit("number")).otherwise(t)

    def num_equal() -> Column:
        exact = F.try_variant_get(F.col("ov"), "$", "decimal(38,18)") == F.try_variant_get(
            F.col("nv"), "$", "decimal(38,18)")
        approx = F.try_variant_get(F.col("ov"), "$", "double") == F.try_variant_get(F.col("nv"), "$", "double")
        return F.coalesce(exact, approx, F.lit(False))

    same = (
        F.when(is_null("ov") & is_null("nv"), F.lit(True))
        .when(is_null("ov") | is_null("nv"), F.lit(False))
        .when((kind("ov") == "number") & (kind("nv") == "number"), num_equal())
        .otherwise(F.to_json(F.col("ov")) == F.to_json(F.col("nv")))
    )

    def text(v: str, image: str) -> Column:
        return F.when(is_null(v), F.lit(None).cast("string")).when(
            F.schema_of_variant(F.col(v)) == "STRING", F.variant_get(F.col(v), "$", "string")
        ).otherwise(F.expr(f"get_json_object({image}, concat('$.', field))"))

    return with_v.filter(~same).select(
        "log_id", "table_name", "field", text("ov", "old_data").alias("old_value"),
        text("nv", "new_data").alias("new_value"),
    )
