"""Integrity rules: value checks, unique keys, references, typed loads and write rules.

A rule is broken only when its predicate is false (SQL CHECK semantics); a
NULL input passes unless the rule is a NOT NULL rule.  Every check is one scan
per table plus, for references, one anti or outer join per foreign key.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableguard.functions.text import DECIMAL_TEXT, normalize_email, parse_decimal_text
from tableguard.operators.admission import admitted_in_order
from tableguard.sources.catalog import ForeignKey, Rule, TableSpec


def broken(rule: Rule) -> Column:
    """True when ``rule`` is violated."""
    holds = F.expr(rule.predicate) if isinstance(rule.predicate, str) else rule.predicate
    return ~F.coalesce(holds, F.lit(not rule.null_fails))


def broken_rules(rules: list[Rule]) -> Column:
    """Array of the names of broken rules (empty when the row is valid)."""
    if not rules:
        return F.array().cast("array<string>")
    names = F.array(*[F.when(broken(r), F.lit(r.name)) for r in rules])
    return F.filter(names, lambda x: x.isNotNull())


def constraint_violations(db: dict[str, DataFrame], rules: dict[str, list[Rule]],
                          key: str = "id") -> DataFrame:
    """One row (table_name, id, rule) per row and broken rule."""
    parts = []
    for table, table_rules in rules.items():
        parts.append(
            db[table]
            .select(F.lit(table).alias("table_name"), F.col(key).alias("id"),
                    F.explode(broken_rules(table_rules)).alias("rule"))
        )
    return reduce(DataFrame.unionByName, parts)


def split_valid(df: DataFrame, rules: list[Rule]) -> tuple[DataFrame, DataFrame]:
    """Quarantine mode: (valid rows, quarantined rows with a ``broken_rules`` array)."""
    tagged = df.withColumn("broken_rules", broken_rules(rules))
    return (tagged.filter(F.size("broken_rules") == 0).drop("broken_rules"),
            tagged.filter(F.size("broken_rules") > 0))


def unique_key_violations(db: dict[str, DataFrame],
                          keys: list[tuple[str, tuple[str, ...]]]) -> DataFrame:
    """Key values held by two or more rows; a value with a NULL part never collides."""
    parts = []
    for table, cols in keys:
        df = db[table].select(*cols)
        for c in cols:
            df = df.filter(F.col(c).isNotNull())
        counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("occurrences"))
        parts.append(
            counts.filter(F.col("occurrences") > 1).select(
                F.lit(table).alias("table_name"),
                F.lit(",".join(cols)).alias("key_columns"),
                F.concat_ws("|", *[F.col(c).cast("string") for c in cols]).alias("key_value"),
                "occurrences",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def orphan_rows(db: dict[str, DataFrame], fks: list[ForeignKey], child_key: str = "id") -> DataFrame:
    """Child rows whose non-NULL foreign key matches no parent key."""
    parts = []
    for fk in fks:
        child = db[fk.child].select(F.col(child_key).alias("child_id"), F.col(fk.column).alias("v"))
        parent = db[fk.parent].select(F.col(fk.parent_column).alias("v"))
        missing = child.filter(F.col("v").isNotNull()).join(parent, "v", "left_anti")
        parts.append(missing.select(
            F.lit(fk.child).alias("child_table"), F.lit(fk.column).alias("fk_column"),
            "child_id", F.col("v").alias("missing_value"),
        ))
    return reduce(DataFrame.unionByName, parts)


def rule_report(db: dict[str, DataFrame], stored: dict[str, dict]) -> DataFrame:
    """Rows that break each stored rule, and whether the rule can be enabled.

    ``stored``: table -> its ``checks``, ``keys`` and ``references`` as a
    snapshot keeps them. One row per rule: table_name, kind, rule,
    broken_rows (for a key, all rows whose value repeats) and enabled.
    """
    parts = []

    def add(rows: DataFrame, table: str, kind: str, rule: str) -> None:
        parts.append(rows.select(F.lit(table).alias("table_name"), F.lit(kind).alias("kind"), F.lit(rule).alias("rule"),
                                 F.coalesce("broken_rows", F.lit(0)).cast("long").alias("broken_rows")))

    for table, kept in stored.items():
        checks = [Rule(**c) for c in kept["checks"]]
        if checks:
            counts = db[table].agg(*[F.count_if(broken(r)).alias(r.name) for r in checks])
            entries = [F.struct(F.lit(table).alias("table_name"), F.lit("check").alias("kind"), F.lit(r.name).alias("rule"),
                                F.col(r.name).alias("broken_rows")) for r in checks]
            parts.append(counts.select(F.inline(F.array(*entries))))
        for columns in kept["keys"]:
            repeated = unique_key_violations(db, [(table, tuple(columns))])
            add(repeated.agg(F.sum("occurrences").alias("broken_rows")), table, "unique", ",".join(columns))
        for reference in kept["references"]:
            orphans = orphan_rows(db, [ForeignKey(**reference)])
            add(orphans.agg(F.count(F.lit(1)).alias("broken_rows")), table, "reference", reference["column"])
    return reduce(DataFrame.unionByName, parts).withColumn("enabled", F.col("broken_rows") == 0)


def with_reference_flags(df: DataFrame, db: dict[str, DataFrame], fks: list[ForeignKey]) -> DataFrame:
    """Add ``orphan_of`` (array of foreign-key columns that point to no parent)."""
    flags = []
    out = df
    for i, fk in enumerate(fks):
        ok = f"_ref_ok_{i}"
        parent = db[fk.parent].select(F.col(fk.parent_column).alias(f"_ref_{i}")).distinct()
        out = out.join(parent.withColumn(ok, F.lit(True)),
                       out[fk.column] == parent[f"_ref_{i}"], "left").drop(f"_ref_{i}")
        flags.append(F.when(F.col(fk.column).isNotNull() & F.col(ok).isNull(),
                            F.lit(f"orphan:{fk.column}")))
    arr = F.filter(F.array(*flags), lambda x: x.isNotNull()) if flags else F.array().cast("array<string>")
    out = out.withColumn("orphan_of", arr)
    return out.drop(*[f"_ref_ok_{i}" for i in range(len(fks))])


def quarantine_reasons(db: dict[str, DataFrame], table: str, rules: list[Rule],
                       fks: list[ForeignKey]) -> DataFrame:
    """Rows of ``table`` with ``reasons``: broken rule names and orphaned references.

    Parents are judged as given, not after their own quarantine.
    """
    own = [fk for fk in fks if fk.child == table]
    df = with_reference_flags(db[table], db, own)
    return df.withColumn("reasons", F.concat(broken_rules(rules), F.col("orphan_of"))).drop("orphan_of")


def duplicate_groups(df: DataFrame, by: Column, id_col: str, out_name: str) -> DataFrame:
    """Values of ``by`` held by two or more rows, with the ids sorted ascending."""
    keyed = df.select(by.alias(out_name), F.col(id_col).alias("_id"))
    counts = keyed.groupBy(out_name).agg(F.count(F.lit(1)).alias("records")).filter(
        F.col("records") >= 2
    )
    # Only rows of repeated values are collected.
    dup = keyed.join(counts.select(out_name), out_name, "left_semi")
    return dup.groupBy(out_name).agg(
        F.sort_array(F.collect_list("_id")).alias("ids"), F.count(F.lit(1)).alias("records")
    )


def duplicate_patients(patients: DataFrame) -> DataFrame:
    """Patients sharing a national id: the record to keep and those to merge into it."""
    groups = duplicate_groups(patients, F.col("national_id"), "id", "national_id")
    return groups.select(
        "national_id",
        F.col("ids")[0].alias("kept_id"),
        F.slice("ids", 2, F.size("ids") - 1).alias("duplicate_ids"),
        "records",
    )


def email_collisions(employees: DataFrame) -> DataFrame:
    """Employee e-mails that become equal once normalised."""
    groups = duplicate_groups(employees.filter(F.col("email").isNotNull()),
                              normalize_email(F.col("email")), "employee_id", "email")
    return groups.select("email", F.col("ids").alias("employee_ids"),
                         F.col("records").alias("occurrences"))


def normalize_and_flag(df: DataFrame, table: str, key: str, email_col: str = "email") -> DataFrame:
    """(table_name, row_id, normalised email, collides with another row of the table)."""
    norm = df.select(F.col(key).alias("row_id"), normalize_email(F.col(email_col)).alias("email"))
    counts = norm.filter(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("_n")
    )
    out = norm.join(counts, "email", "left")
    return out.select(F.lit(table).alias("table_name"), "row_id", "email",
                      F.coalesce(F.col("_n") > 1, F.lit(False)).alias("collides"))


def fill_defaults(df: DataFrame, fills: dict[str, Column], defaults: dict[str, Column] | None = None) -> DataFrame:
    """Insert-time defaults.

    ``fills`` replace NULLs (a fill-if-null rule, as a BEFORE INSERT trigger
    does); ``defaults`` supply columns that are absent from the input (column
    DEFAULTs apply only to omitted columns).
    """
    out = df
    for c, v in (defaults or {}).items():
        if c not in out.columns:
            out = out.withColumn(c, v)
    for c, v in fills.items():
        out = out.withColumn(c, F.coalesce(F.col(c), v))
    return out


def validate_amount(df: DataFrame, text_col: str, key: str, on_error: str = "flag") -> DataFrame:
    """Parse an amount and reject values that are <= 0 or malformed.

    ``on_error``: ``flag`` returns every row with ``valid``; ``fail`` raises
    on the first invalid row (through ``raise_error``, inside the query).
    """
    amount = parse_decimal_text(F.col(text_col))
    valid = ~((amount <= 0) | (F.col(text_col).isNotNull() & amount.isNull()))
    valid = F.coalesce(valid, F.lit(True))
    out = df.select(
        F.col(key), amount.alias("amount"), valid.alias("valid"),
        F.when(~valid, F.col(text_col)).alias("rejected_value"),
    )
    if on_error == "fail":
        out = out.withColumn(
            "valid",
            F.when(F.col("valid"), F.lit(True)).otherwise(
                F.raise_error(F.concat(F.lit("invalid amount: "),
                                       F.coalesce(F.col("rejected_value"), F.lit("NULL"))))
            ),
        )
    return out


def split_amounts(df: DataFrame, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Quarantine mode of ``validate_amount``: (rows with a valid or no amount, rejected rows), all columns kept."""
    amount = parse_decimal_text(F.col(text_col))
    valid = F.col(text_col).isNull() | F.coalesce(amount > 0, F.lit(False))
    return df.filter(valid), df.filter(~valid)


def load_typed(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Coerce rows into ``spec.schema``; (accepted typed rows, rejects with reason).

    The reason is the first column, in schema order, whose value does not fit:
    a failed cast, an over-long string (characters, not bytes), or malformed
    decimal text.
    """
    checks = []
    typed = []
    for f in spec.schema.fields:
        src = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            value = src.cast("string")
            bad = F.length(value) > spec.max_lengths[f.name] if f.name in spec.max_lengths else F.lit(False)
        elif isinstance(f.dataType, T.DecimalType):
            text = src.cast("string")
            value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f.dataType))
            bad = text.isNotNull() & value.isNull()
        else:
            value = src.try_cast(f.dataType)
            bad = src.isNotNull() & value.isNull()
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f.name)))
        typed.append(value.alias(f.name))
    reason = F.coalesce(*checks) if checks else F.lit(None).cast("string")
    tagged = df.select(*typed, reason.alias("reason"))
    accepted = tagged.filter(F.col("reason").isNull()).drop("reason")
    rejects = df.join(
        tagged.filter(F.col("reason").isNotNull()).select(spec.key[0], "reason"), spec.key[0], "inner"
    ) if spec.key else tagged.filter(F.col("reason").isNotNull())
    return accepted, rejects


def load_outcome(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per input row: key, accepted and the rejecting column (NULL when accepted)."""
    checks = []
    for f in spec.schema.fields:
        src = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            bad = F.length(src.cast("string")) > spec.max_lengths[f.name] if f.name in spec.max_lengths else F.lit(False)
        elif isinstance(f.dataType, T.DecimalType):
            text = src.cast("string")
            bad = text.isNotNull() & F.when(text.rlike(DECIMAL_TEXT), text.try_cast(f.dataType)).isNull()
        else:
            bad = src.isNotNull() & src.try_cast(f.dataType).isNull()
        checks.append(F.when(F.coalesce(bad, F.lit(False)), F.lit(f.name)))
    reason = F.coalesce(*checks)
    return df.select(F.col(spec.key[0]), reason.isNull().alias("accepted"), reason.alias("reason"))


def append_outcomes(incoming: DataFrame, existing: DataFrame, key: str, order_col: str,
                    email_col: str, salary_col: str, fill_date_col: str,
                    as_of: _dt.date) -> DataFrame:
    """Decide the outcome of each incoming row of a batch append.

    First match wins: ``bad_salary``, ``duplicate_key`` (key already present or appended earlier),
    ``duplicate_email`` (normalised e-mail already present or appended earlier), else ``appended``. A
    rejected row blocks no later one, whatever the reason. ``order_col`` must be a unique long.
    """
    rows = incoming.withColumn(email_col, normalize_email(F.col(email_col))).withColumn(
        fill_date_col, F.coalesce(F.col(fill_date_col), F.lit(as_of)))
    amount = parse_decimal_text(F.col(salary_col))
    rows = rows.withColumn("_bad_salary", F.col(salary_col).isNotNull() & F.coalesce(amount <= 0, F.lit(True)))
    emails = existing.select(normalize_email(F.col(email_col)).alias(email_col))
    free = rows.filter(~F.col("_bad_salary")).select(order_col, key, email_col).join(
        existing.select(key), key, "left_anti").join(emails, email_col, "left_anti")
    appended = free.join(admitted_in_order(free, order_col, [key, email_col]), order_col, "left_semi")
    for column, present in ((key, existing.select(key)), (email_col, emails)):
        # An existing row comes before all incoming ones.
        since = present.withColumn("_since", F.lit(None).cast("long")).unionByName(
            appended.select(column, F.col(order_col).alias("_since"))).filter(F.col(column).isNotNull())
        since = since.groupBy(column).agg(F.min(F.coalesce("_since", F.lit(-(2**63)))).alias(f"_since_{column}"))
        rows = rows.join(since, column, "left")
    outcome = (
        F.when(F.col("_bad_salary"), F.lit("bad_salary"))
        .when(F.col(f"_since_{key}") < F.col(order_col), F.lit("duplicate_key"))
        .when(F.col(f"_since_{email_col}") < F.col(order_col), F.lit("duplicate_email"))
        .otherwise(F.lit("appended"))
    )
    return rows.withColumn("outcome", outcome).drop("_bad_salary", f"_since_{key}", f"_since_{email_col}")
