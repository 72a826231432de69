"""Table mutations on immutable DataFrames.

Each mutation returns the new table and the changed rows; inputs are never
overwritten.  A predicate that is NULL never matches, as in SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableguard.session import ensure_checkpoint_dir
from tableguard.sources.catalog import ForeignKey


def update_where(df: DataFrame, where: Column, sets: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """UPDATE ... SET ... WHERE: (new table with ``_changed``, old/new images of changed rows).

    Every SET expression sees the old row.  The changed-row frame has the old
    values under their names and the new ones prefixed ``new_``.
    """
    hit = F.coalesce(where, F.lit(False))
    tagged = df.withColumn("_changed", hit)
    new_cols = [
        (F.when(F.col("_changed"), sets[c]).otherwise(F.col(c)) if c in sets else F.col(c)).alias(c)
        for c in df.columns
    ]
    new_table = tagged.select(*new_cols, "_changed")
    changes = tagged.filter(F.col("_changed")).select(
        *[F.col(c) for c in df.columns],
        *[(sets[c] if c in sets else F.col(c)).alias(f"new_{c}") for c in df.columns],
    )
    return new_table, changes


def delete_where(df: DataFrame, where: Column) -> tuple[DataFrame, DataFrame]:
    """DELETE ... RETURNING: (remaining rows, deleted rows).  NULL predicates keep the row."""
    hit = F.coalesce(where, F.lit(False))
    return df.filter(~hit), df.filter(hit)


def update_from(df: DataFrame, src: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Join update: rows whose key is in ``src`` take its values (even NULL).

    Adds ``matched``.  A source with two rows for one key is an error, as an
    ambiguous UPDATE ... FROM would be; the check is one aggregation.
    """
    dup = src.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).limit(1)
    if dup.count() > 0:
        raise ValueError(f"update source holds more than one row for a value of {key}")
    s = src.select(F.col(key), *[F.col(c).alias(f"_src_{c}") for c in cols]).withColumn("_m", F.lit(True))
    joined = df.join(s, key, "left")
    matched = F.coalesce(F.col("_m"), F.lit(False))
    out = [
        (F.when(matched, F.col(f"_src_{c}")).otherwise(F.col(c)) if c in cols else F.col(c)).alias(c)
        for c in df.columns
    ]
    return joined.select(*out, matched.alias("matched"))


def _children(fks: list[ForeignKey], parent: str) -> list[ForeignKey]:
    return [fk for fk in fks if fk.parent == parent]


def dependent_keys(db: dict[str, DataFrame], fks: list[ForeignKey], root: str, where: Column,
                   key: str = "id") -> dict[str, DataFrame]:
    """Keys of the chosen root rows and of every row depending on them.

    Walks the foreign keys from the root with left-semi joins (children,
    grandchildren, ...).  Returns table -> DataFrame of distinct ``key``.
    """
    found: dict[str, list[DataFrame]] = {root: [db[root].filter(F.coalesce(where, F.lit(False))).select(key)]}
    frontier = [root]
    while frontier:
        nxt = []
        for parent in frontier:
            parent_keys = reduce(DataFrame.unionByName, found[parent])
            for fk in _children(fks, parent):
                child = db[fk.child]
                hit = child.join(parent_keys.select(F.col(key).alias(fk.column)), fk.column, "left_semi")
                found.setdefault(fk.child, []).append(hit.select(key))
                nxt.append(fk.child)
        frontier = sorted(set(nxt))
    return {t: reduce(DataFrame.unionByName, parts).distinct() for t, parts in found.items()}


def cascade_delete(db: dict[str, DataFrame], fks: list[ForeignKey], root: str, where: Column,
                   key: str = "id", mode: str = "cascade") -> tuple[dict[str, DataFrame], DataFrame]:
    """Delete the chosen root rows and every row depending on them.

    Returns (new tables, report of deleted rows per table).  In ``restrict``
    mode nothing is deleted and the report lists, per child table, the rows
    that block the delete through a non-cascading key.
    """
    keys = dependent_keys(db, fks, root, where, key)
    if mode == "restrict":
        parts = []
        for fk in fks:
            if fk.parent in keys and fk.on_delete != "cascade":
                blockers = db[fk.child].join(
                    keys[fk.parent].select(F.col(key).alias(fk.column)), fk.column, "left_semi"
                )
                parts.append(blockers.agg(F.count(F.lit(1)).alias("blocking_rows")).select(
                    F.lit(fk.child).alias("table_name"), F.lit(fk.column).alias("fk_column"), "blocking_rows"))
        return dict(db), reduce(DataFrame.unionByName, parts)
    new = dict(db)
    report = []
    for table, k in keys.items():
        new[table] = db[table].join(k, key, "left_anti")
        report.append(db[table].join(k, key, "left_semi").agg(F.count(F.lit(1)).alias("deleted_rows"))
                      .select(F.lit(table).alias("table_name"), "deleted_rows"))
    return new, reduce(DataFrame.unionByName, report)


def merge_duplicates(db: dict[str, DataFrame], table: str, same: str, references: dict[str, str],
                     key: str = "id") -> tuple[dict[str, DataFrame], DataFrame]:
    """Merge rows of ``table`` that share a value of ``same`` into the one with the smallest key.

    A column that is NULL in the kept row takes the first value by key among
    the others. ``references`` (child table -> column) follow to the kept row;
    rows without a value of ``same`` stay apart. Returns (new tables, one row
    per removed row: removed_id, kept_id and the rows moved per child table).
    """
    rows = db[table]
    ensure_checkpoint_dir(rows.sparkSession)
    groups = rows.filter(F.col(same).isNotNull()).groupBy(same).agg(
        F.min(key).alias("kept_id"), F.count(F.lit(1)).alias("_n")).filter("_n > 1").drop("_n")
    moved = rows.select(F.col(key).alias("removed_id"), same).join(groups, same).filter(
        F.col("removed_id") != F.col("kept_id")).select("removed_id", "kept_id", same).checkpoint()
    values = moved.select(same).distinct()
    first = [F.min_by(c, F.when(F.col(c).isNotNull(), F.col(key))).alias(c) for c in rows.columns if c not in (same, key)]
    merged = rows.join(values, same, "left_semi").groupBy(same).agg(F.min(key).alias(key), *first)
    new = {**db, table: rows.join(values, same, "left_anti").unionByName(merged).select(rows.columns)}
    pairs = report = moved.select("removed_id", "kept_id")
    for child, column in references.items():
        target = pairs.withColumnRenamed("removed_id", column)
        followed = db[child].join(target, column, "left").withColumn(column, F.coalesce("kept_id", column))
        new[child] = followed.select(db[child].columns)
        counts = db[child].groupBy(F.col(column).alias("removed_id")).agg(F.count(F.lit(1)).alias(child))
        report = report.join(counts, "removed_id", "left")
    return new, report.na.fill(0, list(references))


def dependent_rows(db: dict[str, DataFrame], fks: list[ForeignKey], root: str, where: Column,
                   key: str = "id") -> DataFrame:
    """(table_name, id) of every dependent row of the chosen roots, roots excluded."""
    keys = dependent_keys(db, fks, root, where, key)
    parts = [k.select(F.lit(t).alias("table_name"), F.col(key).alias("id"))
             for t, k in keys.items() if t != root]
    return reduce(DataFrame.unionByName, parts)


def reachable_closure(db: dict[str, DataFrame], fks: list[ForeignKey], root: str, where: Column,
                      key: str = "id") -> DataFrame:
    """Rows reachable from the roots through foreign keys, with their smallest depth.

    Breadth-first rounds: a row joins at depth k + 1 when its key points to a
    row first reached at depth k; a round that adds nothing ends the loop.
    Each round's frontier is checkpointed to the shared checkpoint folder, so
    lineage stays short however many rounds a graph needs.
    """
    ensure_checkpoint_dir(db[root].sparkSession)
    depth = 0
    start = db[root].filter(F.coalesce(where, F.lit(False))).select(F.col(key).alias("id")).distinct()
    frontier = {root: start.checkpoint()}
    reached = [start.select(F.lit(root).alias("table_name"), "id", F.lit(0).alias("depth"))]
    seen: dict[str, list[DataFrame]] = {root: [start]}
    while frontier:
        depth += 1
        nxt: dict[str, list[DataFrame]] = {}
        for parent, pk in frontier.items():
            for fk in _children(fks, parent):
                hit = db[fk.child].join(pk.select(F.col("id").alias(fk.column)), fk.column, "left_semi")
                nxt.setdefault(fk.child, []).append(hit.select(F.col(key).alias("id")))
        frontier = {}
        for table, parts in nxt.items():
            new = reduce(DataFrame.unionByName, parts).distinct()
            if table in seen:
                new = new.join(reduce(DataFrame.unionByName, seen[table]), "id", "left_anti")
            new = new.checkpoint()
            if new.limit(1).count() == 0:
                continue
            frontier[table] = new
            seen.setdefault(table, []).append(new)
            reached.append(new.select(F.lit(table).alias("table_name"), "id", F.lit(depth).alias("depth")))
    return reduce(DataFrame.unionByName, reached)
