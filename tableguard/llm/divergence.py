"""How far the words of each source are from those of the other sources of its language.

The counts of all terms are shuffled once, under their texts and digests; terms in too few documents go
before anything else is computed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.functions.sizing import broadcast_if_small
from tableguard.llm.frames import mapped, stored, table

BETWEEN_TERMS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
LEAST_DOCS = 3
TERM_RANKS = 200


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs) for the terms of each batch of documents; a term occurs in many batches.

    The sources of a term follow one another, so its text is compressed away where it repeats.
    """

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BETWEEN_TERMS)
        terms = words.flatten().dictionary_encode()
        many = len(terms.dictionary)
        # A document's terms first, then those of all documents of one group.
        langs, sources = (batch[c].dictionary_encode() for c in ("lang", "source"))
        row = pc.list_parent_indices(words).to_numpy()
        held, times = np.unique(row.astype(np.int64) * many + terms.indices.to_numpy(), return_counts=True)
        lang, source = (c.indices.to_numpy().astype(np.int64)[held // many] for c in (langs, sources))
        keys, inside = np.unique((lang * many + held % many) * len(sources.dictionary) + source, return_inverse=True)
        in_lang, source = np.divmod(keys, len(sources.dictionary))
        made = pa.record_batch({
            "lang": langs.dictionary.take(pa.array(in_lang // many)), "source": sources.dictionary.take(pa.array(source)),
            "term": terms.dictionary.take(pa.array(in_lang % many)),
            "n": np.bincount(inside, times, len(keys)).astype(np.int64), "docs": np.bincount(inside, minlength=len(keys))})
        return made.filter(pc.not_equal(made["term"], ""))

    return mapped(docs, count, "lang string, source string, term string, n long, docs long")


def share(n: str, total: str, terms: str) -> Column:
    """1 + floor(SCALE * (n + 1) / (total + terms)), exact for any counts."""
    return F.expr(f"1 + (cast({SCALE} as decimal(10, 0)) * cast({n} + 1 as decimal(19, 0))) div ({total} + {terms})")


def gap(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def kept_terms(parts: DataFrame, least: int) -> DataFrame:
    """(digest, lang, term, source, n, leads) of the terms in at least ``least`` documents of their language.

    ``leads`` is 1 for one source of each term, 0 for the others.
    """
    # All rows of a term meet in one task, for both sums: they are as many as its batches and sources.
    sums = parts.repartition("digest").groupBy("digest", "lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    term = Window.partitionBy("digest", "lang", "term")
    leads = (F.col("source") == F.min("source").over(term)).cast("long").alias("leads")
    return sums.select("digest", "lang", "term", "source", "n", leads, F.sum("docs").over(term).alias("docs")).filter(
        F.col("docs") >= least).drop("docs")


def source_gaps(terms: DataFrame, sizes: DataFrame) -> DataFrame:
    """(lang, source, item, value): each source against every other one of its language, over all kept terms.

    A term that a source lacks has its share ``none`` there. The sum over all terms is taken as if both
    lacked every term, corrected by the shares that each of them has, and then by the terms that both have.
    """
    one = sizes.select("lang", "terms", "source", F.col("none").alias("a0"))
    two = sizes.select("lang", F.col("source").alias("item"), F.col("none").alias("b0"))
    pairs = one.join(two, "lang").filter("source != item")
    pairs = broadcast_if_small(stored(pairs))
    base = pairs.select("lang", "source", "item", F.coalesce(F.col("terms") * gap("a0", "b0"), F.lit(0)).alias("value"))
    alike = terms.select("lang", F.inline("held")).groupBy("lang", "source", "p").agg(F.count(F.lit(1)).alias("times"))
    mine = alike.join(pairs, ["lang", "source"]).select("lang", "source", "item", F.col("times") * (gap("p", "b0") - gap("a0", "b0")))
    theirs = alike.withColumnRenamed("source", "item").join(pairs, ["lang", "item"]).select(
        "lang", "source", "item", F.col("times") * (gap("a0", "p") - gap("a0", "b0")))
    both = terms.select("lang", "held", F.inline("held").alias("source", "p", "a0")).select(
        "lang", "source", "p", "a0", F.inline("held").alias("item", "q", "b0")).filter("source != item").select(
        "lang", "source", "item", gap("p", "q") - gap("p", "b0") - gap("a0", "q") + gap("a0", "b0"))
    return base.union(mine).union(theirs).union(both).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def typical_terms(terms: DataFrame) -> DataFrame:
    """(lang, source, item, value): the terms that a source uses more than its language does."""
    return terms.select("lang", F.col("term").alias("item"), "q", F.inline("held")).filter("p > q").select(
        "lang", "source", "item", gap("p", "q").alias("value"))


def source_divergence(docs: DataFrame, least: int = LEAST_DOCS, ranks: int = TERM_RANKS, digest: str = "xxhash64(term)") -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language in ``docs`` (text, lang, source).

    Part 'pair' ranks the other sources of the language by their distance, part 'term' the ``ranks`` terms
    that set the source apart from its language. NULL text, lang and source count as empty; repeated rows
    count as often as they occur; other columns are ignored. No rows, no result. ``digest`` is an
    SQL expression over ``term`` that gives a long; rows are dealt and sorted by it, which is faster than by text.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(kept_terms(term_counts(docs).withColumn("digest", F.expr(digest)), least))
    found = counts.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.sum("leads").alias("leads"))
    sizes = docs.select("lang", "source").distinct().join(found, ["lang", "source"], "left").fillna(0, ["size", "leads"])
    lang = Window.partitionBy("lang")
    sizes = sizes.withColumn("all", F.sum("size").over(lang)).withColumn("terms", F.sum("leads").over(lang)).drop("leads")
    sizes = stored(sizes.withColumn("none", F.when(F.col("terms") > 0, share("0", "size", "terms"))))
    held = F.struct("source", share("n", "size", "terms").alias("p"), "none")
    terms = stored(counts.join(broadcast_if_small(sizes), ["lang", "source"]).groupBy("digest", "lang", "term").agg(
        F.sum("n").alias("n"), F.first("all").alias("all"), F.first("terms").alias("terms"), F.collect_list(held).alias("held"))
        .select("lang", "term", "held", share("n", "`all`", "terms").alias("q")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))

    return ranked(source_gaps(terms, sizes), "pair").unionByName(
        ranked(typical_terms(terms), "term").filter(F.col("rank") <= ranks))


def divergence_report(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ within each language."""
    return source_divergence(table(spark, root, "documents"))
