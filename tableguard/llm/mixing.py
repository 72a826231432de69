"""Mixing sources to target weights by apportioning equal blocks of words.

Sources are dealt into shards of about SHARD_DOCS documents. Blocks of BLOCK_WORDS words are
seats: the highest quotients weight / (2k - 1) win them, first among sources by their targets,
then among each source's shards by their words. A shard's documents lie in a seeded order and
its blocks are taken from the front, again from the start when all are used up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.functions.ordering import consecutive_ids
from tableguard.llm.frames import stored, table

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_WORDS = 32
SHARD_DOCS = 128
MOST_SHARDS = 4096
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Add target to (source, source_size): shares of all words by weight, at most MAX_REPEATS times the source.

    Weights go round the sources in code point order, NULL last. What a full source can't take is
    shared by the others, until no more of them fill up.
    """
    ranked = consecutive_ids(sources.withColumn("last", F.col("source").isNull()), ["last", "source"], "rank").drop("last")
    cycle = F.array(*map(F.lit, weights))
    ranked = stored(ranked.withColumn("weight", F.element_at(cycle, (F.col("rank") - 1).cast("int") % len(weights) + 1)))
    most = F.col("source_size") * MAX_REPEATS
    level, total = 0.0, ranked.agg(F.sum("source_size")).first()[0] or 0
    while total:
        full = most <= F.col("weight") * level
        fixed, weight = ranked.agg(F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))).first()
        if not weight or (raised := (total - fixed) / weight) <= level:
            break
        level = raised
    return ranked.withColumn("target", F.least(most.cast("double"), F.col("weight") * F.lit(level))).drop("rank", "weight")


def apportion(rows: DataFrame, group: list[str], weight: str, seats: str, key: str) -> DataFrame:
    """Add quota: each group's ``seats`` dealt to its rows by the highest quotients of their weights.

    Every row surely has the seats that a divisor too large for all seats gives it; only the
    quotients between that and a divisor too small are ranked, about two for each row.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.try_divide(F.col(weight) * F.col(seats), F.sum(weight).over(whole)), F.lit(0.0))
    slack = F.count(F.lit(1)).over(whole) / (2 * F.greatest(F.col(seats), F.lit(1)))
    sure = F.when(F.col(weight) > 0, F.floor(F.greatest(share * (1 - slack) + 0.5, F.lit(0)))).otherwise(0)
    bounds = rows.withColumn("sure", sure.cast("long")).withColumn("most", F.ceil(share * (1 + slack) + 1).cast("long"))
    bounds = bounds.withColumn("open", F.col(seats) - F.sum("sure").over(whole))
    tried = bounds.filter((F.col(weight) > 0) & (F.col("open") > 0)).select(
        *group, key, weight, "open", F.explode(F.sequence(F.col("sure") + 1, F.greatest("most", F.col("sure") + 1))).alias("seat"))
    order = Window.partitionBy(*group).orderBy((F.col(weight) / (2 * F.col("seat") - 1)).desc(), key)
    won = tried.withColumn("place", F.row_number().over(order)).filter("place <= open").groupBy(*group, key).agg(
        F.count(F.lit(1)).alias("won"))
    return bounds.join(won, [*group, key], "left").withColumn(
        "quota", F.col("sure") + F.coalesce("won", F.lit(0))).drop("sure", "most", "open", "won")


def mixed_words(docs: DataFrame, keep: list[str], seed: int = 17) -> DataFrame:
    """The words that the mix takes of every row of ``docs`` (doc_id, source, text), repeats counted.

    Returns a struct ``row`` with the columns ``keep``, then size, source_size, target and taken.
    A row's first ``taken % size`` words are taken once more than the others. NULL and empty
    texts have size 0 and give nothing; a NULL source is a source; the same rows give the same mix.
    """
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    dealt = docs.select(
        F.struct(*keep).alias("row"), name.alias("key"), word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id").alias("draw"), "doc_id")
    dealt = dealt.withColumn("fine", F.pmod("draw", F.lit(MOST_SHARDS)))
    fine = stored(dealt.groupBy("key", "fine").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("docs")))
    sources = fine.groupBy("key").agg(F.sum("words").alias("source_size"), F.sum("docs").alias("docs")).withColumn(
        "source", F.when(F.col("key") != "", F.expr("substring(key, 2)")))
    needed = F.ceil(F.log2(F.greatest(F.col("docs") / SHARD_DOCS, F.lit(1.0))))
    targets = source_targets(sources).withColumn("shards", F.least(F.pow(F.lit(2.0), needed), F.lit(MOST_SHARDS)).cast("long"))
    targets = targets.withColumn("all", F.lit(0)).withColumn("seats", F.round(F.sum("target").over(Window.partitionBy("all")) / BLOCK_WORDS).cast("long"))
    quotas = stored(apportion(targets, ["all"], "target", "seats", "key").select(
        "key", "source_size", "target", "shards", F.col("quota").alias("source_quota")))
    shards = fine.join(quotas, "key").withColumn("shard", F.col("fine") % F.col("shards")).groupBy(
        "key", "shard", "source_size", "target", "shards", "source_quota").agg(F.sum("words").alias("words"))
    shards = stored(apportion(shards, ["key"], "words", "source_quota", "shard").select(
        "key", "shard", "source_size", "target", "words",
        F.least(F.col("quota") * BLOCK_WORDS, F.col("words") * MAX_REPEATS).alias("take")))
    placed = dealt.join(quotas.select("key", "shards"), "key").withColumn("shard", F.col("fine") % F.col("shards")).join(shards, ["key", "shard"])
    order = Window.partitionBy("key", "shard").orderBy("draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    again = F.greatest(F.col("words"), F.lit(1))
    rest = F.col("take") % again - F.coalesce(F.sum("size").over(order), F.lit(0))
    taken = F.floor(F.col("take") / again) * F.col("size") + F.greatest(F.least(rest, F.col("size")), F.lit(0))
    return placed.select("row", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix as documents: rows taken twice occur twice, rows not taken go.

    Texts stay whole, so a row taken in part, one in each shard at most, occurs once more or not, whichever is nearer.
    """
    mix = mixed_words(docs, docs.columns).filter("taken > 0")
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    return mix.filter(copies > 0).select("row", F.explode(F.sequence(F.lit(1), copies))).select("row.*")


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix by weights 5, 2, 1 takes."""
    return mixed_words(table(spark, root, "documents"), ["doc_id"]).select(
        F.col("row.doc_id").cast("long").alias("doc_id"), "size", "source_size", "target", "taken")
