"""Order-independent table digests and exact multiset comparison."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hashes(df: DataFrame) -> tuple[Column, Column]:
    """Two independent 64/32-bit hashes of every row.

    Each column is hashed together with a NULL flag, because the hash
    functions skip NULL inputs and would otherwise confuse (NULL, 'a') with
    ('a', NULL).
    """
    parts = []
    for c in df.columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts), F.hash(*parts)


def checksum_parts(df: DataFrame) -> list[Column]:
    """Aggregates behind ``content_checksum``: row count and the two hash sums."""
    h1, h2 = row_hashes(df)
    return [
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(F.sum(h1.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("_s1"),
        F.coalesce(F.sum(h2.cast("decimal(38,0)")), F.lit(0).cast("decimal(38,0)")).alias("_s2"),
    ]


def checksum_text(row_count, s1, s2) -> str:
    """The digest text of a row count and two hash sums."""
    return f"xx64:{row_count}:{s1}:{s2}"


def content_checksum(df: DataFrame) -> DataFrame:
    """One row with ``row_count`` and ``content_checksum`` of ``df``.

    The digest is a sum of row hashes kept as exact decimals (a long sum
    would overflow, and XOR would cancel repeated rows), so it ignores row
    order, counts repeats and is computed with partial aggregation.
    """
    agg = df.agg(*checksum_parts(df))
    return agg.select(
        "row_count",
        F.concat_ws(":", F.lit("xx64"), F.col("row_count").cast("string"), F.col("_s1").cast("string"),
                    F.col("_s2").cast("string")).alias("content_checksum"),
    )


def multiset_difference(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row ``differing_rows``: size of the multiset symmetric difference of a and b.

    All columns are compared and NULL equals NULL (grouping semantics).  Both
    sides are tagged +1 / -1 and grouped once, with partial aggregation, so
    repeated rows are pre-counted before the shuffle.
    """
    cols = a.columns
    tagged = a.select(*cols, F.lit(1).alias("_side")).unionByName(
        b.select(*cols, F.lit(-1).alias("_side"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("_side").alias("_net"))
    return per_row.agg(F.coalesce(F.sum(F.abs("_net")), F.lit(0)).cast("long").alias("differing_rows"))


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when a and b hold the same multiset of rows."""
    return multiset_difference(a, b).first()["differing_rows"] == 0


def _compare_pair(a: DataFrame, b: DataFrame, buckets: int) -> tuple[int, int, int]:
    """(a_rows, b_rows, differing_rows) of one pair, digest first."""
    spark = a.sparkSession
    cols = a.columns
    h1, h2 = row_hashes(a)
    sides = [df.select(*cols, F.lit(side).alias("_side"), h1.alias("_h1"), h2.alias("_h2"))
             for side, df in ((1, a), (-1, b.select(*cols)))]
    both = sides[0].unionByName(sides[1]).withColumn("_bucket", F.pmod(F.col("_h1"), F.lit(buckets)).cast("int"))
    # 32-bit pieces summed as longs: exact unless a bucket holds billions of
    # rows, in which case try_sum gives NULL and the bucket is compared row
    # by row below.
    mask = F.lit(0xFFFFFFFF)
    pieces = {"hi": F.shiftrightunsigned(F.col("_h1"), 32), "lo": F.col("_h1").bitwiseAND(mask),
              "m": F.col("_h2").cast("long").bitwiseAND(mask)}
    aggs = [F.count_if(F.col("_side") == 1).alias("_na"), F.count_if(F.col("_side") == -1).alias("_nb")]
    for tag, piece in pieces.items():
        aggs.append(F.try_sum(F.when(F.col("_side") == 1, piece)).alias(f"_a_{tag}"))
        aggs.append(F.try_sum(F.when(F.col("_side") == -1, piece)).alias(f"_b_{tag}"))
    same = F.col("_na") == F.col("_nb")
    for tag in pieces:
        same = same & F.coalesce(F.col(f"_a_{tag}") == F.col(f"_b_{tag}"),
                                 F.col(f"_a_{tag}").isNull() & F.col(f"_b_{tag}").isNull() & (F.col("_na") == 0))
    per = both.groupBy("_bucket").agg(*aggs).select("_bucket", "_na", "_nb", (~same).alias("_differs"))
    # At most ``buckets`` bucket ids reach the driver.
    r = per.agg(F.sum("_na").alias("a"), F.sum("_nb").alias("b"),
                F.collect_list(F.when(F.col("_differs"), F.col("_bucket"))).alias("bad")).first()
    differing = 0
    if r["bad"]:
        bad = spark.createDataFrame([(int(x),) for x in r["bad"]], "_bucket int")
        cand = both.join(F.broadcast(bad), "_bucket", "left_semi")
        net = cand.groupBy(*cols).agg(F.sum("_side").alias("_net"))
        differing = net.agg(F.coalesce(F.sum(F.abs("_net")), F.lit(0))).first()[0]
    return int(r["a"] or 0), int(r["b"] or 0), int(differing)


def compare_tables(pairs: dict[str, tuple[DataFrame, DataFrame]], buckets: int = 4096,
                   workers: int = 8) -> DataFrame:
    """Per named pair (a, b): a_rows, b_rows and differing_rows.

    ``differing_rows`` is the size of the multiset symmetric difference (all
    columns, NULL equal to NULL).  Rows are spread over ``buckets`` by a row
    hash; per bucket and side a count and hash sums are computed with partial
    aggregation, so equal tables are confirmed without shuffling any row.
    Only rows of buckets whose digests differ are then compared exactly
    (grouped by all columns).  A digest match hiding a difference would need
    colliding 64- and 32-bit hash sums in one bucket.  Pairs are compared as
    separate, concurrently submitted jobs.
    """
    from concurrent.futures import ThreadPoolExecutor

    if not pairs:
        raise ValueError("nothing to compare")
    spark = next(iter(pairs.values()))[0].sparkSession
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(pairs)))) as pool:
        futures = {n: pool.submit(_compare_pair, a, b, buckets) for n, (a, b) in pairs.items()}
        rows = [(n, *f.result()) for n, f in futures.items()]
    return spark.createDataFrame(rows, "table_name string, a_rows long, b_rows long, differing_rows long")
