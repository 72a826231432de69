"""Order-dependent columns computed without a single-partition window.

A global ``Window.orderBy`` moves the whole table into one task.  These
helpers split the order into range buckets instead: each bucket is worked on
in parallel, and a small per-bucket table (one row per bucket, so its size is
bounded by the bucket count, not the data) carries what earlier buckets
contribute.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableguard.session import ensure_checkpoint_dir


def _bucket_count(spark: SparkSession, buckets: int | None) -> int:
    if buckets:
        return max(1, int(buckets))
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def bucket_splits(df: DataFrame, col: str, buckets: int | None = None) -> list[float] | None:
    """Quantile split points of numeric ``col`` (None when one bucket suffices)."""
    n = _bucket_count(df.sparkSession, buckets)
    if n == 1:
        return None
    probs = [i / n for i in range(1, n)]
    source = df.select(F.col(col).cast("double").alias("_k"))
    splits = sorted(set(source.approxQuantile("_k", probs, 1.0 / (10 * n))))
    splits = [float("-inf")] + [s for s in splits if s not in (float("-inf"), float("inf"))] + [float("inf")]
    return splits if len(splits) >= 3 else None


def with_bucket(df: DataFrame, col: str, splits: list[float] | None) -> DataFrame:
    """Add ``_bucket`` for ``col`` given split points (monotone in ``col``)."""
    keyed = df.withColumn("_k", F.col(col).cast("double"))
    if splits is None:
        return keyed.withColumn("_bucket", F.lit(0.0)).drop("_k")
    bucketizer = Bucketizer(splits=splits, inputCol="_k", outputCol="_bucket", handleInvalid="keep")
    return bucketizer.transform(keyed).drop("_k")


def range_bucket(df: DataFrame, col: str, buckets: int | None = None, sample: DataFrame | None = None) -> DataFrame:
    """Add ``_bucket``: the quantile bucket of numeric ``col`` (monotone in ``col``).

    Split points come from ``sample`` (any DataFrame with ``col``, such as the
    raw input before de-duplication) when given; they only decide balance,
    never correctness.
    """
    return with_bucket(df, col, bucket_splits(sample if sample is not None else df, col, buckets))


def running_max_before(df: DataFrame, order_col: str, value_col: str, buckets: int | None = None,
                       sample: DataFrame | None = None, summary: DataFrame | None = None) -> DataFrame:
    """Add ``_prev_max``: max of ``value_col`` over rows with a smaller ``order_col``.

    ``order_col`` must be an integral column.  NULL values are ignored, and a
    row with no earlier value gets NULL.  ``summary`` may supply the per-bucket
    maxima from other rows holding the same (order, value) pairs, such as the
    input before its copies were collapsed, so ``df`` itself is computed once.
    """
    splits = bucket_splits(sample if sample is not None else df, order_col, buckets)
    b = with_bucket(df, order_col, splits)
    summary_rows = with_bucket(summary, order_col, splits) if summary is not None else b
    per_bucket = summary_rows.groupBy("_bucket").agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.select("_bucket", F.max("_bmax").over(earlier).alias("_prefix"))
    inside = (
        Window.partitionBy("_bucket").orderBy(F.col(order_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    out = b.join(F.broadcast(prefix), "_bucket").withColumn(
        "_prev_max", F.greatest(F.max(value_col).over(inside), F.col("_prefix"))
    )
    return out.drop("_bucket", "_prefix")


def consecutive_ids(df: DataFrame, order_cols: list[str], out_col: str = "new_id",
                    start: int = 1, buckets: int | None = None) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order, with no gaps.

    ``order_cols`` must make a total order (end with a unique key).  Rows are
    range-partitioned on the order and sorted inside each partition; each
    partition's offset is the row count of the partitions before it.  The
    partitioned rows are checkpointed to the shared folder first: split points
    are sampled, so a second evaluation could cut the rows elsewhere.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _bucket_count(df.sparkSession, buckets)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    ).checkpoint()
    per_part = tagged.groupBy("_pid").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first")
    )
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        "_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(
        out_col, F.lit(start) + F.col("_offset") + (F.col("_mono") - F.col("_first"))
    )
    return out.drop("_pid", "_mono", "_first", "_offset")
