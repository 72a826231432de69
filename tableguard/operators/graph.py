"""Connected components of linked nodes, in a number of rounds that grows with their logarithm.

Every node points to a smaller node of its component, at first itself. Each
round hooks a node and the node it points to onto the smallest one that a
neighbour points to, then lets every node point where its target points, which
halves the longest path. Rounds go on until nothing moves. The state is
checkpointed to the shared folder, so lineage stays short and a hot node's
edges, joined from two stored tables, can be split by adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableguard.session import ensure_checkpoint_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) of every node in ``links``; the component is its smallest node.

    Links with a NULL end are ignored; a link from a node to itself keeps the node.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.select(F.col(a).alias("u"), F.col(b).alias("v")).dropna()
    edges = ends.union(ends.select("v", "u")).distinct().checkpoint()
    labels = edges.select(F.col("u").alias("n")).distinct().withColumn("label", F.col("n"))
    while True:
        near = edges.join(labels, F.col("v") == F.col("n")).groupBy("u").agg(F.min("label").alias("near"))
        state = labels.join(near, F.col("n") == F.col("u")).select("n", "label", "near")
        hooks = state.groupBy(F.col("label").alias("n")).agg(F.min("near").alias("hook"))
        hooked = state.join(hooks, "n", "left").select(
            "n", F.col("label").alias("old"), F.least("label", "near", "hook").alias("up")).checkpoint()
        targets = hooked.select(F.col("n").alias("up"), F.col("up").alias("label"))
        moved = hooked.join(targets, "up").select("n", "label", (F.col("label") != F.col("old")).alias("moved")).checkpoint()
        labels = moved.select("n", "label")
        if moved.filter("moved").isEmpty():
            return labels.select(F.col("n").alias("node"), F.col("label").alias("component"))


def shared_value_components(pairs: DataFrame, node: str, value: str) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``pairs``: (node, value) rows; NULLs must be removed by the caller. Every
    node is linked to the smallest node with the same value, so a value with
    many nodes adds one link for each, not one for each pair.
    """
    ensure_checkpoint_dir(pairs.sparkSession)
    held = pairs.select(F.col(node).alias("n"), F.col(value).alias("v")).distinct().checkpoint()
    first = held.groupBy("v").agg(F.min("n").alias("first")).checkpoint()
    return connected_components(held.join(first, "v"), "n", "first").withColumnRenamed("node", node)


def shared_address_clusters(attempts: DataFrame, min_size: int = 2) -> DataFrame:
    """Accounts linked by successful logins from a shared address, transitively.

    One row per username in a cluster of at least ``min_size``: username,
    cluster (smallest username, by code point) and cluster_size.
    """
    ok = attempts.filter((F.col("success") == F.lit(True)) & F.col("username").isNotNull()
                         & F.col("ip_address").isNotNull()).select("username", "ip_address")
    comps = shared_value_components(ok, "username", "ip_address")
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comps.join(sizes, "component").filter(F.col("cluster_size") >= min_size).select(
        "username", F.col("component").alias("cluster"), "cluster_size")
