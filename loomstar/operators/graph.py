"""Connected components of a graph, in a number of rounds that grows with its logarithm."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of the links ``a, b``: the smallest node it can reach.

    Large-star and small-star steps take turns until no link changes: first every
    node links its larger neighbours to the smallest node around it, then its
    smaller ones. Chains shorten by a factor each round, so the number of rounds
    grows with the logarithm of the number of nodes. Each step only needs the
    smallest neighbour of a node, so a node with very many links is pre-aggregated.
    """
    context = links.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(links.sparkSession))
    edges = (links.select("a", "b").filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        # Large-star: neighbours above a node go to the smallest node around it.
        edges = (both.filter("b > a").join(smallest, "a").filter("b <> m")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        # Small-star: neighbours below a node, and the node, go to the smallest of them.
        smallest = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(smallest, "a")
                 .select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .filter("a <> b").distinct().checkpoint())
        # The links are final once they stay as they are; sums of hashes tell sets of links apart.
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def smallest_label_of_component(memberships: DataFrame, labels: DataFrame, node_cols: list[str],
                                key_col: str = "key", label_col: str = "label") -> DataFrame:
    """Give each node the smallest label among all nodes it is connected to.

    ``memberships`` has one row per (node, key) and links nodes that share a key;
    ``labels`` has one row per node. A node is linked to its keys, not to the other
    nodes, so a key that many nodes share costs one link per node.
    """
    node = F.concat(F.lit("n"), F.to_json(F.struct(*node_cols)))
    components = connected_components(
        memberships.select(node.alias("a"), F.concat(F.lit("k"), F.col(key_col)).alias("b")))
    grouped = (labels.withColumn("_node", node)
               .join(components.withColumnsRenamed({"node": "_node", "component": "_component"}), "_node", "left")
               .withColumn("_component", F.coalesce("_component", "_node")))
    smallest = grouped.groupBy("_component").agg(F.min(label_col).alias("_smallest"))
    return grouped.join(smallest, "_component").select(*node_cols, F.col("_smallest").alias(label_col))
