"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b): the smallest node it can reach.

    Every round hangs each node's neighbours under the smallest of them, first the larger
    neighbours, then the smaller ones, until nothing moves; long chains take a logarithmic
    number of rounds. A node's minimum is aggregated before the join, so a node with very
    many links is never gathered in one task. Links with a null end, or from a node to
    itself, are ignored.
    """
    tree = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("parent"))
    tree = stored(tree.distinct(), "components")
    state = _state(tree)
    while True:
        both = tree.union(tree.select("parent", "node"))
        lowest = both.groupBy("node").agg(F.least("node", F.min("parent")).alias("low"))
        larger = tree.select(F.col("parent").alias("node"), F.col("node").alias("other"))
        moved = _with_lowest(larger, lowest).select(F.col("other").alias("node"), F.col("low").alias("parent"))
        lowest = moved.groupBy("node").agg(F.min("parent").alias("low"))
        hung = _with_lowest(moved, lowest).select(
            F.explode(F.array("node", "parent")).alias("node"), F.col("low").alias("parent")
        )
        tree = stored(hung.where("node <> parent").distinct(), "components")
        before, state = state, _state(tree)
        if state == before:
            break
    roots = tree.select(F.col("parent").alias("node"), "parent").distinct()
    return tree.union(roots).withColumnRenamed("parent", "component")


def _with_lowest(rows: DataFrame, lowest: DataFrame) -> DataFrame:
    """The rows with `low` of their node.

    `lowest` is already partitioned by node, and a join on it would keep all rows of a node in
    one task. On a computed key both sides are shuffled, and Spark can split such a node.
    """
    key = F.col("node").cast("string").alias("node_key")
    return rows.select("*", key).join(lowest.select(key, "low"), "node_key").drop("node_key")


def _state(tree: DataFrame) -> tuple[int, int | None]:
    """Number and checksum of the tree's links: equal for equal trees."""
    row = tree.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "parent"))).first()
    return row[0], row[1]
