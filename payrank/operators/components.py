"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.operators.lineage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(low, high); component is the smallest node.

    Nodes are numbers or texts, texts in code-point order.  Links may name their ends in
    either order; links of a node to itself are ignored.  Two steps alternate, each
    hanging nodes onto ever smaller neighbours, so long chains shrink by half or better
    each time, and the table never holds more links than it began with plus one per node.
    """
    links = links.filter("low <> high").select(F.greatest("low", "high").alias("node"), F.least("low", "high").alias("to"))
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        # larger neighbours hang onto the smallest neighbour, or onto the node itself
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        hung = both.join(lowest, "node").filter("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        hung = materialize(hung.distinct(), "hung-links")
        # then smaller neighbours, and the node, onto the smallest
        lowest = hung.groupBy("node").agg(F.min("to").alias("low"))
        pulled = hung.join(lowest, "node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        following = materialize(pulled.unionByName(lowest.withColumnRenamed("low", "to")).filter("node <> to").distinct(), "links")
        # done when every node has one link, to a node that has none
        if following.join(following.select(F.col("node").alias("to")), "to", "left_semi").isEmpty() and \
                following.groupBy("node").count().filter("count > 1").isEmpty():
            roots = following.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            return following.withColumnRenamed("to", "component").unionByName(roots)
        links = following
