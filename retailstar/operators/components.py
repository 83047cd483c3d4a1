"""Connected components of a graph too large for one machine.

Random contraction: in each round every node joins the neighbour (or itself)
that comes first in a fresh random order, and the graph of the joined nodes
takes the place of the old one. A constant share of the nodes disappears per
round, chains and stars alike, and no step gathers a node's neighbours: they
only meet in a minimum, which Spark combines before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailstar.session import scratch_path
from retailstar.sources.parquet import stored_layer


def components(links: DataFrame) -> DataFrame:
    """From links (a, b) to one row (node, root) per linked node.

    Nodes have the same ``root``, itself a node, exactly when links connect
    them. Links may repeat and may point either way; null ends and links of a
    node to itself are ignored. No links give no rows.
    """
    stored = lambda df, name: stored_layer(df, scratch_path(df.sparkSession, name))
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    hops = []
    while not links.isEmpty():
        order = lambda node: F.struct(F.xxhash64(F.lit(len(hops)), F.col(node)), F.col(node).alias("node"))
        ends = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hop = stored(
            ends.groupBy("a").agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least(order("a"), F.col("first"))["node"].alias("root")),
            "hops",
        )
        hops.append(hop)
        links = stored(
            links.join(hop.select(F.col("node").alias("a"), F.col("root").alias("root_a")), "a")
            .join(hop.select(F.col("node").alias("b"), F.col("root").alias("root_b")), "b")
            .select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
            .where("a <> b")
            .distinct(),
            "links",
        )
    if not hops:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = hops.pop()
    for hop in reversed(hops):
        later = roots.select(F.col("node").alias("root"), F.col("root").alias("later"))
        roots = hop.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return roots
