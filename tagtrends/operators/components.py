"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagtrends.operators.lineage import cut


def link_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node on a link.

    Every node points to a smaller one of its component.  A round looks at
    where the neighbours' targets point, moves the node and its target to the
    smallest of these, and halves the way to the root, so the number of
    rounds grows with the logarithm of the graph's width.  It stops when
    nothing changes.  Minima are partially aggregated, and all joins read
    stored tables, so adaptive execution can divide a node with very many
    links.
    """
    ends = F.array(F.struct(F.col(a).alias("node"), F.col(b).alias("other")), F.struct(F.col(b).alias("node"), F.col(a).alias("other")))
    edges = cut(links.filter(F.col(a) != F.col(b)).select(F.inline(ends)).distinct())
    pointers = cut(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("target")))
    while True:
        onward = cut(
            pointers.alias("p")
            .join(pointers.alias("t"), F.col("p.target") == F.col("t.node"))
            .select("p.node", "p.target", F.col("t.target").alias("next"))
        )
        seen = edges.join(onward.select(F.col("node").alias("other"), "next"), "other").groupBy("node").agg(F.min("next").alias("seen"))
        offers = cut(onward.join(seen, "node").select("node", "target", F.least("next", "seen").alias("offer")))
        moved = cut(
            offers.select(F.inline(F.array(F.struct("node", "offer"), F.struct(F.col("target").alias("node"), "offer"))))
            .groupBy("node")
            .agg(F.min("offer").alias("target"))
        )
        same = moved.join(pointers.withColumnRenamed("target", "old"), "node").filter("target != old").isEmpty()
        pointers = moved
        if same:
            return pointers.withColumnRenamed("target", "component")
