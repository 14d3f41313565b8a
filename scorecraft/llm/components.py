"""Connected components of a large graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest member of each node's component: columns node, component.

    ``edges`` has the columns a and b (long), in any direction and with repeats. Nodes
    without an edge to another node do not appear. Alternates the large-star and
    small-star steps, which link every node to the smallest neighbour seen, until
    nothing changes; each step moves no more rows than there are edges, so a node with
    very many neighbours is no burden.
    """
    pairs = edges.where("a <> b").select(
        F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    pairs, state = staged(pairs, "edges"), None
    while True:
        seen = pairs.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            return pairs.groupBy(F.col("hi").alias("node")).agg(F.min("lo").alias("component")) \
                .unionByName(pairs.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()) \
                .groupBy("node").agg(F.min("component").alias("component"))
        state = seen
        both = pairs.select(F.col("hi").alias("u"), F.col("lo").alias("v")).unionByName(
            pairs.select(F.col("lo").alias("u"), F.col("hi").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("hi"), F.col("m").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("m"))
        small = large.join(lowest, "hi").select(
            F.explode(F.array(F.struct(F.col("lo").alias("hi"), F.col("m").alias("lo")),
                              F.struct(F.col("hi"), F.col("m").alias("lo")))).alias("e")).select("e.*")
        pairs = staged(small.where("hi > lo").distinct(), "edges")
