"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.storage import written


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """The component of every node that a link names: columns ``node`` and ``component``.

    ``component`` is the smallest node of the component. Links with a null end
    are ignored; repeated links and self-links do no harm, and a table without
    links gives an empty result.

    Contraction: in each round every node merges into a neighbour (or stays),
    links are redrawn between the merged nodes, and links inside one merged
    node vanish. The first round merges into the smallest neighbour, which
    settles stars at once. The later ones merge into the neighbour with the
    lowest hash under the round's seed, so that about a third of the nodes go
    each time and long chains need about as many rounds as the logarithm of
    their length. Each round is a grouped minimum and two joins, none of which
    gathers a node's links in one place.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a is not null and b is not null")
    edges = written(ends.union(ends.select("b", "a")).distinct(), "links")
    names = edges.select(F.col("a").alias("node"), F.col("a").alias("label")).distinct()
    edges = edges.where("a <> b")
    seed = 0
    while not edges.isEmpty():
        order = lambda c, seed=seed: F.struct((F.xxhash64(F.lit(seed), c) if seed else F.lit(0)).cast("long").alias("h"), F.col(c).alias("n"))
        lowest = edges.groupBy("a").agg(F.min(order("b")).alias("low"))
        merges = written(lowest.select("a", F.least("low", order("a"))["n"].alias("into")), "merges")
        ends_a = merges.select("a", F.col("into").alias("x"))
        ends_b = merges.select(F.col("a").alias("b"), F.col("into").alias("y"))
        redrawn = edges.join(ends_a, "a").join(ends_b, "b").where("x <> y")
        edges = written(redrawn.select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
        merged = merges.select(F.col("a").alias("label"), "into")
        names = names.join(merged, "label", "left").select("node", F.coalesce("into", "label").alias("label"))
        seed += 1
    smallest = names.groupBy("label").agg(F.min("node").alias("component"))
    return names.join(smallest, "label").select("node", "component")
