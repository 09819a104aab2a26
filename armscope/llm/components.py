"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armscope.llm.running import looked_up
from armscope.llm.tables import stored


def _links(df: DataFrame, a: str, b: str) -> DataFrame:
    """Distinct links between different nodes, the larger one first."""
    return (df.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct())


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Columns node and root for every node of links (columns a and b, long); root is the smallest node reachable.

    Alternates two steps until the links no longer change: each node's larger
    neighbours move to its smallest neighbour, then its smaller ones do.  The
    links end as stars round the roots, after a number of rounds that grows
    with the logarithm of the nodes.
    """
    links = stored(_links(links, "a", "b"), "links")
    before, now = None, _state(links)
    while before != now and now[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"), F.count(F.lit(1)).alias("n"))
        # A large group's links meet at its root, which would land in one task.
        links = _links(looked_up(both, lowest, ["a"], "n", 2 * now[0]).where("b > a"), "b", "low")
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a")
        links = stored(_links(moved.select("b", "low").unionByName(lowest.select(F.col("a").alias("b"), "low")),
                              "b", "low"), "links")
        before, now = now, _state(links)
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        roots.select("node", F.col("node").alias("root")))
