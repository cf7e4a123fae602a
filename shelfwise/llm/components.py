"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (long columns ``a`` and ``b``).

    ``root`` is the least node reachable. Each round hangs the greater
    neighbours of a node, then the lesser ones, on its least neighbour
    (alternating stars), so the number of rounds grows with the logarithm of
    the longest path. Minima are aggregated before the shuffle, and each
    round's links are checkpointed, so no lineage builds up and no component
    meets in one task. Links with a null end and links from a node to itself
    are left out.
    """
    shared_root(links.sparkSession)
    now = links.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    mark = None
    while True:
        both = now.unionAll(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        now = both.join(least, "a").where(F.col("b") > F.col("a")).select(
            F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = now.groupBy("a").agg(F.min("b").alias("m"))
        now = now.join(least, "a").select(
            F.explode(F.array(F.struct(F.col("a"), F.col("m").alias("b")),
                              F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")
        ).select("x.a", "x.b").where("a <> b").distinct().checkpoint()
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == mark:
            break
        mark = seen
    roots = now.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(roots.select(F.col("root").alias("node"), "root").distinct())
