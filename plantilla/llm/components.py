"""Connected components of a link table, in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantilla.llm.work import join_hot, written


def _mark(links: DataFrame):
    """A fingerprint of the link table, to see when it no longer changes."""
    return links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, root))")).first()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node but the roots themselves: the root is
    the smallest node that can be reached.

    ``links`` has columns ``node`` and ``root``, any two linked nodes in either
    order.  Each round ties all smaller neighbours of a node to the least of
    them, then replaces every root by its own root, so long chains shorten by
    half.  Only the row count and a checksum reach the driver.
    """
    low, high = F.least("node", "root"), F.greatest("node", "root")
    edges = written(links.filter("node <> root").select(high.alias("node"), low.alias("root")).distinct(), "links")
    mark = _mark(edges)
    while mark[0]:
        least = edges.groupBy("node").agg(F.min("root").alias("least"))
        tied = edges.join(least, "node")
        tied = tied.select("node", F.col("least").alias("root")).union(
            tied.filter("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        )
        tied = written(tied.distinct(), "links")
        above = tied.groupBy("node").agg(F.min("root").alias("above")).withColumnRenamed("node", "root")
        edges = written(
            join_hot(tied, above, "root", "left").select("node", F.coalesce("above", "root").alias("root")).distinct(), "links"
        )
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges
