"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (two columns of one type that has an order), as ``node``, ``root``.

    ``root`` is the smallest node of the component. Each round links the larger
    neighbours of every node to its smallest neighbour, then the smaller ones,
    until every component is a star; the number of rounds grows with the
    logarithm of the longest chain. Minima are combined before each shuffle, so
    a node with very many neighbours costs a row per task there. Each round is
    written to the checkpoint folder. Loops and repeated links do no harm.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node != root")
    edges, seen = stored(edges.distinct()), None
    while True:
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low"))
        large = (
            both.join(least, "node").where("other > node")
            .select(F.col("other").alias("node"), F.least("node", "low").alias("root")).distinct()
        )
        least = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(least, "node").select(
            F.explode(F.array(F.struct("node", "low"), F.struct(F.col("root").alias("node"), "low"))).alias("e"))
        edges = stored(small.select("e.node", F.col("e.low").alias("root")).where("node != root").distinct())
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if now == seen:
            return edges
        seen = now
