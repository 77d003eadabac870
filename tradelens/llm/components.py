"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.staging import staged


def components(links: DataFrame) -> DataFrame:
    """Each node that has a link, with the smallest node it can reach: node, component.

    ``links`` has two columns of one type, in any order and with repeats; links from a node to
    itself or to null are left out.  Stars around small nodes are widened in turns until nothing
    changes, which takes a number of rounds that grows with the logarithm of the longest chain.
    A node's smallest neighbour is an aggregate, so a node with very many links stays harmless.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    )
    edges, before = staged(edges.distinct(), "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        least = both.groupBy("high").agg(F.min("low").alias("near")).withColumn("near", F.least("near", "high"))
        wide = both.join(least, "high").where("low > high").select(F.col("low").alias("high"), F.col("near").alias("low"))
        wide = wide.distinct()
        least = wide.groupBy("high").agg(F.min("low").alias("near"))
        small = wide.join(least, "high")
        narrow = small.select("high", F.col("near").alias("low")).unionByName(
            small.where("low != near").select(F.col("low").alias("high"), F.col("near").alias("low"))
        )
        edges = staged(narrow.distinct(), "links")
        now = tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = now
