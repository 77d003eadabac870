"""Groups of rows tied by parent links, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.sources.mart import materialize


def tied_groups(links: DataFrame) -> DataFrame:
    """id and group_id, the smallest id in its group, of ``links`` (id, parent_id).

    Every id has one parent among the ids; one without a parent names itself.  Following parents
    from any id ends in a loop, often of one id, and all ids that end in the same loop are a group.
    Each step doubles how far every id has looked, so a chain of a million takes 20 steps.
    """
    # reach: the id so many parents on; least: the smallest id met on the way there.
    parents = materialize(links.select("id", "parent_id"))
    jumps = parents.select("id", F.col("parent_id").alias("reach"), F.col("id").alias("least"))
    while True:
        jumps = materialize(jumps)
        there = jumps.select(F.col("id").alias("reach"), F.col("reach").alias("further"), F.col("least").alias("_least"))
        ahead = jumps.join(there, "reach")
        # The smallest id from there on is the loop's own, once all have reached their loops.
        ends = materialize(ahead.select("id", F.col("_least").alias("loop")))
        theirs = ends.select(F.col("id").alias("parent_id"), F.col("loop").alias("_loop"))
        # Done when no link leads to another loop.
        if parents.join(ends, "id").join(theirs, "parent_id").where("loop != _loop").isEmpty():
            groups = ends.groupBy("loop").agg(F.min("id").alias("group_id"))
            return ends.join(groups, "loop").select("id", "group_id")
        jumps = ahead.select("id", F.col("further").alias("reach"), F.least("least", "_least").alias("least"))
