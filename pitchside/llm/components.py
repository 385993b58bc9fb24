"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.llm.tables import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for undirected links (a, b); the component is its smallest node.

    Each step points every neighbour of a node to the smallest node around it,
    first for the larger neighbours and then for the smaller ones, until nothing
    changes.  A step only groups and joins link rows, so no component is ever held
    in one place, and long chains shorten by a constant factor per step.  Nodes
    without a link to another node don't appear.
    """
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links = materialise(links)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = both.groupBy("a").agg(F.min("b").alias("least"))
        around = around.select("a", F.least("a", "least").alias("least"))
        wide = (both.join(around, "a").where(F.col("b") > F.col("a"))
                .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = wide.groupBy("a").agg(F.min("b").alias("least"))
        narrow = (wide.join(smallest, "a")
                  .select(F.explode(F.array(
                      F.struct("a", F.col("least").alias("b")),
                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("link"))
                  .select("link.*").where(F.col("a") != F.col("b")).distinct())
        links = materialise(narrow)
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
