"""Connected components of a graph that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.llm.storage import settled


def components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (a, b) can reach: node, root (nodes that are their own root are left out).

    Every node in turn hands its larger neighbours, then its smaller ones,
    to the least that it knows, until nothing changes; the number of
    rounds grows with the logarithm of the longest path.
    """
    ordered = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars, before = settled(ordered), None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before:
            return stars
        before = state
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = settled(smaller.unionByName(least.withColumnRenamed("least", "root")).distinct())
