"""Connected components of a graph whose edges don't fit on one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcraft.sources.store import materialize


def components(edges: DataFrame, rounds: int = 60) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node with an edge to another one.

    ``edges`` has whole-number columns ``a`` and ``b``, in any direction and with repeats.  In each round every node's larger
    neighbours are tied to the smallest one around it, and then its smaller neighbours are, until all edges lead straight to
    the smallest node of their component.  Long chains so shrink by a factor each round, not by a step.  A round's edges are
    written to the checkpoint folder; only their count and checksum reach Spark's driver.
    """
    spark = edges.sparkSession
    edges = materialize(edges.filter("a != b").select(F.greatest("a", "b").alias("up"), F.least("a", "b").alias("down")).distinct(),
                        spark, "graph")
    before = None
    for _ in range(rounds):
        state = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("up", "down").cast("decimal(38,0)"))).first())
        if state == before:
            return edges.select(F.col("up").alias("node"), F.col("down").alias("component")).unionByName(
                edges.select(F.col("down").alias("node"), F.col("down").alias("component")).distinct())
        before = state
        around = edges.unionByName(edges.select(F.col("down").alias("up"), F.col("up").alias("down")))
        least = around.groupBy("up").agg(F.least(F.min("down"), F.col("up")).alias("least"))
        larger = around.join(least, "up").filter("down > up").select(F.col("down").alias("up"), F.col("least").alias("down")).distinct()
        least = larger.groupBy("up").agg(F.min("down").alias("least"))
        smaller = larger.join(least, "up").filter("down != least").select(F.col("down").alias("up"), F.col("least").alias("down"))
        edges = materialize(smaller.unionByName(least.withColumnRenamed("least", "down")).distinct(), spark, "graph")
    raise RuntimeError(f"components did not settle in {rounds} rounds")
