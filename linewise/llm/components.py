"""Connected components of an edge table, by alternating star contraction.

Each round is two aggregations over the edges; the number of rounds grows
with the logarithm of the longest path. Edges stay in stored tables, never on
the Spark driver, and a node with very many edges is only ever aggregated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.llm.frames import staged


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    moved = edges.join(least, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every linked id that isn't the smallest itself.

    ``links`` has two columns of ids, in any order and with repeats; rows with a null or two equal ids are ignored.
    """
    x, y = (F.col(c) for c in links.columns)
    edges = staged(links.select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).where("a > b").distinct(), "links")
    state = None
    while True:
        edges = staged(_small_star(_large_star(edges)), "links")
        seen = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        state = seen
