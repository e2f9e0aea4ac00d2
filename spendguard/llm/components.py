"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendguard.llm.storage import stored

MAX_ROUNDS = 60


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge: node, component (the component's smallest node).

    ``edges`` has columns a and b of one orderable type; direction, repeats and loops do not
    matter. Each round links every node's larger neighbours to its smallest one, then its
    smaller neighbours to the smallest of them. The number of edges never grows, and the graph
    becomes a star per component after a number of rounds logarithmic in its size. Minima are
    pre-aggregated, so a node with very many neighbours is no burden on one task.
    """
    pair = lambda x, y: (F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
    edges = stored(edges.select(*pair("a", "b")).where("a <> b").distinct(), "component-edges")
    mark = None
    for _ in range(MAX_ROUNDS):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = stored(large.distinct(), "component-large")
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(small.unionByName(low.withColumnRenamed("low", "b")).distinct(), "component-edges")
        new = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            break
        mark = new
    else:
        raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
