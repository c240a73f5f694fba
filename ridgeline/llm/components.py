"""Connected components of a graph of links, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.llm.joins import join_per_key
from ridgeline.session import ensure_checkpoint_dir


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node with an edge.

    ``edges`` has long columns ``a`` and ``b``. Each round points all larger neighbours of a
    node, then all smaller ones, to the smallest of them. That keeps components together and
    never gathers the neighbours of one node in a task; only a minimum per node is shuffled.
    The rounds needed grow with the logarithm of the number of nodes.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = links.distinct().checkpoint()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = join_per_key(both, least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = larger.where("a > b").distinct()
        least = links.groupBy("a").agg(F.min("b").alias("root"))
        smaller = join_per_key(links, least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = smaller.union(least.toDF("a", "b")).where("a > b").distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.toDF("node", "root")
        before = state
