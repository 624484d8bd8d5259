"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Edges that one task reads at least.
EDGES_A_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (``a``, ``b``) the smallest node it can reach: (``node``, ``root``).

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest; the rounds needed grow with the logarithm of the longest path.
    A node's neighbours are never collected: minima are aggregated and joined
    back, so a node with very many edges is only a skewed join key.  Null ends
    are ignored; a node linked with itself alone is its own root.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    now = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while (state := now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = state
        now = now.coalesce(state[0] // EDGES_A_TASK + 1)  # few edges in many tasks would mean many tiny files
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = larger.unionByName(least.select("a", F.col("m").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        smaller = large.join(least, "a").where("b < a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        now = smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct().checkpoint()
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root"))
