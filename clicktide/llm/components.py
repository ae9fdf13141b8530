"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktide.workspace import checkpoint_root


def components(links: DataFrame) -> DataFrame:
    """node and component, the smallest node that links reach, for columns a and b.

    Rows of links join two nodes either way; a node linked to itself alone is
    its own component. Every round moves each node's links to the smallest node
    it sees, first for its larger neighbours, then for its smaller ones, until
    nothing changes. Groups turn into stars in a few rounds, and a star's hub is
    only ever joined, never gathered. Each round is written to the checkpoint
    folder.
    """
    checkpoint_root(links.sparkSession)
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = now.union(now.select("b", "a")).where("a <> b")
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        alone = now.where("a = b")
        large = large.union(alone).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select("a", "m"))
        now = small.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    return now.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
