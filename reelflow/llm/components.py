"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from reelflow.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """The component of every node in ``edges`` (columns ``a`` and ``b``).

    Returns ``node`` and ``component``, the smallest node reachable. Each round
    links a node's neighbours to the smallest of them, first the larger
    neighbours, then the smaller ones, until every component is a star around
    its smallest node; the number of rounds grows with the logarithm of the
    longest path. Only smallest values are aggregated, so a node with millions
    of neighbours is no burden.
    """
    links, before = _stored_links(edges.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                               F.least("a", "b").alias("b")))
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
                                               .alias("a"), F.col("m").alias("b")))
        links, after = _stored_links(small)
        if after == before:
            break
        before = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _stored_links(links: DataFrame) -> tuple[DataFrame, dict]:
    """The different links, stored, with their number and two sums of hashes, by which equal sets are known."""
    seen = Observation()
    counted = links.distinct().observe(
        seen, F.count("*").alias("links"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)")).alias("sum"),
        F.sum(F.hash("b", "a").cast("long")).alias("other_sum"))
    return stored(counted, "links"), seen.get


def star_labels(links: DataFrame) -> DataFrame:
    """A node that each linked node is joined to, at most two links away: ``node, component``.

    Nodes with the same label are in one component. Around a common neighbour
    all labels agree; a longer component may hold several.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("b"), F.least("a", "m").alias("m"))
    return both.join(least, "b").groupBy(F.col("a").alias("node")).agg(F.min("m").alias("component"))
