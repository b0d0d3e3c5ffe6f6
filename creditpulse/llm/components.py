"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditpulse.operators.common import reusable


def _star(links: DataFrame, larger_only: bool) -> DataFrame:
    """Tie a node's neighbours (all smaller ones, or all larger ones) to the least of them and itself."""
    if larger_only:
        both = links.union(links.select("b", "a"))
    else:
        both = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    both = both.toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least")) \
        .select("node", F.least("node", "least").alias("least"))
    tied = both.join(least, "node")
    moved = tied.where("near > node") if larger_only else tied
    tied = moved.select(F.col("near").alias("a"), F.col("least").alias("b"))
    if not larger_only:
        tied = tied.union(least.select("node", "least"))
    return tied.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Least node of the component (``component``) of every linked node (``node``).

    ``links`` has two columns of node numbers.  Large-star and small-star steps
    alternate until nothing changes; the number of rounds grows with the
    logarithm of the longest chain.  Every round is a written table, so a lost
    executor costs one round at most.
    """
    links = reusable(links.toDF("a", "b").where("a <> b").distinct())
    state = None
    while True:
        links = reusable(_star(_star(links, True), False))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
                .union(links.select("b", "b").distinct())
        state = now
