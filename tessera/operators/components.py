"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.tables import write_table


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest member of each linked node's component: columns node and component, without the smallest itself.

    ``links`` has the long columns a and b. Neighbours are moved to ever smaller ones, alternately above and below each
    node, until nothing changes; the number of steps grows with the logarithm of the number of nodes. Each step is
    stored in ``folder``, a new folder that all executors reach.
    """
    def state(df: DataFrame):
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, step = write_table(links, f"{folder}/links-0"), 0
    before = state(links)
    while before[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        above = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        step += 1
        links = write_table(below.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), f"{folder}/links-{step}")
        if (now := state(links)) == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
