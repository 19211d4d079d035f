"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ripple.session import stage_table


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to the smallest node around it.

    ``links`` holds (a, b) with a > b. With ``larger`` every node ties its
    larger neighbours, otherwise its smaller ones and itself. A node's
    smallest neighbour comes from an aggregate joined back to its links, so no
    neighbourhood is ever gathered in one place.
    """
    if larger:
        around = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        tied = around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        tied = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            least.select("a", F.col("m").alias("b")))
    return tied.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a and b) but each component's smallest.

    A component is named by its smallest node. Large and small stars
    alternate until nothing changes; the number of turns grows with the
    logarithm of the longest chain. Every turn is written to the shared work
    folder, so lineage stays short.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stage_table(links.distinct(), "links")
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        links = stage_table(_star(_star(links, larger=True), larger=False), "links")
