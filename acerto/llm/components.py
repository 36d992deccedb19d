"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from acerto.llm.shared import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Links every node's larger (or, if not ``large``, smaller) neighbours to its smallest one."""
    if large:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = links.join(least, "a")
    if large:
        new = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        new = joined.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    return new.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps that hang nodes on ever smaller neighbours until
    every component is a star. The number of rounds grows with the logarithm
    of the graph's size.
    """
    links = written(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38, 0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        links = written(_star(_star(links, True), False))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
