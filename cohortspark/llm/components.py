"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortspark.llm.tables import saved


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low"))


def _step(links: DataFrame) -> DataFrame:
    """Hang every node's larger neighbours, then its smaller ones, on its smallest neighbour.

    ``links`` run from the larger to the smaller node. Only the smallest neighbour of each node is
    aggregated, so a node with very many links needs no list of them.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    large = (
        both.join(_lowest(both), "a")
        .where(F.col("b") > F.col("a"))
        .select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
        .distinct()
    )
    joined = large.join(_lowest(large), "a")
    small = joined.select("a", F.col("low").alias("b")).unionByName(
        joined.where(F.col("b") > F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    )
    return small.distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for nodes with links.

    ``links`` holds nodes ``a`` and ``b`` in any order; repeated links and links of a node with
    itself change nothing. Nodes that are the smallest of their component are not listed.
    """
    current = saved(
        links.where(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        row = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state or row[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(row)
        current = saved(_step(current))
