"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshift.llm.scratch import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``; order, repeats and loops don't
    matter. Returns ``node``, ``component`` for every node with a link to
    another. Every round points nodes at their smallest neighbour, first from
    the larger and then from the smaller side, which halves long chains; a node
    with many links is never gathered in one place. Each round is written, and
    the rounds end when one leaves the links as they were.
    """
    links = saved(
        links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .where("a <> b")
        .distinct(),
        "links",
    )
    state = None
    while (seen := _summary(links)) != state:
        state = seen
        links = saved(_toward_smallest(links), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )


def _summary(links: DataFrame) -> tuple:
    """Equal for equal sets of links; decimals, as sums of hashes overflow longs."""
    row = links.agg(
        F.count("*"),
        F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")),
        F.sum(F.xxhash64("b", "a").cast("decimal(38,0)")),
    ).first()
    return tuple(row)


def _toward_smallest(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    nearest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    larger = (
        both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
    )
    lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
    moved = larger.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(lowest).distinct()
