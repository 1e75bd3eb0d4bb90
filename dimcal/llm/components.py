"""Connected components of a link table, by repeated star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimcal.llm.storage import stored


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("root"))


def _large_star(links: DataFrame) -> DataFrame:
    """Tie every larger neighbour of a node to the node's smallest neighbour."""
    both = links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near")))
    return (
        both.join(_smallest_neighbour(both), "node")
        .where("near > node")
        .select(F.col("near").alias("node"), F.col("root").alias("near"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Tie a node and its smaller neighbours to the smallest of them."""
    joined = links.join(_smallest_neighbour(links), "node")
    return (
        joined.select(F.explode(F.array("node", "near")).alias("node"), F.col("root").alias("near"))
        .where("node > near")
        .distinct()
    )


def _state(links: DataFrame) -> tuple:
    digest = F.sum(F.xxhash64("node", "near").cast("decimal(20,0)"))
    return tuple(links.agg(F.count("*"), digest).first())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: columns ``node`` and ``root``.

    ``links`` has the columns ``node`` and ``near`` in any order and number; links of a node
    to itself and nulls are ignored, and nodes without another link are not returned. Each
    turn is written to shared storage; their number grows with the logarithm of the longest
    chain. No turn gathers the links of a node in one place: minima are pre-aggregated, and a
    join splits the rows of a node with very many links.
    """
    links = stored(
        links.where("node != near")
        .select(F.greatest("node", "near").alias("node"), F.least("node", "near").alias("near"))
        .distinct(),
        "components",
    )
    before = _state(links)
    while True:
        links = stored(_small_star(_large_star(links)), "components")
        after = _state(links)
        if after == before:
            return links.select("node", F.col("near").alias("root"))
        before = after
