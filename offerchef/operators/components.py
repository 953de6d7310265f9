"""Connected components of a graph given as links, computed in rounds over the whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerchef.sources.staging import stage


def connected(links: DataFrame) -> DataFrame:
    """For every node of the links ``a``, ``b``: ``node`` and ``label``, the smallest node it can reach.

    Alternates two steps until nothing changes: the larger neighbours of every node are
    linked to the smallest one around it, then the smaller ones and the node itself. Both keep
    components whole, and no step gathers the neighbours of a node in one task. Each state is
    written to the shared work folder, which cuts the lineage.
    """
    links, before = stage(_downward(links), "links"), None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = _smallest_around(both)
        larger = stage(_downward(_to_least(both.where("b > a"), least)), "links")
        least = _smallest_around(larger)
        own = least.select("a", F.col("least").alias("b"))
        links = stage(_downward(_to_least(larger, least).union(own)), "links")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("label"))
        before = now


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _smallest_around(links: DataFrame) -> DataFrame:
    return stage(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "least")


def _to_least(links: DataFrame, least: DataFrame) -> DataFrame:
    """Each neighbour ``b`` of a node, linked to the smallest node around that one."""
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
