"""Joins of a large table with a side that is usually small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from offerchef.sources.staging import stage


def join_small_side(big: DataFrame, small: DataFrame, on: str | list[str] | Column, how: str = "inner") -> DataFrame:
    """Join ``big`` to ``small``, which is written once to the shared work folder.

    Spark then knows its size in bytes: below ``spark.sql.autoBroadcastJoinThreshold`` it is
    broadcast and ``big`` isn't shuffled; above, a shuffle join splits skewed partitions.
    """
    return big.join(stage(small, "join-side"), on, how)
