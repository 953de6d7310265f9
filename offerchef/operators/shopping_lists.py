"""Shopping lists: which ingredients of a stored recipe its customer is offered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerchef.operators.replies import HISTORY_KEYS


def shopping_lists(cards: DataFrame, lines: DataFrame) -> DataFrame:
    """One row for each ingredient of ``cards``, with the promotions that offer it.

    ``cards`` has a market, day and customer with ``ingredients``; ``lines`` are the offers of
    such customers with ``article_ft`` and ``promotion_header_id``. An offer fits an ingredient
    that contains the article's name, without spaces at its ends and with the same case and
    accents. Blank names fit nothing, and the null customer has no offers. ``position``
    counts a recipe's ingredients from 1; ``promotions`` are sorted and without repeats.
    """
    wanted = cards.select(*HISTORY_KEYS, F.posexplode("ingredients").alias("place", "ingredient"))
    offered = lines.select(
        *[F.col(key).alias(f"offer_{key}") for key in HISTORY_KEYS], F.btrim("article_ft", F.lit(" ")).alias("name"), "promotion_header_id"
    ).where("name <> ''")
    fits = F.col("ingredient").contains(F.col("name"))
    for key in HISTORY_KEYS:
        fits = fits & (F.col(key) == F.col(f"offer_{key}"))
    return (
        wanted.join(offered, fits, "left")
        .groupBy(*HISTORY_KEYS, (F.col("place") + 1).alias("position"), "ingredient")
        .agg(
            (F.count("name") > 0).alias("on_offer"),
            F.array_sort(F.collect_set("promotion_header_id")).alias("promotions"),
        )
    )
