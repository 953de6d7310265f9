"""Prompt rendering: one system and one user message per customer basket."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerchef.functions.text import fill_template, render_item_list
from offerchef.profiles import MarketProfile


def item_lists(baskets: DataFrame) -> DataFrame:
    """Add ``n_items`` and ``items_text``, the basket printed as a Python list."""
    return baskets.withColumn("n_items", F.size("items").cast("int")).withColumn(
        "items_text", render_item_list("items")
    )


def render_prompt(baskets: DataFrame, template: str, system: str, n_extra: int = 2) -> DataFrame:
    """Add ``system_message`` and ``user_message`` built from ``template`` and each basket."""
    texts = item_lists(baskets)
    return texts.withColumn("system_message", F.lit(system)).withColumn(
        "user_message", fill_template(F.lit(template), "items_text", F.lit(n_extra))
    )


def render_prompts(baskets: DataFrame, profile: MarketProfile) -> DataFrame:
    """:func:`render_prompt` with the market profile's texts."""
    return render_prompt(baskets, profile.user_template, profile.system_text, profile.n_extra)


def render_prompts_by_market(baskets: DataFrame, profiles_df: DataFrame) -> DataFrame:
    """Like :func:`render_prompts` for baskets of many markets (``opco`` column).

    The profile table has one row per market, so it is broadcast.
    """
    settings = profiles_df.select("opco", "system_text", "user_template", "n_extra")
    texts = item_lists(baskets).join(F.broadcast(settings), "opco", "inner")
    return texts.withColumn("system_message", F.col("system_text")).withColumn(
        "user_message", fill_template("user_template", "items_text", "n_extra")
    ).drop("system_text", "user_template", "n_extra")
