"""Reports on what customers have in common: recipes that serve many or fit a search, articles offered together."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import ROUND_CEILING, Decimal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.config import fresh_path
from offerchef.operators import recipe_index
from offerchef.operators.customer_summaries import customers_in_ranges, read_summaries, renew_summaries
from offerchef.operators.joins import join_small_side
from offerchef.operators.replies import latest_usable
from offerchef.operators.shared_recipes import fewest_shared_recipes as choose_for_baskets
from offerchef.plans.daily import MarketData, every_day_baskets
from offerchef.profiles import load_profiles
from offerchef.sources.staging import stage
from offerchef.tables import Tables

#: Beans, peppers and onions, in the language of each market.
SEARCHES = {"RS": "pasulj paprika luk", "GR": "φασόλια πιπεριές κρεμμύδι"}


def recipe_search(spark: SparkSession, tables_dir: str, searches: Mapping[str, str] = SEARCHES, k: int = 10) -> DataFrame:
    """The stored recipes that fit a list of ingredients best, for one search text per market."""
    path = fresh_path(spark, "recipe-index")
    recipe_index.write_index(latest_usable(Tables(spark, tables_dir).recipe_replies), path)
    return recipe_index.search(spark, path, searches, k)


def fewest_shared_recipes(spark: SparkSession, tables_dir: str, least: int = 2) -> DataFrame:
    """Few stored recipes that serve the customers of each market's latest day, the most useful first."""
    tables = Tables(spark, tables_dir)
    data = MarketData.from_tables(tables)
    latest = tables.offers.groupBy("opco").agg(F.max("process_date").alias("process_date"))
    baskets = every_day_baskets(data, join_small_side(data.all_offers(), latest, ["opco", "process_date"], "left_semi"))
    return choose_for_baskets(baskets, latest_usable(tables.recipe_replies), least)


def customers_in_date_range(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Estimated customers of every range of days, from summaries kept at ``path``, by default a new folder."""
    tables, path = Tables(spark, tables_dir), path or fresh_path(spark, "customer-summaries")
    renew_summaries(spark, tables.offers, load_profiles(tables.market_profiles), path)
    return customers_in_ranges(read_summaries(spark, path))


def articles_offered_together(spark: SparkSession, tables_dir: str, least_share: str = "0.01") -> DataFrame:
    """Sets of two or more articles that at least ``least_share`` of a market's customers were offered on one day.

    Customers count once for each day. A set must be offered to two of them at least.
    """
    offers = MarketData.from_tables(Tables(spark, tables_dir)).all_offers().where("customer_hash is not null and material_number is not null")
    baskets = stage(offers.groupBy("opco", "process_date", "customer_hash").agg(F.collect_set("material_number").alias("items")), "offered-sets")
    out = None
    for opco, n in sorted(tuple(row) for row in baskets.groupBy("opco").count().collect()):
        least = max(2, int((Decimal(least_share) * n).to_integral_value(ROUND_CEILING)))
        # Half a customer less, so that rounding can't lift the limit over a whole number.
        model = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / n)).fit(baskets.where(F.col("opco") == opco))
        sets = model.freqItemsets.where((F.size("items") > 1) & (F.col("freq") >= least)).select(
            F.lit(opco).alias("opco"), F.array_sort("items").alias("articles"), F.col("freq").alias("n_customer_days"), (F.col("freq") / n).alias("share")
        )
        out = sets if out is None else out.union(sets)
    return out if out is not None else spark.createDataFrame([], "opco string, articles array<string>, n_customer_days bigint, share double")
