"""Which offers were known when a recipe was made, and whether later deliveries changed them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerchef.operators.joins import join_small_side
from offerchef.operators.offers import keyed_offers
from offerchef.operators.replies import HISTORY_KEYS, latest_usable
from offerchef.profiles import MarketProfile, load_profiles
from offerchef.tables import Tables


def delivery_times(offers: DataFrame) -> DataFrame:
    """Every delivery (source_file, loaded_at) with ``replaced_at``, when the file's next one landed, if any."""
    deliveries = offers.select("source_file", "loaded_at").distinct()
    following = Window.partitionBy("source_file").orderBy("loaded_at")
    return deliveries.withColumn("replaced_at", F.lead("loaded_at").over(following))


def offers_as_known(recipes: DataFrame, offers: DataFrame, profiles: dict[str, MarketProfile]) -> DataFrame:
    """For each recipe (opco, process_date, customer_hash, generated_at), its offers then and now.

    A delivery holds from its landing until the file's next one. A customer's lines are counted
    by promotion, article and delivery, so an as-of lookup is an equality join on the customer and a
    comparison of times. Recipes of the null customer have no offers.
    """
    keyed = keyed_offers(offers, profiles, latest_only=False).where("customer_hash is not null")
    dated = join_small_side(keyed, delivery_times(offers), ["source_file", "loaded_at"])
    offer = [*HISTORY_KEYS, "promotion_header_id", "material_number", "loaded_at", "replaced_at"]
    # Hardly any line repeats, so lines are counted where the customer's recipes are joined, not before the shuffle.
    lines = dated.select(offer).repartition(*HISTORY_KEYS).groupBy(offer).agg(F.count(F.lit(1)).alias("n"))
    then = (F.col("loaded_at") <= F.col("generated_at")) & (F.col("replaced_at").isNull() | (F.col("replaced_at") > F.col("generated_at")))
    by_offer = recipes.select(*HISTORY_KEYS, "generated_at").join(lines, HISTORY_KEYS, "left").groupBy(
        *HISTORY_KEYS, "generated_at", "promotion_header_id", "material_number"
    ).agg(
        F.max(F.when(then, F.col("loaded_at"))).alias("delivered_at"),
        F.coalesce(F.sum(F.when(then, F.col("n"))), F.lit(0)).alias("then"),
        F.coalesce(F.sum(F.when(F.col("replaced_at").isNull(), F.col("n"))), F.lit(0)).alias("now"),
    )
    return by_offer.groupBy(*HISTORY_KEYS, "generated_at").agg(
        F.max("delivered_at").alias("delivered_at"), F.sum("then").alias("lines_then"), F.sum("now").alias("lines_now"),
        F.max(F.col("then") != F.col("now")).alias("outdated"),
    )


def recipe_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored recipe with its offers at generation time and after all deliveries."""
    tables = Tables(spark, tables_dir)
    return offers_as_known(latest_usable(tables.recipe_replies), tables.offers, load_profiles(tables.market_profiles))
