"""Jobs for single customers: their shopping lists, and the erasure of those who left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerchef.config import fresh_path
from offerchef.operators.erasure import COUNTS, erase_expired_customers
from offerchef.operators.lines import keep_condition, offer_lines
from offerchef.operators.shopping_lists import shopping_lists
from offerchef.plans.daily import MarketData
from offerchef.plans.reports import recipe_cards
from offerchef.profiles import applies_food_filter, load_profiles
from offerchef.tables import Tables


def recipe_shopping_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ingredients of every stored recipe, and in which promotions its customer is offered them that day."""
    tables = Tables(spark, tables_dir)
    data = MarketData.from_tables(tables)
    lines = offer_lines(data.all_offers(), data.catalog(), keep_condition(applies_food_filter(data.profiles)))
    return shopping_lists(recipe_cards(tables.recipe_replies), lines)


def expired_customer_erasure(spark: SparkSession, tables_dir: str, folder: str | None = None, days: int = 14) -> DataFrame:
    """Erase customers without offers in the last ``days`` days; the cleaned tables go to ``folder``, by default a new one."""
    tables = Tables(spark, tables_dir)
    read = {name: tables.read(name) for name in (*COUNTS, "recipe_runs")}
    return erase_expired_customers(read, load_profiles(tables.market_profiles), folder or fresh_path(spark, "erasure"), days)
