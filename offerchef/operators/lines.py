"""Offer lines: offers matched to the article hierarchy and to product names.

Matching rules, all comparing text:

* hierarchy: the offered ``material_number`` equals the hierarchy ``article_number``
  with its leading zeros removed (only the hierarchy side is stripped);
* food: the department equals, exactly, one of the market's food departments;
* names: both article numbers, leading zeros removed, are equal (the two
  dimensions pad to different widths).

Nothing is deduplicated: repeated offers or dimension rows multiply lines.

The daily plan first joins the two dimension snapshots into one *article catalog*
(dimension-sized), applies the food flag there, and then joins the large offer
table to the catalog once, broadcast when the catalog's size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerchef.functions.text import strip_leading_zeros
from offerchef.operators.joins import join_small_side

LINE_COLUMNS = ["promotion_header_id", "customer_hash", "material_number", "department", "article_ft"]


def hierarchy_keys(hierarchy: DataFrame) -> DataFrame:
    """Hierarchy rows with the join key ``material_number`` = stripped article number."""
    return hierarchy.select(
        "opco",
        strip_leading_zeros("article_number").alias("material_number"),
        "article_number",
        "department",
    ).where(F.col("material_number").isNotNull())


def article_names(articles: DataFrame) -> DataFrame:
    """Article rows keyed by the stripped article number."""
    return articles.select(
        "opco", strip_leading_zeros("article_number").alias("stripped"), "article_ft"
    ).where(F.col("stripped").isNotNull())


def food_flag(rows: DataFrame, food_departments: DataFrame) -> DataFrame:
    """Add ``is_food``: the row's department is exactly a food department of its market."""
    food = food_departments.select("opco", "department").distinct().withColumn("is_food", F.lit(True))
    return join_small_side(rows, food, ["opco", "department"], "left").withColumn(
        "is_food", F.coalesce(F.col("is_food"), F.lit(False))
    )


def join_hierarchy(offers: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Attach every hierarchy row of the same market whose stripped number equals the offer's."""
    return join_small_side(offers, hierarchy_keys(hierarchy), ["opco", "material_number"], "inner")


def join_food_departments(lines: DataFrame, food_departments: DataFrame) -> DataFrame:
    """Keep lines whose department is on the market's food list; never multiplies rows."""
    food = food_departments.select("opco", "department")
    return join_small_side(lines, food, ["opco", "department"], "left_semi")


def join_article_names(lines: DataFrame, articles: DataFrame) -> DataFrame:
    """Attach every article row whose stripped number equals the line's stripped hierarchy number."""
    keyed = lines.withColumn("stripped", strip_leading_zeros("article_number"))
    return join_small_side(keyed, article_names(articles), ["opco", "stripped"], "inner").drop("stripped")


def article_catalog(hierarchy: DataFrame, articles: DataFrame, food_departments: DataFrame) -> DataFrame:
    """Hierarchy joined to names on the stripped number, with the food flag.

    Columns: opco, material_number (the match key for offers), article_number (the
    hierarchy's raw number), department, article_ft, is_food.
    """
    h = hierarchy_keys(hierarchy)
    a = article_names(articles).withColumnRenamed("stripped", "material_number")
    catalog = h.join(a, ["opco", "material_number"], "inner")
    return food_flag(catalog, food_departments)


def offer_lines(offers: DataFrame, catalog: DataFrame, keep: Column | bool = True) -> DataFrame:
    """Offers joined to the catalog, keeping catalog rows where ``keep`` holds.

    ``keep`` is typically ``is_food`` for a market that filters food, or a per-row
    condition such as ``is_food OR NOT food_filter(opco)``.
    """
    cond = F.lit(keep) if isinstance(keep, bool) else keep
    return join_small_side(offers, catalog, ["opco", "material_number"], "inner").where(cond)


def keep_condition(food_filter: Column | bool) -> Column:
    """Catalog rows to keep: food rows, or every row where the market skips the filter."""
    ff = F.lit(food_filter) if isinstance(food_filter, bool) else food_filter
    return F.col("is_food") | ~ff
