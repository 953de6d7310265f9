"""Access to the input tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OFFER_ALLOCATIONS = "offer_allocations"
OFFER_FILE_LINES = "offer_file_lines"
ARTICLES = "articles"
ARTICLE_HIERARCHY = "article_hierarchy"
FOOD_DEPARTMENTS = "food_departments"
MARKET_PROFILES = "market_profiles"
RECIPE_REPLIES = "recipe_replies"
PUBLISHED_RECIPES = "published_recipes"


class Tables:
    """Lazily reads ``{root}/{name}.parquet`` for the tables a job needs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{name}.parquet")

    @property
    def offers(self) -> DataFrame:
        return self.read(OFFER_ALLOCATIONS)

    @property
    def offer_file_lines(self) -> DataFrame:
        return self.read(OFFER_FILE_LINES)

    @property
    def articles(self) -> DataFrame:
        return self.read(ARTICLES)

    @property
    def hierarchy(self) -> DataFrame:
        return self.read(ARTICLE_HIERARCHY)

    @property
    def food_departments(self) -> DataFrame:
        return self.read(FOOD_DEPARTMENTS)

    @property
    def market_profiles(self) -> DataFrame:
        return self.read(MARKET_PROFILES)

    @property
    def recipe_replies(self) -> DataFrame:
        return self.read(RECIPE_REPLIES)

    @property
    def published_recipes(self) -> DataFrame:
        return self.read(PUBLISHED_RECIPES)
