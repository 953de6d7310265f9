"""Dimension snapshots: articles and the article hierarchy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSION_FOLDERS = {"articles": "Article", "article_hierarchy": "ArticleHierarchy"}


def dimension_path(root: str, opco: str, name: str) -> str:
    return f"{root.rstrip('/')}/{opco}/{DIMENSION_FOLDERS.get(name, name)}/DELTA_Identity/"


def scan_dimension(spark: SparkSession, root: str, opco: str, name: str, fmt: str = "delta") -> DataFrame:
    """Read the current snapshot of a dimension stored under the market's folder.

    ``fmt`` is the table format (``delta`` or ``parquet``). A Delta folder is never
    read as plain Parquet, which would include superseded files.
    """
    return spark.read.format(fmt).load(dimension_path(root, opco, name))


def market_dimension_rows(articles: DataFrame, hierarchy: DataFrame, opco: str) -> DataFrame:
    """Both snapshots of one market as stored, in one frame with a ``source`` column."""
    a = articles.where(F.col("opco") == F.lit(opco)).select(
        F.lit("articles").alias("source"),
        "article_number",
        F.col("article_ft").alias("name"),
        F.lit(None).cast("string").alias("department"),
    )
    h = hierarchy.where(F.col("opco") == F.lit(opco)).select(
        F.lit("article_hierarchy").alias("source"),
        "article_number",
        F.lit(None).cast("string").alias("name"),
        "department",
    )
    return a.unionByName(h)


def department_table(food_departments: DataFrame, opco: str) -> DataFrame:
    """The market's food departments as a one-column table named ``value``."""
    return food_departments.where(F.col("opco") == F.lit(opco)).select(F.col("department").alias("value"))
