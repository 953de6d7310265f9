"""Single steps with expected rows written by hand; offers and names are made up."""

import dataclasses
import datetime as dt
import hashlib

import pytest

import edge
from offerchef.operators.offers import project_offer_lines
from offerchef.operators.replies import join_recipes_to_customers
from offerchef.sources.dimensions import department_table, dimension_path, scan_dimension

AT = dt.datetime(2024, 5, 14, 12, tzinfo=dt.timezone.utc)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_recipes_are_paired_by_customer(spark):
    cohort = spark.createDataFrame([("b", 1), ("a", 2), (None, 3)], "customer_hash string, cohort_rank int")
    recipes = spark.createDataFrame([("a", "for a"), (None, "for nobody"), ("c", "for c")], "customer_hash string, recipe string")
    assert rows(join_recipes_to_customers(cohort, recipes)) == [("a", 2, "for a"), ("b", 1, None), (None, 3, "for nobody")]


def test_offer_lines_keep_five_columns(spark):
    joined = spark.createDataFrame([("P", "card", "1", "S01", "milk", "more")], "promotion_header_id string, key string, material_number string, department string, article_ft string, x string")
    found = project_offer_lines(joined, "key")
    assert found.columns == ["promotion_header_id", "customer_hash", "material_number", "department", "article_ft"]
    assert rows(found) == [("P", "card", "1", "S01", "milk")]


def test_department_table_is_one_column_of_one_market(spark):
    food = spark.createDataFrame([("RS", "S01"), ("GR", "GS01"), ("RS", "S02")], "opco string, department string")
    found = department_table(food, "RS")
    assert found.columns == ["value"] and rows(found) == [("S01",), ("S02",)]


def test_dimension_is_read_as_its_latest_delta_snapshot(spark, tmp_path):
    path = dimension_path(str(tmp_path), "RS", "articles")
    try:
        for name in ("old", "new"):
            spark.createDataFrame([("01", name)], "article_number string, article_ft string").write.format("delta").mode("overwrite").save(path)
    except Exception as error:
        if "DATA_SOURCE_NOT_FOUND" in str(error) or "Failed to find" in str(error):
            pytest.skip("Delta Lake isn't installed in this Spark session")
        raise
    assert rows(scan_dimension(spark, str(tmp_path), "RS", "articles")) == [("01", "new")]
