"""Baskets, item lists and prompts on the hand-made edge cases."""

import pytest

import edge
from offerchef.operators.prompts import item_lists
from offerchef.plans import daily


def _baskets(spark, food_filter, limit=None):
    data = edge.market_data(spark, food_filter)
    return {r["customer_hash"]: r["items"] for r in daily.market_baskets(data, "RS", edge.DAY, limit).collect()}


@pytest.mark.parametrize("food_filter,expected", [(True, edge.EXPECTED_FOOD), (False, edge.EXPECTED_ALL)])
def test_baskets_keep_repeats_nulls_and_empty_customers(spark, food_filter, expected):
    assert _baskets(spark, food_filter) == expected


def test_cohort_baskets_equal_all_baskets_when_limit_covers_everyone(spark):
    assert _baskets(spark, True, limit=100) == edge.EXPECTED_FOOD


def test_cohort_takes_first_keys_null_last(spark):
    got = _baskets(spark, True, limit=3)
    assert sorted(got) == ["c'6", "c1", "c2"]


def test_item_list_text(spark):
    data = edge.market_data(spark, True)
    rows = {r["customer_hash"]: (r["n_items"], r["items_text"])
            for r in item_lists(daily.market_baskets(data, "RS", edge.DAY)).collect()}
    assert rows["c1"] == (3, "[\"baker's yeast\", 'milk', 'milk']")
    assert rows["c4"] == (3, "[None, 'čaj', 'čaj']")
    assert rows["c2"] == (0, "[]")
    assert rows[None] == (0, "[]")


def test_prompt_fills_placeholders_once(spark):
    data = edge.market_data(spark, True)
    rows = {r["customer_hash"]: r["user_message"] for r in daily.market_prompts(data, "RS", edge.DAY).collect()}
    assert rows["c'6"] == "Recipe from ['φέτα'], add 2."
    assert rows["c3"] == "Recipe from [], add 2."
