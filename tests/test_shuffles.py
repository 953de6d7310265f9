"""Offers of a customer are shuffled once and counted afterwards, so that no task holds a group for nearly every line."""

import re

from edge import OFFERS, market_data
from offerchef.operators import baskets as gathering
from offerchef.operators.replies import REPLY_LOG_SCHEMA
from offerchef.plans import freshness, reports
from offerchef.plans.daily import every_day_baskets


def counts_before_shuffle(df):
    """Whether a group for each customer and more is counted before its rows are shuffled."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    shuffles = [(node, below) for node, below in zip(plan, plan[1:]) if "Exchange hashpartitioning" in node and "customer_hash" in node]
    assert shuffles
    return any("partial_" in below for _, below in shuffles)


def shuffles_of_customers(df):
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return sum("Exchange hashpartitioning" in node and "customer_hash" in node for node in plan)


def counts_lines(df):
    """Whether there is a group for each name of each customer."""
    plan = df._jdf.queryExecution().executedPlan().toString().splitlines()
    return any("Aggregate(keys=" in node and "customer_hash" in node and "name#" in node.split("functions=")[0] for node in plan)


def test_baskets(spark):
    baskets = every_day_baskets(market_data(spark))
    assert not counts_before_shuffle(baskets) and not counts_lines(baskets)


def test_more_offers_are_gathered_by_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(gathering, "OFFERS_PER_TASK", 1)
    lengths = reports.prompt_length_stats(spark, market_data(spark))
    plan = lengths._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"hashpartitioning\([^)]*customer_hash[^)]*, (\d+)\)", plan) == [str(len(OFFERS))]


def test_recipe_item_mentions(spark):
    replies = spark.createDataFrame([], REPLY_LOG_SCHEMA)
    mentions = reports.recipe_item_mentions(market_data(spark), replies)
    assert mentions._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 1 and not counts_lines(mentions)
    # One shuffle for the offers and one for the replies.
    assert shuffles_of_customers(mentions) <= 2


def test_basket_changes(spark):
    changes = reports.basket_changes(market_data(spark))
    assert not counts_before_shuffle(changes) and not counts_lines(changes)
    assert shuffles_of_customers(changes) == 1


def test_recipe_freshness(spark):
    data = market_data(spark)
    recipes = spark.createDataFrame([], "opco string, process_date date, customer_hash string, generated_at timestamp")
    known = freshness.offers_as_known(recipes, data.offers, data.profiles)._jdf.queryExecution().executedPlan().toString()
    assert known.count("REPARTITION_BY_COL") == 1


def test_oversized_baskets(spark):
    large = reports.oversized_baskets(market_data(spark))
    assert not counts_before_shuffle(large) and not counts_lines(large)


def test_prompt_length_stats(spark):
    lengths = reports.prompt_length_stats(spark, market_data(spark))
    assert not counts_before_shuffle(lengths) and not counts_lines(lengths)


def test_repeated_offer_lines(spark):
    assert not counts_before_shuffle(reports.repeated_offer_lines(market_data(spark)))


def test_top_offered_articles(spark):
    assert not counts_before_shuffle(reports.top_offered_articles(market_data(spark)))


def test_promotion_reach(spark):
    assert not counts_before_shuffle(reports.promotion_reach(market_data(spark)))


def test_multi_promotion_articles(spark):
    assert not counts_before_shuffle(reports.multi_promotion_articles(market_data(spark)))
