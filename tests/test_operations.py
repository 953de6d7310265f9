"""Operational reports against small tables with results worked out by hand."""

import datetime as dt

import pytest

from offerchef.plans.operations import prompt_cost_forecast, published_recipe_audit, stale_recipe_tables

D1, D2 = dt.date(2024, 5, 1), dt.date(2024, 5, 2)


def at(day, hour=12):
    return dt.datetime.combine(day, dt.time(hour), tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("operations")

    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    offers = [("RS", day, f"f{day}", at(day, 1), "P", customer, None, article)
              for day, customer, article in [(D1, "a", "1"), (D1, "b", "1"), (D1, "b", "2"), (D2, "a", "1"), (D2, "c", "9"), (D2, None, "1")]]
    put("offer_allocations", offers, "opco string, process_date date, source_file string, loaded_at timestamp, promotion_header_id string, loyalty_card_hash string, customer_public_hash string, material_number string")
    put("article_hierarchy", [("RS", "01", "S01", "x"), ("RS", "02", "S01", "x")], "opco string, article_number string, department string, subcategory string")
    put("articles", [("RS", "001", "milk", "u"), ("RS", "002", None, "u")], "opco string, article_number string, article_ft string, base_unit string")
    put("food_departments", [("RS", "S01")], "opco string, department string")
    profiles = [("RS", "loyalty_card_hash", True, "sr", "s", "{items} {n_extra}", 1, "t_rs"), ("GR", "customer_public_hash", False, "el", "s", "{items} {n_extra}", 1, "t_gr")]
    put("market_profiles", profiles, "opco string, customer_column string, food_filter boolean, language string, system_text string, user_template string, n_extra int, recipe_table string")
    replies = [("RS", D1, "a", 1, at(D1), "stop", "r", 110, 5), ("RS", D1, "a", 1, at(D1), "stop", "r", 110, 5), ("RS", D1, "b", 1, at(D1), None, None, 120, None),
               ("RS", D1, "zz", 1, at(D1), "stop", "r", 999, 5), ("RS", D2, "a", 1, at(D2), "stop", "r", 500, 5)]
    put("recipe_replies", replies, "opco string, process_date date, customer_hash string, attempt int, generated_at timestamp, finish_reason string, recipe string, prompt_tokens int, completion_tokens int")
    published = [("t_rs", "a", "r", at(D1)), ("t_rs", "b", "r", at(D1)), ("t_rs", "c", "", at(D1)), ("t_gr", None, "r", at(D1))]
    put("published_recipes", published, "recipe_table string, customer_hash string, recipe string, timestamp timestamp")
    return str(folder)


def test_forecast_follows_earlier_calls(spark, tables):
    found = {r["process_date"]: tuple(r)[2:] for r in prompt_cost_forecast(spark, tables).collect()}
    # Sizes 1 and 2 took 110 and 120 tokens: 100 + 10 * size. The second day has sizes 1, 0
    # and 0: the offers of the null customer never reach a basket.
    assert found[D1] == (2, 3, None)
    assert found[D2] == (3, 1, pytest.approx(310))


def test_stale_tables(spark, tables):
    assert [(r["opco"], r["table_name"], r["offer_day"], r["days_behind"]) for r in stale_recipe_tables(spark, tables).collect()] == [("RS", "t_rs", D2, 1)]


def test_audit_lists_all_but_good_recipes(spark, tables):
    found = {tuple(r) for r in published_recipe_audit(spark, tables).collect()}
    assert found == {("RS", "b", False, 1, 0), ("RS", "c", True, 1, 1), ("RS", None, True, 0, 0), ("GR", None, False, 1, 0)}
