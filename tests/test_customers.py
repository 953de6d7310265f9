"""Shopping lists and the erasure of customers, with small rows made up for the tests."""

import datetime as dt

from offerchef.operators.erasure import COUNTS, erase_expired_customers, expired_customers, owned_rows
from offerchef.operators.shopping_lists import shopping_lists
from offerchef.profiles import load_profiles

PROFILES = "opco string, customer_column string, food_filter boolean, language string, system_text string, user_template string, n_extra int, recipe_table string"


def day(n):
    return dt.date(2024, 5, n)


def test_ingredients_meet_the_customers_own_offers(spark):
    cards = spark.createDataFrame(
        [("RS", day(1), "a", ["2 dl mleko", "so", "2 dl mleko"]), ("RS", day(1), None, ["mleko"]), ("RS", day(2), "a", ["mleko"]), ("RS", day(1), "b", [])],
        "opco string, process_date date, customer_hash string, ingredients array<string>",
    )
    lines = [("a", "P2", " mleko "), ("a", "P1", "mleko"), ("a", "P1", "mleko"), ("a", None, "so"), ("a", "P3", "Mleko"), ("a", "P4", "  "), ("a", "P5", None), (None, "P1", "mleko")]
    offers = spark.createDataFrame(
        [("RS", day(1), *line) for line in lines], "opco string, process_date date, customer_hash string, promotion_header_id string, article_ft string"
    )
    found = {(r["process_date"].day, r["customer_hash"], r["position"], r["ingredient"], r["on_offer"], *r["promotions"]) for r in shopping_lists(cards, offers).collect()}
    assert found == {
        (1, "a", 1, "2 dl mleko", True, "P1", "P2"), (1, "a", 2, "so", True), (1, "a", 3, "2 dl mleko", True, "P1", "P2"),
        (1, None, 1, "mleko", False), (2, "a", 1, "mleko", False),
    }


def test_erasure_removes_expired_customers_alone(spark, tmp_path):
    profiles = load_profiles(spark.createDataFrame(
        [("RS", "loyalty_card_hash", True, "sr", "s", "u", 1, "t_rs"), ("GR", "customer_public_hash", False, "el", "s", "u", 1, "t_gr")], PROFILES
    ))
    tables = {
        "offer_allocations": spark.createDataFrame(
            [("RS", day(20), "new", "old"), ("RS", day(6), "old", None), ("RS", day(6), "old", None), ("RS", day(7), "edge", None), ("RS", day(1), None, "x"), ("XX", day(1), "old", "old")],
            "opco string, process_date date, loyalty_card_hash string, customer_public_hash string",
        ),
        "recipe_replies": spark.createDataFrame(
            [("RS", "old"), ("RS", "new"), ("RS", "new"), ("RS", None), ("GR", "old"), ("XX", "old"), (None, "old")], "opco string, customer_hash string"
        ),
        "recipe_runs": spark.createDataFrame([(1, "RS"), (2, "GR")], "run_id long, opco string"),
        "run_replies": spark.createDataFrame([(1, "logged"), (1, "new"), (2, "logged"), (3, "logged")], "run_id long, customer_hash string"),
        "published_recipes": spark.createDataFrame([("t_rs", "old"), ("t_gr", "old"), ("other", "old"), ("t_rs", "edge")], "recipe_table string, customer_hash string"),
    }
    for _ in range(2):  # the same call again, as after a stop
        found = {tuple(r) for r in erase_expired_customers(tables, profiles, str(tmp_path)).collect()}
        assert found == {("RS", "old", 2, 1, 0, 1), ("RS", "logged", 0, 0, 1, 0)}
    left = {name: spark.read.parquet(f"{tmp_path}/{name}.parquet") for name in COUNTS}
    gone = {"offer_allocations": [("RS", day(6), "old", None)] * 2, "recipe_replies": [("RS", "old")], "run_replies": [(1, "logged")], "published_recipes": [("t_rs", "old")]}
    for name, rows in gone.items():
        assert left[name].columns == tables[name].columns
        assert sorted(map(str, [*map(tuple, left[name].collect()), *rows])) == sorted(str(tuple(r)) for r in tables[name].collect())
    assert expired_customers(owned_rows(left | {"recipe_runs": tables["recipe_runs"]}, profiles)).isEmpty()
