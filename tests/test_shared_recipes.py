"""Greedy choice of shared recipes against one choice after another; baskets and recipes are made up."""

import random

import pytest

from offerchef.operators.shared_recipes import _who_serves_whom, fewest_shared_recipes


def one_by_one(baskets, recipes, least):
    out = []
    for opco in {b[0] for b in baskets}:
        names = {c: {x for x in items if x and x.strip()} for o, c, items in baskets if o == opco}
        texts = sorted({r for o, r in recipes if o == opco and r is not None})
        serves = {t: {c for c, basket in names.items() if sum(x in t for x in basket) >= least} for t in texts}
        left, number = set(names), 0
        while texts and (best := max(texts, key=lambda t: (len(serves[t] & left), [-ord(x) for x in t] + [1]))) and serves[best] & left:
            number += 1
            out += [(opco, c, number, best) for c in serves[best] & left]
            left -= serves[best]
        out += [(opco, c, None, None) for c in left]
    return sorted(out, key=str)


@pytest.mark.parametrize("least", [1, 2, 3])
def test_choices_equal_those_made_one_by_one(spark, least):
    rng = random.Random(least)
    products = ["mleko 1L", "mleko 1L light", "so", "čaj", "φέτα 200g", "D'ARDA sir", "hleb beli 500g", "hleb", "jaja 10 kom", "med", " ", ""]
    baskets = [(opco, f"c{i}", rng.choices(products, k=rng.randrange(7)) + [None]) for opco in ("RS", "GR") for i in range(80)]
    recipes = [(rng.choice(["RS", "GR"]), "\n- ".join(["Recept", *rng.sample(products, rng.randrange(1, 5))])) for _ in range(60)]
    recipes += [("RS", None), ("RS", ""), recipes[0]]
    found = fewest_shared_recipes(
        spark.createDataFrame(baskets, "opco string, customer_hash string, items array<string>"), spark.createDataFrame(recipes, "opco string, recipe string"), least
    )
    assert sorted((tuple(r) for r in found.collect()), key=str) == one_by_one(baskets, recipes, least)


def test_nothing_to_choose_from(spark):
    baskets = spark.createDataFrame([("RS", None, []), ("RS", "a", ["x", "y"])], "opco string, customer_hash string, items array<string>")
    found = fewest_shared_recipes(baskets, spark.createDataFrame([], "opco string, recipe string"))
    assert {tuple(r) for r in found.collect()} == {("RS", None, None, None), ("RS", "a", None, None)}


def test_long_lists_are_not_compared_by_pairs(spark):
    # The pairs of this many names don't fit in one row.
    many = [f"name {i:05}" for i in range(30_000)]
    recipes = [("RS", 1, many[5:7]), ("RS", 2, [many[0], "other"]), ("RS", 3, many[:100]), ("GR", 4, many[5:7])]
    baskets = [("RS", 10, many), ("RS", 11, many[5:8]), ("RS", 12, [many[99], "other"])]
    found, wanted = (spark.createDataFrame(rows, f"opco string, {c} long, names array<string>") for rows, c in ((recipes, "recipe_id"), (baskets, "basket_id")))
    served = [tuple(r) for r in _who_serves_whom(found, wanted, 2).collect()]
    assert sorted(served) == [("RS", 1, 10), ("RS", 1, 11), ("RS", 3, 10), ("RS", 3, 11)]
