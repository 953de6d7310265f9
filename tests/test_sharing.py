"""Freshness of recipes, search, customer summaries and article sets, with small rows made up for the tests."""

import datetime as dt
import itertools

import pytest

from offerchef.operators import recipe_index
from offerchef.operators.customer_summaries import customers_in_ranges, read_summaries, renew_summaries
from offerchef.plans.freshness import offers_as_known
from offerchef.plans.sharing import articles_offered_together
from offerchef.profiles import load_profiles

DAYS = [dt.date(2024, 5, d) for d in (1, 2, 4, 5, 9)]
OFFERS = "opco string, process_date date, source_file string, loaded_at timestamp, promotion_header_id string, loyalty_card_hash string, customer_public_hash string, material_number string"
PROFILES = "opco string, customer_column string, food_filter boolean, language string, system_text string, user_template string, n_extra int, recipe_table string"


def at(hour, day=1):
    return dt.datetime(2024, 5, day, hour, tzinfo=dt.timezone.utc)


def profile_rows(spark):
    return spark.createDataFrame([("RS", "loyalty_card_hash", True, "sr", "s", "{items} {n_extra}", 1, "t")], PROFILES)


def test_offers_as_known_when_a_recipe_was_made(spark):
    def line(file, hour, promotion, customer, article):
        return "RS", DAYS[0], file, at(hour), promotion, customer, None, article

    offers = spark.createDataFrame([
        line("f", 1, "P", "same", "1"), line("f", 1, "P", "same", "1"), line("f", 1, "P", "fewer", "1"), line("f", 1, "P", "fewer", "1"),
        line("f", 1, None, "gone", None), line("f", 1, "P", None, "1"),
        line("f", 5, "P", "same", "1"), line("f", 5, "P", "same", "1"), line("f", 5, "P", "fewer", "1"), line("g", 6, "P", "late", "1"),
    ], OFFERS)
    made = [("same", 3), ("same-after", 3), ("fewer", 3), ("gone", 5), ("late", 5), (None, 3)]
    recipes = spark.createDataFrame([("RS", DAYS[0], c, at(h)) for c, h in made], "opco string, process_date date, customer_hash string, generated_at timestamp")
    found = {r["customer_hash"]: (r["delivered_at"] and r["delivered_at"].hour, r["lines_then"], r["lines_now"], r["outdated"])
             for r in offers_as_known(recipes, offers, load_profiles(profile_rows(spark))).collect()}
    assert found == {
        "same": (1, 2, 2, False), "same-after": (None, 0, 0, False), "fewer": (1, 2, 1, True), "gone": (None, 0, 0, False),
        "late": (None, 0, 1, True), None: (None, 0, 0, False),
    }


def test_search_ranks_and_breaks_ties_by_text(spark, tmp_path):
    rows = [("GR", "ΦΑΣΌΛΙΑ γίγαντες"), ("GR", "φασόλια γίγαντεσ"), ("GR", "φασολια"), ("GR", None), ("RS", "luk luk luk"), ("RS", "luk, luk"), ("RS", "luk, luk"), ("RS", "?!")]
    recipe_index.write_index(spark.createDataFrame(rows, "opco string, recipe string"), str(tmp_path / "index"))
    found = recipe_index.search(spark, str(tmp_path / "index"), {"GR": "γίγαντες φασόλια φασόλια", "RS": "luk", "XX": "luk"}, k=2).collect()
    ranked = sorted((r["opco"], r["rank"], r["recipe"]) for r in found)
    assert ranked == [("GR", 1, "ΦΑΣΌΛΙΑ γίγαντες"), ("GR", 2, "φασόλια γίγαντεσ"), ("RS", 1, "luk luk luk"), ("RS", 2, "luk, luk")]
    assert len({r["score"] for r in found if r["opco"] == "GR"}) == 1


def test_summaries_answer_every_range_and_renew_only_changed_days(spark, tmp_path):
    path, profiles = str(tmp_path / "summaries"), load_profiles(profile_rows(spark))
    customers = {day: {f"c{i}" for i in range(k * 40, k * 40 + 100)} for k, day in enumerate(DAYS)}
    customers[DAYS[2]] = set()
    rows = [("RS", day, f"f{day}", at(1), "P", c, None, "1") for day in DAYS for c in [None, *customers[day]]]

    def estimates():
        return {(r["first_day"], r["last_day"]): r["customers_est"] for r in customers_in_ranges(read_summaries(spark, path)).collect()}

    def exact():
        return {(a, b): len(set().union(*(customers[d] for d in DAYS if a <= d <= b))) for a, b in itertools.combinations_with_replacement(DAYS, 2)}

    renew_summaries(spark, spark.createDataFrame(rows, OFFERS), profiles, path)
    assert estimates() == exact()
    files = {f: f.stat().st_mtime_ns for f in (tmp_path / "summaries").rglob("*.parquet")}
    rows.append(("RS", DAYS[1], f"f{DAYS[1]}", at(8), "P", "only", None, "1"))
    customers[DAYS[1]] = {"only"}
    renew_summaries(spark, spark.createDataFrame(rows, OFFERS), profiles, path)
    assert estimates() == exact()
    kept = [f for f in files if f.exists() and f.stat().st_mtime_ns == files[f]]
    assert len(kept) == len(files) - 1 and str(DAYS[1]) not in "".join(map(str, kept))


def test_large_summaries_are_close_in_any_order(spark):
    from pyspark.sql import functions as F

    ids = spark.range(120_000).select(F.lit("RS").alias("opco"), F.expr("date_add(date '2024-05-01', cast(id % 3 as int))").alias("process_date"), (F.col("id") % 70_000).alias("c"))
    daily = ids.groupBy("opco", "process_date").agg(F.theta_sketch_agg(F.col("c").cast("string"), F.lit(14)).alias("customers"))
    found = {(r[1].day, r[2].day): r[3] for r in customers_in_ranges(daily).collect()}
    assert found[1, 3] == pytest.approx(70_000, rel=0.05)
    assert found[1, 1] == pytest.approx(ids.where("process_date = '2024-05-01'").select("c").distinct().count(), rel=0.05)


def test_article_sets_at_the_limit(spark, tmp_path):
    # 200 customers: two are exactly 1 %.
    baskets = [["1"]] * 196 + [["1", "2", "3"], ["1", "2", "3", "3"], ["2", "4"], ["01", "4"]]
    rows = [("RS", DAYS[0], "f", at(1), "P", f"c{i}", None, a) for i, b in enumerate(baskets) for a in b] + [("RS", DAYS[0], "f", at(1), "P", None, None, "4")]
    spark.createDataFrame(rows, OFFERS).write.parquet(str(tmp_path / "offer_allocations.parquet"))
    profile_rows(spark).write.parquet(str(tmp_path / "market_profiles.parquet"))
    for name in ("article_hierarchy", "articles", "food_departments"):
        spark.createDataFrame([], "opco string").write.parquet(str(tmp_path / f"{name}.parquet"))
    found = {tuple(r["articles"]): (r["n_customer_days"], r["share"]) for r in articles_offered_together(spark, str(tmp_path)).collect()}
    assert found == {("1", "2"): (2, 0.01), ("1", "3"): (2, 0.01), ("2", "3"): (2, 0.01), ("1", "2", "3"): (2, 0.01)}
