"""Steps that work on whole tables: URL rules, sharding, source mixing and nearest vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from offerchef.llm.mixing import expected_copies, mix_documents, mix_sizes
from offerchef.llm.nearest_vectors import exact_top_k, whole_numbers
from offerchef.llm.sharding import permute, row_at, shard_rows, write_shards
from offerchef.llm.url_filter import filter_urls


def test_longest_fitting_rule_decides(spark):
    rules = [("a.com", "/", "block"), ("a.com", "/x/", "allow"), ("a.com", "/x/ab", "block"), ("b.a.com", "", "allow"), (None, "/", "block"), ("a.com", "/", "allow")]
    expected = {
        "http://a.com/": ("a.com/", "block"),
        "https://WWW.A.com/x/y?z": ("a.com/x/", "allow"),
        "http://a.com/x/abc": ("a.com/x/ab", "block"),
        "http://c.b.a.com#/x/": ("b.a.com", "allow"),
        "http://aa.com/x/": (None, "allow"),
        "http://a.com": (None, "allow"),
        "a.com/x/": (None, "allow"),
        None: (None, "allow"),
    }
    urls = spark.createDataFrame([(u, "kept") for u in [*expected, "http://a.com/"]], "url string, rule_host string")
    found = filter_urls(urls, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(expected) + 1 and {r["rule_host"] for r in found} == {"kept"}
    assert {r["url"]: (r["rule"], r["verdict"]) for r in found} == expected


def test_urls_without_rules(spark):
    urls = spark.createDataFrame([("http://a.com/b",)], "url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert filter_urls(urls, rules, default="block").first().asDict() == {
        "url": "http://a.com/b", "host": "a.com", "path": "/b", "rule": None, "verdict": "block"
    }


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000, 4097])
def test_permutation_is_one_to_one_and_reversible(size):
    places = permute(np.arange(size), size, 5)
    assert sorted(places) == list(range(size))
    assert (permute(places, size, 5, inverse=True) == np.arange(size)).all()


def test_shards_are_even_and_computable(spark, tmp_path):
    rows = spark.range(1001).select("id", F.lit("old").alias("shard"))
    found = shard_rows(rows.repartition(7), ["id"], 8, seed=3)
    placed = {(r["shard"], r["slot"]): r["id"] for r in found.collect()}
    assert {s: sum(k[0] == s for k in placed) for s in range(8)} == {s: 126 if s == 0 else 125 for s in range(8)}
    assert all(row_at(shard, slot, 1001, 8, 3) == key for (shard, slot), key in placed.items())
    again = {(r["shard"], r["slot"]): r["id"] for r in shard_rows(rows.repartition(3), ["id"], 8, seed=3).collect()}
    assert again == placed
    write_shards(found, str(tmp_path / "shards"))
    assert spark.read.parquet(str(tmp_path / "shards")).count() == 1001
    assert shard_rows(rows.limit(0), ["id"], 8).count() == 0


def test_sources_reach_their_targets(spark):
    rows = [(i, "word " * (i % 7), ["a", "b", "c", None][min(i % 8, 3)]) for i in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_sizes(documents).collect()
    source = {i: s for i, _, s in rows}
    total = sum(r["size"] for r in found)
    taken = {s: sum(r["taken"] for r in found if source[r["doc_id"]] == s) for s in ("a", "b", "c", None)}
    target = {source[r["doc_id"]]: r["target"] for r in found}
    # Weights 1, 2, 3, 1; "c" has an eighth of the words, so it stops at three eighths.
    assert target["c"] == pytest.approx(min(total * 3 / 7, 3 * sum(r["size"] for r in found if source[r["doc_id"]] == "c")))
    assert sum(target.values()) == pytest.approx(total)
    assert all(abs(taken[s] - target[s]) <= 6 for s in taken)
    assert all(r["taken"] <= 3 * r["size"] for r in found)
    mixed = mix_documents(documents)
    assert mixed.columns == documents.columns
    copies = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert all(r["taken"] == r["size"] * copies.get(r["doc_id"], 0) for r in found)


def test_mixing_empty_texts_and_tables(spark):
    documents = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r["size"], r["taken"]) for r in mix_sizes(documents).collect()] == [(0, 0)] * 2
    assert mix_sizes(documents.limit(0)).count() == mix_documents(documents.limit(0)).count() == 0


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.integers(-3, 4, (300, 5)) * (rng.random((300, 5)) < 0.5)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(None, [1] * 5), (900, None)]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {(r["query_id"], r["rank"], r["vec_id"], r["score"]) for r in exact_top_k(table.where("id % 50 = 0"), table, 4).collect()}
    expected = set()
    for q in range(0, 300, 50):
        scores = vectors @ vectors[q]
        best = sorted((-int(scores[i]), i) for i in range(300) if i != q)[:4]
        expected |= {(q, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    assert found == expected
    assert exact_top_k(table.limit(0), table).count() == exact_top_k(table, table.limit(0)).count() == 0


def test_vectors_with_gaps_have_no_whole_numbers(spark):
    rows = [([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_numbers(F.col("v"), 1024).alias("v")).collect()
    assert [r["v"] for r in found] == [[512, -1], None, None, None, None, []]


def test_rows_without_ids_reach_their_targets(spark):
    rows = [(None, "a", f"{i} b c d") for i in range(2000)] + [(i, "b", "a b") for i in range(4000)]
    sizes = mix_sizes(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    for source in ("a", "b"):
        some = [r for r in sizes if (r["size"] == 4) == (source == "a")]
        assert sum(r["taken"] for r in some) == pytest.approx(some[0]["target"], abs=8)


def test_expected_copies_add_up_to_the_target(spark):
    rows = [(s, step, 10 * (step + 9), target) for s, target in [("a", 100.0), ("b", 900.0), (None, 1620.0)] for step in (-8, 0, 8, 24)]
    rows += [("empty", 0, 0, 0.0)]
    sizes = spark.createDataFrame([(s, step, size, t) for s, step, size, t in rows], "source string, weight_step int, size long, target double")
    found = expected_copies(sizes).collect()
    for source, target in {(r["source"], r["target"]) for r in found}:
        mine = [r for r in found if r["source"] == source]
        reachable = min(target, 3 * sum(r["size"] for r in mine))
        assert sum(r["size"] * r["copies"] for r in mine) == pytest.approx(reachable)
        free = {round(r["copies"] / 2 ** (r["weight_step"] / 8), 9) for r in mine if r["copies"] < 3}
        assert len(free) <= 1 and all(0 <= r["copies"] <= 3 for r in mine)


def test_draws_follow_the_odds_of_each_document(spark):
    """Over many seeds, documents of equal length are drawn in proportion to their weights."""
    rows = [(i, "a" if i < 400 else "b", "word " * 5, 2.0 ** (i % 3)) for i in range(1200)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, text string, liking double")
    drawn = {}
    for seed in range(6):
        for r in mix_sizes(documents, seed=seed, weight=F.col("liking")).where("source_size = 4000").collect():
            drawn.setdefault(r["doc_id"] % 3, []).append(r["taken"] / r["size"])
            target = r["target"]
    shares = [np.mean(drawn[i]) for i in range(3)]
    # The level times 1, 2 and 4; together they meet the target.
    assert np.mean(np.concatenate([drawn[i] for i in range(3)])) == pytest.approx(target / 4000, abs=0.01)
    assert shares[1] / shares[0] == pytest.approx(2, rel=0.1) and shares[2] / shares[0] == pytest.approx(min(4, 3 / shares[0]), rel=0.1)


def test_waves_of_queries_equal_one_wave(spark):
    rng = np.random.default_rng(4)
    rows = [(i, [int(x) for x in rng.integers(-3, 4, 6)]) for i in range(300)] + [(7, [2**60 + 1]), (301, [1])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    one, many = exact_top_k(table, table, 5), exact_top_k(table, table, 5, wave_components=500)
    assert many.columns == one.columns and sorted(many.collect()) == sorted(one.collect())


def test_input_columns_of_any_name_are_kept(spark):
    names = ["_host", "_path", "_hash", "_file", "_start", "_place", "place", "row", "target", "copies", "mark", "_source"]
    rows = spark.range(20).select(
        F.col("id").alias("doc_id"), F.lit("http://a.com/x").alias("url"), F.lit("a").alias("source"), F.lit("b c").alias("text"), *[F.lit(n).alias(n) for n in names]
    )
    rules = spark.createDataFrame([("a.com", "/", "block")], "host string, path string, verdict string")
    for found in (filter_urls(rows, rules), filter_urls(rows, rules.limit(0)), shard_rows(rows, ["doc_id"], 3), mix_documents(rows)):
        assert {tuple(r) for r in found.select(*names).collect()} == {tuple(names)}
        assert found.select("doc_id").distinct().count() == 20
