"""The whole run from documents to packed sequences, on rows that the test builds."""

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from offerchef.llm.page_text import extract_main_text

WORDS = "river stone morning garden letter window summer paper silver bread cloud forest bridge candle".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = np.random.default_rng(3)
    folder = tmp_path_factory.mktemp("corpus")
    good = [" ".join(rng.choice(WORDS, 80)) + "." for _ in range(60)]
    bad = [" | ".join(w.upper() for w in rng.choice(WORDS, 80)) for _ in range(30)]
    texts = [*good, *bad, good[0], good[1], good[1], None, "", " "]
    rows = [(i, text, None, [None, "a", "b"][i % 3], 0) for i, text in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 60), 0) for i in range(90)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_each_stage_takes_effect(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    (_, keep_good), (_, keep_one), (_, mix), (_, pack) = corpus_pipeline.STAGES
    kept = keep_good(spark, docs, tables)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids.isdisjoint(range(60, 90)) and set(range(60)) | {90, 91, 92} <= ids
    single = keep_one(spark, kept, tables)
    assert single.columns == docs.columns
    left = {r["doc_id"] for r in single.collect()}
    assert {0, 1} <= left and left.isdisjoint({90, 91, 92}) and len(left & {93, 94, 95}) <= 1
    mixed = mix(spark, single, tables)
    assert mixed.columns == docs.columns and {r["doc_id"] for r in mixed.collect()} <= left
    packed = pack(spark, mixed, tables)
    assert {r["doc_id"] for r in packed.collect()} == {r["doc_id"] for r in mixed.collect()}


def test_one_row_of_copies_stays_with_null_and_repeated_ids(spark, tables):
    one, two, three, four = (" ".join(np.random.default_rng(i).choice(WORDS, 80)) for i in range(4))
    rows = [(None, one), (None, two), (None, two), (5, three), (5, three), (5, four), (None, four)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.keep_one_of_copies(spark, docs, tables).collect()
    assert sorted((r["text"], r["doc_id"] or 0) for r in kept) == sorted([(one, 0), (two, 0), (three, 5), (four, 5)])


def test_further_columns_pass_every_stage(spark, tables):
    names = ["target", "site", "row", "_row", "_host", "copies", "document", "mark", "size", "label"]
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("*", *[F.lit(name).alias(name) for name in names])
    for _, function in corpus_pipeline.STAGES[:-1]:
        docs = function(spark, docs, tables)
        assert docs.columns[5:] == names
        assert [tuple(r) for r in docs.select(*names).distinct().collect()] == [tuple(names)]
    assert corpus_pipeline.pack(spark, docs, tables).count() > 0
    pages = docs.select(*names, F.lit("https://a.net/").alias("url"), F.lit("<p>x").alias("html"))
    assert [tuple(r)[: len(names)] for r in extract_main_text(pages).distinct().collect()] == [tuple(names)]


def test_stages_of_an_empty_table(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    for _, function in corpus_pipeline.STAGES:
        assert function(spark, docs, tables).count() == 0


def test_run_returns_packed_pieces(spark, tables):
    rows = corpus_pipeline.run(spark, tables).collect()
    assert rows and all(len(r["ids"]) == r["length"] for r in rows)
