"""Ready jobs: each applies one step to a whole table below ``tables_dir``.

A table is read from ``{tables_dir}/{name}.parquet``. Jobs that split text into tokens take
the folder of the vocabulary files, by default the one that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.llm.fingerprints import compare_with_edits
from offerchef.llm.licenses import license_notices, scan_licenses
from offerchef.llm.mixing import mix_sizes
from offerchef.llm.near_copies import group_near_copies
from offerchef.llm.nearest_vectors import exact_top_k, whole_numbers
from offerchef.llm.packing import pack_documents
from offerchef.llm.page_text import extract_main_text
from offerchef.llm.quality import QualityModel, labelled_sample, train_quality_model
from offerchef.llm.sharding import shard_rows
from offerchef.llm.shingle_copies import group_by_shingles
from offerchef.llm.url_filter import filter_urls
from offerchef.tables import Tables

#: Host, path and verdict of the URL rules that :func:`judge_page_urls` applies.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
SHARDS = 24
SEQUENCE_TOKENS = 2048
#: From this score on a document counts as good.
GOOD_SCORE = 0.7


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = [F.struct(*[F.lit(v).alias(c) for c, v in zip(("host", "path", "verdict"), rule)]) for rule in URL_RULES]
    pages = Tables(spark, tables_dir).read("pages").select("page_id", "url")
    judged = filter_urls(pages, spark.range(1).select(F.inline(F.array(*rules))))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document stands after a global shuffle into equally many rows a shard."""
    text = F.coalesce("text", F.lit(""))
    documents = Tables(spark, tables_dir).read("documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(documents, ["doc_id", "text_crc32", "size"], SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merkle fingerprints of every document and of an edited version of it."""
    return compare_with_edits(Tables(spark, tables_dir).read("documents"))


def held_out(key: Column) -> Column:
    """Documents whose labels are kept for measuring, never for learning."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    """The quality classifier, fitted to a bounded sample of the labels that aren't held out."""
    tables = Tables(spark, tables_dir)
    labels = tables.read("labels").where(~held_out(F.col("doc_id")))
    return train_quality_model(labelled_sample(tables.read("documents"), labels))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for every document."""
    score = quality_model(spark, tables_dir).score(F.col("text"))
    documents = Tables(spark, tables_dir).read("documents").select("doc_id", score.alias("score"))
    return documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def mix_document_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix with weighted sources takes from every document."""
    return mix_sizes(Tables(spark, tables_dir).read("documents"))


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_main_text(Tables(spark, tables_dir).read("pages").select("page_id", "url", "html"))


def scan_document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that documents name."""
    return scan_licenses(Tables(spark, tables_dir).read("documents"), license_notices(spark))


def group_document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of exact and near copies among all documents."""
    return group_near_copies(Tables(spark, tables_dir).read("documents"))


def group_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their five-word shingles."""
    return group_by_shingles(Tables(spark, tables_dir).read("documents"))


def pack_all_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in training sequences."""
    documents = Tables(spark, tables_dir).read("documents")
    return pack_documents(documents, tokenizer_dir or os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS)


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors for every hundredth one, by inner products of whole numbers."""
    vectors = Tables(spark, tables_dir).read("embeddings").select(
        F.col("vec_id").cast("long").alias("id"), whole_numbers(F.col("embedding"), 1024).alias("vector")
    )
    return exact_top_k(vectors.where("id % 100 = 0"), vectors, 10)
