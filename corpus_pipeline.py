"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stages before it kept and the folder of
the input tables. What it returns is written to the shared work folder and read again as the
next stage's documents. All but the last return the columns of the input documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.llm.jobs import GOOD_SCORE, SEQUENCE_TOKENS, quality_model
from offerchef.llm.mixing import mix_documents
from offerchef.llm.near_copies import group_near_copies
from offerchef.llm.packing import pack_documents
from offerchef.sources.staging import stage
from offerchef.tables import Tables


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return docs.where(quality_model(spark, sf_dir).score(F.col("text")) >= GOOD_SCORE)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near copies: the one with the smallest id, the first of equal ones.

    Rows are told apart by a number of their own, since ids can be null or repeat. A row with
    a null id is kept only if its whole group has none.
    """
    numbered = stage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")), "numbered-documents")
    order = F.struct(F.col("document.doc_id").isNull().alias("unnamed"), "document.doc_id", "row")
    groups = group_near_copies(numbered.select(order.alias("place"), "document.text"), "place")
    kept = groups.where("place.row = component_id.row").select("place.row")
    return numbered.join(kept, "row", "left_semi").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their ids and their places in training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"], SEQUENCE_TOKENS, with_ids=True)


STAGES = [
    ("quality classifier", keep_good),
    ("near-copy removal", keep_one_of_copies),
    ("source mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the ``documents`` table."""
    docs = Tables(spark, sf_dir).read("documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
