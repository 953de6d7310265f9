"""Full-text search over stored recipes: an inverted index with BM25 scores.

The index is two stored tables: ``documents`` has every distinct recipe of a market with its length
in words, ``postings`` how often each word occurs in it, sorted by word. A search reads
only the parts of ``postings`` that hold its words, and fetches texts for the best recipes alone.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerchef.sources.staging import stage

#: A longest run of letters, marks and digits is a word.
WORD = r"[\p{L}\p{M}\p{Nd}]+"
#: How fast further occurrences of a word lose weight, and how much long recipes are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """The words of a text in order, in lower case; a final sigma counts as any other."""
    return F.regexp_extract_all(F.translate(F.lower(text), "ς", "σ"), F.lit(WORD), F.lit(0))


def write_index(recipes: DataFrame, path: str) -> None:
    """Index the distinct texts of ``recipes`` (opco, recipe) at ``path``, which must be new."""
    texts = recipes.select("opco", "recipe").where("recipe is not null").distinct()
    split = stage(texts.select("opco", F.monotonically_increasing_id().alias("doc"), "recipe", words(F.col("recipe")).alias("words")), "recipe-words")
    split.select("opco", "doc", "recipe", F.size("words").alias("n_words")).write.parquet(f"{path}/documents")
    counts = split.select("opco", "doc", F.explode("words").alias("word")).groupBy("opco", "word", "doc").agg(F.count(F.lit(1)).alias("n"))
    counts.repartitionByRange("opco", "word").sortWithinPartitions("opco", "word").write.parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, texts: Mapping[str, str], k: int = 10) -> DataFrame:
    """The ``k`` best recipes for one search text per market, as opco, rank, recipe and score.

    Scores are rounded to six decimals; among equal ones the smaller text comes first. Recipes
    without any of the words are left out, and so are markets without such recipes.
    """
    asked = spark.createDataFrame(list(texts.items()), "opco string, text string").select(
        "opco", F.explode(F.array_distinct(words(F.col("text")))).alias("word")
    )
    wanted = sorted({row["word"] for row in asked.collect()})
    documents = spark.read.parquet(f"{path}/documents")
    found = spark.read.parquet(f"{path}/postings").where(F.col("word").isin(wanted)).join(F.broadcast(asked), ["opco", "word"])
    held = found.groupBy("opco", "word").agg(F.count(F.lit(1)).alias("with_word"))
    sizes = documents.groupBy("opco").agg(F.count(F.lit(1)).alias("n_docs"), F.avg("n_words").alias("mean_words"))
    weights = held.join(sizes, "opco").select(
        "opco", "word", "mean_words", F.log(1 + (F.col("n_docs") - F.col("with_word") + 0.5) / (F.col("with_word") + 0.5)).alias("weight")
    )
    # One row for each word that was asked for.
    weighed = found.join(F.broadcast(weights), ["opco", "word"]).join(documents.select("opco", "doc", "n_words"), ["opco", "doc"])
    damped = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.col("mean_words"))
    part = F.col("weight") * (SATURATION + 1) * F.col("n") / (F.col("n") + damped)
    scored = weighed.groupBy("opco", "doc").agg(F.round(F.sum(part), 6).alias("score"))
    by_score = Window.partitionBy("opco").orderBy(F.desc("score"))
    best = scored.withColumn("place", F.rank().over(by_score)).where(F.col("place") <= k).drop("place")
    ranked = best.join(documents.select("opco", "doc", "recipe"), ["opco", "doc"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("opco").orderBy(F.desc("score"), "recipe"))
    )
    return ranked.where(F.col("rank") <= k).select("opco", "rank", "recipe", "score")
