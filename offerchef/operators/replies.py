"""Stored model replies: usability, choosing the newest reply, and the recipe history.

A reply is *usable* when ``finish_reason`` is ``'stop'`` and the recipe is neither
NULL nor empty. Among replies for one key the newest wins: latest
``generated_at``, then the larger ``attempt``, then the greatest recipe in binary
order. Choosing is a ``max`` over a struct, which Spark aggregates partially on
the map side, so a key with very many replies never gathers them in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.sources.staging import stage
from offerchef.sources.catalog import write_partitions

HISTORY_KEYS = ["opco", "process_date", "customer_hash"]
HISTORY_SCHEMA = "opco string, process_date date, customer_hash string, recipe string, generated_at timestamp, attempt int"
REPLY_LOG_SCHEMA = (
    "opco string, process_date date, customer_hash string, attempt int, generated_at timestamp, "
    "finish_reason string, recipe string, prompt_tokens int, completion_tokens int"
)


def is_usable() -> Column:
    return (F.col("finish_reason") == F.lit("stop")) & F.col("recipe").isNotNull() & (F.col("recipe") != F.lit(""))


def usable_replies(replies: DataFrame) -> DataFrame:
    return replies.where(is_usable())


def newest(replies: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key (NULL keys grouped together): the newest reply's fields."""
    best = F.max(F.struct("generated_at", "attempt", "recipe")).alias("_best")
    return replies.groupBy(*keys).agg(best).select(
        *keys,
        F.col("_best.recipe").alias("recipe"),
        F.col("_best.generated_at").alias("generated_at"),
        F.col("_best.attempt").alias("attempt"),
    )


def latest_usable(replies: DataFrame, keys: Sequence[str] = tuple(HISTORY_KEYS)) -> DataFrame:
    return newest(usable_replies(replies), keys)


def join_recipes_to_customers(cohort: DataFrame, recipes: DataFrame) -> DataFrame:
    """Pair each cohort customer with its recipe row by key (NULL equals NULL), never by position.

    ``recipes`` has one row per customer (for example the newest reply); customers
    without one get NULL recipe columns.
    """
    other = recipes.withColumnRenamed("customer_hash", "_recipe_customer")
    joined = cohort.join(other, cohort["customer_hash"].eqNullSafe(other["_recipe_customer"]), "left")
    return joined.drop("_recipe_customer")


def distinct_calls(replies: DataFrame) -> DataFrame:
    """The reply log with rows written more than once counted once."""
    return replies.distinct()


def _read_history(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.schema(HISTORY_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def read_history(spark: SparkSession, path: str) -> DataFrame:
    hist = _read_history(spark, path)
    if hist is None:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return hist.select(*HISTORY_KEYS, "recipe", "generated_at", "attempt")


def merge_history(spark: SparkSession, incoming: DataFrame, path: str) -> DataFrame:
    """Merge replies into the history at ``path``, partitioned by market and day.

    Only usable replies enter; a key keeps the newest reply, so merging the same
    rows twice changes nothing and the batch order does not matter. Only the
    (market, day) partitions touched by ``incoming`` are rewritten; the merged
    partitions are staged first because a location cannot be read and overwritten
    in one job.
    """
    new = usable_replies(incoming).select(*HISTORY_KEYS, "recipe", "generated_at", "attempt")
    existing = _read_history(spark, path)
    if existing is not None:
        touched = new.select("opco", "process_date").distinct()
        old = existing.join(F.broadcast(touched), ["opco", "process_date"], "left_semi")
        new = new.unionByName(old.select(*HISTORY_KEYS, "recipe", "generated_at", "attempt"))
    merged = stage(newest(new, HISTORY_KEYS), "history-merge")
    write_partitions(merged, path, ["opco", "process_date"])
    return read_history(spark, path)


def append_reply_log(log: DataFrame, path: str) -> None:
    """Append call records to the reply log at ``path`` (same columns as the stored replies)."""
    log.selectExpr(*[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in REPLY_LOG_SCHEMA.split(", ")]) \
        .write.mode("append").parquet(path)


def read_reply_log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(REPLY_LOG_SCHEMA).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], REPLY_LOG_SCHEMA)
        raise
