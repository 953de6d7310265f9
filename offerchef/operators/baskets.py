"""Customer baskets: the sorted list of product names each customer was offered.

A basket keeps repeats and NULL names and sorts them in binary order, NULL first.
Customers are chosen from the offers before any join, so a customer whose offers
all drop out still gets an empty basket; the NULL customer always gets an empty
one because keys match by plain equality.

To keep hot customers (test cards with very many lines) cheap, lines are first
counted per (customer, name); only the distinct names of a customer and their counts
are collected, and the list is expanded with ``array_repeat`` at the end.

For the baskets of whole days, each customer's lines are brought together once and their names
collected in place, repeats included. Hardly any line repeats, so counting them, before the shuffle or
after it, would fill the memory of a task with nearly as many groups as lines, and spill them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerchef.operators.joins import join_small_side

#: Offers that a task gathers into baskets: few enough to be sorted in its memory.
OFFERS_PER_TASK = 250_000


def empty_items() -> Column:
    return F.array().cast("array<string>")


def _expand(counted: Column) -> Column:
    """``array<struct<name, n>>`` sorted -> ``array<string>`` with each name repeated n times."""
    return F.flatten(F.transform(F.sort_array(counted), lambda x: F.array_repeat(x["name"], x["n"].cast("int"))))


def baskets_from_lines(lines: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Group named lines into baskets per ``keys + customer_hash`` (customers with lines only)."""
    group = [*keys, "customer_hash"]
    counted = (
        lines.where(F.col("customer_hash").isNotNull())
        .groupBy(*group, F.col("article_ft").alias("name"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy(*group).agg(_expand(F.collect_list(F.struct("name", "n"))).alias("items"))


def customer_baskets(cohort: DataFrame, lines: DataFrame) -> DataFrame:
    """Baskets of the cohort's customers; customers without lines get ``[]``."""
    bask = baskets_from_lines(lines)
    out = cohort.select("customer_hash").join(bask, "customer_hash", "left")
    return out.select("customer_hash", F.coalesce(F.col("items"), empty_items()).alias("items"))


def _named_offers(offers: DataFrame, catalog: DataFrame, keep: Column, keys: Sequence[str]) -> DataFrame:
    """The name that each offer adds to its customer's basket: name, use.

    Offers are left-joined to the catalog, so customers whose offers never match still have a
    row, without ``use``; ``keep`` selects the catalog rows that count as basket lines.
    """
    matched = catalog.withColumn("_hit", F.lit(True))
    joined = join_small_side(offers, matched, ["opco", "material_number"], "left")
    use = F.coalesce(F.col("_hit") & keep, F.lit(False)) & F.col("customer_hash").isNotNull()
    return joined.select(*keys, "customer_hash", F.when(use, F.col("article_ft")).alias("name"), use.alias("use"))


def count_names(offers: DataFrame, catalog: DataFrame, keep: Column, keys: Sequence[str]) -> DataFrame:
    """How often each name counts for every customer of every group in ``keys``: name, use, n."""
    named = _named_offers(offers, catalog, keep, keys)
    return named.repartition(*keys, "customer_hash").groupBy(*keys, "customer_hash", "name", "use").agg(F.count(F.lit(1)).alias("n"))


def baskets_from_counts(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Baskets from the rows of :func:`count_names`, ``[]`` for customers without any name in use."""
    pairs = F.collect_list(F.when(F.col("use"), F.struct("name", "n")))
    return counted.groupBy(*keys, "customer_hash").agg(_expand(pairs).alias("items"))


def all_baskets(offers: DataFrame, catalog: DataFrame, keep: Column, keys: Sequence[str] = ("opco", "process_date"),
                together: Sequence[str] | None = None) -> DataFrame:
    """Baskets of every customer of every group in ``keys``, in one pass over the offers.

    Customers are brought together by ``together``, some of ``keys``; by default all of them. With
    fewer, a later step that needs the baskets of several groups side by side has no shuffle of its own.
    """
    # Counted, since shuffled lines are small: by their size, Spark would merge them into tasks that hold many times as much in memory.
    tasks = max(int(offers.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-offers.count() // OFFERS_PER_TASK))
    named = _named_offers(offers, catalog, keep, keys).repartition(tasks, *(keys if together is None else together), "customer_hash")
    names = F.collect_list(F.when(F.col("use"), F.struct("name")))
    # Spark sorts by the first key before all others; customers differ most.
    return named.groupBy("customer_hash", *keys).agg(F.sort_array(names)["name"].alias("items")).select(*keys, "customer_hash", "items")


def all_basket_sizes(offers: DataFrame, catalog: DataFrame, keep: Column, keys: Sequence[str] = ("opco", "process_date")) -> DataFrame:
    """``n_items`` for every basket of :func:`all_baskets`, without gathering any names.

    An article adds as many items to a basket as it has lines in the catalog.
    """
    per_offer = catalog.where(keep).groupBy("opco", "material_number").agg(F.count(F.lit(1)).alias("_lines"))
    items = F.when(F.col("customer_hash").isNotNull(), F.col("_lines"))
    return (
        join_small_side(offers, per_offer, ["opco", "material_number"], "left")
        .groupBy(*keys, "customer_hash")
        .agg(F.coalesce(F.sum(items), F.lit(0)).cast("int").alias("n_items"))
    )

