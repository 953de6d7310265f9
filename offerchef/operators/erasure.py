"""Erasure of customers who have had no offers for some time.

A customer is a market and a key. Four tables name customers, each in its own way: offers in
the market's customer column, replies directly, logged replies through their run, and published
recipes through their market's recipe table. Rows without a key or a known market belong to
nobody and always stay.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerchef.profiles import MarketProfile, customer_key
from offerchef.sources.catalog import write_snapshot

CUSTOMER = ["opco", "customer_hash"]
#: Tables that name customers, with the column that counts a customer's rows in each.
COUNTS = {"offer_allocations": "n_offers", "recipe_replies": "n_replies", "run_replies": "n_logged", "published_recipes": "n_published"}


def owned_rows(tables: Mapping[str, DataFrame], profiles: Mapping[str, MarketProfile]) -> dict[str, DataFrame]:
    """Every row of the four tables as ``row``, with the ``opco`` and ``customer_hash`` that it belongs to."""
    row = F.struct("*").alias("row")

    def known(opco: Column) -> Column:
        return F.when(opco.isin(sorted(profiles)), opco).alias("opco")

    of_table = F.lit(None).cast("string")
    for profile in profiles.values():
        of_table = F.when(F.col("recipe_table") == profile.recipe_table, profile.opco).otherwise(of_table)
    runs = tables["recipe_runs"].select(F.col("run_id").alias("run"), F.col("opco").alias("run_opco"))
    logged = tables["run_replies"].select(row, "run_id", "customer_hash").join(runs, F.col("run_id") == F.col("run"), "left")
    return {
        "offer_allocations": tables["offer_allocations"].select(
            row, known(F.col("opco")), customer_key(dict(profiles)).alias("customer_hash"), "process_date"
        ),
        "recipe_replies": tables["recipe_replies"].select(row, known(F.col("opco")), "customer_hash"),
        "run_replies": logged.select("row", known(F.col("run_opco")), "customer_hash"),
        "published_recipes": tables["published_recipes"].select(row, of_table.alias("opco"), "customer_hash"),
    }


def expired_customers(owned: Mapping[str, DataFrame], days: int = 14) -> DataFrame:
    """Customers without an offer in the last ``days`` days of their market, with their rows in each table.

    The days count back from the market's latest offer day. Customers whom only the other
    tables name have expired too; in a market without offers nobody expires.
    """
    named = [
        rows.select(
            *CUSTOMER,
            (F.col("process_date") if table == "offer_allocations" else F.lit(None).cast("date")).alias("offered"),
            F.lit(table).alias("table"),
        )
        for table, rows in owned.items()
    ]
    customers = (
        reduce(DataFrame.unionByName, named)
        .where("opco is not null and customer_hash is not null")
        .groupBy(*CUSTOMER)
        .agg(F.max("offered").alias("offered"), *[F.count_if(F.col("table") == table).alias(n) for table, n in COUNTS.items()])
    )
    # One row for each market that has a profile.
    latest = owned["offer_allocations"].where("opco is not null").groupBy("opco").agg(F.max("process_date").alias("latest"))
    recent = F.coalesce(F.col("offered") > F.date_sub("latest", days), F.lit(False))
    return customers.join(F.broadcast(latest), "opco").where(~recent).select(*CUSTOMER, *COUNTS.values())


def erase_expired_customers(
    tables: Mapping[str, DataFrame], profiles: Mapping[str, MarketProfile], folder: str, days: int = 14
) -> DataFrame:
    """Write the four tables without the rows of expired customers below ``folder``; return who expired.

    All other rows are written unchanged, repeats included, to ``{folder}/{table}.parquet``.
    The tables that were read stay as they are until their owner replaces them by the new ones.
    So after a stop, the same call does the whole erasure again, from the same rows.
    """
    owned = owned_rows(tables, profiles)
    path = f"{folder}/expired_customers.parquet"
    write_snapshot(expired_customers(owned, days), path)
    expired = tables["offer_allocations"].sparkSession.read.parquet(path)
    for table, rows in owned.items():
        write_snapshot(rows.join(expired.select(*CUSTOMER), CUSTOMER, "left_anti").select("row.*"), f"{folder}/{table}.parquet")
    return expired
