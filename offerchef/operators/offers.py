"""Offers of one market and day, keyed by the market's customer column.

The customer key of a market is the column its profile names (for example
``loyalty_card_hash`` or ``customer_public_hash``); it is renamed ``customer_hash``.
Customer keys are compared as exact strings everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerchef.operators.deliveries import current_offers, latest_deliveries
from offerchef.operators.joins import join_small_side
from offerchef.operators.ranking import number_rows
from offerchef.profiles import MarketProfile, customer_key

OFFER_COLUMNS = ["promotion_header_id", "customer_hash", "material_number"]


def market_day_offers(offers: DataFrame, profile: MarketProfile, day: dt.date) -> DataFrame:
    """Current offers of one market and day, with ``customer_hash`` from the profile.

    A file's latest delivery is found among all its rows, whatever their market or day. The
    market and day filters reach the Parquet scan of the rows themselves.
    """
    if profile.customer_column not in offers.columns:
        raise ValueError(
            f"offers have no column {profile.customer_column!r} for market {profile.opco}"
        )
    day_rows = offers.where((F.col("opco") == F.lit(profile.opco)) & (F.col("process_date") == F.lit(day)))
    files = day_rows.select("source_file").distinct()
    latest = latest_deliveries(join_small_side(offers.select("source_file", "loaded_at"), files, "source_file", "left_semi"))
    return join_small_side(day_rows, latest, ["source_file", "loaded_at"], "left_semi").select(
        "opco",
        "process_date",
        "source_file",
        "loaded_at",
        "promotion_header_id",
        F.col(profile.customer_column).alias("customer_hash"),
        "material_number",
    )


def keyed_offers(offers: DataFrame, profiles: dict[str, MarketProfile], latest_only: bool = True) -> DataFrame:
    """All markets' offers with each row's own customer column as ``customer_hash``."""
    rows = current_offers(offers) if latest_only else offers
    return rows.select(
        "opco",
        "process_date",
        "source_file",
        "loaded_at",
        "promotion_header_id",
        customer_key(profiles).alias("customer_hash"),
        "material_number",
    )


def project_offer_lines(joined: DataFrame, customer_col: str) -> DataFrame:
    """Keep promotion, customer (renamed ``customer_hash``), material, department and name."""
    return joined.select(
        "promotion_header_id",
        F.col(customer_col).alias("customer_hash"),
        "material_number",
        "department",
        "article_ft",
    )


def distinct_customers(offers: DataFrame, customer_col: str = "customer_hash") -> DataFrame:
    """Distinct customer keys among the offers; NULL is one customer."""
    return offers.select(F.col(customer_col).alias("customer_hash")).distinct()


def customer_cohort(customers: DataFrame, limit: int | None = 20) -> DataFrame:
    """The first ``limit`` customers by key (binary order, NULL last), ranked 1..n.

    ``None`` keeps every customer. With a limit Spark plans a top-k
    (``TakeOrderedAndProject``), so only ``limit`` rows per partition move.
    """
    ordered = F.col("customer_hash").asc_nulls_last()
    top = customers if limit is None else customers.orderBy(ordered).limit(limit)
    return number_rows(top, ordered, "cohort_rank").withColumn("cohort_rank", F.col("cohort_rank").cast("int"))


def filter_customers(offers: DataFrame, cohort: DataFrame) -> DataFrame:
    """Offers whose customer equals a cohort key (plain equality: NULL never matches)."""
    keys = cohort.select("customer_hash").where(F.col("customer_hash").isNotNull())
    return join_small_side(offers, keys, "customer_hash", "left_semi")


def customer_offer_lookup(offers: DataFrame, customer: str | None) -> DataFrame:
    """Offers of one customer, the value bound as a literal (never pasted into SQL)."""
    if customer is None:
        return offers.where(F.lit(False)).select(*OFFER_COLUMNS)
    return offers.where(F.col("customer_hash") == F.lit(customer)).select(*OFFER_COLUMNS)
