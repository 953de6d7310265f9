"""Offer file deliveries: a re-delivered file replaces its earlier copy.

Every offer row carries the ``source_file`` it came from and the ``loaded_at`` time
of that delivery. The current rows of a file are those of its latest delivery.
The latest delivery per file is a small aggregate (one row per file) that is
computed with map-side partial aggregation, so a file holding a large share of all
rows never lands in one task; it is then applied as a semi-join, broadcast if small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerchef.operators.joins import join_small_side


def latest_deliveries(offers: DataFrame) -> DataFrame:
    """One row per ``source_file`` with its latest ``loaded_at``."""
    return offers.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))


def current_offers(offers: DataFrame) -> DataFrame:
    """Rows of the latest delivery of each source file, repeated lines kept."""
    return join_small_side(offers, latest_deliveries(offers), ["source_file", "loaded_at"], "left_semi")


def delivery_summary(offers: DataFrame) -> DataFrame:
    """Per source file: deliveries, first/latest landing time, rows of the latest and of all."""
    per_delivery = offers.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n"))
    return per_delivery.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("latest_loaded_at"),
        F.max_by("n", "loaded_at").alias("rows_latest"),
        F.sum("n").alias("rows_all"),
    )


def late_deliveries(offers: DataFrame) -> DataFrame:
    """Deliveries whose landing time falls on a later UTC date than their offer day.

    Days are counted from the epoch so the result does not depend on the session
    time zone.
    """
    per_delivery = offers.groupBy("source_file", "loaded_at").agg(
        F.min("process_date").alias("process_date"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    latest = latest_deliveries(offers).withColumnRenamed("loaded_at", "latest_loaded_at")
    loaded_day = F.floor(F.unix_seconds(F.col("loaded_at")) / F.lit(86400)).cast("int")
    offer_day = F.datediff(F.col("process_date"), F.lit("1970-01-01").cast("date"))
    return (
        per_delivery.withColumn("days_late", (loaded_day - offer_day).cast("int"))
        .where(F.col("days_late") >= 1)
        .join(latest, "source_file", "left")
        .select(
            "source_file",
            "loaded_at",
            "process_date",
            "days_late",
            "n_rows",
            (F.col("loaded_at") < F.col("latest_loaded_at")).alias("superseded"),
        )
    )
