"""Small stored summaries of each day's customers, to count the customers of any range of days.

A summary is a theta sketch: the smallest hashes of the day's customers. A union of sketches
depends only on the customers in it, so they may be merged in any order and more than once. Hence
two overlapping blocks of 1, 2, 4, ... days cover any range, and every range costs one union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerchef.operators.deliveries import current_offers
from offerchef.operators.joins import join_small_side
from offerchef.profiles import MarketProfile, customer_key
from offerchef.sources.catalog import write_partitions
from offerchef.sources.staging import stage

DAY = ["opco", "process_date"]
SCHEMA = "opco string, process_date date, loaded_at timestamp, customers binary"
#: Logarithm of the hashes a sketch keeps; its usual error is 0.8 %, and up to 16,384 customers are counted exactly.
LOG_SIZE = 14


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(path)


def renew_summaries(spark: SparkSession, offers: DataFrame, profiles: dict[str, MarketProfile], path: str) -> None:
    """Write the summaries of days that have none at ``path`` or got a delivery since.

    Each market and day has a folder of its own, so the others stay as they are. Only the latest
    delivery of each file counts, and only customers that aren't null.
    """
    days = offers.groupBy(*DAY).agg(F.max("loaded_at").alias("loaded_at"))
    spark.createDataFrame([], SCHEMA).write.mode("append").partitionBy(*DAY).parquet(path)
    days = stage(days.join(read_summaries(spark, path).select(*DAY, "loaded_at"), [*DAY, "loaded_at"], "left_anti"), "changed-days")
    changed = join_small_side(offers, days.select(*DAY), DAY, "left_semi")
    # A file may have moved to another day, so its latest delivery is looked up among all rows.
    files = join_small_side(offers, changed.select("source_file").distinct(), "source_file", "left_semi")
    customers = join_small_side(current_offers(files), days.select(*DAY), DAY, "left_semi").groupBy(*DAY).agg(
        F.theta_sketch_agg(customer_key(profiles), F.lit(LOG_SIZE)).alias("customers")
    )
    write_partitions(days.join(customers, DAY, "left"), path, DAY)


def customers_in_ranges(summaries: DataFrame) -> DataFrame:
    """Estimated distinct customers of every range between two summarised days of a market.

    Returns opco, first_day, last_day and customers_est; the offers aren't read.
    """
    numbered = summaries.select(*DAY, "customers", F.row_number().over(Window.partitionBy("opco").orderBy("process_date")).alias("at"))
    block = stage(numbered, "customer-blocks")
    days = block.select("opco", "at", "process_date")
    longest, blocks, length = days.agg(F.max("at")).first()[0] or 0, None, 1
    while length <= longest:
        level = block.select("opco", F.lit(length).alias("length"), "at", "customers")
        blocks = level if blocks is None else blocks.union(level)
        later = block.select("opco", (F.col("at") - length).alias("at"), F.col("customers").alias("later"))
        block = stage(block.join(later, ["opco", "at"]).select("opco", "at", _merged("customers", "later").alias("customers")), "customer-blocks")
        length *= 2
    if blocks is None:
        return summaries.select("opco", F.col("process_date").alias("first_day"), F.col("process_date").alias("last_day"), F.lit(0.0).alias("customers_est"))
    first, last = days.alias("first"), days.alias("last")
    span = F.col("last.at") - F.col("first.at") + 1
    ranges = first.join(last, (F.col("first.opco") == F.col("last.opco")) & (F.col("first.at") <= F.col("last.at"))).select(
        "first.opco", F.col("first.process_date").alias("first_day"), F.col("last.process_date").alias("last_day"), F.col("first.at").alias("from"),
        F.col("last.at").alias("to"), F.pow(F.lit(2), F.floor(F.log2(span + 0.5))).cast("int").alias("length"),
    )
    head = blocks.select("opco", "length", F.col("at").alias("from"), F.col("customers").alias("head"))
    tail = blocks.select("opco", "length", (F.col("at") + F.col("length") - 1).alias("to"), F.col("customers").alias("tail"))
    merged = ranges.join(head, ["opco", "length", "from"]).join(tail, ["opco", "length", "to"])
    estimate = F.coalesce(F.theta_sketch_estimate(_merged("head", "tail")), F.lit(0)).cast("double")
    return merged.select("opco", "first_day", "last_day", estimate.alias("customers_est"))


def _merged(a: str, b: str):
    """The union of two sketches, either of which may be missing."""
    return F.when(F.col(a).isNull(), F.col(b)).when(F.col(b).isNull(), F.col(a)).otherwise(F.theta_union(a, b, F.lit(LOG_SIZE)))
