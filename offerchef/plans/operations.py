"""Reports for running the daily job: what it will cost, what is stale, what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.plans.daily import MarketData, every_day_basket_sizes
from offerchef.sources.staging import stage
from offerchef.tables import Tables


def prompt_cost_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected prompt tokens of every market and day, to budget model calls before a run.

    Tokens grow with the basket: a least-squares line of tokens on basket size is fitted to
    the market's calls made before the day began (UTC), and summed over the day's baskets.
    Calls written twice count once. Sums of calls for each generation day are small, so the
    line of every offer day comes from their running totals.
    """
    tables = Tables(spark, tables_dir)
    baskets = stage(
        every_day_basket_sizes(MarketData.from_tables(tables)).withColumnRenamed("n_items", "size"), "basket-sizes"
    )
    calls = tables.recipe_replies.where("prompt_tokens is not null").distinct().alias("c")
    b = baskets.alias("b")
    same = (
        (F.col("c.opco") == F.col("b.opco"))
        & (F.col("c.process_date") == F.col("b.process_date"))
        & F.col("c.customer_hash").eqNullSafe(F.col("b.customer_hash"))
    )
    x, y = F.col("b.size").cast("double"), F.col("c.prompt_tokens").cast("double")
    by_day = calls.join(b, same).groupBy(
        F.col("c.opco").alias("market"), F.floor(F.unix_seconds("c.generated_at") / F.lit(86400)).alias("made")
    ).agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")
    )
    days = baskets.groupBy("opco", "process_date").agg(F.count(F.lit(1)).alias("n_prompts"), F.sum("size").alias("n_items"))
    begins = F.datediff(F.col("process_date"), F.lit("1970-01-01").cast("date"))
    sums = {c: F.sum(c).alias(c) for c in ("n", "x", "y", "xx", "xy")}
    fitted = days.join(by_day, (F.col("opco") == F.col("market")) & (F.col("made") < begins), "left").groupBy(
        "opco", "process_date", "n_prompts", "n_items"
    ).agg(*sums.values())
    spread = F.col("n") * F.col("xx") - F.col("x") * F.col("x")
    slope = F.when(spread == 0, 0.0).otherwise((F.col("n") * F.col("xy") - F.col("x") * F.col("y")) / F.nullif(spread, F.lit(0.0)))
    base = (F.col("y") - slope * F.col("x")) / F.col("n")
    return fitted.select(
        "opco", "process_date", "n_prompts", "n_items", (base * F.col("n_prompts") + slope * F.col("n_items")).alias("expected_tokens")
    )


def _latest_days(tables: Tables) -> DataFrame:
    return tables.offers.groupBy("opco").agg(F.max("process_date").alias("offer_day"))


def stale_recipe_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Markets whose published table is empty or was made before their latest offer day (UTC)."""
    tables = Tables(spark, tables_dir)
    made = tables.published_recipes.groupBy("recipe_table").agg(F.max("timestamp").alias("generated_at"))
    made_on = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds("generated_at") / F.lit(86400)).cast("int"))
    return (
        tables.market_profiles.select("opco", "recipe_table")
        .join(_latest_days(tables), "opco")
        .join(made, "recipe_table", "left")
        .withColumn("days_behind", F.datediff("offer_day", made_on))
        .where("days_behind > 0 or generated_at is null")
        .select("opco", F.col("recipe_table").alias("table_name"), "generated_at", "offer_day", "days_behind")
    )


def published_recipe_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers whose published recipe is missing, repeated, left over or blank.

    Each market's table is held against its customers of the latest offer day. Those with
    exactly one recipe that has text are left out.
    """
    tables = Tables(spark, tables_dir)
    data = MarketData.from_tables(tables)
    offered = (
        data.all_offers().join(_latest_days(tables), "opco").where("process_date = offer_day")
        .select("opco", "customer_hash").distinct()
        .select("opco", "customer_hash", F.lit(1).alias("offered"), F.lit(0).alias("row"), F.lit(0).alias("blank"))
    )
    published = tables.published_recipes.join(tables.market_profiles.select("opco", "recipe_table"), "recipe_table").select(
        "opco", "customer_hash", F.lit(0).alias("offered"), F.lit(1).alias("row"), (F.coalesce("recipe", F.lit("")) == "").cast("int").alias("blank")
    )
    return (
        offered.unionByName(published).groupBy("opco", "customer_hash")
        .agg((F.max("offered") == 1).alias("offered"), F.sum("row").alias("n_rows"), F.sum("blank").alias("n_blank"))
        .where("not (offered and n_rows = 1 and n_blank = 0)")
    )
