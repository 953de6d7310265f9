"""Ready-to-run jobs over a folder of input tables, one per report or pipeline.

Every job takes ``(spark, tables_dir)``: ``tables_dir`` holds the input tables as
``{name}.parquet``. Jobs for one market and day take both as further arguments, with the
defaults below; so it is for cohort size, model and generation time. Jobs that call a model use the
offline :class:`~offerchef.models.DigestModel` and a fixed generation time, so
their output is repeatable; swap in a real model factory for production runs.
Files written by jobs (staged replies, published tables, histories, stream
checkpoints) go below the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.config import fresh_path, work_root
from offerchef.models import digest_model
from offerchef.operators import offers as off
from offerchef.operators.generation import ModelFactory, stamp_generated_at
from offerchef.operators.lines import join_article_names, join_food_departments, join_hierarchy
from offerchef.operators.prompts import item_lists
from offerchef.operators.replies import merge_history
from offerchef.plans import daily, reports
from offerchef.plans.daily import MarketData
from offerchef.sources import dimensions, landed_lines
from offerchef.sources.catalog import (
    bind_views,
    read_table,
    register_table,
    write_snapshot,
)
from offerchef.tables import Tables

# Default market and day of the single-market jobs (a day whose RS file was delivered twice).
MARKET = "RS"
DAY = dt.date(2024, 5, 8)
# Default day of the GR job (a day whose GR file was delivered twice).
GR_DAY = dt.date(2024, 4, 17)
# Day of newly landed raw offer files used by the file-based jobs.
LANDED_DAY = dt.date(2024, 5, 14)
# Cohort size of the cohort-based jobs; the daily jobs run every customer.
COHORT = 20
# Generation time stamped on generated recipes.
AT = dt.datetime(2024, 5, 14, 0, 0, 0, tzinfo=dt.timezone.utc)
# Backfill range.
BACKFILL_FIRST = dt.date(2024, 5, 6)
BACKFILL_LAST = dt.date(2024, 5, 12)
# Column order of the loaded offers table that ingested rows are appended to.
OFFER_TABLE_COLUMNS = [
    "opco", "process_date", "source_file", "loaded_at", "promotion_header_id",
    "loyalty_card_hash", "customer_public_hash", "material_number",
]


def _data(spark: SparkSession, tables_dir: str) -> MarketData:
    return MarketData.from_tables(Tables(spark, tables_dir))


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).recipe_replies


# ---- single market and day --------------------------------------------------------------------


def distinct_customers(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    d = _data(spark, tables_dir)
    return off.distinct_customers(d.day_offers(opco, day))


def customer_cohort(spark: SparkSession, tables_dir: str,
                    opco: str = MARKET, day: dt.date = DAY, limit: int = COHORT) -> DataFrame:
    d = _data(spark, tables_dir)
    return off.customer_cohort(off.distinct_customers(d.day_offers(opco, day)), limit)


def cohort_offers(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY, limit: int = COHORT) -> DataFrame:
    d = _data(spark, tables_dir)
    offers = d.day_offers(opco, day)
    cohort = off.customer_cohort(off.distinct_customers(offers), limit)
    return off.filter_customers(offers, cohort).select(*off.OFFER_COLUMNS)


def customer_offer_lookup(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    """Offers of the market's smallest customer key, passed as a bound value."""
    d = _data(spark, tables_dir)
    offers = d.day_offers(opco, day)
    first = offers.agg(F.min("customer_hash").alias("c")).first()["c"]
    return off.customer_offer_lookup(offers, first)


def offers_with_department(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    d = _data(spark, tables_dir)
    lines = join_hierarchy(d.day_offers(opco, day), d.hierarchy.where(F.col("opco") == opco))
    return lines.select("promotion_header_id", "customer_hash", "material_number", "article_number", "department")


def food_offer_lines(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    d = _data(spark, tables_dir)
    lines = join_hierarchy(d.day_offers(opco, day), d.hierarchy.where(F.col("opco") == opco))
    food = join_food_departments(lines, d.food_departments.where(F.col("opco") == opco))
    return food.select("promotion_header_id", "customer_hash", "material_number", "article_number", "department")


def lines_with_article_names(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    d = _data(spark, tables_dir)
    lines = join_hierarchy(d.day_offers(opco, day), d.hierarchy.where(F.col("opco") == opco))
    named = join_article_names(lines, d.articles.where(F.col("opco") == opco))
    return named.select("promotion_header_id", "customer_hash", "material_number", "department", "article_ft")


def offer_lines(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    d = _data(spark, tables_dir)
    return off.project_offer_lines(daily.market_lines(d, opco, day), "customer_hash")


def customer_baskets(spark: SparkSession, tables_dir: str,
                     opco: str = MARKET, day: dt.date = DAY, limit: int | None = None) -> DataFrame:
    d = _data(spark, tables_dir)
    return daily.market_baskets(d, opco, day, limit)


def render_item_list(spark: SparkSession, tables_dir: str,
                     opco: str = MARKET, day: dt.date = DAY, limit: int | None = None) -> DataFrame:
    d = _data(spark, tables_dir)
    return item_lists(daily.market_baskets(d, opco, day, limit)).select("customer_hash", "n_items", "items_text")


def render_prompts(spark: SparkSession, tables_dir: str,
                   opco: str = MARKET, day: dt.date = DAY, limit: int | None = None) -> DataFrame:
    d = _data(spark, tables_dir)
    return daily.market_prompts(d, opco, day, limit).select("customer_hash", "system_message", "user_message")


def generate_recipes(spark: SparkSession, tables_dir: str,
                     opco: str = MARKET, day: dt.date = DAY, limit: int | None = None,
                     model_factory: ModelFactory = digest_model) -> DataFrame:
    d = _data(spark, tables_dir)
    return daily.generate_recipes(d, opco, day, model_factory, limit)


def stamp_generated_at_job(spark: SparkSession, tables_dir: str,
                           opco: str = MARKET, day: dt.date = DAY, limit: int | None = None,
                           model_factory: ModelFactory = digest_model, at: dt.datetime | None = AT) -> DataFrame:
    d = _data(spark, tables_dir)
    return stamp_generated_at(daily.generate_recipes(d, opco, day, model_factory, limit), at)


def distinct_prompts(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    return reports.distinct_prompts(_data(spark, tables_dir), opco, day)


def empty_basket_customers(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    return reports.empty_basket_customers(_data(spark, tables_dir), opco, day)


def unmatched_offer_lines(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    return reports.unmatched_offer_lines(_data(spark, tables_dir), opco, day)


def pair_recipes_to_customers(spark: SparkSession, tables_dir: str,
                              opco: str = MARKET, day: dt.date = DAY, limit: int = COHORT) -> DataFrame:
    d = _data(spark, tables_dir)
    cohort = off.customer_cohort(off.distinct_customers(d.day_offers(opco, day)), limit)
    return reports.pair_recipes_to_customers(cohort, _replies(spark, tables_dir), opco, day)


def department_table(spark: SparkSession, tables_dir: str, opco: str = MARKET) -> DataFrame:
    return dimensions.department_table(Tables(spark, tables_dir).food_departments, opco)


def scan_dimension(spark: SparkSession, tables_dir: str, opco: str = MARKET) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dimensions.market_dimension_rows(t.articles, t.hierarchy, opco)


def bind_market_sources(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY) -> DataFrame:
    """Bind the day's offers and both snapshots as views, then count each view in one job."""
    d = _data(spark, tables_dir)
    bind_views(spark, {
        "offers": d.day_offers(opco, day),
        "articles": d.articles.where(F.col("opco") == opco),
        "article_hierarchy": d.hierarchy.where(F.col("opco") == opco),
    })
    return spark.sql(
        "SELECT 'offers' AS source, count(*) AS n_rows FROM offers "
        "UNION ALL SELECT 'articles', count(*) FROM articles "
        "UNION ALL SELECT 'article_hierarchy', count(*) FROM article_hierarchy"
    )


def scan_offers(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = LANDED_DAY) -> DataFrame:
    t = Tables(spark, tables_dir)
    profiles = _data(spark, tables_dir).profiles
    return landed_lines.scan_landed_offers(t.offer_file_lines, profiles[opco], day)


# ---- pipelines ---------------------------------------------------------------------------------


def recipes_rs(spark: SparkSession, tables_dir: str, day: dt.date = DAY, limit: int | None = None,
               at: dt.datetime | None = AT, model_factory: ModelFactory = digest_model) -> DataFrame:
    """The daily RS job for any day; without a limit every customer gets a recipe."""
    return daily.run_daily(spark, _data(spark, tables_dir), "RS", day, model_factory, limit, at)


def recipes_gr(spark: SparkSession, tables_dir: str, day: dt.date = GR_DAY, limit: int | None = None,
               at: dt.datetime | None = AT, model_factory: ModelFactory = digest_model) -> DataFrame:
    """The daily GR job for any day; without a limit every customer gets a recipe."""
    return daily.run_daily(spark, _data(spark, tables_dir), "GR", day, model_factory, limit, at)


def recipes_all_markets(spark: SparkSession, tables_dir: str, day: dt.date = DAY, limit: int | None = None,
                        at: dt.datetime | None = AT, model_factory: ModelFactory = digest_model) -> DataFrame:
    return daily.run_all_markets(spark, _data(spark, tables_dir), day, model_factory, limit, at)


def overwrite_recipe_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _data(spark, tables_dir)
    location = f"{work_root(spark)}/snapshots/{MARKET}/my_recipe"
    rows = stamp_generated_at(daily.generate_recipes(d, MARKET, DAY, digest_model, None), AT)
    write_snapshot(rows, location)
    return spark.read.parquet(location)


def register_recipe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _data(spark, tables_dir)
    out = []
    for opco in sorted(d.profiles):
        p = d.profiles[opco]
        loc = daily.recipe_location(spark, p)
        created = register_table(spark, p.recipe_table, loc)
        out.append((opco, p.recipe_table, loc, created))
    return spark.createDataFrame(out, "opco string, table_name string, location string, created boolean")


def read_recipe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _data(spark, tables_dir)
    daily.run_daily(spark, d, MARKET, DAY, digest_model, None, AT)
    return read_table(spark, d.profile(MARKET).recipe_table)


def recipes_resume(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = DAY, limit: int | None = None,
                   at: dt.datetime | None = AT, model_factory: ModelFactory = digest_model, log_path: str | None = None) -> DataFrame:
    """Reuses the stored replies and, if given, those logged at ``log_path`` by an earlier run."""
    d = _data(spark, tables_dir)
    log = log_path or fresh_path(spark, "reply-log")
    return daily.run_resume(spark, d, opco, day, model_factory, _replies(spark, tables_dir), log, limit, at)


def recipe_backfill(spark: SparkSession, tables_dir: str, first_day: dt.date = BACKFILL_FIRST, last_day: dt.date = BACKFILL_LAST,
                    at: dt.datetime | None = AT, model_factory: ModelFactory = digest_model, output_path: str | None = None) -> DataFrame:
    """Written to ``output_path``, by default a new folder; a restart with the same one skips finished days."""
    out = output_path or fresh_path(spark, "backfill")
    return daily.run_backfill(spark, _data(spark, tables_dir), first_day, last_day, model_factory, out, at)


def retry_failed_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _data(spark, tables_dir)
    return daily.run_retry(spark, d, _replies(spark, tables_dir), digest_model,
                           fresh_path(spark, "history"), fresh_path(spark, "reply-log"), 3, AT)


def recipe_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every stored reply into a new history."""
    hist = merge_history(spark, _replies(spark, tables_dir), fresh_path(spark, "history"))
    return hist.select("opco", "process_date", "customer_hash", "recipe", "generated_at")


# ---- landed files ------------------------------------------------------------------------------


def offer_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerchef.streaming.offers import ingest_batch

    t = Tables(spark, tables_dir)
    profiles = _data(spark, tables_dir).profiles
    target = fresh_path(spark, "offers-ingested")
    ingest_batch(spark, t.offer_file_lines, profiles, target, fresh_path(spark, "quarantine"),
                 column_order=OFFER_TABLE_COLUMNS)
    return spark.read.parquet(target)


def offer_file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_lines.quarantine(Tables(spark, tables_dir).offer_file_lines)


def offer_file_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return landed_lines.header_check(t.offer_file_lines, _data(spark, tables_dir).profiles)


def recipes_from_landed_files(spark: SparkSession, tables_dir: str, opco: str = MARKET, day: dt.date = LANDED_DAY,
                              limit: int | None = None, at: dt.datetime | None = AT,
                              model_factory: ModelFactory = digest_model) -> DataFrame:
    from offerchef.streaming.offers import ingest_batch

    t = Tables(spark, tables_dir)
    profiles = _data(spark, tables_dir).profiles
    lines = t.offer_file_lines.where(
        F.col("source_file").rlike(landed_lines.day_file_pattern(opco, day))
    )
    rows = ingest_batch(spark, landed_lines.latest_lines(lines), profiles, fresh_path(spark, "offers-ingested"),
                        fresh_path(spark, "quarantine"), column_order=OFFER_TABLE_COLUMNS)
    if rows.isEmpty():
        raise daily.NoOffersError(f"no valid offer lines landed for {opco} on {day}")
    data = MarketData.from_tables(t, offers=rows)
    return daily.run_daily(spark, data, opco, day, model_factory, limit, at)


# ---- streaming ---------------------------------------------------------------------------------


def offers_streaming_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerchef.streaming.offers import run_to_end, start_offer_ingest

    profiles = _data(spark, tables_dir).profiles
    target = fresh_path(spark, "stream-offers")
    q = start_offer_ingest(spark, f"{tables_dir}/offer_file_lines.parque[t]", profiles, target, fresh_path(spark, "stream-quarantine"),
                           fresh_path(spark, "stream-ckpt"),
                           column_order=OFFER_TABLE_COLUMNS)
    run_to_end(q)
    return spark.read.parquet(target).drop("batch_id")


def streaming_offer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerchef.streaming.offers import COUNTS_SCHEMA, run_to_end, start_offer_counts

    t = Tables(spark, tables_dir)
    counts = fresh_path(spark, "stream-counts")
    q = start_offer_counts(spark, f"{tables_dir}/offer_allocations.parque[t]", t.offers.schema, counts, fresh_path(spark, "stream-ckpt"))
    run_to_end(q)
    return spark.read.schema(COUNTS_SCHEMA).parquet(counts)


def streaming_file_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed offer files against their announced line counts."""
    from offerchef.streaming.offers import COMPLETENESS_SCHEMA, run_to_end, start_file_completeness

    manifest = Tables(spark, tables_dir).read("offer_file_manifest")
    target = fresh_path(spark, "stream-completeness")
    run_to_end(start_file_completeness(spark, f"{tables_dir}/offer_file_lines.parque[t]", manifest, target,
                                       fresh_path(spark, "stream-ckpt")))
    return spark.read.schema(COMPLETENESS_SCHEMA).parquet(target)


def basket_table_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored baskets after all deliveries have been applied to them."""
    from offerchef.streaming.basket_upkeep import read_baskets, start_basket_upkeep
    from offerchef.streaming.offers import run_to_end

    target = fresh_path(spark, "basket-table")
    offers = Tables(spark, tables_dir).offers.schema
    run_to_end(start_basket_upkeep(spark, f"{tables_dir}/offer_allocations.parque[t]", offers, _data(spark, tables_dir), target))
    return read_baskets(spark, target)


def incomplete_file_alerts(spark: SparkSession, tables_dir: str, hours: int = 6) -> DataFrame:
    """Announced files that were still incomplete ``hours`` after their first line."""
    from offerchef.streaming.file_alerts import read_alerts, start_file_alerts
    from offerchef.streaming.offers import run_to_end

    manifest, target = Tables(spark, tables_dir).read("offer_file_manifest"), fresh_path(spark, "file-alerts")
    run_to_end(start_file_alerts(spark, f"{tables_dir}/offer_file_lines.parque[t]", manifest, target, hours))
    return read_alerts(spark, target)


def streaming_recipe_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    from offerchef.streaming.offers import read_generation_state, run_to_end, start_recipe_generation

    t = Tables(spark, tables_dir)
    d = _data(spark, tables_dir)
    state = fresh_path(spark, "stream-state")
    q = start_recipe_generation(spark, f"{tables_dir}/offer_allocations.parque[t]", t.offers.schema, d, digest_model,
                                fresh_path(spark, "stream-landed"), state, fresh_path(spark, "stream-ckpt"))
    run_to_end(q)
    return read_generation_state(spark, state)


# ---- reports over all markets and days --------------------------------------------------------


def daily_offer_counts(spark, tables_dir):
    return reports.daily_offer_counts(_data(spark, tables_dir))


def promotion_reach(spark, tables_dir):
    return reports.promotion_reach(_data(spark, tables_dir))


def top_offered_articles(spark, tables_dir):
    return reports.top_offered_articles(_data(spark, tables_dir))


def department_mix(spark, tables_dir):
    return reports.department_mix(_data(spark, tables_dir))


def customer_food_share(spark, tables_dir):
    return reports.customer_food_share(_data(spark, tables_dir))


def basket_size_distribution(spark, tables_dir):
    return reports.basket_size_distribution(_data(spark, tables_dir))


def customer_offer_history(spark, tables_dir):
    return reports.customer_offer_history(_data(spark, tables_dir))


def basket_changes(spark, tables_dir):
    return reports.basket_changes(_data(spark, tables_dir))


def multi_promotion_articles(spark, tables_dir):
    return reports.multi_promotion_articles(_data(spark, tables_dir))


def basket_summary(spark, tables_dir):
    return reports.basket_summary(_data(spark, tables_dir))


def prompt_length_stats(spark, tables_dir):
    return reports.prompt_length_stats(spark, _data(spark, tables_dir))


def oversized_baskets(spark, tables_dir):
    return reports.oversized_baskets(_data(spark, tables_dir))


def food_filter_impact(spark, tables_dir):
    return reports.food_filter_impact(_data(spark, tables_dir))


def material_status(spark, tables_dir):
    return reports.material_status(_data(spark, tables_dir)).select(
        "opco", "material_number", "has_hierarchy", "has_food",
        F.coalesce("lines_per_offer", F.lit(0)).alias("lines_per_offer"),
    )


def offer_match_rates(spark, tables_dir):
    return reports.offer_match_rates(_data(spark, tables_dir))


def normalized_article_numbers(spark, tables_dir):
    return reports.normalized_article_numbers(_data(spark, tables_dir))


def duplicate_dimension_keys(spark, tables_dir):
    return reports.duplicate_dimension_keys(_data(spark, tables_dir))


def latest_offer_deliveries(spark, tables_dir):
    return reports.latest_offer_deliveries(_data(spark, tables_dir))


def late_offer_files(spark, tables_dir):
    return reports.late_offer_files(_data(spark, tables_dir))


def validate_market_profiles(spark, tables_dir):
    return reports.validate_market_profiles(spark, _data(spark, tables_dir))


def repeated_offer_lines(spark, tables_dir):
    return reports.repeated_offer_lines(_data(spark, tables_dir))


def article_name_quality(spark, tables_dir):
    return reports.article_name_quality(_data(spark, tables_dir))


def customer_key_format_check(spark, tables_dir):
    return reports.customer_key_format_check(_data(spark, tables_dir))


def department_code_anomalies(spark, tables_dir):
    return reports.department_code_anomalies(_data(spark, tables_dir))


def unified_offers(spark, tables_dir):
    return reports.unified_offers(_data(spark, tables_dir))


def approx_distinct_customers(spark, tables_dir):
    return reports.approx_distinct_customers(_data(spark, tables_dir))


def approx_top_articles(spark, tables_dir):
    return reports.approx_top_articles(_data(spark, tables_dir))


def approx_basket_size_quantiles(spark, tables_dir):
    return reports.approx_basket_size_quantiles(_data(spark, tables_dir))


def recipe_reply_status(spark, tables_dir):
    return reports.recipe_reply_status(_replies(spark, tables_dir))


def latest_recipe_per_customer(spark, tables_dir):
    return reports.latest_recipe_per_customer(_replies(spark, tables_dir))


def recipe_item_mentions(spark, tables_dir):
    return reports.recipe_item_mentions(_data(spark, tables_dir), _replies(spark, tables_dir))


def recipe_cards(spark, tables_dir):
    return reports.recipe_cards(_replies(spark, tables_dir))


def recipe_text_stats(spark, tables_dir):
    return reports.recipe_text_stats(_replies(spark, tables_dir))


def recipe_script_check(spark, tables_dir):
    return reports.recipe_script_check(_replies(spark, tables_dir))


def customers_without_recipe(spark, tables_dir):
    return reports.customers_without_recipe(_data(spark, tables_dir), _replies(spark, tables_dir))


def recipe_token_usage(spark, tables_dir):
    return reports.recipe_token_usage(_replies(spark, tables_dir))


def duplicate_reply_writes(spark, tables_dir):
    return reports.duplicate_reply_writes(_replies(spark, tables_dir))


def recipe_coverage_by_day(spark, tables_dir):
    return reports.recipe_coverage_by_day(_data(spark, tables_dir), _replies(spark, tables_dir))


