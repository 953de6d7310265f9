"""The daily recipe job and its variants.

One lazy plan runs from the scans to the prompts, whatever the cohort size:

    offers (one market, one day, latest delivery of each file)
      -> cohort (first N customers by key, or all)       -- chosen before any join
      -> lines: offers x article catalog (hierarchy x names, food flag)
      -> baskets (sorted names, repeats and NULL names kept, [] when none)
      -> prompts (market template) -> model calls on the executors (staged once)
      -> stamp one generation time -> overwrite the market's table -> register -> read back

A failure before the write (no offers, a model call that keeps failing) raises
before anything is overwritten, so the previous table survives. Jobs over several markets
or days publish the ones that worked and name the others in one error at the end.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.config import fresh_path, work_root
from offerchef.models import ModelCallError
from offerchef.operators.baskets import all_basket_sizes, all_baskets, customer_baskets
from offerchef.operators.generation import CALLS_PER_BATCH, ModelFactory, Pace, generate_staged, stamp_generated_at, usable_reply
from offerchef.operators.lines import article_catalog, keep_condition, offer_lines
from offerchef.operators.offers import (
    customer_cohort,
    distinct_customers,
    filter_customers,
    keyed_offers,
    market_day_offers,
)
from offerchef.operators.prompts import render_prompts, render_prompts_by_market
from offerchef.operators.replies import append_reply_log, latest_usable, merge_history, read_reply_log
from offerchef.profiles import MarketProfile, applies_food_filter, load_profiles, profile_for, profiles_frame
from offerchef.sources.catalog import read_table, register_table, require_location, write_partitions, write_snapshot
from offerchef.sources.dimensions import scan_dimension
from offerchef.sources.landed_lines import OfferFileError
from offerchef.sources.offer_files import MissingOfferFileError, scan_offers
from offerchef.sources.staging import stage
from offerchef.tables import Tables

logger = logging.getLogger(__name__)


class NoOffersError(RuntimeError):
    """A market has no offers for the requested day."""


@dataclass
class MarketData:
    """The inputs of the basket build, already loaded as DataFrames."""

    offers: DataFrame
    hierarchy: DataFrame
    articles: DataFrame
    food_departments: DataFrame
    profiles: dict[str, MarketProfile]

    @classmethod
    def from_tables(cls, tables: Tables, offers: DataFrame | None = None) -> MarketData:
        return cls(
            offers=offers if offers is not None else tables.offers,
            hierarchy=tables.hierarchy,
            articles=tables.articles,
            food_departments=tables.food_departments,
            profiles=load_profiles(tables.market_profiles),
        )

    def profile(self, opco: str) -> MarketProfile:
        return profile_for(self.profiles, opco)

    def catalog(self, opco: str | None = None) -> DataFrame:
        """Article catalog of one market (or all), with the ``is_food`` flag."""
        h, a, f = self.hierarchy, self.articles, self.food_departments
        if opco is not None:
            h = h.where(F.col("opco") == opco)
            a = a.where(F.col("opco") == opco)
            f = f.where(F.col("opco") == opco)
        return article_catalog(h, a, f)

    def day_offers(self, opco: str, day: dt.date) -> DataFrame:
        return market_day_offers(self.offers, self.profile(opco), day)

    def all_offers(self) -> DataFrame:
        return keyed_offers(self.offers, self.profiles)


def market_lines(data: MarketData, opco: str, day: dt.date, food_filter: bool | None = None) -> DataFrame:
    """Basket lines of one market and day under its own (or the given) food filter."""
    p = data.profile(opco)
    ff = p.food_filter if food_filter is None else food_filter
    return offer_lines(data.day_offers(opco, day), data.catalog(opco), keep_condition(ff))


def market_baskets(data: MarketData, opco: str, day: dt.date, limit: int | None = None) -> DataFrame:
    """customer_hash, items for the cohort (first ``limit`` customers, or all)."""
    return cohort_baskets(data.day_offers(opco, day), data.catalog(opco), data.profile(opco).food_filter, limit)


def cohort_baskets(offers: DataFrame, catalog: DataFrame, food_filter: bool, limit: int | None = None) -> DataFrame:
    """customer_hash, items from one market's offers of one day and its article catalog."""
    keep = keep_condition(food_filter)
    if limit is None:
        return all_baskets(offers, catalog, keep, keys=()).select("customer_hash", "items")
    cohort = customer_cohort(distinct_customers(offers), limit)
    lines = offer_lines(filter_customers(offers, cohort), catalog, keep)
    return customer_baskets(cohort, lines)


def every_day_baskets(data: MarketData, offers: DataFrame | None = None, together: Sequence[str] | None = None) -> DataFrame:
    """opco, process_date, customer_hash, items for every market and day, one pass."""
    keyed = offers if offers is not None else data.all_offers()
    keep = keep_condition(applies_food_filter(data.profiles))
    return all_baskets(keyed, data.catalog(), keep, keys=("opco", "process_date"), together=together)


def every_day_basket_sizes(data: MarketData) -> DataFrame:
    """opco, process_date, customer_hash, n_items for every market and day."""
    return all_basket_sizes(data.all_offers(), data.catalog(), keep_condition(applies_food_filter(data.profiles)))


def market_prompts(data: MarketData, opco: str, day: dt.date, limit: int | None = None) -> DataFrame:
    """customer_hash, items, n_items, items_text, system_message, user_message."""
    return render_prompts(market_baskets(data, opco, day, limit), data.profile(opco))


def require_offers(data: MarketData, opco: str, day: dt.date) -> None:
    if data.day_offers(opco, day).isEmpty():
        raise NoOffersError(f"no offers for market {opco} on {day}")


def log_batches(log_path: str, at: dt.datetime, opco: str | None = None, day: dt.date | None = None) -> Callable[[DataFrame], None]:
    """Appends each finished batch of replies to the reply log, so that a stopped run can be resumed."""
    return lambda replies: append_reply_log(reply_log_rows(replies, opco, day, at), log_path)


def generate_recipes(data: MarketData, opco: str, day: dt.date, model_factory: ModelFactory,
                     limit: int | None = None, **gen_kwargs) -> DataFrame:
    """customer_hash, recipe: one model call per customer, staged once."""
    prompts = market_prompts(data, opco, day, limit).select("customer_hash", "system_message", "user_message")
    staged = generate_staged(prompts, model_factory, label=f"replies-{opco}", **gen_kwargs)
    return staged.select("customer_hash", "recipe")


def recipe_location(spark: SparkSession, profile: MarketProfile, output_root: str | None = None) -> str:
    root = output_root or f"{work_root(spark)}/published"
    return f"{root.rstrip('/')}/{profile.opco}/my_recipe"


def require_free_table(spark: SparkSession, profile: MarketProfile, output_root: str | None = None) -> None:
    """Raise if the market's table name belongs to another location, before anything is called or written."""
    require_location(spark, profile.recipe_table, recipe_location(spark, profile, output_root))


def publish(spark: SparkSession, rows: DataFrame, profile: MarketProfile, location: str, fmt: str = "parquet") -> DataFrame:
    """Overwrite the market's location, register its table if absent, read it back."""
    write_snapshot(rows, location, fmt)
    register_table(spark, profile.recipe_table, location, fmt)
    return read_table(spark, profile.recipe_table)


def run_daily(spark: SparkSession, data: MarketData, opco: str, day: dt.date, model_factory: ModelFactory,
              limit: int | None = None, at: dt.datetime | None = None, output_root: str | None = None,
              fmt: str = "parquet", log_path: str | None = None, **gen_kwargs) -> DataFrame:
    """The whole daily job for one market; returns the published table.

    With ``log_path``, replies are logged there in batches; :func:`run_resume` with the same
    log finishes a run that stopped, without repeating logged calls.
    """
    profile = data.profile(opco)
    require_offers(data, opco, day)
    require_free_table(spark, profile, output_root)
    at = at or dt.datetime.now(dt.timezone.utc)
    if log_path:
        gen_kwargs["on_batch"] = log_batches(log_path, at, opco, day)
    recipes = generate_recipes(data, opco, day, model_factory, limit, **gen_kwargs)
    return publish(spark, stamp_generated_at(recipes, at), profile, recipe_location(spark, profile, output_root), fmt)


def publish_markets(spark: SparkSession, baskets: dict[str, DataFrame], profiles: dict[str, MarketProfile],
                    model_factory: ModelFactory, at: dt.datetime, output_root: str | None = None, fmt: str = "parquet",
                    **gen_kwargs) -> tuple[DataFrame, list[str]]:
    """Recipes for the baskets of several markets, each market's table replaced only from its own rows.

    Returns the published rows (opco, customer_hash, recipe, timestamp) and the markets with
    a failed model call, whose old tables stay.
    """
    published = spark.createDataFrame([], "opco string, customer_hash string, recipe string, timestamp timestamp")
    if not baskets:
        return published, []
    every = None
    for opco, rows in baskets.items():
        rows = rows.select(F.lit(opco).alias("opco"), "customer_hash", "items")
        every = rows if every is None else every.unionByName(rows)
    prompts = render_prompts_by_market(every, profiles_frame(spark, profiles))
    replies = generate_staged(
        prompts.select("opco", "customer_hash", "system_message", "user_message"),
        model_factory, label="replies-markets", fail=False, **gen_kwargs,
    )
    failed = sorted(r["opco"] for r in replies.where(F.col("finish_reason").isNull()).select("opco").distinct().collect())
    for opco in baskets:
        if opco not in failed:
            rows = stamp_generated_at(replies.where(F.col("opco") == opco), at)
            table = publish(spark, rows, profiles[opco], recipe_location(spark, profiles[opco], output_root), fmt)
            published = published.unionByName(table.withColumn("opco", F.lit(opco)))
    return published, failed


def run_all_markets(spark: SparkSession, data: MarketData, day: dt.date, model_factory: ModelFactory,
                    limit: int | None = None, at: dt.datetime | None = None, output_root: str | None = None,
                    fmt: str = "parquet", **gen_kwargs) -> DataFrame:
    """The daily job for every market profile in one generation job.

    Markets without offers for the day, or with a failed model call, keep their old table and
    are reported in one error after the others are published.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    markets = sorted(data.profiles)
    for m in markets:
        require_free_table(spark, data.profile(m), output_root)
    present = [m for m in markets if not data.day_offers(m, day).isEmpty()]
    baskets = {m: market_baskets(data, m, day, limit) for m in present}
    published, failed = publish_markets(spark, baskets, data.profiles, model_factory, at, output_root, fmt, **gen_kwargs)
    raise_problems(day, [m for m in markets if m not in present], failed)
    return published


def raise_problems(day: dt.date, missing: list[str], failed: list[str], unreadable: Mapping[str, str] | None = None) -> None:
    """One error for the markets that a run over several could not publish."""
    problems = [
        (ModelCallError, f"model calls failed for markets {', '.join(failed)}" if failed else ""),
        (OfferFileError, "; ".join(f"offer files of {opco} can't be read: {why}" for opco, why in (unreadable or {}).items())),
        (NoOffersError, f"no offers on {day} for markets {', '.join(missing)}" if missing else ""),
    ]
    found = [(kind, text) for kind, text in problems if text]
    if found:
        raise found[0][0]("; ".join(text for _, text in found))


def run_from_root(spark: SparkSession, root: str, profiles: dict[str, MarketProfile], food_departments: DataFrame,
                  day: dt.date, model_factory: ModelFactory, markets: list[str] | None = None, limit: int | None = None,
                  at: dt.datetime | None = None, output_root: str | None = None, source_fmt: str = "delta",
                  fmt: str = "parquet", strict: bool = True, **gen_kwargs) -> DataFrame:
    """The daily job straight from a storage root: offer files and dimension folders are read by path.

    Runs the given ``markets``, by default every one with a profile. Every line of the day's
    offer files counts, also malformed ones. Markets without offers, with files that can't be read,
    or with a failed model call, keep their old table; at the end they raise one error or, if not ``strict``, are
    only logged. ``source_fmt`` is the format of the dimension snapshots.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    markets = sorted(profiles) if markets is None else markets
    for m in markets:
        require_free_table(spark, profile_for(profiles, m), output_root)
    baskets, missing, unreadable = {}, [], {}
    for m in markets:
        try:
            offers = stage(scan_offers(spark, root, profiles[m], day).withColumn("opco", F.lit(m)), f"offers-{m}")
        except MissingOfferFileError:
            missing.append(m)
            continue
        except OfferFileError as error:
            unreadable[m] = str(error)
            continue
        if offers.isEmpty():
            missing.append(m)
            continue
        hierarchy, articles = (
            scan_dimension(spark, root, m, name, source_fmt).withColumn("opco", F.lit(m)) for name in ("article_hierarchy", "articles")
        )
        catalog = article_catalog(hierarchy, articles, food_departments.where(F.col("opco") == m))
        baskets[m] = cohort_baskets(offers, catalog, profiles[m].food_filter, limit)
    published, failed = publish_markets(spark, baskets, profiles, model_factory, at, output_root, fmt, **gen_kwargs)
    try:
        raise_problems(day, missing, failed, unreadable)
    except (NoOffersError, ModelCallError, OfferFileError) as problem:
        if strict:
            raise
        logger.warning("%s", problem)
    return published


def stored_replies(spark: SparkSession, replies: DataFrame | None, log_path: str | None) -> DataFrame:
    """Earlier replies: the given reply table plus this job's own reply log."""
    parts = []
    if replies is not None:
        parts.append(replies.select("opco", "process_date", "customer_hash", "attempt", "generated_at",
                                    "finish_reason", "recipe"))
    if log_path is not None:
        parts.append(read_reply_log(spark, log_path).select("opco", "process_date", "customer_hash", "attempt",
                                                            "generated_at", "finish_reason", "recipe"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reply_log_rows(generated: DataFrame, opco: str | None, day: dt.date | None, at: dt.datetime) -> DataFrame:
    """One log row per model call: earlier attempts failed, the last holds the reply."""
    rows = generated
    if opco is not None:
        rows = rows.withColumn("opco", F.lit(opco))
    if day is not None:
        rows = rows.withColumn("process_date", F.lit(day))
    rows = rows.withColumn("attempt", F.explode(F.sequence(F.lit(1), F.col("calls"))))
    last = F.col("attempt") == F.col("calls")
    return rows.select(
        "opco", "process_date", "customer_hash", "attempt", F.lit(at).cast("timestamp").alias("generated_at"),
        *[F.when(last, F.col(c)).alias(c) for c in ("finish_reason", "recipe", "prompt_tokens", "completion_tokens")],
    )


def run_resume(spark: SparkSession, data: MarketData, opco: str, day: dt.date, model_factory: ModelFactory,
               replies: DataFrame | None, log_path: str, limit: int | None = None,
               at: dt.datetime | None = None, output_root: str | None = None, fmt: str = "parquet",
               **gen_kwargs) -> DataFrame:
    """Restart a stopped run: reuse usable stored replies, call the model for the rest.

    New replies are appended to the reply log at ``log_path`` in batches as they finish, so
    a second restart makes only the calls that aren't logged yet. Returns
    customer_hash, recipe, reused, timestamp (the full cohort); the market's table
    is overwritten with all rows.
    """
    profile = data.profile(opco)
    require_offers(data, opco, day)
    require_free_table(spark, profile, output_root)
    at = at or dt.datetime.now(dt.timezone.utc)
    prompts = market_prompts(data, opco, day, limit).select("customer_hash", "system_message", "user_message")
    stored = stored_replies(spark, replies, log_path).where(
        (F.col("opco") == opco) & (F.col("process_date") == F.lit(day))
    )
    best = latest_usable(stored, ["customer_hash"]).withColumnRenamed("customer_hash", "_key")
    joined = stage(
        prompts.join(best, prompts.customer_hash.eqNullSafe(best._key), "left").drop("_key"), "resume-plan"
    )
    todo = joined.where(F.col("recipe").isNull()).select("customer_hash", "system_message", "user_message")
    fresh = generate_staged(todo, model_factory, label=f"replies-resume-{opco}",
                            on_batch=log_batches(log_path, at, opco, day), **gen_kwargs)
    reused = joined.where(F.col("recipe").isNotNull()).select(
        "customer_hash", "recipe", F.lit(True).alias("reused"), F.col("generated_at").alias("timestamp")
    )
    new = fresh.select("customer_hash", "recipe", F.lit(False).alias("reused"),
                       F.lit(at).cast("timestamp").alias("timestamp"))
    result = stage(reused.unionByName(new), f"resume-{opco}")
    publish(spark, result.select("customer_hash", "recipe", "timestamp"), profile,
            recipe_location(spark, profile, output_root), fmt)
    return result


def run_backfill(spark: SparkSession, data: MarketData, first_day: dt.date, last_day: dt.date,
                 model_factory: ModelFactory, output_path: str, at: dt.datetime | None = None,
                 calls_per_batch: int = CALLS_PER_BATCH, **gen_kwargs) -> DataFrame:
    """Recipes for every market and day in a range, one stored partition per market and day.

    The model is called for several days at a time, up to about ``calls_per_batch`` calls, and each
    such batch is written as it finishes and replaces only its own partitions. Markets and days
    already present in the output are skipped, so a restart continues where it stopped. A
    failed model call leaves out its market and day; those are named in one error at the end.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    offers = data.all_offers().where(F.col("process_date").between(F.lit(first_day), F.lit(last_day)))
    offers = offers.where(F.col("opco").isin(sorted(data.profiles)))
    done = _written_days(spark, output_path)
    if done is not None:
        offers = offers.join(F.broadcast(done), ["opco", "process_date"], "left_anti")
    baskets = every_day_baskets(data, offers)
    prompts = render_prompts_by_market(baskets, profiles_frame(spark, data.profiles))
    prompts = prompts.select("opco", "process_date", "customer_hash", "system_message", "user_message")
    folder = fresh_path(spark, "backfill-prompts")
    prompts.write.partitionBy("process_date").parquet(folder)
    prompts = spark.read.schema(prompts.schema).parquet(folder)
    failed, days, waiting, pace = [], [], 0, Pace()
    sizes = sorted(tuple(r) for r in prompts.groupBy("process_date").count().collect())
    for day, calls in sizes:
        days, waiting = [*days, day], waiting + calls
        if waiting < calls_per_batch and day != sizes[-1][0]:
            continue
        replies = generate_staged(prompts.where(F.col("process_date").isin(days)), model_factory, label="replies-backfill",
                                  fail=False, calls_per_batch=calls_per_batch, pace=pace, stored=True, **gen_kwargs)
        bad = replies.where(F.col("finish_reason").isNull()).select("opco", "process_date").distinct()
        failed += [f"{r['opco']} {r['process_date']}" for r in bad.sort("process_date", "opco").collect()]
        rows = replies.join(F.broadcast(bad), ["opco", "process_date"], "left_anti").select(
            "opco", "process_date", "customer_hash", "recipe", F.lit(at).cast("timestamp").alias("timestamp")
        )
        write_partitions(rows, output_path, ["opco", "process_date"])
        days, waiting = [], 0
    if failed:
        raise ModelCallError(f"model calls failed for {', '.join(failed)}")
    return read_backfill(spark, output_path).where(
        F.col("process_date").between(F.lit(first_day), F.lit(last_day))
    )


BACKFILL_SCHEMA = "customer_hash string, recipe string, timestamp timestamp, opco string, process_date date"


def read_backfill(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BACKFILL_SCHEMA).parquet(path).select(
        "opco", "process_date", "customer_hash", "recipe", "timestamp"
    )


def _written_days(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return read_backfill(spark, path).select("opco", "process_date").distinct()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def run_retry(spark: SparkSession, data: MarketData, replies: DataFrame, model_factory: ModelFactory,
              history_path: str, log_path: str, max_attempts: int = 3, at: dt.datetime | None = None,
              **gen_kwargs) -> DataFrame:
    """Call the model again for every customer-day of the reply log without a usable reply.

    Prompts are rebuilt from the day's baskets; each key gets at most
    ``max_attempts`` calls, stopping at the first usable reply. Every call is
    logged with its attempt number, in batches as they finish, so after a stop a run with the same
    log makes only the missing calls. Usable replies are merged into the history.
    Returns opco, process_date, customer_hash, recipe, calls for all of them, earlier runs included.
    """
    at = at or dt.datetime.now(dt.timezone.utc)
    keys = ["opco", "process_date", "customer_hash"]
    usable_keys = latest_usable(replies, keys).select(*keys)
    failed = replies.select(*keys).distinct()
    failed = stage(failed.join(usable_keys, [failed[k].eqNullSafe(usable_keys[k]) for k in keys], "left_anti"), "failed-calls")
    wanted_keys = failed
    done = latest_usable(read_reply_log(spark, log_path), keys).select(*keys)
    failed = stage(failed.join(done, [failed[k].eqNullSafe(done[k]) for k in keys], "left_anti"), "missing-calls")
    days = failed.select("opco", "process_date").distinct()
    offers = data.all_offers().join(F.broadcast(days), ["opco", "process_date"], "left_semi")
    baskets = every_day_baskets(data, offers).withColumnRenamed("customer_hash", "_c")
    wanted = failed.join(
        baskets,
        (failed.opco == baskets.opco) & (failed.process_date == baskets.process_date)
        & failed.customer_hash.eqNullSafe(baskets._c),
        "left",
    ).select(failed.opco, failed.process_date, failed.customer_hash, F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    prompts = render_prompts_by_market(wanted, profiles_frame(spark, data.profiles))
    generate_staged(
        prompts.select(*keys, "system_message", "user_message"), model_factory, label="replies-retry",
        attempts=max_attempts, fail=False, usable=usable_reply, on_batch=log_batches(log_path, at), **gen_kwargs,
    )
    log = read_reply_log(spark, log_path)
    log = log.join(wanted_keys, [log[k].eqNullSafe(wanted_keys[k]) for k in keys], "left_semi")
    merge_history(spark, log, history_path)
    last = F.max(F.struct("generated_at", "attempt", "recipe"))
    return log.groupBy(*keys).agg(last.alias("last"), F.count(F.lit(1)).cast("int").alias("calls")).select(*keys, "last.recipe", "calls")
