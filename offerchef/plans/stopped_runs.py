"""Finish recipe runs that stopped, each from its own reply log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.config import fresh_path
from offerchef.models import ModelCallError, digest_model
from offerchef.operators.generation import ModelFactory, generate_staged
from offerchef.operators.joins import join_small_side
from offerchef.operators.prompts import render_prompts_by_market
from offerchef.operators.replies import newest, usable_replies
from offerchef.plans.daily import MarketData, every_day_baskets, publish, recipe_location, require_free_table
from offerchef.profiles import profiles_frame
from offerchef.sources.staging import stage
from offerchef.tables import Tables

RUN_LOG_SCHEMA = "run_id bigint, customer_hash string, attempt int, logged_at timestamp, finish_reason string, recipe string"


def open_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The replies logged at ``path`` so far; the log is made if there is none."""
    spark.createDataFrame([], RUN_LOG_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def finish_stopped_runs(spark: SparkSession, data: MarketData, runs: DataFrame, logged: DataFrame, log_path: str,
                        model_factory: ModelFactory, output_root: str | None = None, fmt: str = "parquet", **gen_kwargs) -> DataFrame:
    """run_id, customer_hash, recipe, reused, timestamp for every customer of every run without ``finished_at``.

    A run reuses the newest usable reply that it logged for a customer, in ``logged`` or at
    ``log_path``, never one of another run. All other customers go to the model; their replies
    are appended to ``log_path`` under their run in batches, so a further restart repeats no
    logged call. A market's table is replaced only by its latest started run, and only if that
    run is among these and has no failed call. Runs with failed calls are named in one error
    after the others are published.
    """
    for profile in data.profiles.values():
        require_free_table(spark, profile, output_root)
    stopped = runs.where("finished_at is null").select("run_id", "opco", "process_date", "started_at")
    offers = join_small_side(data.all_offers(), stopped.select("opco", "process_date").distinct(), ["opco", "process_date"], "left_semi")
    prompts = render_prompts_by_market(every_day_baskets(data, offers), profiles_frame(spark, data.profiles))
    asked = prompts.select("opco", "process_date", "customer_hash", "system_message", "user_message").join(stopped, ["opco", "process_date"])

    log = logged.select(*open_run_log(spark, log_path).columns).unionByName(open_run_log(spark, log_path))
    best = newest(usable_replies(log).withColumnRenamed("logged_at", "generated_at"), ["run_id", "customer_hash"]).select(
        F.col("run_id").alias("logged_run"), F.col("customer_hash").alias("logged_customer"), F.col("recipe").alias("logged_recipe")
    )
    same = (F.col("run_id") == F.col("logged_run")) & F.col("customer_hash").eqNullSafe(F.col("logged_customer"))
    plan = stage(asked.join(best, same, "left").drop("logged_run", "logged_customer"), "stopped-runs")

    def log_replies(replies: DataFrame) -> None:
        replies.select(
            "run_id", "customer_hash", F.col("calls").alias("attempt"), F.lit(dt.datetime.now(dt.timezone.utc)).alias("logged_at"), "finish_reason", "recipe"
        ).write.mode("append").parquet(log_path)

    todo = plan.where("logged_recipe is null").select("run_id", "customer_hash", "started_at", "system_message", "user_message")
    fresh = generate_staged(todo, model_factory, label="replies-stopped-runs", fail=False, on_batch=log_replies, **gen_kwargs)
    columns = ["run_id", "customer_hash", "recipe", "reused", F.col("started_at").alias("timestamp")]
    kept = plan.where("logged_recipe is not null").withColumnsRenamed({"logged_recipe": "recipe"}).withColumn("reused", F.lit(True))
    result = kept.select(*columns).unionByName(fresh.withColumn("reused", F.lit(False)).select(*columns))

    failed = {r["run_id"] for r in fresh.where("finish_reason is null").select("run_id").distinct().collect()}
    # One row for each market.
    latest = runs.groupBy("opco").agg(F.max_by(F.struct("run_id", "finished_at"), F.struct("started_at", "run_id")).alias("run"))
    for opco, run in latest.where("run.finished_at is null").select("opco", "run.run_id").collect():
        rows = result.where(F.col("run_id") == run).select("customer_hash", "recipe", "timestamp")
        if opco in data.profiles and run not in failed and not rows.isEmpty():
            publish(spark, rows, data.profile(opco), recipe_location(spark, data.profile(opco), output_root), fmt)
    if failed:
        raise ModelCallError(f"model calls failed for runs {', '.join(map(str, sorted(failed)))}")
    return result


def reply_log_resume(spark: SparkSession, tables_dir: str, model_factory: ModelFactory = digest_model, log_path: str | None = None) -> DataFrame:
    """Finish every stopped run; new replies are logged at ``log_path``, by default a new folder."""
    tables = Tables(spark, tables_dir)
    log = log_path or fresh_path(spark, "run-log")
    return finish_stopped_runs(spark, MarketData.from_tables(tables), tables.read("recipe_runs"), tables.read("run_replies"), log, model_factory)
