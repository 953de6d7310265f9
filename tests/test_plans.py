"""Plan shape, restartable jobs and the approximate reports."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

import edge
from compare import duck
from offerchef.plans import daily, jobs, reports
from offerchef.plans.daily import MarketData
from offerchef.tables import Tables

AT = dt.datetime(2024, 5, 14, tzinfo=dt.timezone.utc)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _data(spark, data_root, scale="sf0.01"):
    return MarketData.from_tables(Tables(spark, os.path.join(data_root, scale)))


def test_filters_and_columns_reach_the_scan(spark, data_root):
    d = _data(spark, data_root)
    plan = _plan(d.day_offers("RS", jobs.DAY))
    assert "PushedFilters: [IsNotNull(opco), IsNotNull(process_date), EqualTo(opco,RS)" in plan
    assert "promotion_header_id" in plan and "customer_public_hash" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_basket_plan_does_not_grow_with_cohort(spark, data_root):
    d = _data(spark, data_root)
    small = _plan(daily.market_baskets(d, "RS", jobs.DAY, 5))
    large = _plan(daily.market_baskets(d, "RS", jobs.DAY, 500))
    assert small.count("Exchange") == large.count("Exchange")


def test_approximate_reports_within_bounds(spark, data_root):
    d = _data(spark, data_root)
    con = duck(os.path.join(data_root, "sf0.01"))
    exact = dict(((o, p), n) for o, p, n in con.execute(
        "WITH l AS (SELECT source_file, max(loaded_at) m FROM offer_allocations GROUP BY 1) "
        "SELECT opco, process_date, count(DISTINCT CASE opco WHEN 'RS' THEN loyalty_card_hash ELSE customer_public_hash END) "
        "FROM offer_allocations o JOIN l ON l.source_file = o.source_file AND l.m = o.loaded_at GROUP BY 1, 2").fetchall())
    est = {(r[0], r[1]): r[2] for r in reports.approx_distinct_customers(d).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    sizes = {}
    for r in daily.every_day_baskets(d).select("opco", "process_date", F.size("items").alias("n")).collect():
        sizes.setdefault((r[0], r[1]), []).append(r[2])
    for r in reports.approx_basket_size_quantiles(d).collect():
        values = sorted(sizes[(r["opco"], r["process_date"])])
        n = len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert v in Counter(values)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


@pytest.mark.parametrize("name", ["offers_streaming_ingest", "streaming_recipe_generation"])
def test_streaming_jobs_equal_their_batch_versions(spark, data_root, name):
    tables = os.path.join(data_root, "sf0.001")
    streamed = Counter(tuple(r) for r in getattr(jobs, name)(spark, tables).collect())
    if name == "offers_streaming_ingest":
        batch = jobs.offer_file_ingest(spark, tables)
    else:
        from offerchef.functions.text import digest_reply
        from offerchef.operators.prompts import render_prompts_by_market
        from offerchef.profiles import profiles_frame

        d = MarketData.from_tables(Tables(spark, tables))
        p = render_prompts_by_market(daily.every_day_baskets(d), profiles_frame(spark, d.profiles))
        batch = p.select("opco", "process_date", "customer_hash", digest_reply("system_message", "user_message"))
    assert streamed == Counter(tuple(r) for r in batch.collect())
