"""Reports over offers, dimensions, baskets and stored replies.

Every report is a declarative aggregation. Counts by market, day, promotion or article
are aggregated partially on the map side, so a mass promotion or one huge file never
gathers its rows in one task; groups that also name the customer hardly ever repeat
and are counted after one shuffle by customer. Small fixed-size
sides (profiles, food lists, day lists) are broadcast; dimension-sized sides go
through the size-checked join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerchef.functions.text import code_point_length, strip_leading_zeros
from offerchef.operators.baskets import all_baskets
from offerchef.operators.deliveries import delivery_summary, late_deliveries
from offerchef.operators.joins import join_small_side
from offerchef.operators.lines import food_flag, hierarchy_keys, keep_condition
from offerchef.operators.prompts import render_prompts_by_market
from offerchef.operators.replies import (
    HISTORY_KEYS,
    distinct_calls,
    is_usable,
    join_recipes_to_customers,
    latest_usable,
    newest,
)
from offerchef.plans.daily import MarketData, every_day_basket_sizes, every_day_baskets, market_baskets, market_prompts
from offerchef.profiles import applies_food_filter, customer_key, foreign_key_present, profiles_frame

DAY = ["opco", "process_date"]

# Customer key formats: RS keys are 64 lower-case hex digits, GR keys 40 upper-case.
KEY_PATTERNS = {"RS": r"^[0-9a-f]{64}\z", "GR": r"^[0-9A-F]{40}\z"}

# Department code prefix of each market: S for RS and GS for GR, then 01..50.
DEPARTMENT_PREFIXES = {"RS": "S", "GR": "GS"}


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.count_distinct(F.col(c)) + F.max(F.col(c).isNull().cast("int"))


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


# ---- offers -----------------------------------------------------------------------------------


def daily_offer_counts(data: MarketData) -> DataFrame:
    o = data.all_offers()
    return o.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("customer_hash").alias("n_customers"),
        count_where(F.col("customer_hash").isNull()).alias("null_customer_lines"),
        F.count_distinct("promotion_header_id").alias("n_promotions"),
        F.count_distinct("material_number").alias("n_materials"),
    )


def together(offers: DataFrame, *keys: str) -> DataFrame:
    """``offers`` with all rows of a customer, for each value of ``keys``, in one task.

    Nearly every offer of a customer is another one. Groups that name the customer and more are therefore
    counted after the shuffle; before it they would fill a task's memory and make nothing smaller.
    """
    return offers.repartition(*keys, "customer_hash")


def promotion_reach(data: MarketData) -> DataFrame:
    o = data.all_offers()
    keys = ["opco", "promotion_header_id"]
    per_customer = together(o.select(*keys, "customer_hash", "process_date"), "opco").groupBy(*keys, "customer_hash").agg(
        F.count(F.lit(1)).alias("n"), F.min("process_date").alias("first"), F.max("process_date").alias("last")
    )
    reach = per_customer.groupBy(*keys).agg(
        F.sum("n").alias("n_lines"),
        F.count("customer_hash").alias("n_customers"),
        F.min("first").alias("first_day"),
        F.max("last").alias("last_day"),
    )
    materials = o.groupBy(*keys).agg(F.count_distinct("material_number").alias("n_materials"))
    return reach.join(materials, null_safe_on(reach, materials, keys)).select(
        *[reach[k] for k in keys], "n_lines", "n_customers", "n_materials", "first_day", "last_day"
    )


def top_offered_articles(data: MarketData, k: int = 10) -> DataFrame:
    o = data.all_offers().where(F.col("material_number").isNotNull()).select(*DAY, "material_number", "customer_hash")
    per_customer = together(o, *DAY).groupBy(*DAY, "material_number", "customer_hash").agg(F.count(F.lit(1)).alias("n"))
    counts = per_customer.groupBy(*DAY, "material_number").agg(
        F.sum("n").alias("n_lines"), F.count("customer_hash").alias("n_customers")
    )
    w = Window.partitionBy(*DAY).orderBy(F.col("n_lines").desc(), F.col("material_number").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select(*DAY, "rank", "material_number", "n_lines", "n_customers")


def customer_offer_history(data: MarketData) -> DataFrame:
    o = data.all_offers().where(F.col("customer_hash").isNotNull())
    return o.groupBy("opco", "customer_hash").agg(
        F.count_distinct("process_date").alias("days"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("material_number").alias("n_materials"),
        F.min("process_date").alias("first_day"),
        F.max("process_date").alias("last_day"),
    )


def multi_promotion_articles(data: MarketData) -> DataFrame:
    o = data.all_offers().where(F.col("customer_hash").isNotNull() & F.col("material_number").isNotNull())
    o = together(o.select(*DAY, "customer_hash", "material_number", "promotion_header_id"), *DAY)
    g = o.groupBy(*DAY, "customer_hash", "material_number").agg(
        F.count_distinct("promotion_header_id").alias("n_promotions"), F.count(F.lit(1)).alias("n_lines")
    )
    return g.where(F.col("n_promotions") >= 2)


def repeated_offer_lines(data: MarketData) -> DataFrame:
    o = data.all_offers().select("source_file", "promotion_header_id", "customer_hash", "material_number")
    g = together(o, "source_file").groupBy("source_file", "promotion_header_id", "customer_hash", "material_number").agg(
        F.count(F.lit(1)).alias("copies")
    )
    return g.where(F.col("copies") >= 2)


def unified_offers(data: MarketData) -> DataFrame:
    return data.all_offers().select(
        "opco", "process_date", "source_file", "promotion_header_id", "customer_hash", "material_number"
    )


def latest_offer_deliveries(data: MarketData) -> DataFrame:
    return delivery_summary(data.offers)


def late_offer_files(data: MarketData) -> DataFrame:
    return late_deliveries(data.offers)


def customer_key_format_check(data: MarketData, patterns: dict[str, str] | None = None) -> DataFrame:
    """Rows per market and day with a missing or malformed customer key (every delivery)."""
    pats = patterns or KEY_PATTERNS
    key = customer_key(data.profiles)
    ok = None
    for opco, pat in sorted(pats.items()):
        cond = F.col("opco") == opco
        test = F.col("_key").rlike(pat)
        ok = F.when(cond, test) if ok is None else ok.when(cond, test)
    o = data.offers.select(*DAY, key.alias("_key"))
    return o.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(F.col("_key").isNull()).alias("null_keys"),
        count_where(F.col("_key").isNotNull() & ~F.coalesce(ok, F.lit(False))).alias("bad_keys"),
    )


def validate_market_profiles(spark: SparkSession, data: MarketData) -> DataFrame:
    prof = profiles_frame(spark, data.profiles)
    food = data.food_departments.groupBy("opco").agg(F.count(F.lit(1)).alias("n_food_departments"))
    rows = data.offers.select(
        "opco",
        customer_key(data.profiles).isNotNull().alias("_own"),
        foreign_key_present(data.profiles).alias("_foreign"),
    ).groupBy("opco").agg(
        count_where(F.col("_own")).alias("customer_rows"), count_where(F.col("_foreign")).alias("foreign_rows")
    )
    out = prof.join(food, "opco", "left").join(rows, "opco", "left")
    return out.select(
        "opco",
        F.coalesce("n_food_departments", F.lit(0)).cast("long").alias("n_food_departments"),
        (F.col("user_template").contains("{items}") & F.col("user_template").contains("{n_extra}")).alias(
            "template_ok"
        ),
        F.coalesce("customer_rows", F.lit(0)).cast("long").alias("customer_rows"),
        F.coalesce("foreign_rows", F.lit(0)).cast("long").alias("foreign_rows"),
    )


def approx_distinct_customers(data: MarketData, rsd: float = 0.01) -> DataFrame:
    o = data.all_offers()
    return o.groupBy(*DAY).agg(F.approx_count_distinct("customer_hash", rsd).cast("double").alias("customers_est"))


def approx_top_articles(data: MarketData, share: float = 0.01) -> DataFrame:
    """Article numbers holding at least ``share`` of a market's rows, with their counts.

    Counting per article is aggregated map-side, so its cost is one pass and a
    shuffle of (article, count) pairs; the counts it reports are exact.
    """
    o = data.all_offers().where(F.col("material_number").isNotNull())
    counts = o.groupBy("opco", "material_number").agg(F.count(F.lit(1)).alias("n"))
    totals = o.groupBy("opco").agg(F.count(F.lit(1)).alias("total"))
    out = counts.join(F.broadcast(totals), "opco")
    return out.where(F.col("n") >= F.col("total") * F.lit(share)).select(
        "opco", "material_number", F.col("n").cast("double").alias("n_lines_est")
    )


# ---- dimensions --------------------------------------------------------------------------------


def normalized_article_numbers(data: MarketData) -> DataFrame:
    a = data.articles.select(F.lit("articles").alias("source"), "opco", "article_number")
    h = data.hierarchy.select(F.lit("article_hierarchy").alias("source"), "opco", "article_number")
    return a.unionByName(h).withColumn("stripped", strip_leading_zeros("article_number"))


def duplicate_dimension_keys(data: MarketData) -> DataFrame:
    def dup(df: DataFrame, source: str, value: str) -> DataFrame:
        keyed = df.select("opco", strip_leading_zeros("article_number").alias("stripped"), value)
        g = keyed.where(F.col("stripped").isNotNull()).groupBy("opco", "stripped").agg(
            F.count(F.lit(1)).alias("n_rows"), distinct_with_null(value).alias("n_values")
        )
        return g.where(F.col("n_rows") > 1).select(F.lit(source).alias("source"), "opco", "stripped", "n_rows",
                                                    F.col("n_values").cast("long").alias("n_values"))

    return dup(data.articles, "articles", "article_ft").unionByName(
        dup(data.hierarchy, "article_hierarchy", "department")
    )


def article_name_quality(data: MarketData) -> DataFrame:
    name = F.col("article_ft")
    return data.articles.groupBy("opco").agg(
        F.count(F.lit(1)).alias("n_rows"),
        count_where(name.isNull()).alias("null_names"),
        count_where(name.isNotNull() & ((F.trim(name) != name) | name.contains("  "))).alias("padded"),
        count_where(code_point_length(name) > 100).alias("long_names"),
        count_where(name.contains("'") | name.contains('"')).alias("quoted"),
    )


def department_code_anomalies(data: MarketData, prefixes: dict[str, str] | None = None) -> DataFrame:
    pre = prefixes or DEPARTMENT_PREFIXES
    good = None
    for opco, p in sorted(pre.items()):
        pat = "^" + p + r"(0[1-9]|[1-4][0-9]|50)\z"
        cond = F.col("opco") == opco
        test = F.col("department").rlike(pat)
        good = F.when(cond, test) if good is None else good.when(cond, test)
    issue = F.when(F.col("department").isNull(), F.lit("null")).when(
        ~F.coalesce(good, F.lit(False)), F.lit("bad_format")
    )
    h = data.hierarchy.select("opco", "article_number", "department", issue.alias("issue"))
    return h.where(F.col("issue").isNotNull())


# ---- lines and baskets ------------------------------------------------------------------------


def department_mix(data: MarketData) -> DataFrame:
    hier = food_flag(hierarchy_keys(data.hierarchy), data.food_departments)
    lines = join_small_side(data.all_offers(), hier, ["opco", "material_number"], "inner")
    return lines.groupBy("opco", "department").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("customer_hash").alias("n_customers"),
        F.max("is_food").alias("is_food"),
    )


def customer_food_share(data: MarketData) -> DataFrame:
    lines = join_small_side(data.all_offers(), data.catalog(), ["opco", "material_number"], "inner")
    g = lines.where(F.col("customer_hash").isNotNull()).groupBy("opco", "customer_hash").agg(
        F.count(F.lit(1)).alias("lines"), count_where(F.col("is_food")).alias("food_lines")
    )
    return g.withColumn("food_share", F.col("food_lines") / F.col("lines"))


def basket_size_distribution(data: MarketData) -> DataFrame:
    return every_day_basket_sizes(data).groupBy(*DAY, "n_items").agg(F.count(F.lit(1)).alias("n_customers"))


def basket_summary(data: MarketData) -> DataFrame:
    b = every_day_basket_sizes(data).withColumnRenamed("n_items", "n")
    return b.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_customers"),
        count_where(F.col("n") == 0).alias("n_empty"),
        F.sum("n").cast("long").alias("n_items"),
        F.max("n").cast("int").alias("max_items"),
    )


def basket_changes(data: MarketData) -> DataFrame:
    """Each customer's basket against the one of the day before: new, same or changed."""
    days = Window.partitionBy("opco", "customer_hash").orderBy("process_date")
    b = every_day_baskets(data, together=["opco"]).withColumns(
        {"_day": F.lag("process_date").over(days), "_items": F.lag("items").over(days)}
    )
    status = (
        F.when(F.coalesce(F.datediff("process_date", "_day") != 1, F.lit(True)), F.lit("new"))
        .when(F.col("items").eqNullSafe(F.col("_items")), F.lit("same"))
        .otherwise(F.lit("changed"))
    )
    return b.select(*DAY, "customer_hash", status.alias("status"))


def oversized_baskets(data: MarketData, threshold: int = 100) -> DataFrame:
    b = every_day_baskets(data).where(F.size("items") > threshold)
    named = F.filter("items", lambda x: x.isNotNull())
    return b.select(
        *DAY,
        "customer_hash",
        F.size("items").cast("int").alias("n_items"),
        F.size(F.array_distinct(named)).cast("int").alias("n_distinct"),
    )


def approx_basket_size_quantiles(data: MarketData, accuracy: int = 10_000) -> DataFrame:
    b = every_day_basket_sizes(data).withColumnRenamed("n_items", "n")
    q = F.percentile_approx("n", [0.5, 0.9, 0.99], accuracy)
    return b.groupBy(*DAY).agg(q.alias("q")).select(
        *DAY,
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def prompt_length_stats(spark: SparkSession, data: MarketData) -> DataFrame:
    prompts = render_prompts_by_market(every_day_baskets(data), profiles_frame(spark, data.profiles))
    n = code_point_length("user_message")
    return prompts.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_prompts"),
        F.min(n).cast("int").alias("min_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.avg(n).alias("avg_chars"),
    )


def distinct_prompts(data: MarketData, opco: str, day: dt.date) -> DataFrame:
    p = market_prompts(data, opco, day, None)
    g = p.groupBy("user_message").agg(F.count(F.lit(1)).alias("n_customers"), F.max("n_items").alias("n_items"))
    return g.select(F.md5(F.col("user_message").cast("binary")).alias("prompt_md5"), "n_customers", "n_items")


def food_filter_impact(data: MarketData) -> DataFrame:
    offers = data.all_offers()
    lines = join_small_side(offers, data.catalog(), ["opco", "material_number"], "inner")
    line_counts = lines.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("lines_all"), count_where(F.col("is_food")).alias("lines_food")
    )
    flags = lines.where(F.col("customer_hash").isNotNull()).groupBy(*DAY, "customer_hash").agg(
        F.max("is_food").alias("has_food")
    )
    customers = offers.select(*DAY, "customer_hash").distinct()
    c = customers.join(flags, [*DAY, "customer_hash"], "left")
    per_day = c.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("customers"),
        count_where(F.col("has_food").isNull()).alias("empty_without"),
        count_where(~F.coalesce(F.col("has_food"), F.lit(False))).alias("empty_with"),
    )
    out = per_day.join(line_counts, DAY, "left")
    return out.select(
        *DAY,
        F.coalesce("lines_all", F.lit(0)).cast("long").alias("lines_all"),
        F.coalesce("lines_food", F.lit(0)).cast("long").alias("lines_food"),
        "customers",
        "empty_without",
        "empty_with",
    )


def material_status(data: MarketData, opco: str | None = None) -> DataFrame:
    """Per (opco, material_number): hierarchy match, food match, basket lines per offer.

    Whether an offer reaches a basket depends only on its market and number, so
    this dimension-sized table answers it for every offer with one join.
    """
    hier = food_flag(hierarchy_keys(data.hierarchy if opco is None else data.hierarchy.where(F.col("opco") == opco)),
                     data.food_departments)
    h = hier.groupBy("opco", "material_number").agg(
        F.lit(True).alias("has_hierarchy"), F.max("is_food").alias("has_food")
    )
    keep = keep_condition(applies_food_filter(data.profiles))
    cat = data.catalog(opco).where(keep).groupBy("opco", "material_number").agg(
        F.count(F.lit(1)).alias("lines_per_offer")
    )
    return h.join(cat, ["opco", "material_number"], "left")


def offer_match_rates(data: MarketData) -> DataFrame:
    status = material_status(data)
    o = join_small_side(data.all_offers(), status, ["opco", "material_number"], "left")
    return o.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_offers"),
        count_where(F.col("has_hierarchy")).alias("matched_hierarchy"),
        count_where(F.col("lines_per_offer") > 0).alias("matched_lines"),
        F.coalesce(F.sum("lines_per_offer"), F.lit(0)).cast("long").alias("line_rows"),
    )


def unmatched_offer_lines(data: MarketData, opco: str, day: dt.date) -> DataFrame:
    p = data.profile(opco)
    status = material_status(data, opco)
    o = join_small_side(data.day_offers(opco, day), status, ["opco", "material_number"], "left")
    reason = (
        F.when(F.col("material_number").isNull(), F.lit("null_material"))
        .when(F.col("has_hierarchy").isNull(), F.lit("no_hierarchy"))
        .when(F.lit(p.food_filter) & ~F.col("has_food"), F.lit("not_food"))
        .otherwise(F.lit("no_article"))
    )
    return o.where(F.col("lines_per_offer").isNull()).select(
        "promotion_header_id", "customer_hash", "material_number", reason.alias("reason")
    )


def empty_basket_customers(data: MarketData, opco: str, day: dt.date) -> DataFrame:
    p = data.profile(opco)
    offers = data.day_offers(opco, day)
    baskets = market_baskets(data, opco, day, None).where(F.size("items") == 0).select("customer_hash")
    status = material_status(data, opco)
    per = join_small_side(offers, status, ["opco", "material_number"], "left").groupBy("customer_hash").agg(
        F.count(F.lit(1)).alias("n_offers"),
        F.max(F.coalesce("has_hierarchy", F.lit(False))).alias("any_hierarchy"),
        F.max(F.coalesce("has_food", F.lit(False))).alias("any_food"),
    )
    j = baskets.join(per, null_safe_on(baskets, per, ["customer_hash"]), "left")
    reason = (
        F.when(baskets["customer_hash"].isNull(), F.lit("null_customer"))
        .when(~F.col("any_hierarchy"), F.lit("no_hierarchy_match"))
        .when(F.lit(p.food_filter) & ~F.col("any_food"), F.lit("no_food_line"))
        .otherwise(F.lit("no_article_name"))
    )
    return j.select(baskets["customer_hash"], F.col("n_offers"), reason.alias("reason"))


# ---- stored replies ---------------------------------------------------------------------------


def recipe_reply_status(replies: DataFrame) -> DataFrame:
    r = replies.withColumn("outcome", F.coalesce("finish_reason", F.lit("failed")))
    return r.groupBy(*DAY, "outcome").agg(
        F.count(F.lit(1)).alias("n_rows"), distinct_with_null("customer_hash").cast("long").alias("n_customers")
    )


def recipe_token_usage(replies: DataFrame) -> DataFrame:
    r = distinct_calls(replies)
    return r.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_calls"),
        count_where(F.col("finish_reason").isNull()).alias("failed"),
        F.coalesce(F.sum("prompt_tokens"), F.lit(0)).cast("long").alias("prompt_tokens"),
        F.coalesce(F.sum("completion_tokens"), F.lit(0)).cast("long").alias("completion_tokens"),
    )


def duplicate_reply_writes(replies: DataFrame) -> DataFrame:
    g = replies.groupBy(*replies.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    return g.select("opco", "process_date", "customer_hash", "attempt", "generated_at", "copies")


def latest_recipe_per_customer(replies: DataFrame) -> DataFrame:
    best = F.max(F.struct("process_date", "generated_at", "attempt", "recipe")).alias("_b")
    g = replies.where(is_usable()).groupBy("opco", "customer_hash").agg(best)
    return g.select("opco", "customer_hash", "_b.process_date", "_b.recipe", "_b.generated_at")


def recipe_history(replies: DataFrame) -> DataFrame:
    """One newest usable reply per (opco, process_date, customer_hash)."""
    return latest_usable(replies)


def recipe_text_stats(replies: DataFrame) -> DataFrame:
    h = recipe_history(replies)
    n = code_point_length("recipe")
    lines = F.size(F.split(F.col("recipe"), "\n", -1))
    return h.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("n_recipes"),
        F.avg(n).alias("avg_chars"),
        F.max(n).cast("int").alias("max_chars"),
        F.avg(lines).alias("avg_lines"),
    )


def recipe_script_check(replies: DataFrame) -> DataFrame:
    h = recipe_history(replies)
    letters_only = F.regexp_replace("recipe", r"[^\p{L}]", "")
    greek_only = F.regexp_replace(letters_only, "[^Ͱ-Ͽἀ-῿]", "")
    h = h.withColumn("letters", code_point_length(letters_only).cast("int")).withColumn(
        "greek", code_point_length(greek_only).cast("int")
    )
    wrong = (
        (F.col("letters") == 0)
        | ((F.col("opco") == "GR") & (F.col("greek") * 2 < F.col("letters")))
        | ((F.col("opco") == "RS") & (F.col("greek") * 2 > F.col("letters")))
    )
    return h.select(*DAY, "customer_hash", "letters", "greek", wrong.alias("wrong_script"))


def _day_customers(data: MarketData) -> DataFrame:
    return data.all_offers().select(*DAY, "customer_hash").distinct()


def customers_without_recipe(data: MarketData, replies: DataFrame) -> DataFrame:
    keys = [*DAY, "customer_hash"]
    cust = _day_customers(data)
    good = replies.where(is_usable()).select(*keys).distinct()
    attempts = distinct_calls(replies).groupBy(*keys).agg(F.count(F.lit(1)).alias("attempts"))
    lacking = cust.join(good, null_safe_on(cust, good, keys), "left_anti")
    j = lacking.join(attempts, null_safe_on(lacking, attempts, keys), "left")
    return j.select(*[lacking[k] for k in keys], F.coalesce(attempts["attempts"], F.lit(0)).alias("attempts"))


def recipe_coverage_by_day(data: MarketData, replies: DataFrame) -> DataFrame:
    keys = [*DAY, "customer_hash"]
    cust = _day_customers(data)
    good = replies.where(is_usable()).select(*keys).distinct().withColumn("_ok", F.lit(True))
    j = cust.join(good, null_safe_on(cust, good, keys), "left")
    g = j.groupBy(cust["opco"], cust["process_date"]).agg(
        F.count(F.lit(1)).alias("customers"), count_where(F.col("_ok")).alias("with_recipe")
    )
    return g.withColumn("coverage", F.col("with_recipe") / F.col("customers"))


def recipe_item_mentions(data: MarketData, replies: DataFrame) -> DataFrame:
    hist = recipe_history(replies)
    days = hist.select(*DAY).distinct()
    offers = data.all_offers().join(F.broadcast(days), DAY, "left_semi")
    keep = keep_condition(applies_food_filter(data.profiles))
    baskets = all_baskets(offers, data.catalog(), keep, keys=DAY)
    keys = [*DAY, "customer_hash"]
    # The customer without a key never has names, so plain equality finds all of them and leaves the baskets where they are.
    j = hist.join(baskets, [hist[k] == baskets[k] for k in keys], "left")
    names = F.array_distinct(F.filter(F.coalesce(baskets["items"], F.array().cast("array<string>")),
                                      lambda x: x.isNotNull()))
    mentioned = F.filter(names, lambda x: F.instr(hist["recipe"], x) > 0)
    return j.select(
        *[hist[k] for k in keys],
        F.size(names).cast("int").alias("n_items"),
        F.size(mentioned).cast("int").alias("n_mentioned"),
    )


def pair_recipes_to_customers(cohort: DataFrame, replies: DataFrame, opco: str, day: dt.date) -> DataFrame:
    """Each cohort customer with their newest stored reply (NULL when none)."""
    r = replies.where((F.col("opco") == opco) & (F.col("process_date") == F.lit(day)) & F.col("recipe").isNotNull())
    best = newest(r, ["customer_hash"]).select("customer_hash", "recipe", F.col("generated_at").alias("timestamp"))
    return join_recipes_to_customers(cohort.select("customer_hash"), best)


def recipe_cards(replies: DataFrame) -> DataFrame:
    """Each customer-day's newest usable recipe as title, ingredients and steps.

    The title is the first line with text. Of the later lines, bullets (``-``, ``*`` or
    ``•``) are ingredients and numbered ones (``1.`` or ``1)``) are steps; others, such as
    headings, are left out.
    """
    lines = F.filter(
        F.transform(F.split("recipe", "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r"))), lambda line: line != ""
    )

    def marked(marker: str) -> Column:
        body = F.filter(F.slice("_lines", 2, F.greatest(F.size("_lines"), F.lit(1))), lambda line: line.rlike(marker))
        return F.transform(body, lambda line: F.btrim(F.regexp_replace(line, marker, ""), F.lit(" \t")))

    return latest_usable(replies, HISTORY_KEYS).withColumn("_lines", lines).select(
        *HISTORY_KEYS, F.get("_lines", 0).alias("title"), marked("^[-*•] ").alias("ingredients"), marked("^[0-9]+[.)] ").alias("steps")
    )
