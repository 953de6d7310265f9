"""A small set of stored recipes that serves many customers.

Recipes are chosen greedily: always the one that serves most customers not served yet, ties going
to the smaller text. One job for each choice would take as many jobs as choices, so each round makes
all choices that can't influence each other: a recipe is taken if each customer it serves has
no better one. No later choice changes what it is worth, and sorted by worth and text
all choices stand in the order in which they would have been made one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerchef.operators.ranking import number_rows
from offerchef.sources.staging import stage

#: Letters of the run under which a name is looked up in recipes.
RUN = 6
#: Lists of up to this many names are compared by pairs of names, longer ones by single names.
PAIRED = 80


def _runs(text: str, length: int) -> Column:
    """All overlapping runs of ``length`` characters."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), F.lit(1)))


def find_names(recipes: DataFrame, names: DataFrame) -> DataFrame:
    """Which ``names`` (opco, name) occur in which ``recipes`` (opco, recipe_id, recipe) as exact substrings.

    A name is filed under its rarest run of six characters, a shorter one under its first
    character, so that few texts have to be searched for it.
    """
    runs = names.select("opco", "name", F.explode(F.when(F.length("name") >= RUN, _runs("name", RUN)).otherwise(F.array(F.substring("name", 1, 1)))).alias("run"))
    common = runs.groupBy("opco", "run").agg(F.count(F.lit(1)).alias("n"))
    filed = runs.join(common, ["opco", "run"]).groupBy("opco", "name").agg(F.min(F.struct("n", "run")).alias("rarest"))
    filed = stage(filed.select("opco", "name", F.col("rarest.run").alias("run")), "filed-names")
    in_text = recipes.select("opco", "recipe_id", F.explode(F.concat(_runs("recipe", RUN), _runs("recipe", 1))).alias("run"))
    likely = in_text.join(filed, ["opco", "run"]).select("opco", "recipe_id", "name")
    return likely.join(recipes, ["opco", "recipe_id"]).where(F.contains("recipe", "name")).select("opco", "recipe_id", "name")


def _keys(least: int) -> Column:
    """What two sorted lists of ``names`` with at least ``least`` names in common share: names or, if two are needed, pairs."""
    if least < 2:
        return F.transform("names", lambda a: F.array(a))
    return F.flatten(F.transform("names", lambda a, i: F.transform(F.slice("names", i + 2, F.size("names")), lambda b: F.array(a, b))))


def _in_common(lists: tuple[DataFrame, DataFrame], keys: Column, least: int) -> DataFrame:
    """Recipes and baskets that share at least ``least`` of their ``keys``."""
    filed = [df.select("opco", c, F.explode(keys).alias("key")) for df, c in zip(lists, ("recipe_id", "basket_id"))]
    shared = filed[0].join(filed[1], ["opco", "key"]).groupBy("opco", "recipe_id", "basket_id").agg(F.count(F.lit(1)).alias("n"))
    return shared.where(F.col("n") >= least).drop("n")


def _who_serves_whom(found: DataFrame, wanted: DataFrame, least: int) -> DataFrame:
    """Recipes and baskets, both as lists of names, with at least ``least`` names in common.

    Few lists share a pair of names, but a long list, such as the basket of a test card, has far too many
    pairs for one row. Where either list is long, the single names in common are counted.
    """
    if least < 2:
        return _in_common((found, wanted), _keys(1), 1)
    short, long = F.size("names") <= PAIRED, F.size("names") > PAIRED
    by_pairs = _in_common((found.where(short), wanted.where(short)), _keys(2), least * (least - 1) // 2)
    long_baskets = _in_common((found, wanted.where(long)), _keys(1), least)
    return by_pairs.union(long_baskets).union(_in_common((found.where(long), wanted.where(short)), _keys(1), least))


def choose_recipes(serves: DataFrame) -> DataFrame | None:
    """Greedy choices from ``serves`` (opco, recipe_id, basket_id, n_customers): the recipe of each basket and its worth.

    Recipe ids follow the order of the texts. None if no recipe serves anybody.
    """
    left, chosen = stage(serves, "serves"), None
    while not left.isEmpty():
        worth = left.groupBy("opco", "recipe_id").agg(F.sum("n_customers").alias("worth"), F.count(F.lit(1)).alias("n_baskets"))
        valued = stage(left.join(worth, ["opco", "recipe_id"]), "valued-recipes")
        best = valued.groupBy("opco", "basket_id").agg(F.max(F.struct("worth", -F.col("recipe_id"), "n_baskets")).alias("best"))
        best = stage(best.select("opco", "basket_id", (-F.col("best.col2")).alias("recipe_id"), "best.worth", "best.n_baskets"), "best-recipes")
        taken = best.groupBy("opco", "recipe_id", "n_baskets").agg(F.count(F.lit(1)).alias("n")).where("n = n_baskets").select("opco", "recipe_id")
        served = stage(best.join(taken, ["opco", "recipe_id"], "left_semi").drop("n_baskets"), "served-baskets")
        chosen = served if chosen is None else chosen.union(served)
        left = stage(left.join(served, ["opco", "basket_id"], "left_anti"), "serves")
    return chosen


def fewest_shared_recipes(baskets: DataFrame, recipes: DataFrame, least: int = 2) -> DataFrame:
    """``pick`` and ``recipe`` for every row of ``baskets`` (opco, customer_hash, items), both null if none serves it.

    A recipe of ``recipes`` (opco, recipe) serves a customer if it contains at least ``least``
    names of the basket. Names that are null or only white space don't count. ``pick`` numbers
    a market's choices from 1.
    """
    names = F.array_sort(F.array_distinct(F.filter("items", lambda x: x.isNotNull() & x.rlike(r"[^\s\p{Z}]"))))
    rows = stage(baskets.select("opco", "customer_hash", names.alias("names")), "basket-names")
    distinct = rows.groupBy("opco", "names").agg(F.count(F.lit(1)).alias("n_customers")).withColumn("basket_id", F.monotonically_increasing_id())
    wanted = stage(distinct, "distinct-baskets")
    texts = stage(number_rows(recipes.where("recipe is not null").select("opco", "recipe").distinct(), [F.col("recipe"), F.col("opco")], "recipe_id"), "numbered-recipes")

    each = stage(wanted.select("opco", "basket_id", "n_customers", F.explode("names").alias("name")), "wanted-names")
    found = stage(find_names(texts, each.select("opco", "name").distinct()), "names-in-recipes")
    # Of recipes with the same names, only the one with the smallest text can be chosen.
    listed = found.groupBy("opco", "recipe_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    alone = stage(listed.where(F.size("names") >= least).groupBy("opco", "names").agg(F.min("recipe_id").alias("recipe_id")), "recipes-by-names")
    known = each.join(found.select("opco", "name").distinct(), ["opco", "name"], "left_semi")
    short = known.groupBy("opco", "basket_id").agg(F.array_sort(F.collect_set("name")).alias("names"))
    serves = _who_serves_whom(alone, short, least).join(wanted.select("opco", "basket_id", "n_customers"), ["opco", "basket_id"])

    chosen = choose_recipes(serves)
    if chosen is None:
        return rows.select("opco", "customer_hash", F.lit(None).cast("int").alias("pick"), F.lit(None).cast("string").alias("recipe"))
    picks = chosen.select("opco", "recipe_id", "worth").distinct()
    order = [F.col("opco"), F.desc("worth"), F.col("recipe_id")]
    placed = number_rows(picks, order, "place")
    first = placed.groupBy("opco").agg(F.min("place").alias("first"))
    numbered = placed.join(first, "opco").select("opco", "recipe_id", (F.col("place") - F.col("first") + 1).cast("int").alias("pick"))
    named = chosen.join(numbered, ["opco", "recipe_id"]).join(texts, ["opco", "recipe_id"]).join(wanted, ["opco", "basket_id"])
    return rows.join(stage(named.select("opco", "names", "pick", "recipe"), "picked-recipes"), ["opco", "names"], "left").select(
        "opco", "customer_hash", "pick", "recipe"
    )
