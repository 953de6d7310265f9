"""Mixing sources to target weights.

Each source has a target size. Within a source the expected copies of a document follow its
weight, by default the logarithm of its length: long texts teach long context, so they are
somewhat likelier. The whole part of the expected copies is taken for certain. The rest is the
chance of one more copy, drawn by Pareto order sampling: documents are ranked by random odds
divided by the odds of their own inclusion, and the first ones are taken until the source has
reached its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerchef.sources.staging import stage

WORD_RUN = r"[^\x20\x09-\x0D]+"
#: Ranks are first summed in so many steps for each source; only the step that holds the cut is sorted.
STEPS = 4096
#: Weights are rounded to so many steps for each doubling, so that a source has few different ones.
WEIGHT_STEPS = 8


def count_words(text: Column) -> Column:
    """Number of runs between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_RUN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, max_copies: int = 3, weights: int = 3) -> DataFrame:
    """Add ``target`` to one row for each ``source`` with its ``source_size``.

    Sources in order of their names (code points, null last) weigh 1, 2, ... ``weights``,
    repeating, and share the total size. A target stops at ``max_copies`` times its source's
    size; what is above goes to the others by weight, until none is above. That state has
    one common level: every target is the level times the weight, or the source's limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumns(
        {"_weight": F.pmod(F.row_number().over(by_name) - 1, F.lit(weights)) + 1, "_limit": F.col("source_size") * float(max_copies)}
    )
    before = Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    levels = weighed.withColumn(
        "_level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0))),
    )
    level = F.max(F.when(F.col("_level") * F.col("_weight") <= F.col("_limit"), F.col("_level"))).over(everything)
    return levels.withColumn("target", F.least(F.col("_limit"), F.coalesce(level, F.lit(0.0)) * F.col("_weight"))).drop(
        "_weight", "_limit", "_level"
    )


def _weight_step(weight: Column) -> Column:
    """The rounded logarithm of a document's weight; a weight that is null, not positive or infinite counts as 1."""
    valid = (weight > 0) & (weight < float("inf"))
    return F.coalesce(F.when(valid, F.round(F.log2(weight) * WEIGHT_STEPS)), F.lit(0)).cast("int")


def expected_copies(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Add ``copies``, the expected copies of a document, for each ``source`` and ``weight_step``.

    ``sizes`` has one row for each of the two with ``size`` (of all such documents) and the
    source's ``target``. Copies are a level of the source times the weight, ``max_copies`` at
    most; the level is the one at which the expected sizes add up to the target.
    """
    weight = F.pow(F.lit(2.0), F.col("weight_step") / WEIGHT_STEPS)
    heavier = Window.partitionBy("source").orderBy(F.desc("weight_step")).rowsBetween(Window.unboundedPreceding, -1)
    lighter = Window.partitionBy("source").orderBy("weight_step").rowsBetween(Window.unboundedPreceding, 0)
    # The level if all heavier documents stop at the limit and no others do.
    level = F.try_divide(
        F.col("target") - F.coalesce(F.sum("size").over(heavier), F.lit(0)) * max_copies,
        F.sum(F.col("size") * weight).over(lighter),
    )
    levels = sizes.withColumn("_level", level)
    # Documents of a source that wants all it can get have no level below the limit.
    own = F.max(F.when(F.col("_level") * weight <= max_copies, F.col("_level"))).over(Window.partitionBy("source"))
    copies = F.least(F.coalesce(own * weight, F.lit(float(max_copies))), F.lit(float(max_copies)))
    return levels.withColumn("copies", F.when(F.col("target") > 0, F.greatest(copies, F.lit(0.0))).otherwise(0.0)).drop("_level")


def _rank(mark: Column, seed: int, inclusion: Column) -> Column:
    """Random odds over inclusion odds, squeezed into 0 to 1 in the same order."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), mark), 11) + 0.5) / float(2**53)
    ratio = chance / (1 - chance) * (1 - inclusion) / inclusion
    return F.when(inclusion > 0, ratio / (1 + ratio)).otherwise(1.0)


def _with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Rows with the plan's columns for their source and weight."""
    plan = plan.withColumnsRenamed({"source": "_source", "weight_step": "_step"})
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("weight_step") == F.col("_step"))
    return rows.join(plan, same).drop("_source", "_step")


def plan_mix(sized: DataFrame, seed: int = 0, max_copies: int = 3) -> DataFrame:
    """What the mix takes: one row for each ``source`` and ``weight_step``.

    ``sized`` has ``source``, ``weight_step``, ``size`` and ``mark``, on which a document's
    random odds depend. The result has the source's ``source_size`` and ``target``, ``whole``
    (copies of every such document), ``inclusion`` (the chance of one more) and the source's
    ``cut`` (the highest rank that is still taken).
    """
    groups = stage(sized.groupBy("source", "weight_step").agg(F.sum("size").alias("size")), "mix-groups")
    targets = source_targets(groups.groupBy("source").agg(F.sum("size").alias("source_size")), max_copies)
    aimed = groups.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    chances = expected_copies(aimed, max_copies).withColumns(
        {"whole": F.floor("copies"), "inclusion": F.col("copies") - F.floor("copies")}
    )
    of_source = Window.partitionBy("source")
    chances = stage(chances.withColumn("wanted", F.sum(F.col("inclusion") * F.col("size")).over(of_source)).drop("size", "copies"), "mix-chances")

    ranked = (
        _with_plan(sized, chances)
        .withColumn("rank", _rank(F.col("mark"), seed, F.col("inclusion")))
        .select("source", "size", "rank", F.floor(F.col("rank") * STEPS).alias("step"), "wanted")
    )
    sofar = Window.partitionBy("source").orderBy("step")
    steps = (
        ranked.groupBy("source", "wanted", "step")
        .agg(F.sum("size").alias("step_size"))
        .withColumn("before", F.sum("step_size").over(sofar) - F.col("step_size"))
        .where("before < wanted and wanted <= before + step_size")
        .select(F.col("source").alias("_source"), F.col("step").alias("_step"), "before")
    )
    inside = Window.partitionBy("source").orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    # A document is taken if that brings the source nearer to its target.
    last = (
        ranked.join(steps, F.col("source").eqNullSafe(F.col("_source")) & (F.col("step") == F.col("_step")))
        .withColumn("middle", F.col("before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("source", "_step")
        .agg(F.max(F.when(F.col("middle") <= F.col("wanted"), F.col("rank"))).alias("last"))
        .select(F.col("source").alias("_source"), F.coalesce("last", F.col("_step") / STEPS - 1e-12).alias("cut"))
    )
    return chances.join(last, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "weight_step", "source_size", "target", "whole", "inclusion", F.coalesce("cut", F.lit(-1.0)).alias("cut")
    )


def _copies(seed: int) -> Column:
    """How often the mix takes a row that has its ``mark`` and the plan's columns."""
    taken = (F.col("inclusion") > 0) & (_rank(F.col("mark"), seed, F.col("inclusion")) <= F.col("cut"))
    return (F.col("whole") + taken.cast("long")).alias("copies")


def _sized(documents: DataFrame, kept: list[Column], key: str, text_col: str, weight: Column | None) -> DataFrame:
    """``kept`` with the columns that the plan needs. Rows with equal or null keys differ by their text."""
    size, mark = count_words(F.col(text_col)).alias("size"), F.xxhash64(key, text_col).alias("mark")
    weighed = documents.select(*kept, "source", size, mark, *([] if weight is None else [weight.cast("double").alias("weight")]))
    return weighed.withColumn("weight_step", _weight_step(F.log2(F.col("size") + 2) if weight is None else F.col("weight"))).drop("weight")


def mix_sizes(
    documents: DataFrame, key: str = "doc_id", text_col: str = "text", seed: int = 0, weight: Column | None = None
) -> DataFrame:
    """How many words the mix takes from every document.

    Returns ``key``, ``size``, ``source_size``, ``target`` and ``taken`` (words, repeats
    counted). Null and empty texts have size 0; null is a source of its own. Rows with the same
    key and text are taken together. ``weight`` is an expression over the documents.
    """
    sized = stage(_sized(documents, [F.col(key).alias("key")], key, text_col, weight), "mix-sizes")
    mixed = _with_plan(sized, stage(plan_mix(sized, seed), "mix-plan"))
    return mixed.select(F.col("key").alias(key), "size", "source_size", "target", (F.col("size") * _copies(seed)).alias("taken"))


def mix_documents(
    documents: DataFrame, key: str = "doc_id", text_col: str = "text", seed: int = 0, weight: Column | None = None
) -> DataFrame:
    """The mix itself: every document as many times as the mix takes it, with the same columns, whatever their names."""
    sized = stage(_sized(documents, [], key, text_col, weight), "mix-sizes")
    rows = _sized(documents, [F.struct("*").alias("document")], key, text_col, weight)
    mixed = _with_plan(rows, stage(plan_mix(sized, seed), "mix-plan")).select("document", _copies(seed))
    return mixed.select("document", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("document.*")
