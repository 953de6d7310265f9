"""Allow and block lists for URLs.

A rule names a host and the start of a path; it fits the host, its subdomains and every
path that starts with the rule's. As in browser block lists, each URL is expanded into the
expressions under which a rule could stand (host suffix plus leading directories). These
meet the rules by a short hash prefix, then the full digest and the path are confirmed,
and the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
AFTER_SCHEME = r"(?s)^.*?://([^/?#]*)([^?#]*)"
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(url, AFTER_SCHEME, 2), F.lit(""))


def _host_suffixes(host: Column, most_labels: int) -> Column:
    labels = F.split(host, r"\.")
    return F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )


def _path_prefixes(path: Column, most_slashes: int) -> Column:
    """The empty prefix and each one that ends with a slash, up to ``most_slashes`` slashes."""
    parts = F.split(path, "/", most_slashes + 1)
    return F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda n: F.when(n == 0, "").otherwise(F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/"))),
    )


def filter_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``urls``.

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``). The longest
    fitting rule wins; equal rules with both verdicts block. Without a fitting rule, ``rule``
    is null and ``verdict`` is ``default``; so it is for URLs that are null or have no
    ``://``. Rules with a null or empty host never fit. Rows that repeat stay; an input
    column named like a result column is replaced.
    """
    rules = (
        rules.select(
            F.translate("host", UPPER, LOWER).alias("rule_host"),
            F.coalesce("path", F.lit("")).alias("rule_path"),
            F.col("verdict").alias("rule_verdict"),
        )
        .where("rule_host <> '' and rule_verdict is not null")
        .groupBy("rule_host", "rule_path")
        .agg(F.max("rule_verdict").alias("rule_verdict"))  # "block" sorts after "allow"
    )
    # An expression with more labels or slashes than any rule has can't meet one.
    most = rules.agg(
        F.max(F.size(F.split("rule_host", r"\."))).alias("labels"),
        F.max(F.size(F.split("rule_path", "/")) - 1).alias("slashes"),
    ).first()
    judged = urls.select(F.struct("*").alias("row"), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    kept = [F.col("row").getField(c).alias(c) for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    if most["labels"] is None:
        return judged.select(*kept, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))

    def digest(host: Column, directory: Column) -> Column:
        return F.sha2(F.concat(host, directory), 256)

    known = rules.withColumn("rule_digest", digest(F.col("rule_host"), F.regexp_extract("rule_path", "(?s)^.*/", 0)))
    expressions = (
        judged.select(F.col("host").alias("_host"), F.col("path").alias("_path"))
        .where("_host <> ''")
        .distinct()
        .withColumn("_suffix", F.explode(_host_suffixes(F.col("_host"), most["labels"])))
        .withColumn("_directory", F.explode(_path_prefixes(F.col("_path"), most["slashes"])))
        .withColumn("_digest", digest(F.col("_suffix"), F.col("_directory")))
    )
    # Whole digests are as long as each other; an equality would make them keys of the join too.
    fits = (
        (F.substring("_digest", 1, PREFIX_DIGITS) == F.substring("rule_digest", 1, PREFIX_DIGITS))
        & F.col("_digest").startswith(F.col("rule_digest"))
        & F.col("_path").startswith(F.col("rule_path"))
    )
    rule = F.concat("rule_host", "rule_path")
    verdicts = (
        expressions.join(known, fits)
        .groupBy("_host", "_path")
        .agg(
            F.max(
                F.struct(F.length(rule), F.length("rule_host"), rule.alias("rule"), F.col("rule_verdict").alias("verdict"))
            ).alias("_best")
        )
        .withColumn("_hash", F.xxhash64("_host", "_path"))
    )
    # The hash as a further key has both sides dealt out for this join alone; Spark can then
    # split the rows of a URL that is repeated very often.
    return judged.join(
        verdicts,
        (F.xxhash64("host", "path") == F.col("_hash")) & (F.col("host") == F.col("_host")) & (F.col("path") == F.col("_path")),
        "left",
    ).select(
        *kept,
        "host",
        "path",
        F.col("_best.rule").alias("rule"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
