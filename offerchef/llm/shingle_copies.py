"""Near copies by the share of word shingles that two texts have in common.

A text's set holds its distinct runs of ``shingle`` words. Two texts are linked if at least
``percent`` of all shingles in either set are in both, and everything reachable over links
forms one component.

* One-permutation hashing: the shingles' hashes are dealt into :data:`BINS` bins, and each bin
  keeps its least one. An empty bin takes the value of another, which a random order of its own
  picks among the filled ones; so a bin of two sets agrees with the chance of their similarity.
* :data:`BAND` bins make a band, and texts with an equal band meet in its bucket. A pair at 85 %
  shares none of the 32 bands once in four million times.
* A bucket of *m* texts gives *m* - 1 candidate pairs, a star around the text that shares most
  bands with others: the one that its copies were made from. All candidates are confirmed on their full sets.
  Then buckets whose texts aren't all in one component get a new star around the next text, until
  a whole round of stars joins nothing more.

Texts with equal sets count as one up to the end, so exact copies cost no pairs.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerchef.llm.near_copies import LOWER
from offerchef.operators.components import connected
from offerchef.sources.staging import stage

BINS, BAND = 192, 6
_random = np.random.default_rng(7)
#: Odd factors that make independent sums of word hashes and of bins.
FACTORS = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For every bin, the order in which it asks the others for a value.
DONORS = np.argsort(_random.random((BINS, BINS)), axis=1)


def _mix(sums: np.ndarray) -> np.ndarray:
    sums = (sums ^ (sums >> np.uint64(32))) * FACTORS[-1]
    return sums ^ (sums >> np.uint64(32))


def shingle_hashes(text: str | None, shingle: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A-Z are lower-cased; words are runs between ASCII white space. A text with fewer words
    than a shingle is one shingle; without words it has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if len(words) < shingle:
        return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], np.uint64)
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = len(words) - shingle + 1
    sums = np.zeros(count, np.uint64)
    for at in range(shingle):
        sums += each[at : at + count] * FACTORS[at]
    return np.unique(_mix(sums))


def band_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash for each band of a set that isn't empty."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS)) >> np.uint64(32)
    filled, first = np.unique(bins, return_index=True)
    least = np.zeros(BINS, np.uint64)
    least[filled] = hashes[first]
    empty = np.ones(BINS, bool)
    empty[filled] = False
    if len(filled) < BINS:
        donors = DONORS[empty]
        least[empty] = least[donors[np.arange(len(donors)), np.argmax(~empty[donors], axis=1)]]
    bands = least.reshape(-1, BAND)
    return _mix((bands * FACTORS[:BAND]).sum(axis=1, dtype=np.uint64) + FACTORS[BAND : BAND + len(bands)])


def _sketch(shingle: int):
    @pandas_udf("n long, digest binary, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            hashes = shingle_hashes(text, shingle)
            bands = band_hashes(hashes).view(np.int64) if len(hashes) else None
            rows.append((len(hashes), xxhash.xxh3_128_digest(hashes.tobytes()), bands))
        return pd.DataFrame(rows, columns=["n", "digest", "bands"])

    return sketch


def _sets(shingle: int):
    @pandas_udf("array<long>")
    def sets(texts: pd.Series) -> pd.Series:
        return pd.Series([shingle_hashes(text, shingle).view(np.int64) for text in texts])

    return sets


def _stars(members: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Candidate pairs ``a``, ``b`` between each bucket's centre and its other texts, and those other texts."""
    centres = members.groupBy("bucket").agg(F.max(F.struct("shared", "node", "n", "label")).alias("centre"))
    others = stage(members.join(centres, "bucket").where("node <> centre.node"), "stars")
    fits = F.least("n", "centre.n") * 100 >= F.greatest("n", "centre.n") * percent
    pairs = others.where(fits & (F.col("label") != F.col("centre.label"))).select(F.col("node").alias("a"), F.col("centre.node").alias("b"))
    return pairs.distinct(), others.drop("centre")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets have enough in common."""
    one = sets.select(F.col("node").alias("a"), F.col("hashes").alias("ours"))
    other = sets.select(F.col("node").alias("b"), F.col("hashes").alias("theirs"))
    common = F.size(F.array_intersect("ours", "theirs")).alias("common")
    counted = pairs.join(one, "a").join(other, "b").select("a", "b", common, (F.size("ours") + F.size("theirs")).alias("both"))
    return counted.where(F.col("common") * 100 >= (F.col("both") - F.col("common")) * percent).select("a", "b")


def group_by_shingles(
    documents: DataFrame, key: str = "doc_id", text_col: str = "text", shingle: int = 5, percent: int = 85
) -> DataFrame:
    """Every document's ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest key that can be reached over links, the document's own
    included; ``kept`` marks the document that has it. Null texts and those without words have no
    shingles and are linked with nothing. Rows that repeat stay. Rows with a null key take the
    component of their text and are kept only if it has no key at all.
    """
    rows = documents.select(F.col(key).alias("id"), F.col(text_col).alias("text"))
    found = rows.select("id", F.xxhash64("text").alias("text_hash"), _sketch(shingle)("text").alias("s"))
    printed = stage(found.select("id", "text_hash", "s.*"), "shingle-sketches")
    worded = printed.where("n > 0")
    distinct = worded.groupBy("digest").agg(
        F.min("id").alias("first"), F.max("n").alias("n"), F.min(F.struct("text_hash", "bands")).alias("s")
    )
    nodes = stage(distinct.select(F.monotonically_increasing_id().alias("node"), "digest", "first", "n", "s.*"), "shingle-sets")

    banded = nodes.select("node", "n", F.explode("bands").alias("bucket"))
    shared = stage(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-buckets")
    met = stage(banded.join(shared, "bucket"), "bucket-members")
    popular = stage(met.groupBy("node").agg(F.sum("size").alias("shared")), "popular-texts")
    members = stage(met.drop("size").join(popular, "node").withColumn("label", F.col("node")), "bucket-members")
    wanted = stage(nodes.join(popular, "node", "left_semi").select("node", "text_hash"), "candidates")
    texts = rows.select(F.xxhash64("text").alias("text_hash"), "text").join(wanted, "text_hash", "left_semi")
    once = texts.groupBy("text_hash").agg(F.min("text").alias("text"))
    sets = stage(once.join(wanted, "text_hash").select("node", _sets(shingle)("text").alias("hashes")), "candidate-sets")

    links = labels = None
    while True:
        pairs, members = _stars(members, percent)
        new = stage(_confirmed(pairs, sets, percent), "confirmed-links")
        if new.isEmpty():
            break
        links = new if links is None else links.union(new)
        labels = connected(links)
        named = members.drop("label").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        open_buckets = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
        members = stage(named.join(open_buckets.select("bucket"), "bucket", "left_semi"), "bucket-members")

    if labels is None:
        named = nodes.select("digest", F.col("first").alias("component_id"))
    else:
        labelled = nodes.select("node", "digest", "first").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
        groups = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
        named = labelled.join(groups, "label").select("digest", "component_id")
    alone = printed.where("n = 0").select("id", "n", F.col("id").alias("component_id"))
    grouped = worded.join(stage(named, "named-sets"), "digest").select("id", "n", "component_id")
    return alone.union(grouped).select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )
