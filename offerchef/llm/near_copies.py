"""Near copies by SimHash.

Every text gets a 64-bit fingerprint from its word shingles. Texts whose fingerprints differ
in few bits are linked, and everything reachable over links forms one component.

Fingerprints within the radius are found with BK-trees, whose children are keyed by their
distance to the parent; a search follows only edges within the radius. One tree over all
fingerprints would have to be sent to every executor and would grow with the corpus. So the
fingerprints are cut into blocks of bits: two that differ in at most ``radius`` bits agree in
all but ``radius`` blocks. Each choice of agreeing blocks names a shard with a tree of its own,
in which its own members are searched; no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerchef.operators.components import connected
from offerchef.sources.staging import stage

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
HASH_SEED = 42
#: For each byte value: its eight bits, each in a byte of its own, so that sums count bits.
SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8).reshape(-1, 1), axis=1).view(np.uint64).ravel()
#: Rows of whole shards that one forest of trees holds at a time.
FOREST_ROWS = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of a text: a bit is 1 if it is set in over half of its shingles' hashes.

    A-Z are lower-cased; words are runs between ASCII white space. A text with fewer words
    than a shingle is one shingle; without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    count = max(1, len(words) - shingle + 1)
    pieces = map(slice, starts[:count].tolist(), (ends[-count:] - 1).tolist())
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(joined.__getitem__, pieces), repeat(HASH_SEED)), dtype=">u8", count=count
    )
    spread = SPREAD[hashes.view(np.uint8).reshape(count, 8)]
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 255):  # a byte counts to 255
        ones += spread[at : at + 255].sum(axis=0, dtype=np.uint64).view(np.uint8)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def _children(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, where each is first met, and for every row its key's place."""
    return np.unique(keys, return_index=True, return_inverse=True)


def grow_trees(shards: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A BK-tree for each shard: the root of every row, and the edges as sorted keys and children.

    An edge's key is its parent's row times 65 plus the distance of the child. All rows go
    down together, one level at a time; the first to reach a free edge becomes its child.
    """
    _, first, place = _children(shards)
    roots = first[place]
    waiting = np.setdiff1d(np.arange(len(prints)), first)
    at, edges, nodes = roots[waiting], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    while len(waiting):
        key = at * 65 + np.bitwise_count(prints[waiting] ^ prints[at])
        edge, first, place = _children(key)
        edges.append(edge)
        nodes.append(waiting[first])
        at = waiting[first][place]
        left = at != waiting
        waiting, at = waiting[left], at[left]
    edge, node = np.concatenate(edges), np.concatenate(nodes)
    order = np.argsort(edge)
    return roots, edge[order], node[order]


def search_trees(
    queries: np.ndarray, prints: np.ndarray, roots: np.ndarray, edges: np.ndarray, nodes: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query's row and another row of its shard within ``radius`` bits."""
    ask, at, found = queries, roots[queries], []
    if not len(edges):  # every tree is a lone root
        return ask[:0], ask[:0]
    while len(ask):
        apart = np.bitwise_count(prints[ask] ^ prints[at]).astype(np.int64)
        near = (apart <= radius) & (ask != at)
        found.append((ask[near], at[near]))
        steps = []
        for by in range(-radius, radius + 1):
            key = at * 65 + apart + by
            place = np.minimum(np.searchsorted(edges, key), len(edges) - 1)
            there = (apart + by >= 0) & (apart + by <= 64) & (edges[place] == key)
            steps.append((ask[there], nodes[place[there]]))
        ask, at = (np.concatenate(x) for x in zip(*steps))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (ask, at)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``labels`` (row of each row's representative) after joining the groups of ``a`` and ``b``."""
    while True:
        one, other = labels[a], labels[b]
        if (one == other).all():
            return labels
        np.minimum.at(labels, np.maximum(one, other), np.minimum(one, other))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _links(radius: int):
    """For each shard, links that join what is within the radius: one for each member at most."""

    def of(shards: np.ndarray, prints: np.ndarray) -> pd.DataFrame:
        trees = grow_trees(shards, prints)
        labels = np.arange(len(prints))
        for some in np.array_split(labels.copy(), len(prints) // 10_000 + 1):
            labels = join_labels(labels, *search_trees(some, prints, *trees, radius))
        linked = labels != np.arange(len(prints))
        return pd.DataFrame({"a": prints[linked].view(np.int64), "b": prints[labels[linked]].view(np.int64)})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest, held = [], 0
        for batch in batches:
            rest.append(batch)
            held += len(batch)
            if held >= FOREST_ROWS:
                rows = pd.concat(rest)
                last = (rows["choice"] == rows["choice"].iloc[-1]) & (rows["bits"] == rows["bits"].iloc[-1])
                yield of(_shard_numbers(rows[~last]), rows.loc[~last, "print"].to_numpy().view(np.uint64))
                rest, held = [rows[last]], int(last.sum())
        if held:
            rows = pd.concat(rest)
            yield of(_shard_numbers(rows), rows["print"].to_numpy().view(np.uint64))

    return run


def _shard_numbers(rows: pd.DataFrame) -> np.ndarray:
    """Rows are sorted by shard: a new number wherever the shard changes."""
    keys = rows[["choice", "bits"]].to_numpy()
    return np.cumsum(np.concatenate(([0], (keys[1:] != keys[:-1]).any(axis=1)))) if len(keys) else np.zeros(0, np.int64)


def link_fingerprints(prints: DataFrame, radius: int, blocks: int = 4) -> DataFrame:
    """Links ``a``, ``b`` over distinct fingerprints (column ``print``) that join all within ``radius`` bits."""
    width = 64 // blocks
    masks = [
        sum((2**width - 1) << (width * block) for block in chosen) for chosen in combinations(range(blocks), blocks - radius)
    ]
    signed = [mask - 2**64 if mask >= 2**63 else mask for mask in masks]
    shards = F.array(*[F.struct(F.lit(i).alias("choice"), F.col("print").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    return (
        prints.select("print", F.inline(shards))
        .repartition("choice", "bits")
        .sortWithinPartitions("choice", "bits", "print")
        .mapInPandas(_links(radius), "a long, b long")
        .distinct()
    )


def group_near_copies(
    documents: DataFrame, key: str = "doc_id", text_col: str = "text", shingle: int = 3, radius: int = 2
) -> DataFrame:
    """Every document's ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest key that can be reached over links of at most
    ``radius`` differing bits, the document's own included. Null and empty texts have
    fingerprint 0 and are linked like any other. Rows that repeat stay; a row with a null key
    keeps the component of its text.
    """

    @pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle) for text in texts], dtype="int64")

    printed = stage(documents.select(key, simhash(text_col).alias("print")), "fingerprints")
    firsts = stage(printed.groupBy("print").agg(F.min(key).alias("first")), "distinct-fingerprints")
    labels = connected(link_fingerprints(firsts.select("print"), radius))
    joined = firsts.join(labels, F.col("print") == F.col("node"), "left").withColumn("label", F.coalesce("label", "print"))
    groups = stage(joined.groupBy("label").agg(F.min("first").alias("component_id")), "components")
    named = stage(joined.select("print", "label").join(groups, "label").select("print", "component_id"), "named-fingerprints")
    return printed.join(named, "print").select(
        key, F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )
