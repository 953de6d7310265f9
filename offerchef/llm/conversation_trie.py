"""Prefix trie of conversations: which openings are shared, and what sharing them saves.

A node stands for a distinct sequence of first turns; the conversations that start with it are
its members. A conversation is written as its path, the digests of its turns one after another, so
that paths in byte order are in the order of the trie.

Paths are dealt to shards by ranges. The ends of the ranges, the splitters, are cut to the turns
that tell them from the path before, and their trie, the skeleton, is sent to every executor. Only
its nodes can have members in several shards. Each sorted shard finishes all other nodes in one
pass that holds the nodes of a single path. For skeleton nodes it returns partial sums, which are
then added up. Conversations with equal paths are counted together before, in blocks of their ids,
so neither a common opening nor a common conversation fills a task.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerchef.sources.staging import stage

#: Bytes of a turn's digest.
WIDTH = 16
#: Ids of conversations with equal paths that are joined into one text at a time.
ID_BLOCK = 1024
#: Sampled paths for each splitter.
SAMPLE = 64
NO_IDS = hashlib.sha256().hexdigest()
PART_SCHEMA = (
    "node binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, ends_sha256 string, size long"
)
OUT_ROWS = 10_000


class Node:
    """A node of the path that a shard is reading. ``skeleton`` holds its children there, if it is part of it."""

    __slots__ = ("digest", "size", "skeleton", "least", "n_convs", "n_children", "n_leaves", "saved", "ends", "waiting")

    def __init__(self, digest: bytes, size: int, skeleton: dict | None):
        self.digest, self.size, self.skeleton = digest, size, skeleton
        self.least = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = None
        #: Finished children, until the node's smallest member is known.
        self.waiting = []


def _close(open_nodes: list[Node]) -> Iterator[tuple]:
    """Finish the deepest open node and hand its sums to the one above."""
    node = open_nodes.pop()
    depth, above = len(open_nodes), open_nodes[-1] if open_nodes else None
    if above:
        above.n_convs += node.n_convs
        above.least = node.least if above.least is None else min(above.least, node.least)
    ends = node.ends and node.ends.hexdigest()
    if node.skeleton is not None:
        path = b"".join(x.digest for x in open_nodes) + node.digest
        yield path, path[:-WIDTH], node.least, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, ends, node.size
        return
    node.n_leaves = node.n_leaves or 1
    node.saved += (node.n_convs - 1) * node.size
    above.n_children += 1
    above.n_leaves += node.n_leaves
    above.saved += node.saved
    for row in node.waiting:
        yield None, None, *row[:2], node.least, *row[2:], None
    row = node.least, depth, node.n_convs, node.n_children, node.n_leaves, node.saved, ends or NO_IDS
    if above.skeleton is None:
        above.waiting.append(row)
    else:
        yield None, b"".join(x.digest for x in open_nodes), *row[:2], None, *row[2:], None


def read_shard(paths: Iterator[tuple[bytes, list[int], int, int, str]], skeleton: dict) -> Iterator[tuple]:
    """Nodes of one shard, as rows of :data:`PART_SCHEMA`.

    ``paths`` come in order, each with its turns' sizes, smallest conversation, number of
    conversations and their ids; a path may come in several blocks of ascending ids.
    """
    open_nodes: list[Node] = []
    for path, sizes, least, n_convs, ids in paths:
        if not open_nodes:
            open_nodes.append(Node(b"", 0, skeleton))
        turns = [path[at : at + WIDTH] for at in range(0, len(path), WIDTH)]
        same = 0
        while same < len(turns) and same + 1 < len(open_nodes) and open_nodes[same + 1].digest == turns[same]:
            same += 1
        while len(open_nodes) > same + 1:
            yield from _close(open_nodes)
        for digest, size in zip(turns[same:], sizes[same:]):
            inside = open_nodes[-1].skeleton
            open_nodes.append(Node(digest, size, None if inside is None else inside.get(digest)))
        last = open_nodes[-1]
        last.n_convs += n_convs
        last.least = least if last.least is None else min(last.least, least)
        if last.ends is None:
            last.ends = hashlib.sha256(ids.encode())
        else:
            last.ends.update(b"," + ids.encode())
    while open_nodes:
        yield from _close(open_nodes)


def _shards(skeleton):
    schema = pa.schema([
        (name, {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}[kind])
        for name, kind in (column.split() for column in PART_SCHEMA.split(", "))
    ])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        rows = []
        for row in read_shard(paths, skeleton.value):
            rows.append(row)
            if len(rows) >= OUT_ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return run


def shortest_splitter(before: bytes, path: bytes) -> bytes:
    """The first turns of ``path`` that still come after ``before``, the path sampled before it."""
    end = WIDTH
    while before[:end] == path[:end]:
        end += WIDTH
    return path[:end]


def splitter_trie(splitters: list[bytes]) -> dict:
    """Nested children by digest; the root is always part of it."""
    root: dict = {}
    for splitter in splitters:
        node = root
        for at in range(0, len(splitter), WIDTH):
            node = node.setdefault(splitter[at : at + WIDTH], {})
    return root


def _splitters(paths: DataFrame, shard_turns: int) -> list[bytes]:
    """Ends of ranges with about ``shard_turns`` turns each, from a sample of bounded size."""
    rows, turns = paths.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.size("sizes")), F.lit(0))).first()
    shards = -(-(rows + turns) // shard_turns)
    if shards < 2:
        return []
    share = int(min(1.0, SAMPLE * shards / rows) * 2**20)
    sample = paths.where(F.pmod(F.xxhash64("path"), F.lit(2**20)) < share).select("path").distinct()
    in_order = Window.orderBy("path")
    numbered = sample.select("path", F.lag("path").over(in_order).alias("before"), F.row_number().over(in_order).alias("at"))
    ends = numbered.where((F.col("at") % SAMPLE == 0) & F.col("before").isNotNull()).orderBy("at").collect()
    return [shortest_splitter(bytes(row["before"]), bytes(row["path"])) for row in ends]


def _add_up(parts: DataFrame) -> DataFrame:
    """Skeleton nodes from the partial sums of all shards."""
    summed = stage(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"), F.max("ends_sha256").alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
    ), "skeleton-sums")
    inner = summed.where("depth > 0").groupBy(_above(F.col("node")).alias("node")).agg(F.count(F.lit(1)).alias("inner"))
    nodes = stage(summed.join(inner, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("inner", F.lit(0))), "skeleton")
    # What a node and its finished descendants bring, for the node itself and all above it.
    above = F.transform(F.sequence(F.lit(0), F.col("depth")), lambda d: F.substring(F.col("node"), F.lit(1), (d * WIDTH).cast("int")))
    subtrees = nodes.select(
        F.explode(above).alias("node"),
        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
        (F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    ).groupBy("node").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    return stage(nodes.drop("n_leaves", "saved_tokens").join(subtrees, "node"), "skeleton")


def _above(node: Column) -> Column:
    return F.substring(node, F.lit(1), (F.length(node) - WIDTH).cast("int"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = 500_000) -> DataFrame:
    """One row for each node of the trie over ``turns`` (conv_id, turn, role, text).

    A conversation's turns are ordered by ``turn``, null first, rows that tie by a digest of role
    and text; null roles and texts count as empty. ``conversations`` may name further ids, which
    are members of the root even without turns. Rows without a conv_id are left out, and without
    conversations there is no node, not even a root.

    Returns ``conv_id`` (the node's smallest member), ``depth`` (its number of turns),
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (summed over its subtree: each node's members but one, times the UTF-8 bytes
    of its last text) and ``ends_sha256`` (of the ids of conversations that end here, ascending,
    joined by commas). One row has to hold the digests of a conversation, 24 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    step = F.struct("turn", digest.alias("digest"), F.octet_length(text).alias("size"))
    steps = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    each = steps.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("step")).alias("steps"))
    pathed = each.select("conv_id", F.unhex(F.array_join("steps.digest", "")).alias("path"), F.col("steps.size").alias("sizes"))
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string"))
    paths = stage(pathed.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.first("sizes").alias("sizes"), F.min("conv_id").alias("least"), F.count(F.lit(1)).alias("n_convs"), F.array_join(ids, ",").alias("ids")
    ), "conversation-paths")

    splitters = _splitters(paths, shard_turns)
    context = turns.sparkSession.sparkContext
    ends, skeleton = context.broadcast(splitters), context.broadcast(splitter_trie(splitters))

    @pandas_udf("int")
    def shard(path: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(ends.value, bytes(p)) for p in path], dtype="int32")

    sharded = paths.repartitionById(len(splitters) + 1, shard("path")).sortWithinPartitions("path", "block")
    parts = stage(sharded.select("path", "sizes", "least", "n_convs", "ids").mapInArrow(_shards(skeleton), PART_SCHEMA), "trie-parts")

    known = _add_up(parts.where("node is not null"))
    # The skeleton has at most as many nodes as the splitters have turns.
    parents = F.broadcast(known.select(F.col("node").alias("parent"), F.col("conv_id").alias("known_parent")))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    finished = parts.where("node is null").join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "known_parent"))
    inner = known.withColumn("parent", F.when(F.col("depth") > 0, _above(F.col("node")))).join(parents, "parent", "left").select(
        "*", F.col("known_parent").alias("parent_conv_id"), F.coalesce("ends", F.lit(NO_IDS)).alias("ends_sha256")
    )
    return finished.select(columns).union(inner.select(columns))
