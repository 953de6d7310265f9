"""Reproducible global shuffle of a table into shards.

Rows are numbered over the whole table, and a keyed permutation of those numbers gives each
row its place. The permutation is a Feistel network over the next power of four; a number
that leaves the table's range is permuted again until it falls inside (cycle walking). So the
place of any row, and the row at any place, can be computed without a stored index.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerchef.operators.ranking import number_rows

ROUNDS = 6


def _mixed(half: np.ndarray, key: int) -> np.ndarray:
    """A well spread 64-bit function of a half and the round's key."""
    x = half + np.uint64(key)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def _feistel(x: np.ndarray, bits: int, keys: list[int]) -> np.ndarray:
    mask = np.uint64((1 << bits) - 1)
    left, right = x >> np.uint64(bits), x & mask
    for key in keys:
        left, right = right, left ^ (_mixed(right, key) & mask)
    return (right << np.uint64(bits)) | left


def permute(numbers: np.ndarray, size: int, seed: int, inverse: bool = False) -> np.ndarray:
    """Each number in 0..``size``-1 mapped one to one to a place in the same range.

    ``inverse`` maps places back to numbers: a Feistel network run with its keys reversed
    undoes itself.
    """
    bits = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    keys = [(seed * 0x9E3779B97F4A7C15 + i * 0xD1342543DE82EF95) % 2**64 for i in range(1, ROUNDS + 1)]
    keys = keys[::-1] if inverse else keys
    places = _feistel(np.asarray(numbers).astype(np.uint64), bits, keys)
    while (outside := places >= np.uint64(size)).any():
        places[outside] = _feistel(places[outside], bits, keys)
    return places.astype(np.int64)


def row_at(shard: int, slot: int, rows: int, shards: int, seed: int) -> int:
    """The global number of the row that stands in ``slot`` of ``shard``."""
    return int(permute(np.array([slot * shards + shard]), rows, seed, inverse=True)[0])


def shard_rows(df: DataFrame, order: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, all from 0, to every row.

    Shards differ by one row at most and their slots have no gaps. ``order`` names the
    columns that fix the global order (null first); rows that tie in all of them get
    neighbouring numbers. The same rows, shards and seed give the same result. An empty
    table stays empty. Columns already named like a result column are replaced.
    """
    kept = df.drop("row_number", "shard", "slot")
    numbered = number_rows(kept, [F.col(c).asc_nulls_first() for c in order], "row_number", first=0)
    size = numbered.count()

    @pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, seed))

    placed = numbered.select(F.struct("*").alias("row"), place("row_number").alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias("shard"), F.floor(F.col("place") / F.lit(shards)).alias("slot"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write rows of :func:`shard_rows` to one folder for each shard, files in slot order."""
    (
        sharded.repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(folder)
    )
