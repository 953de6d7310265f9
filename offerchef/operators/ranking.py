"""Distributed numbering of rows in a global order.

A window without ``partitionBy`` would move every row into one task. Here the rows are
range-partitioned by the order, sorted and written once to the shared work folder. A row's
number is then the size of the files before its own plus its position in its file. Since
the numbers come from stored files, a repeated task gives the same ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerchef.sources.staging import stage


def number_rows(df: DataFrame, order: Column | list[Column], rank_col: str, first: int = 1) -> DataFrame:
    """Add ``rank_col`` = ``first``, ``first`` + 1, ... following ``order`` over all rows.

    Rows that tie in ``order`` get neighbouring numbers. An empty DataFrame stays empty.
    """
    keys = list(order) if isinstance(order, (list, tuple)) else [order]
    # As one column, rows can't clash with the names used here.
    staged = stage(df.repartitionByRange(*keys).sortWithinPartitions(*keys).select(F.struct("*").alias("row")), "numbered")
    name = F.col("_metadata.file_name")
    file = F.struct(
        F.regexp_extract(name, r"^part-(\d+)", 1).cast("long"),
        F.regexp_extract(name, r"-c(\d+)", 1).cast("long"),
    )
    files = staged.groupBy(file.alias("_file")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select(
        F.col("_file").alias("_start_file"), F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")
    )
    placed = staged.select("row", file.alias("_file"), F.col("_metadata.row_index").alias("_position"))
    # One row for each file: never more than the shuffle has partitions.
    return placed.join(F.broadcast(starts), F.col("_file") == F.col("_start_file")).select(
        "row.*", (F.col("_start") + F.col("_position") + first).alias(rank_col)
    )
