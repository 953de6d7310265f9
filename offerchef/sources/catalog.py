"""Sinks and the table catalog: snapshot writes, partition writes, named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RECIPE_TABLE_DDL = "`customer_hash` STRING, `recipe` STRING, `timestamp` TIMESTAMP"


class TableLocationError(RuntimeError):
    """A table name is already bound to another location."""


def quote_identifier(name: str) -> str:
    parts = name.split(".")
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def write_snapshot(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Replace everything at ``path`` with ``df`` (unpartitioned, full overwrite)."""
    df.write.format(fmt).mode("overwrite").save(path)


def write_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Replace only the partitions present in ``df``; other partitions are kept.

    Each partition's rows are brought together first, in as many files as their size asks for.
    """
    (
        df.hint("rebalance", *map(F.col, partition_cols)).write.format(fmt)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .save(path)
    )


def _normalise(location: str) -> str:
    loc = location.rstrip("/")
    if loc.startswith("file://"):
        loc = loc[len("file://"):]
    elif loc.startswith("file:"):
        loc = loc[len("file:"):]
    return loc


def table_location(spark: SparkSession, name: str) -> str | None:
    """The storage location of a catalog table, or None when the name is unknown."""
    if not spark.catalog.tableExists(name):
        return None
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {quote_identifier(name)}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    return None


def require_location(spark: SparkSession, name: str, path: str) -> bool:
    """True if the table exists at ``path``, False if the name is free; raises if it points elsewhere."""
    existing = table_location(spark, name)
    if existing is not None and _normalise(existing) != _normalise(path):
        raise TableLocationError(f"table {name} points at {existing}, not {path}")
    return existing is not None


def register_table(spark: SparkSession, name: str, path: str, fmt: str = "parquet",
                   columns_ddl: str = RECIPE_TABLE_DDL) -> bool:
    """Create an external table over ``path`` if the name is free; True when created.

    An existing table at the same location is refreshed so reads see the newest
    files; an existing table elsewhere raises :class:`TableLocationError`.
    """
    if require_location(spark, name, path):
        spark.catalog.refreshTable(name)
        return False
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_identifier(name)} ({columns_ddl}) "
        f"USING {fmt} LOCATION '{path.replace(chr(39), chr(92) + chr(39))}'"
    )
    spark.catalog.refreshTable(name)
    return True


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Every row of a catalog table, after a refresh so rewritten files are seen."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def bind_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views for later SQL."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


def sql_over_views(spark: SparkSession, tables: Mapping[str, DataFrame], sql: str,
                   args: Mapping[str, object] | None = None) -> DataFrame:
    """Bind the tables as views and run SQL with named parameters bound, never pasted."""
    bind_views(spark, tables)
    return spark.sql(sql, args=dict(args or {}))
