"""Tables written once to the shared work folder and read back by later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from offerchef.config import fresh_path


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder below the work root and read it back.

    Later steps neither compute it again nor depend on the executors that made it.
    """
    path = fresh_path(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
