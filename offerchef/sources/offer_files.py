"""Reading a market's daily offer files (CSV with a header row) by path.

Files live under ``{root}/{opco}/PersonalOffers/{yyyy-MM-dd}/`` and are named
``offer_allocations_{opco}_{yyyyMMdd}.csv``, optionally with ``_{chunk}`` before
the extension. One scan reads all chunks as text lines; columns then bind by each file's
own header, so files of one day may order their columns differently.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerchef.operators.joins import join_small_side
from offerchef.profiles import MarketProfile
from offerchef.sources.landed_lines import MissingOfferFileError, day_file_pattern, scan_landed_offers
from offerchef.sources.staging import stage


def parse_day(day: dt.date | str) -> dt.date:
    if isinstance(day, dt.date):
        return day
    try:
        return dt.date.fromisoformat(day)
    except ValueError:
        raise ValueError(f"not a date (yyyy-MM-dd): {day!r}") from None


def offer_day_folder(root: str, opco: str, day: dt.date | str) -> str:
    d = parse_day(day)
    return f"{root.rstrip('/')}/{opco}/PersonalOffers/{d.strftime('%Y-%m-%d')}"


def offer_file_lines(spark: SparkSession, root: str, opco: str, day: dt.date | str) -> DataFrame:
    """Every line of the day's offer files: source_file, loaded_at, line_no, line.

    ``loaded_at`` is when the file was last changed. A file's header has ``line_no`` 1 and
    every other line 2: large files are read in parts, which don't know their line numbers.
    """
    d = parse_day(day)
    folder = offer_day_folder(root, opco, d)
    try:
        text = spark.read.option("lineSep", "\n").option("pathGlobFilter", "*.csv").text(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise MissingOfferFileError(f"no offer file for {opco} on {d} under {root}") from None
    # Stored once, so that positions stay the same for the headers and the lines.
    lines = stage(
        text.select(
            F.col("_metadata.file_path").alias("source_file"),
            F.col("_metadata.file_modification_time").alias("loaded_at"),
            (F.col("_metadata.file_block_start") == 0).alias("_first_part"),
            F.monotonically_increasing_id().alias("_position"),
            F.col("value").alias("line"),
        ).where(F.col("source_file").rlike(day_file_pattern(opco, d))),
        f"offer-lines-{opco}",
    )
    first = lines.where("_first_part").groupBy("source_file").agg(F.min("_position").alias("_header"))
    line_no = F.when(F.col("_position") == F.col("_header"), 1).otherwise(2)
    return join_small_side(lines, first, "source_file").select("source_file", "loaded_at", line_no.alias("line_no"), "line")


def scan_offers(spark: SparkSession, root: str, profile: MarketProfile, day: dt.date | str) -> DataFrame:
    """Offers of one market and day: promotion_header_id, customer_hash, material_number."""
    return scan_landed_offers(offer_file_lines(spark, root, profile.opco, day), profile, parse_day(day))
