"""Parsing newly landed offer files stored as raw lines.

Each row of the landed-lines table is one physical line of a CSV file:
``source_file``, ``line_no`` (1-based), ``loaded_at`` and the ``line`` text.
Market and day come from the path ``{opco}/PersonalOffers/{yyyy-MM-dd}/...``.

Rules:

* line 1 is the header: a leading byte-order mark and a final carriage return are
  dropped and the names are split on commas;
* other lines lose one final carriage return; empty lines are skipped;
* fields are split on commas outside double quotes; a quoted field loses its
  quotes and ``""`` inside it means one quote;
* a line is valid when no quote is left open and its field count equals the
  header's; otherwise it is quarantined with the reason;
* fields bind by header name; empty fields become NULL; nothing is trimmed.

All of it is native Spark expressions. Headers are one row per delivered file and
are attached with a join that broadcasts them if they are small, so a very large file is never
gathered into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerchef.operators.joins import join_small_side
from offerchef.profiles import MarketProfile, customer_columns

PATH_PATTERN = r"(?:^|/)([^/]+)/PersonalOffers/([0-9]{4}-[0-9]{2}-[0-9]{2})/offer_allocations_[^/]*\.csv$"
BOM = "﻿"


def path_market(source_file: Column) -> Column:
    return F.regexp_extract(source_file, PATH_PATTERN, 1)


def path_day(source_file: Column) -> Column:
    return F.to_date(F.regexp_extract(source_file, PATH_PATTERN, 2))


def _drop_final_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r\z", "")


def headers(lines: DataFrame) -> DataFrame:
    """One row per delivered file: its header names in file order."""
    text = _drop_final_cr(F.regexp_replace(F.col("line"), "^" + BOM, ""))
    return lines.where(F.col("line_no") == 1).select(
        "source_file",
        "loaded_at",
        F.split(text, ",", -1).alias("header_columns"),
    )


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.replace(F.substring(field, 2, F.greatest(F.length(field) - 2, F.lit(0))), F.lit('""'), F.lit('"'))
    value = F.when(quoted, inner).otherwise(field)
    return F.when(value == "", F.lit(None)).otherwise(value)


def split_fields(text: Column | str) -> Column:
    """Fields of a CSV line, split on commas outside double quotes, quotes kept.

    Between quotes, every second piece is outside. Commas there become line ends, which a
    single line can't hold, and those separate the fields. An open quote lasts to the end.
    """
    pieces = F.transform(
        F.split(text, '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.translate(piece, ",", "\n")).otherwise(piece),
    )
    return F.split(F.array_join(pieces, '"'), "\n", -1)


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Data lines (line_no > 1, not empty) with their fields, header and validity.

    Columns: source_file, line_no, loaded_at, line, opco, process_date,
    header_columns, fields, reason (NULL for valid lines).
    """
    data = lines.where(F.col("line_no") > 1).withColumn("_text", _drop_final_cr(F.col("line")))
    data = data.where(F.col("_text") != "")
    with_header = join_small_side(data, headers(lines), ["source_file", "loaded_at"], "inner")
    n_quotes = F.length("_text") - F.length(F.replace(F.col("_text"), F.lit('"'), F.lit("")))
    fields = split_fields(F.col("_text"))
    n_fields = F.size(fields)
    n_header = F.size("header_columns")
    reason = (
        F.when(n_quotes % 2 == 1, F.lit("bad_quotes"))
        .when(n_fields < n_header, F.lit("too_few_fields"))
        .when(n_fields > n_header, F.lit("too_many_fields"))
    )
    return with_header.select(
        "source_file",
        "line_no",
        "loaded_at",
        "line",
        path_market(F.col("source_file")).alias("opco"),
        path_day(F.col("source_file")).alias("process_date"),
        "header_columns",
        fields.alias("fields"),
        reason.alias("reason"),
    )


def field_by_name(name: str) -> Column:
    """The unquoted value of the field whose header is ``name`` (NULL when absent)."""
    pos = F.array_position(F.col("header_columns"), F.lit(name))
    return F.when(pos > 0, _unquote(F.try_element_at(F.col("fields"), pos.cast("int"))))


def has_required_columns(profiles: dict[str, MarketProfile]) -> Column:
    """The header names the columns that an offer of its market needs; others don't matter."""
    found = F.lit(False)
    for p in profiles.values():
        needed = [F.array_contains("header_columns", c) for c in ("promotion_header_id", p.customer_column, "material_number")]
        found = found | ((F.col("opco") == p.opco) & needed[0] & needed[1] & needed[2])
    return found


def header_ok(profiles: dict[str, MarketProfile]) -> Column:
    """The header names the required columns of its market and not another market's key."""
    cols = customer_columns(profiles)
    expr = None
    for p in sorted(profiles.values(), key=lambda p: p.opco):
        ok = (
            F.array_contains("header_columns", "promotion_header_id")
            & F.array_contains("header_columns", "material_number")
            & F.array_contains("header_columns", p.customer_column)
        )
        for other in cols:
            if other != p.customer_column:
                ok = ok & ~F.array_contains("header_columns", other)
        cond = F.col("opco") == F.lit(p.opco)
        expr = F.when(cond, ok) if expr is None else expr.when(cond, ok)
    return F.coalesce(expr, F.lit(False)) if expr is not None else F.lit(False)


def latest_lines(lines: DataFrame) -> DataFrame:
    """Lines of the latest delivery of each file."""
    latest = lines.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"))
    return join_small_side(lines, latest, ["source_file", "loaded_at"], "left_semi")


def quarantine(lines: DataFrame) -> DataFrame:
    """Malformed data lines with the reason: source_file, line_no, reason, line."""
    return parsed_lines(lines).where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason", "line")


def unloaded_lines(lines: DataFrame, profiles: dict[str, MarketProfile]) -> DataFrame:
    """All data lines that :func:`ingest_rows` leaves out: malformed ones and those of files with an unusable header."""
    reason = F.coalesce("reason", F.when(~has_required_columns(profiles), "missing_column"))
    return (
        parsed_lines(lines).withColumn("reason", reason).where(F.col("reason").isNotNull())
        .select("source_file", "loaded_at", "line_no", "reason", "line")
    )


def ingest_rows(lines: DataFrame, profiles: dict[str, MarketProfile],
                column_order: list[str] | None = None) -> DataFrame:
    """Valid data lines of files with a usable header, as offer rows.

    Columns: opco, process_date, source_file, loaded_at, promotion_header_id, one
    column per market customer key (the other markets' are NULL), material_number.
    ``column_order`` (for example the target table's columns) fixes the column order.
    """
    parsed = parsed_lines(lines).where(F.col("reason").isNull()).where(has_required_columns(profiles))
    key_cols = []
    for c in customer_columns(profiles):
        owner = [p.opco for p in profiles.values() if p.customer_column == c]
        key_cols.append(F.when(F.col("opco").isin(owner), field_by_name(c)).alias(c))
    out = parsed.select(
        "opco",
        "process_date",
        "source_file",
        "loaded_at",
        field_by_name("promotion_header_id").alias("promotion_header_id"),
        *key_cols,
        field_by_name("material_number").alias("material_number"),
    )
    if column_order:
        out = out.select(*[c for c in column_order if c in out.columns])
    return out


def header_check(lines: DataFrame, profiles: dict[str, MarketProfile]) -> DataFrame:
    """Per file: market, day, header names, whether the header is usable, valid and rejected lines.

    A file delivered more than once is judged on its latest delivery.
    """
    current = latest_lines(lines)
    counts = parsed_lines(current).groupBy("source_file").agg(
        F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid"),
        F.count(F.when(F.col("reason").isNotNull(), 1)).alias("n_rejected"),
    )
    head = headers(current).select(
        "source_file",
        path_market(F.col("source_file")).alias("opco"),
        path_day(F.col("source_file")).alias("process_date"),
        "header_columns",
    )
    return (
        head.withColumn("header_ok", header_ok(profiles))
        .join(counts, "source_file", "left")
        .select(
            "source_file",
            "opco",
            "process_date",
            "header_columns",
            "header_ok",
            F.coalesce("n_valid", F.lit(0)).cast("long").alias("n_valid"),
            F.coalesce("n_rejected", F.lit(0)).cast("long").alias("n_rejected"),
        )
    )


def day_file_pattern(opco: str, day: dt.date) -> str:
    """Regex for the source files of one market and day, built from both date formats."""
    return (
        rf"(?:^|/){opco}/PersonalOffers/{day.strftime('%Y-%m-%d')}/"
        rf"offer_allocations_{opco}_{day.strftime('%Y%m%d')}(?:_[0-9]+)?\.csv$"
    )


class OfferFileError(RuntimeError):
    """The day's offer files are missing or unusable."""


class MissingOfferFileError(OfferFileError):
    """The day has no offer file."""


def scan_landed_offers(lines: DataFrame, profile: MarketProfile, day: dt.date) -> DataFrame:
    """One market's landed files of one day read by header names, every non-empty line a row.

    Missing fields are NULL and extra ones ignored; values are unchanged text. Raises
    when no file exists for the day or a header lacks the customer column.
    """
    day_lines = latest_lines(lines.where(F.col("source_file").rlike(day_file_pattern(profile.opco, day))))
    if day_lines.isEmpty():
        raise MissingOfferFileError(f"no offer file for {profile.opco} on {day}")
    bad = headers(day_lines).where(~F.array_contains("header_columns", profile.customer_column)).first()
    if bad:
        raise OfferFileError(f"{bad['source_file']}: header has no {profile.customer_column!r} column")
    parsed = parsed_lines(day_lines)
    return parsed.select(
        field_by_name("promotion_header_id").alias("promotion_header_id"),
        field_by_name(profile.customer_column).alias("customer_hash"),
        field_by_name("material_number").alias("material_number"),
    )
