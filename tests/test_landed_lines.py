"""Parsing raw landed offer lines: header binding, quoting, quarantine and ingest."""

import datetime as dt

from offerchef.profiles import MarketProfile
from offerchef.sources import landed_lines

PROFILES = {
    "RS": MarketProfile("RS", "loyalty_card_hash", True, "sr", "s", "{items}{n_extra}", 2, "t1"),
    "GR": MarketProfile("GR", "customer_public_hash", False, "el", "s", "{items}{n_extra}", 2, "t2"),
}
F1 = "RS/PersonalOffers/2024-05-14/offer_allocations_RS_20240514_000.csv"
F2 = "GR/PersonalOffers/2024-05-14/offer_allocations_GR_20240514_000.csv"
T = dt.datetime(2024, 5, 14, 3, tzinfo=dt.timezone.utc)

# Made-up landed lines covering the malformed cases.
LINES = [
    (F1, 1, T, "﻿material_number,promotion_header_id,loyalty_card_hash\r"),
    (F1, 2, T, '"0101",P1,c1\r'),
    (F1, 3, T, '"a,b",P2,c2'),
    (F1, 4, T, ""),
    (F1, 5, T, "\r"),
    (F1, 6, T, "3;4;5"),
    (F1, 7, T, "1,2,3,4"),
    (F1, 8, T, '"open,P3,c3'),
    (F1, 9, T, ',P4,'),
    (F1, 10, T, '"say ""hi""",P5,c5'),
    (F2, 1, T, "promotion_header_id,loyalty_card_hash,material_number"),
    (F2, 2, T, "P1,X,1"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "source_file string, line_no int, loaded_at timestamp, line string")


def test_quarantine_reasons(spark):
    got = sorted((r["line_no"], r["reason"]) for r in landed_lines.quarantine(_lines(spark)).collect())
    assert got == [(6, "too_few_fields"), (7, "too_many_fields"), (8, "bad_quotes")]


def test_ingest_binds_by_name_and_rejects_bad_header(spark):
    rows = landed_lines.ingest_rows(_lines(spark), PROFILES).collect()
    got = sorted((r["promotion_header_id"], r["loyalty_card_hash"], r["material_number"]) for r in rows)
    assert got == [("P1", "c1", "0101"), ("P2", "c2", "a,b"), ("P4", None, None), ("P5", "c5", 'say "hi"')]
    assert all(r["opco"] == "RS" and r["process_date"] == dt.date(2024, 5, 14) for r in rows)
    assert all(r["customer_public_hash"] is None for r in rows)


def test_header_check(spark):
    got = {r["source_file"]: r for r in landed_lines.header_check(_lines(spark), PROFILES).collect()}
    assert got[F1]["header_columns"] == ["material_number", "promotion_header_id", "loyalty_card_hash"]
    assert got[F1]["header_ok"] is True and got[F1]["n_valid"] == 4 and got[F1]["n_rejected"] == 3
    assert got[F2]["header_ok"] is False


def test_fields_split_outside_quotes_only(spark):
    from offerchef.sources.landed_lines import split_fields

    cases = {'P1,"c1,5': ["P1", '"c1,5'], 'a,"b,c",d': ["a", '"b,c"', "d"], "": [""], ",": ["", ""], '"x""y",z': ['"x""y"', "z"]}
    rows = spark.createDataFrame([(k,) for k in [*cases, '"q",' * 20_000]], "line string").select("line", split_fields("line").alias("f"))
    found = {r["line"]: r["f"] for r in rows.collect()}
    assert {k: found[k] for k in cases} == cases and len(found['"q",' * 20_000]) == 20_001
