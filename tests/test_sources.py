"""Offer file scans, snapshot writes and the table catalog."""

import datetime as dt
import hashlib
import os

import pytest

from offerchef.profiles import MarketProfile
from offerchef.sources import catalog, offer_files
from offerchef.sources.landed_lines import OfferFileError

RS = MarketProfile("RS", "loyalty_card_hash", True, "sr-Latn", "s", "{items} {n_extra}", 2, "t_rs")


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_scan_offers_binds_by_header_names_across_chunks(spark, tmp_path):
    root = str(tmp_path)
    folder = f"{root}/RS/PersonalOffers/2024-05-14"
    # Made-up offer files: two chunks with different column orders, a BOM and CRLF endings.
    _write(f"{folder}/offer_allocations_RS_20240514_000.csv",
           "﻿material_number,promotion_header_id,loyalty_card_hash\r\n\"0101\",P1,c1\r\n\r\n102,P2,c2\r\n")
    _write(f"{folder}/offer_allocations_RS_20240514_001.csv",
           "loyalty_card_hash,promotion_header_id,material_number,channel\nc3,P3,103,APP\n")
    _write(f"{folder}/offer_allocations_RS_20240513.csv", "x\n1\n")  # another day, ignored
    rows = sorted(tuple(r) for r in offer_files.scan_offers(spark, root, RS, "2024-05-14").collect())
    assert rows == [("P1", "c1", "0101"), ("P2", "c2", "102"), ("P3", "c3", "103")]


def test_scan_offers_errors(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(ValueError):
        offer_files.scan_offers(spark, root, RS, "14.05.2024")
    with pytest.raises(OfferFileError):
        offer_files.scan_offers(spark, root, RS, dt.date(2024, 5, 14))
    _write(f"{root}/RS/PersonalOffers/2024-05-14/offer_allocations_RS_20240514.csv",
           "promotion_header_id,customer_public_hash,material_number\nP1,C1,1\n")
    with pytest.raises(OfferFileError):
        offer_files.scan_offers(spark, root, RS, dt.date(2024, 5, 14)).collect()


def test_overwrite_then_register_and_read_back(spark, tmp_path):
    loc = str(tmp_path / "recipes")
    a = spark.createDataFrame([("c1", "A", dt.datetime(2024, 5, 14))], "customer_hash string, recipe string, timestamp timestamp")
    b = spark.createDataFrame([("c2", "B", dt.datetime(2024, 5, 14))], "customer_hash string, recipe string, timestamp timestamp")
    catalog.write_snapshot(a, loc)
    assert catalog.register_table(spark, "snap_test", loc) is True
    catalog.write_snapshot(b, loc)
    assert catalog.register_table(spark, "snap_test", loc) is False
    assert [tuple(r)[:2] for r in catalog.read_table(spark, "snap_test").collect()] == [("c2", "B")]
    with pytest.raises(catalog.TableLocationError):
        catalog.register_table(spark, "snap_test", str(tmp_path / "elsewhere"))


def test_sql_over_views_binds_values(spark):
    df = spark.createDataFrame([("c'1; DROP",), ("c2",)], "customer_hash string")
    out = catalog.sql_over_views(spark, {"offers_v": df}, "SELECT * FROM offers_v WHERE customer_hash = :c",
                                 {"c": "c'1; DROP"})
    assert [r[0] for r in out.collect()] == ["c'1; DROP"]
