"""Recipe history laws and streaming restarts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from offerchef.operators.replies import merge_history

T0 = dt.datetime(2024, 5, 1, 5, tzinfo=dt.timezone.utc)
SCHEMA = ("opco string, process_date date, customer_hash string, attempt int, generated_at timestamp, "
          "finish_reason string, recipe string, prompt_tokens int, completion_tokens int")
D = dt.date(2024, 5, 1)
# Made-up reply log rows.
REPLIES = [
    ("RS", D, "c1", 1, T0, None, None, 10, None),
    ("RS", D, "c1", 2, T0 + dt.timedelta(minutes=1), "stop", "r-new", 10, 5),
    ("RS", D, "c1", 1, T0 - dt.timedelta(days=1), "stop", "r-old", 10, 5),
    ("RS", D, None, 1, T0, "stop", "r-null", 10, 5),
    ("RS", D, "c2", 1, T0, "length", "cut", 10, 5),
    ("RS", D, "c3", 1, T0, "stop", "", 10, 5),
    ("GR", D, "c1", 1, T0, "stop", "gr", 10, 5),
    ("GR", D, "c4", 1, T0, "stop", "b", 10, 5),
    ("GR", D, "c4", 1, T0, "stop", "a", 10, 5),
]


def _hist(df):
    return sorted((tuple(r)[:4] for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t))


def test_merge_is_idempotent_and_order_free(spark):
    rows = spark.createDataFrame(REPLIES, SCHEMA)
    p1, p2 = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    one = _hist(merge_history(spark, rows, os.path.join(p1, "h")))
    merge_history(spark, rows.where(F.col("opco") == "GR"), os.path.join(p2, "h"))
    merge_history(spark, rows.where(F.col("opco") == "RS"), os.path.join(p2, "h"))
    two = _hist(merge_history(spark, rows, os.path.join(p2, "h")))
    assert one == two
    assert one == [("GR", D, "c1", "gr"), ("GR", D, "c4", "b"), ("RS", D, None, "r-null"), ("RS", D, "c1", "r-new")]
    assert merge_history(spark, rows, os.path.join(p1, "h")).count() == 4


def test_recipe_cards_split_titles_ingredients_and_steps(spark):
    from offerchef.plans.reports import recipe_cards

    # Made-up replies.
    text = "\r\n  Πίτα \r\nΥλικά:\n- φέτα\t\n*  ulje\n• ulje\n-no blank\n1. Mix\n 12) Bake 2. times \n3.Serve\n- "
    rows = [("RS", D, "c1", 1, T0, "stop", text, 1, 1), ("RS", D, "c2", 1, T0, "stop", " \n\t", 1, 1),
            ("RS", D, "c3", 1, T0, "length", "cut", 1, 1)]
    found = {r["customer_hash"]: tuple(r)[3:] for r in recipe_cards(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {"c1": ("Πίτα", ["φέτα", "ulje", "ulje"], ["Mix", "Bake 2. times"]), "c2": (None, [], [])}
