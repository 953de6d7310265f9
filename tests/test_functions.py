"""Column functions against their Python definitions."""

from hypothesis import given, settings
from hypothesis import strategies as st

from offerchef.functions.text import fill_template, render_item_list, strip_leading_zeros


def test_strip_leading_zeros(spark):
    df = spark.createDataFrame([("00120",), ("000",), ("0 12",), (" 012",), (None,), ("120",)], "x string")
    got = [r[0] for r in df.select(strip_leading_zeros("x")).collect()]
    assert got == ["120", "", " 12", " 012", None, "120"]


def _py_list(items):
    return "[" + ", ".join("None" if x is None else repr(x) for x in items) + "]"


# Printable text whose repr needs no escapes beyond backslash, quotes, \n, \r and \t.
TEXT = st.text(alphabet=st.characters(codec="utf-8", categories=["L", "N", "P", "S", "Zs"]) | st.sampled_from(
    ["\\", "'", '"', "\n", "\r", "\t", " "]), max_size=12).filter(lambda s: s.isprintable() or set(s) & set("\n\r\t"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), TEXT), max_size=5))
def test_render_item_list_matches_python_repr(spark, items):
    if any(x is not None and not all(ch.isprintable() or ch in "\n\r\t" for ch in x) for x in items):
        return
    df = spark.createDataFrame([(items,)], "items array<string>")
    assert df.select(render_item_list("items")).first()[0] == _py_list(items)


def test_fill_template_does_not_expand_braces_in_items(spark):
    df = spark.createDataFrame([("T {items} / {n_extra} / {items}", "['{n_extra}']", 2)], "t string, i string, n int")
    got = df.select(fill_template("t", "i", "n")).first()[0]
    assert got == "T ['{n_extra}'] / 2 / ['{n_extra}']"


def test_rows_are_numbered_without_gaps_at_any_size(spark):
    from pyspark.sql import functions as F

    from offerchef.operators.ranking import number_rows

    rows = spark.range(200_000).select((F.col("id") * 7919 % 200_000).alias("k")).repartition(5)
    found = number_rows(rows, F.col("k"), "n").agg(F.count(F.lit(1)), F.sum((F.col("n") != F.col("k") + 1).cast("int"))).first()
    assert tuple(found) == (200_000, 0)
    assert number_rows(rows.limit(0), F.col("k"), "n").count() == 0
