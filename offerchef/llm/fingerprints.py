"""Merkle trees of texts.

A text is cut into sections (blank lines), paragraphs (line ends) and phrases. Phrases are the
leaves; the digest of every branch above is made from the digests below it. Equal roots mean
equal texts. Where roots differ, only differing branches need a look to find the edited
paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A phrase ends at a blank after one of these marks or letters. What is longer is cut in steps
#: of 16 characters from its start, so text without such ends has phrases too. An edit leaves
#: all other phrases, and the steps before it, as they are. An empty paragraph is one phrase.
PHRASE = r"(?s).{0,15}?[.!?,|%dgDG] |.{1,16}|\A\z"
#: Window groups for each shuffle partition, so that the groups spread evenly.
GROUPS = 4


def _digest(children: Column) -> Column:
    return F.sha2(F.array_join(children.cast("array<string>"), ","), 256)


def merkle_tree(text: Column) -> Column:
    """``root`` (hex digest) and ``sections``: an array of digest and paragraphs, each of them digest and leaves.

    The cuts keep every character, so different texts have different leaves. A null text
    has the tree of the empty text.
    """
    leaves = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n\n"),
        lambda section: F.transform(
            F.split(section, "\n"),
            lambda paragraph: F.transform(F.regexp_extract_all(paragraph, F.lit(PHRASE), F.lit(0)), lambda phrase: F.xxhash64(phrase)),
        ),
    )
    paragraphs = F.transform(
        leaves,
        lambda section: F.transform(section, lambda p: F.struct(_digest(p).alias("digest"), p.alias("leaves"))),
    )
    sections = F.transform(
        paragraphs, lambda ps: F.struct(_digest(ps["digest"]).alias("digest"), ps.alias("paragraphs"))
    )
    return F.transform(
        F.array(sections), lambda s: F.struct(_digest(s["digest"]).alias("root"), s.alias("sections"))
    )[0]


def numbered_leaves(tree: Column) -> Column:
    """The leaves of a tree, each hashed with how often it came before, so that repeats stay apart."""
    leaves = F.sort_array(F.flatten(F.flatten(F.transform(tree["sections"], lambda s: s["paragraphs"]["leaves"]))))

    def number(leaves: Column, starts: Column) -> Column:
        return F.flatten(
            F.transform(
                starts,
                lambda start, i: F.transform(
                    F.sequence(start, F.coalesce(F.get(starts, i + 1), F.size(leaves)) - 1),
                    lambda at: F.xxhash64(F.get(leaves, at), at - start),
                ),
            )
        )

    def first_of_each(leaves: Column) -> Column:
        return F.filter(F.sequence(F.lit(0), F.size(leaves) - 1), lambda at: ~F.get(leaves, at).eqNullSafe(F.get(leaves, at - 1)))

    held = F.transform(F.array(leaves), lambda x: F.struct(x.alias("leaves"), first_of_each(x).alias("starts")))
    return F.transform(held, lambda x: number(x["leaves"], x["starts"]))[0]


def likeness(root: Column, leaves: Column, other_root: Column, other_leaves: Column) -> Column:
    """1 for equal roots, else twice the shared leaves over the leaves of both (0 to 1).

    Takes numbered leaves: one that repeats is shared as often as both texts have it.
    """
    shared = F.size(F.array_intersect(leaves, other_leaves))
    return F.when(root == other_root, 1.0).otherwise(2.0 * shared / (F.size(leaves) + F.size(other_leaves)))


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Where ``tree`` has paragraphs that ``other`` lacks: an array of section and paragraph (from 0).

    Sections with equal digests are skipped whole. Empty for equal texts.
    """
    known = F.flatten(F.transform(other["sections"], lambda s: s["paragraphs"]["digest"]))
    return F.flatten(
        F.transform(
            tree["sections"],
            lambda s, i: F.when(
                F.array_contains(other["sections"]["digest"], s["digest"]), F.array().cast("array<struct<section:int,paragraph:int>>")
            ).otherwise(
                F.filter(
                    F.transform(
                        s["paragraphs"],
                        lambda p, j: F.when(
                            ~F.array_contains(known, p["digest"]), F.struct(i.alias("section"), j.alias("paragraph"))
                        ),
                    ),
                    lambda place: place.isNotNull(),
                )
            ),
        )
    )


def with_next_row(df: DataFrame, key: str, value: Column, result: str) -> DataFrame:
    """Add ``result``: ``value`` of the row that follows in ascending order of ``key``, the first after the last.

    Rows are grouped by ranges of the key. Each range starts at a key that occurs, and the
    row there is also sent to the range before, so that one shuffle is enough and no task
    gets the whole order. Rows with equal keys follow each other by value. Rows with a null
    key come first in an order of their own, whose last row gets null.
    """
    spark = df.sparkSession
    groups = GROUPS * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [i / groups for i in range(groups)]
    found = df.agg(F.min(key), F.percentile_approx(key, cuts, 100 * groups)).first()
    starts = sorted({found[0], *(found[1] or [])} - {None})
    first_keys = F.lit(starts) if starts else F.array().cast("array<bigint>")
    group = F.size(F.filter(first_keys, lambda start: start <= F.col(key)))
    before = F.when(group == 1, len(starts)).otherwise(group - 1)
    places = F.when(
        F.array_contains(first_keys, F.col(key)),
        F.array(F.struct(group.alias("group"), F.lit(False).alias("copy")), F.struct(before.alias("group"), F.lit(True).alias("copy"))),
    ).otherwise(F.array(F.struct(group.alias("group"), F.lit(False).alias("copy"))))
    order = Window.partitionBy("_place.group").orderBy("_place.copy", key, "_value")
    return (
        df.withColumns({"_value": value, "_place": F.explode(places)})
        .withColumn(result, F.lead("_value").over(order))
        .where(~F.col("_place.copy"))
        .drop("_value", "_place")
    )


def compare_with_edits(documents: DataFrame, key: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and the same text with its last quarter taken from the next document.

    Returns ``key``, ``n_chars`` (code points), ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``. The last
    floor(``n_chars`` / 4) code points give way to the first as many (or all) of the next
    document in ascending order of ``key``. Null texts count as empty; empty texts are alike.
    """
    texts = documents.select(F.col(key).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    # Only texts are shuffled: their leaves would take more room than it takes time to make them again.
    paired = with_next_row(texts, "id", F.col("text"), "next")
    n_chars = F.length("text")
    quarter = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - quarter), F.coalesce(F.substring("next", F.lit(1), quarter), F.lit("")))
    trees = paired.withColumn("edited", edited).withColumns({f"{c}_tree": merkle_tree(F.col(c)) for c in ("text", "edited", "next")})
    compared = trees.select(
        "id", "text", "edited", "next",
        *[F.col(f"{c}_tree.root").alias(f"{c}_root") for c in ("text", "edited", "next")],
        *[numbered_leaves(F.col(f"{c}_tree")).alias(f"{c}_leaves") for c in ("text", "edited", "next")],
    )

    def near(other: str) -> Column:
        return likeness(F.col("text_root"), F.col("text_leaves"), F.col(f"{other}_root"), F.col(f"{other}_leaves"))

    return compared.select(
        F.col("id").alias(key),
        n_chars.cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        F.col("text_root").alias("fingerprint"),
        F.col("edited_root").alias("edited_fingerprint"),
        near("edited").alias("near_edited"),
        F.when(F.col("next").isNull(), 0.0).otherwise(near("next")).alias("near_next"),
    )
