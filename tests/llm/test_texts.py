"""Steps that read texts and pages: fingerprints, licences, quality, near copies, page text, packing."""

import math
import os
import time
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from offerchef.llm.fingerprints import compare_with_edits, edited_paragraphs, merkle_tree
from offerchef.llm.licenses import NOTICES, license_notices, scan_licenses
from offerchef.llm.near_copies import fingerprint, group_near_copies, grow_trees, search_trees
from offerchef.llm.packing import WordEncoder, best_fit_decreasing, pack_documents, pack_pieces
from offerchef.llm.page_text import branch_importance, extract_main_text, text_blocks
from offerchef.llm.quality import train_quality_model
from offerchef.operators.components import connected

TEXTS = [
    (1, "The first line. It has two phrases.\nThe second line."),
    (2, "The first line. It has two phrases.\nThe second line."),
    (3, None),
    (4, ""),
    (5, " \t\n "),
    (6, "word " * 5000),
    (7, "Ünïcödé 'tis   odd\x1cseparators <|endoftext|> ΟΔΟΣ 1234 \U0001f600!"),
    (8, "short"),
]


@pytest.fixture(scope="module")
def texts(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, size string")


def test_fingerprints_follow_edits(texts):
    rows = {r["doc_id"]: r for r in compare_with_edits(texts).collect()}
    held = dict(TEXTS)
    order = sorted(held)
    for here, after in zip(order, order[1:] + order[:1]):
        text, following = held[here] or "", held[after] or ""
        quarter = len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        assert rows[here]["n_chars"] == len(text)
        assert (rows[here]["fingerprint"] == rows[here]["edited_fingerprint"]) == (text == edited)
        assert 0 <= rows[here]["near_edited"] <= 1
    assert rows[1]["fingerprint"] == rows[2]["fingerprint"] and rows[1]["near_next"] == 1
    assert len({r["fingerprint"] for r in rows.values()}) == len({t or "" for t in held.values()})


def test_fingerprints_of_one_and_no_document(spark):
    one = spark.createDataFrame([(1, "abcd")], "doc_id long, text string")
    assert compare_with_edits(one).first()["near_next"] == 1
    assert compare_with_edits(one.limit(0)).count() == 0


def test_edited_texts_without_sentences_stay_near(spark):
    # Texts made up for the test: one repeated word, and scripts without Latin marks.
    held = ["Oure " * 2000, "река камень утро " * 40, "春天的花园里有很多河流和石头" * 20, "\U0001f600\U0001f601" * 200]
    rows = compare_with_edits(spark.createDataFrame(list(enumerate(held)), "doc_id long, text string")).collect()
    assert all(r["near_edited"] > 0.7 and r["near_next"] < 0.1 for r in rows)


def test_edited_paragraph_is_located(spark):
    pair = spark.createDataFrame([("a\nb\n\nc\nd\ne", "a\nb\n\nc\nX\ne")], "old string, new string")
    found = pair.select(edited_paragraphs(merkle_tree(F.col("new")), merkle_tree(F.col("old"))).alias("at")).first()["at"]
    assert [tuple(x) for x in found] == [(1, 1)]


def test_license_lines(spark):
    rows = [
        (1, "Some text.\nReleased under the MIT License.\nreleased   UNDER the mit license"),
        (2, "The MIT campus is large."),
        (3, None),
        (4, "This work is licensed under the GNU General Public License, version 2."),
        (5, ""),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r["doc_id"], r["license"], r["lines"], r["first_line"]) for r in scan_licenses(documents, license_notices(spark)).collect()}
    assert found == {(1, "MIT", 2, 2), (4, "GPL-2.0", 1, 1)}


def test_license_likeness_equals_brute_force(spark):
    notice = "a b c d e f g h"
    lines = ["a b c d e f g h", "a b c d e f g x", "a b c d x f g h", "a b", "x a b c d e f g h y", "a b c d e f g h i j k l m"]
    pairs = [set(zip(x.split(), x.split()[1:])) for x in [notice, *lines]]
    windows = [[set(w[i:j]) for i in range(len(w)) for j in range(i + 1, len(w) + 1)] for w in ([*zip(x.split(), x.split()[1:])] for x in [notice, *lines])]
    expected = {i: max(2 * len(pairs[0] & p) / (len(pairs[0]) + len(p)) for p in some) for i, some in enumerate(windows[1:])}
    documents = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    notices = spark.createDataFrame([("L", notice)], "license string, notice string")
    found = {r["doc_id"]: r["likeness"] for r in scan_licenses(documents, notices).collect()}
    assert found == pytest.approx({i: x for i, x in expected.items() if x >= 0.8})


def test_licenses_beside_other_text_and_over_line_ends(spark):
    grant = dict((notice[:10], notice) for _, notice in NOTICES)["Permission"]
    rows = [
        (1, "Copyright (c) 2020 Jane Doe. Licensed under the MIT License. All else is prose."),  # made up for the test
        (2, "Intro\nThis work is licensed under the GNU\nAffero General Public License,\nversion 3. More"),
        (3, "Use it under one of two. Licensed under the MIT License. Licensed under the Apache License, Version 2.0."),
        (4, "The software.\n" + "\n".join(f"# {part}" for part in grant.split(", "))),
        (5, "WTFPL"),
    ]
    notices = license_notices(spark).union(spark.createDataFrame([("WTFPL", "WTFPL")], "license string, notice string"))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices).collect()
    granted = next(license for license, notice in NOTICES if notice == grant)
    assert {(r["doc_id"], r["license"], r["lines"], r["first_line"]) for r in found} == {
        (1, "MIT", 1, 1), (2, "AGPL-3.0", 1, 2), (3, "MIT", 1, 1), (3, "Apache-2.0", 1, 1), (4, granted, 1, 2), (5, "WTFPL", 1, 1)
    }
    assert all(r["likeness"] == 1 for r in found)


def test_classifier_tells_held_out_texts_apart(spark):
    words = "river stone morning garden letter window summer paper silver bread".split()
    rng = np.random.default_rng(1)

    def text(good):
        chosen = rng.choice(words, 60).tolist()
        return " ".join(chosen) + "." if good else " | ".join(w.upper() for w in chosen)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = train_quality_model(frame.where("doc_id < 200"))
    scored = frame.where("doc_id >= 200").select("quality", model.score(F.col("text")).alias("score")).collect()
    assert all((r["score"] >= 0.7) == (r["quality"] == 1) for r in scored)
    odd = spark.createDataFrame([(t,) for _, t in TEXTS] + [("x" * 3_000_000,)], "text string")
    assert all(0 <= r["score"] <= 1 for r in odd.select(model.score(F.col("text")).alias("score")).collect())


def test_classifier_without_examples(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, quality int")
    model = train_quality_model(empty)
    assert spark.range(1).select(model.score(F.lit("any text")).alias("score")).first()["score"] == 0.5


def test_fingerprint_bits_equal_brute_force():
    for _, text in TEXTS:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text, 3) % 2**64 == expected


def test_trees_find_all_pairs_within_the_radius():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 20, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64)
    prints = np.unique(centres[rng.integers(0, 20, 400)] ^ np.bitwise_xor.reduce(flips, axis=1))
    shards = (prints % np.uint64(3)).astype(np.int64)
    found = search_trees(np.arange(len(prints)), prints, *grow_trees(shards, prints), 2)
    apart = np.bitwise_count(prints[:, None] ^ prints[None, :])
    near = (apart <= 2) & (shards[:, None] == shards[None, :]) & ~np.eye(len(prints), dtype=bool)
    assert set(zip(*(x.tolist() for x in found))) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101)]
    found = {r["node"]: r["label"] for r in connected(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 101: 100, 102: 100}


def test_near_copies_of_odd_texts(texts):
    rows = {r["doc_id"]: r for r in group_near_copies(texts.union(texts.where("doc_id = 8"))).collect()}
    assert rows[2]["component_id"] == 1 and rows[8]["component_id"] == 8
    assert {rows[i]["fingerprint"] for i in (3, 4, 5)} == {"0" * 16} and rows[5]["component_id"] == 3
    assert group_near_copies(texts.limit(0)).count() == 0


# The pages below are made up for the tests.
PAGE = """<html><head><title>No</title><style>p{}</style></head><body><nav><a>Menu</a></nav><header>Site</header>
<div class="cookie notice">Accept</div><article><h1>A &amp; B</h1><p>One<b> bold</b>
 word<br>next<p>Two<div id="comments"><p>First!</p></div><script>var a="</p>"</script><form>Mail</form>
<ul><li>x<li>y</ul></article><aside>More</aside><footer>&copy;</footer>"""


def test_blocks_of_a_page():
    assert [text for _, text in text_blocks(PAGE)] == ["A & B", "One bold word next", "Two", "x", "y"]
    assert text_blocks("plain < text") == [(0, "plain < text")]
    assert text_blocks(None) == text_blocks("<p></p><!-- x") == []


def test_names_remove_adverts_and_comments_but_no_article_text():
    # A made-up article whose headings and classes use words that also name adverts and menus.
    kept = ("<h2 id='related-work'>Related work</h2><h2 id='navigation'>Navigation</h2><p class='social-science'>Social science</p>"
            "<section id='cookies'>Cookies</section><h2 id='comments'>Comments</h2>")
    gone = ("<div class='ad'>x</div><div class='ad-slot top'>x</div><ul class='share-buttons'><li>x</ul><section id='comments'>x</section>"
            "<ol class='comment-list'><li>x</ol><div class='cookie_banner'>x</div>")
    blocks = [text for _, text in text_blocks(f"<nav>x</nav><article>{kept}{gone}</article><footer>x</footer>")]
    assert blocks == ["Related work", "Navigation", "Social science", "Cookies", "Comments"]


@pytest.mark.parametrize("part", ["<div>x", "<a b ", "<div class=ad>x", "<li>x</b>", "<form><main>x", "<a '\">"])
def test_time_grows_with_the_length_of_a_page(part):
    def seconds(times):
        start = time.perf_counter()
        text_blocks(part * times)
        return time.perf_counter() - start

    seconds(2_000)
    assert min(seconds(40_000) for _ in range(2)) < 10 * max(seconds(10_000), 0.02)


def test_frames_around_the_content_are_kept():
    article = "<article class='post has-comments'><p>Story</p></article>"
    inner = f"<div class='menu'>Menu</div>{article}<div id='comments'><article class='comment'>First!</article></div>"
    for frame in ("<div class='layout has-sidebar'>{}</div>", "<form id='page'>{}</form>", "<form><div class='header-fixed'>{}</div></form>"):
        assert text_blocks(frame.format(article))[0][1] == "Story"
        assert [text for _, text in text_blocks(frame.format("<div class='menu'>Menu</div><main><p>Story</p></main>"))] == ["Story"]
    assert "Story" in [text for _, text in text_blocks(f"<form>{inner}</form>")]
    comments = "<main><p>Story</p><div id='comments'><article class='comment'>First!</article></div></main>"
    assert [text for _, text in text_blocks(comments)] == ["Story"]
    assert [text for _, text in text_blocks("<form><div class='menu'>Menu</div><p>Story</p></form>")] == ["Story"]
    assert [text for _, text in text_blocks("<p>One <span class='ad'>x</span>two</p><form>Mail</form>")] == ["One two"]


def test_template_branches_are_removed(spark):
    page = "<body><div class='intro'><p>Welcome to our site</p></div><div class='story'><p>Story {0} a</p><p>Story {0} b</p></div>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(8)] + [(8, "http://other.example/", page.format(8)), (9, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["page_id"]: r["text"] for r in extract_main_text(pages).collect()}
    assert found[3] == "Story 3 a\nStory 3 b"
    assert found[8] == "Welcome to our site\nStory 8 a\nStory 8 b"  # one page shows no template
    assert found[9] == ""


def test_headings_repeated_in_articles_stay(spark):
    page = "<body><p>Welcome</p><article><h2>Summary</h2><p>Story {0}</p></article>"
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(30)]
    rows.append((30, "http://h.example/30", "<body><p>Welcome</p><div>No article</div>"))
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {**{i: f"Summary\nStory {i}" for i in range(30)}, 30: "No article"}


def test_repeated_text_stays_in_branches_that_are_important_as_a_whole(spark):
    # Made-up pages without an article; the facts repeat everywhere, only on one host their number differs.
    page = ("<body><div class='wrap'><p>Welcome</p><div class='story'><h2>Summary</h2><p>Story {0} a</p><p>Story {0} b</p></div>"
            "<div class='facts'>{1}</div></div>")
    rows = [(i, f"http://varied.example/{i}", page.format(i, "<p>Fact</p>" * (i + 1))) for i in range(20)]
    rows += [(i, f"http://fixed.example/{i}", page.format(i, "<p>Fact</p>" * 3)) for i in range(20, 40)]
    found = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[30] == "Summary\nStory 30 a\nStory 30 b"
    assert found[2].split("\n")[-6:] == ["Summary", "Story 2 a", "Story 2 b", "Fact", "Fact", "Fact"]


def test_importance_of_branches(spark):
    # Place 1 holds text that always differs (2) and text that never does (3), in two orders.
    inside = [[2, 3] if i % 2 else [3, 2] for i in range(8)]
    branches = [("s", place, depth, parts) for i in range(8) for place, depth, parts in ((0, 0, [1]), (1, 1, inside[i]), (2, 2, [-1]), (3, 2, [-1]))]
    contents = [("s", 2, 1.0), ("s", 3, 0.0)]
    found = branch_importance(
        spark.createDataFrame(branches, "site string, place long, depth int, parts array<long>"),
        spark.createDataFrame(contents, "site string, place long, importance double"),
    )
    one = 0.19 * math.log(2) / math.log(8) + 0.81 * 0.9 / 2
    assert {r["place"]: (r["around"], pytest.approx(r["importance"])) for r in found.collect()} == {
        0: (None, 0.9 * one), 1: (0, one), 2: (1, 0.9), 3: (1, 0.0)
    }


@pytest.fixture(scope="module")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


def test_ids_are_the_tokenizers(tokenizer_dir, spark, data_root):
    encoder = WordEncoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    odd = ["Ñandú’s ΣΑΣ don't I'LL x_y 3.14 á ½ İx", "AAAA aaaaaa <|startoftext|>b", "--- ''' \t\r\n\x0b end", "中文 текст עברית"]
    for text in [t or "" for _, t in TEXTS] + odd + [r["text"] for r in table.select("text").collect()]:
        expected = encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_best_fit_takes_the_tightest_sequence():
    lengths = np.array([6, 5, 4, 3, 2, 10, 1])
    sequences, offsets = best_fit_decreasing(lengths, 10)
    assert sequences.tolist() == [1, 2, 1, 2, 2, 0, 3] and offsets.tolist() == [0, 0, 6, 5, 8, 0, 0]


def test_packed_documents_keep_every_token(texts, tokenizer_dir):
    rows = pack_documents(texts.union(texts.where("doc_id = 8")), tokenizer_dir, 128, with_ids=True).collect()
    encoder = WordEncoder(os.path.join(tokenizer_dir, "word_bpe_49k.json"))
    for key, text in TEXTS:
        pieces = sorted((r["start"], r["ids"], r["ids_crc32"]) for r in rows if r["doc_id"] == key)
        pieces = pieces[:1] if key == 8 else pieces
        assert sum((ids for _, ids, _ in pieces), []) == [*np.frombuffer(encoder.encode(text), "<u4").tolist(), 1]
        assert all(zlib.crc32(np.array(ids, "<u4").tobytes()) == crc for _, ids, crc in pieces)
    for sequence in {r["sequence_id"] for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r["sequence_id"] == sequence), key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 128


def test_equal_pieces_spread_over_groups(spark):
    pieces = spark.range(4000).select(F.lit(1).alias("doc_id"), *[F.lit(v).cast("long").alias(c) for c, v in [("start", 0), ("length", 500), ("ids_crc32", 9)]])
    sizes = [r["count"] for r in pack_pieces(pieces, 8).groupBy(F.floor(F.col("sequence_id") / 2**24)).count().collect()]
    assert len(sizes) == 8 and sum(sizes) == 4000 and max(sizes) < 700
