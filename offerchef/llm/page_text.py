"""Main text of web pages by site style trees.

Pages of a host share templates. Their element trees are merged into one style tree: a node
is an element's place, with its tag and classes, and holds what stands there on each page, and in
which ways the elements inside follow each other (its presentations). Both are rated by how much
they differ from page to page (entropy), and each branch by its presentations and everything in it.

Text that hardly differs is part of the template and removed from every page of the host, unless it
stands in a main branch: one that is important as a whole keeps its repeated headings and labels.
What stands in ``article`` and ``main`` is content, too. Branches whose tags, roles or classes say
what they are (menus, adverts, comments and the like) go on any page, since their contents
may well differ.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from functools import reduce
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from offerchef.llm.url_filter import url_host
from offerchef.sources.staging import stage

TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S)
ATTRIBUTE = re.compile(r"([^\s=/>\"']+)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))")
#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
#: Elements that begin a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol optgroup option p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
#: Elements that end by themselves where one of these begins.
ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}
#: A list or table of its own keeps the outer element open.
HOLDS = frozenset("ul ol menu dl table select".split())
#: Elements that are never part of the main text.
ASIDE_TAGS = frozenset(
    "aside audio button canvas dialog embed footer head iframe input label menu nav noembed noframes noscript object script "
    "select style svg template textarea title video".split()
)
ASIDE_ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split())
#: Words that name such parts as a class, alone or joined with each other and with words for frames.
ASIDE_WORDS = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer menu menus modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion "
    "related share sharing sidebar signup social sponsor sponsored subscribe subscription toolbar widget widgets".split()
)
FRAME_WORDS = frozenset(
    "area bar block bottom box btn button buttons card container content form global icons inline inner item items left link links list main "
    "message outer page panel post posts right row section site slot thread top unit wrap wrapper".split()
)
#: Ids of frames that hold readers' comments. Other ids say nothing, since many are made from headings.
COMMENT_IDS = frozenset("comments disqus_thread".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MAIN = frozenset(("article", "main"))
#: A node needs this many different pages of a host before its entropy says anything.
LEAST_PAGES = 5
#: Share of the highest possible entropy below which a node belongs to the template.
LEAST_IMPORTANCE = 0.2
#: Importance from which a branch is a main one.
MAIN_IMPORTANCE = 0.45
#: With each further presentation, the contents of a branch weigh less by this factor, and its presentations more.
DAMPING = 0.9
#: Elements further inside count as part of the one around them.
DEEPEST = 32
#: Stand for text and for ``article`` or ``main`` among the places in a branch. Other places aren't negative.
TEXT, PROTECTED = -1, -2


def _is_aside(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether an element is no content, whatever it holds."""
    role = attributes.get("role", "").lower()
    return tag in ASIDE_TAGS or "hidden" in attributes or role in ASIDE_ROLES or not in_main and tag == "header"


def _is_form(tag: str, attributes: dict[str, str]) -> bool:
    return tag == "form" or attributes.get("role", "").lower() == "form"


def _is_named_aside(tag: str, attributes: dict[str, str], in_main: bool) -> bool:
    """Whether a whole class name says so; that may also be said of a frame around the content.

    ``ad-slot`` and ``related-posts`` do, ``social-science`` doesn't.
    """
    if attributes.get("id", "").lower() in COMMENT_IDS and tag not in HEADINGS:
        return True
    named = ASIDE_WORDS if in_main else ASIDE_WORDS | {"header"}
    for name in attributes.get("class", "").lower().split():
        words = set(re.split(r"[-_]+", name)) - {""}
        if words & named and words <= named | FRAME_WORDS:
            return True
    return False


def _attributes(source: str) -> dict[str, str]:
    found = {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(source)}
    return found | {"hidden": ""} if re.search(r"(?:^|\s)hidden(?:\s|/|$)", source) else found


def _inner_place(place: int, kind: str) -> int:
    """Number of an element's place in the style tree, from that of the element around it."""
    return xxhash.xxh3_64_intdigest(f"{place}>{kind}") >> 1


class Element(NamedTuple):
    """An element of a page: its place in the style tree, the number of the element around it, and its depth."""

    place: int
    outer: int
    depth: int
    in_main: bool


def page_blocks(page: str | None) -> tuple[list[tuple[int, str, bool]], list[Element]]:
    """Text blocks of a whole page in order (number of the element, text, and if in ``article`` or ``main``) and the elements.

    Parts that are named as something other than content are left out. A name or a form does
    not count if the element encloses an ``article`` or ``main``. One that is itself named so,
    as comments are, only counts as such where the page has no other; forms without any only
    where the page has no other text.
    """
    page = page or ""
    found: list[tuple[int, list[tuple[str, int]], bool]] = []
    words: list[tuple[str, int]] = []  # each with the innermost doubtful element around it, 0 for none
    trust, outer = [2], [0]  # of each doubtful element: 2 if it is a frame around content, 1 if it may be; the next one around it
    elements = [Element(0, 0, 0, False)]  # the first stands for the page, its html and its body
    stack: list[tuple[str, int, bool, bool, int]] = [("", 0, False, False, 0)]  # tag, element, aside, in main, doubtful
    names: Counter[str] = Counter()  # open elements
    ending: list[int] = []  # places in the stack of elements that may end by themselves or keep others from it

    def end_block() -> None:
        if not words:
            return
        found.append((block_element, words.copy(), stack[-1][3]))
        words.clear()

    def close(depth: int) -> None:
        names.subtract(entry[0] for entry in stack[depth:])
        del stack[depth:]
        while ending and ending[-1] >= depth:
            ending.pop()

    def trusted(least: int) -> list[tuple[int, str, bool]]:
        blocks, whole = [], [2]
        for i in range(1, len(trust)):
            whole.append(min(trust[i], whole[outer[i]]))
        for element, parts, in_main in found:
            held = "".join([text for text, around in parts if whole[around] >= least])
            if text := " ".join(html.unescape(held).split()):
                blocks.append((element, text, in_main))
        return blocks

    at, block_element, last = 0, 0, page.rfind(">")
    while at < len(page):
        begin, tag = page.find("<", at), None
        while 0 <= begin and not (tag := TAG.match(page, begin) if begin < last or page.startswith("<!", begin) else None):
            begin = page.find("<", begin + 1)
        text = page[at : begin if tag else len(page)]
        if text and not stack[-1][2]:
            if not words:
                block_element = stack[-1][1]
            words.append((text, stack[-1][4]))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in BLOCKS:
            end_block()
        elif name == "br" and words:
            words.append((" ", 0))
        if tag[1]:
            if names[name]:
                close(next(i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == name))
            continue
        if name in BLOCKS:
            at_end = len(ending)
            while at_end:
                at_end -= 1
                i = ending[at_end]
                inner = stack[i][0]
                if inner == "p" or name in ENDED_BY.get(inner, ()):
                    close(i)
                elif inner in HOLDS or inner in MAIN:
                    break
        if name in VOID:
            continue
        _, element, aside, in_main, around = stack[-1]
        attributes = _attributes(tag[3]) if tag[3] else {}
        aside = aside or _is_aside(name, attributes, in_main)
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if not tag[3].endswith("/"):
            named = not aside and bool(attributes) and _is_named_aside(name, attributes, in_main)
            if name in MAIN and not aside:
                frame = around
                while trust[frame] < 2:
                    trust[frame] = max(trust[frame], 1 if named else 2)
                    frame = outer[frame]
            elif not aside and name not in ("html", "body") and (named or _is_form(name, attributes)):
                outer.append(around)
                around = len(trust)
                trust.append(int(not named))
            if name == "p" or name in ENDED_BY or name in HOLDS or name in MAIN:
                ending.append(len(stack))
            names[name] += 1
            in_main = in_main or name in MAIN
            if name in BLOCKS and name not in ("html", "body") and elements[element].depth < DEEPEST:
                kind = ".".join([name, *sorted(attributes.get("class", "").split())])
                elements.append(Element(_inner_place(elements[element].place, kind), element, elements[element].depth + 1, in_main))
                element = len(elements) - 1
            stack.append((name, element, aside, in_main, around))
    end_block()
    blocks = trusted(2)
    if len(trust) > 1 and not any(in_main for _, _, in_main in blocks):
        blocks = max(blocks, trusted(1), key=lambda some: (any(in_main for _, _, in_main in some), bool(some)))
    return blocks, elements


def page_branches(blocks: list[tuple[int, str, bool]], elements: list[Element]) -> list[tuple[int, int, list[int]]]:
    """Place and depth of each element with text outside ``article`` and ``main``, and the places in it, in order."""
    inside: dict[int, list[int]] = {}
    seen = set()
    for element, _, in_main in blocks:
        part = TEXT
        while in_main and element and elements[element].in_main and element not in seen:
            seen.add(element)
            part, element = PROTECTED, elements[element].outer
        if element in seen:
            continue
        while element not in inside:
            inside[element] = [part]
            if not element:
                break
            part, element = elements[element].place, elements[element].outer
        else:
            inside[element].append(part)
    return [(elements[element].place, elements[element].depth, parts) for element, parts in inside.items()]


def text_blocks(page: str | None) -> list[tuple[int, str]]:
    """Place and text of the blocks that count on a page by itself.

    If the page has an ``article`` or ``main`` element with text, only text in such elements counts.
    """
    found, elements = page_blocks(page)
    main = [(elements[element].place, text) for element, text, in_main in found if in_main]
    return main or [(elements[element].place, text) for element, text, _ in found]


def _outside_main() -> Column:
    blocks = F.arrays_zip("places", F.transform("texts", lambda t: F.xxhash64(t)).alias("contents"), "in_main")
    return F.transform(F.filter(blocks, lambda b: ~b["in_main"]), lambda b: F.struct(b["places"], b["contents"]))


def _importance(total: Column, n: Column) -> Column:
    """Entropy of what was seen ``n`` times each, over the highest that as many pages could have; 1 for few pages."""
    entropy = F.log(total) - F.sum(n * F.log(n)) / total
    return F.when(total < LEAST_PAGES, 1.0).otherwise(entropy / F.log(total))


def branch_importance(branches: DataFrame, contents: DataFrame) -> DataFrame:
    """``importance`` of every branch (site, place) as a whole, and ``around``, the place of the element around it.

    ``branches`` has a row for each element of each page: ``site``, ``place``, ``depth`` and ``parts``, the
    places in it. A sequence of parts is a presentation. The more of them a branch has, the more the
    entropy of its presentations counts, and the less the mean importance of its parts. That of text is in ``contents``.
    """
    key = ["site", "place", "depth"]
    styles = stage(branches.groupBy(*key, "parts").agg(F.count(F.lit(1)).alias("n")), "presentations")
    own = styles.groupBy(*key).agg(
        F.sum("n").alias("times"), F.pow(F.lit(DAMPING), F.count(F.lit(1))).alias("damping"), _importance(F.sum("n"), F.col("n")).alias("own")
    )
    share = F.col("n") / F.size("parts")
    parts = styles.select(*key, share.alias("share"), F.explode("parts").alias("part")).groupBy(*key, "part").agg(F.sum("share").alias("share"))
    own, parts = stage(own, "branches"), stage(parts, "branch-parts")
    text = contents.select("site", "place", F.lit(TEXT).cast("long").alias("part"), F.col("importance").alias("of_part"))
    known = parts.join(text, ["site", "place", "part"], "left").withColumn("of_part", F.coalesce("of_part", F.lit(1.0)))

    levels: list[DataFrame] = []
    for depth in range(own.agg(F.max("depth")).first()[0] or 0, -1, -1):
        inside = known.where(F.col("depth") == depth)
        if levels:
            inner = levels[-1].select("site", F.col("place").alias("part"), F.col("importance").alias("of_branch"))
            inside = inside.join(inner, ["site", "part"], "left").withColumn("of_part", F.coalesce("of_branch", "of_part"))
        held = inside.groupBy("site", "place").agg(F.sum(F.col("share") * F.col("of_part")).alias("held"))
        importance = (1 - F.col("damping")) * F.col("own") + F.col("damping") * F.col("held") / F.col("times")
        levels.append(stage(own.where(F.col("depth") == depth).join(held, ["site", "place"]).select("site", "place", importance.alias("importance")), "branch-level"))
    around = parts.where("part >= 0").select("site", F.col("part").alias("place"), F.col("place").alias("around"))
    return reduce(DataFrame.union, levels).join(around, ["site", "place"], "left")


def template_nodes(parsed: DataFrame) -> DataFrame:
    """For each site with any, ``template``: the style nodes whose text hardly differs and is in no main branch.

    ``parsed`` has ``site``, ``places``, ``texts``, ``in_main`` and the branches of each page (``branch_places``,
    ``depths``, ``parts``). Pages of a site with equal texts count once. Only nodes outside ``article`` and
    ``main`` are looked at. Text is in a main branch if its own element or the one around that is one;
    the page as a whole is none.
    """
    branches = F.arrays_zip(F.col("branch_places").alias("place"), F.col("depths").alias("depth"), F.col("parts").alias("parts"))
    pages = stage(
        parsed.select("site", F.xxhash64("texts").alias("page"), _outside_main().alias("nodes"), branches.alias("branches"))
        .dropDuplicates(["site", "page"]),
        "distinct-pages",
    )
    held = pages.select("site", F.inline(F.array_distinct("nodes"))).toDF("site", "place", "content")
    times = held.groupBy("site", "place", "content").agg(F.count(F.lit(1)).alias("n"))
    contents = stage(times.groupBy("site", "place").agg(_importance(F.sum("n"), F.col("n")).alias("importance")), "contents")
    rated = stage(branch_importance(pages.select("site", F.inline("branches")).toDF("site", "place", "depth", "parts"), contents), "rated-branches")
    main = rated.where((F.col("importance") >= MAIN_IMPORTANCE) & (F.col("place") != 0)).select("site", "place")
    inside = rated.join(main.withColumnRenamed("place", "around"), ["site", "around"], "left_semi").select("site", "place")
    return (
        contents.where(F.col("importance") < LEAST_IMPORTANCE)
        .join(main.union(inside), ["site", "place"], "left_anti")
        .groupBy("site")
        .agg(F.collect_list("place").alias("template"))
    )


def extract_main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The pages with ``text``, their main text, and ``n_chars``, its code points, in place of the markup.

    White space inside a block becomes one blank; blocks are joined by line ends in page
    order. Pages without a host form one site. A null or empty page has an empty text. Rows
    that repeat stay; input columns named like a result column are replaced.
    """

    @pandas_udf("places array<long>, texts array<string>, in_main array<boolean>, branch_places array<long>, depths array<int>, parts array<array<long>>")
    def parse(documents: pd.Series) -> pd.DataFrame:
        rows = []
        for page in documents:
            blocks, elements = page_blocks(page)
            branches = page_branches(blocks, elements)
            rows.append((
                [elements[element].place for element, _, _ in blocks], *([block[i] for block in blocks] for i in (1, 2)),
                *([branch[i] for branch in branches] for i in range(3)),
            ))
        return pd.DataFrame(rows, columns=["places", "texts", "in_main", "branch_places", "depths", "parts"])

    kept = F.struct(*[F.col(c) for c in pages.columns if c not in (html_col, "text", "n_chars")])
    parsed = stage(pages.select(kept.alias("page"), url_host(F.col(url_col)).alias("site"), parse(html_col).alias("blocks")), "page-blocks")
    templates = stage(template_nodes(parsed.select("site", "blocks.*")), "site-templates")
    outside = F.transform("blocks.places", lambda place: ~F.coalesce(F.array_contains("template", place), F.lit(False)))
    counts = F.when(F.array_contains("blocks.in_main", True), F.col("blocks.in_main")).otherwise(outside)
    left = F.filter(F.arrays_zip("blocks.texts", counts.alias("counts")), lambda block: block["counts"])
    text = F.array_join(left["texts"], "\n").alias("main_text")
    return parsed.join(templates, "site", "left").select("page", text).select(
        "page.*", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )
