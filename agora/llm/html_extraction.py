"""Main text of web pages by wrapper induction.

Every page is cut into regions, the leaves of a short tree of its elements; runs
of equal siblings, such as list entries, count as one. Pages of a host with equal
trees share a layout, and the tree of each layout is aligned with that of the
host's most frequent one by simple tree matching, so that optional blocks don't
separate the rest. An aligned place whose text is the same on all pages is
template; one whose text varies is a slot, which holds content. An article
element is content even if other pages repeat it. Menus, adverts, notices, forms,
comments and the like are recognised by their role and left out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agora.llm.host_reputation import url_host
from agora.llm.words import text_chunks
from agora.sources.steps import StepTables

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre search section summary table tbody "
    "td tfoot th thead tr ul".split())
# Elements that never hold article text, and whole names of such parts in class, id or role.
SKIPPED_TAGS = frozenset("aside audio button canvas datalist dialog embed footer form head iframe input math menu nav "
                         "noscript object script search select style svg template textarea title video".split())
SKIPPED_ROLES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer form menu modal nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion related replies respond search share sharing sidebar social sponsor sponsored subscribe "
    "toolbar widget ad-banner ad-container comment-list comments-area cookie-banner cookie-notice main-nav main-navigation "
    "nav-menu page-footer post-navigation related-posts share-buttons site-footer site-navigation social-links "
    "widget-area".split())
ADVERT_STARTS = ("ad-", "ads-", "advert-", "advertisement-", "sponsor-", "sponsored-")  # as in ad-slot
# Such parts hold article elements of their own, one for each comment or teaser.
OTHERS_TEXTS = frozenset("comment comments comment-list comments-area disqus related related-posts replies respond".split())
CONTENT_TAGS = ("article", "main")
PAGE_TAGS = ("#document", "html", "body")
TEXT_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 ul ol dl table pre blockquote br hr".split())
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
             "th": {"td", "th"}, "option": {"option"}}
SCOPES = frozenset("ul ol dl table body article section div main td th".split())


class Node:
    """An element with its children in order; a child string is text."""

    __slots__ = ("tag", "names", "children", "holds_content")

    def __init__(self, tag: str, names: frozenset[str] = frozenset()):
        self.tag, self.names, self.children, self.holds_content = tag, names, [], False

    @property
    def step(self) -> str:
        """Tag and names without their numbers, which often count pages."""
        if self.tag in PAGE_TAGS:
            return self.tag
        return ".".join([self.tag, *sorted({re.sub(r"[^a-z]+", "-", n).strip("-") for n in self.names})])

    def skipped(self) -> bool:
        if self.tag in PAGE_TAGS or self.tag in CONTENT_TAGS:
            return False
        if self.tag in SKIPPED_TAGS:
            return not (self.tag == "form" and self.holds_content)
        named = not SKIPPED_ROLES.isdisjoint(self.names) or any(n.startswith(ADVERT_STARTS) for n in self.names)
        return named and not (
            self.holds_content and OTHERS_TEXTS.isdisjoint(self.names))


class _Builder(HTMLParser):
    """Builds the tree, closing elements that the markup leaves open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document")
        self.open = [self.root]

    def _close(self, tags: set[str], scopes: frozenset[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in scopes:
                return

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._close({"p"}, SCOPES)
        if tag in CLOSED_BY:
            self._close(CLOSED_BY[tag], SCOPES - CLOSED_BY[tag])
        named = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        node = Node(tag, frozenset(named.lower().replace("_", "-").split()))
        if tag in CONTENT_TAGS:
            for outer in self.open:
                outer.holds_content = True
        self.open[-1].children.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in VOID:
            self._close({tag}, frozenset() if tag in BLOCKS else BLOCKS)

    def handle_data(self, data):
        self.open[-1].children.append(data)


def parse(html: str | None) -> Node:
    """The tree of a page; a tag cut off at the end of the page is ignored."""
    builder = _Builder()
    builder.feed(re.sub(r"<[/!a-zA-Z][^<>]*\Z", "", html or ""))
    builder.close()
    return builder.root


def text_blocks(node: Node) -> list[str]:
    """Text of the blocks below ``node`` in page order, without skipped parts.

    White space inside a block becomes one space; empty blocks are left out.
    """
    blocks, parts = [], []

    def flush():
        text = " ".join("".join(parts).split())
        if text:
            blocks.append(text)
        parts.clear()

    # Each open element with whether its end also ends a block.
    stack = [(iter(node.children), True)]
    while stack:
        child = next(stack[-1][0], None)
        if child is None:
            if stack.pop()[1]:
                flush()
        elif isinstance(child, str):
            parts.append(child)
        elif child.tag in ("br", "wbr"):
            parts.append(" " if child.tag == "br" else "")
        elif not child.skipped():
            block = child.tag in BLOCKS
            if block:
                flush()
            stack.append((iter(child.children), block))
    return blocks


class Region(NamedTuple):
    """A part of a page: its place in the page's tree, its element and whether it lies in a main element."""

    place: int
    node: Node
    in_main: bool


def regions(root: Node) -> tuple[list[tuple[int, str]], list[Region]]:
    """The tree of a page, as (parent, label) per place, and its regions in page order.

    A region is an article, or an outermost element that holds text or paragraphs.
    The page itself and elements around articles are never one region; text
    that stands directly in them forms regions between their other parts.
    """
    places, found, stack = [(-1, root.step)], [], [Region(0, root, False)]
    while stack:
        place, node, in_main = stack.pop()
        inner = [c for c in node.children if isinstance(c, str) or not c.skipped()]
        if node.tag != "article" and (node.holds_content or node.tag in PAGE_TAGS):
            parts: list[Node] = []
            for child in inner:
                if isinstance(child, Node) and (child.holds_content or child.tag in CONTENT_TAGS or (
                        child.tag in BLOCKS or child.tag in PAGE_TAGS) and child.tag not in TEXT_TAGS):
                    parts.append(child)
                elif parts and parts[-1].tag == "#text":
                    parts[-1].children.append(child)
                elif not isinstance(child, str) or child.strip():
                    parts.append(Node("#text"))
                    parts[-1].children.append(child)
        elif node.tag in CONTENT_TAGS or node.tag == "#text" or any(
                c.strip() if isinstance(c, str) else c.tag in TEXT_TAGS or c.tag not in BLOCKS for c in inner):
            found.append(Region(place, node, in_main))
            continue
        else:
            parts = [c for c in inner if isinstance(c, Node)]
        first = len(places)
        places += [(place, part.step) for part in parts]
        stack += reversed([Region(first + i, part, in_main or node.tag == "main") for i, part in enumerate(parts)])
    return places, found


def _children(places: list[tuple[int, str]]) -> list[list[int]]:
    below: list[list[int]] = [[] for _ in places]
    for i, (parent, _) in enumerate(places[1:], 1):
        below[parent].append(i)
    return below


def fold_repeats(places: list[tuple[int, str]]) -> tuple[list[tuple[int, str]], list[int]]:
    """The tree with each run of equal siblings as one, and the new place of every old one."""
    below, shapes, shape = _children(places), {}, [0] * len(places)
    for i in range(len(places) - 1, -1, -1):
        runs = tuple(s for s, _ in groupby(shape[c] for c in below[i]))
        shape[i] = shapes.setdefault((places[i][1], runs), len(shapes))
    folded, moved, seen = [places[0]], [0] * len(places), {}
    for i in range(len(places)):  # parents stand before their children
        for run, (_, same) in enumerate(groupby(below[i], key=shape.__getitem__)):
            for child in same:
                at = seen.setdefault((moved[i], run), len(folded))
                if at == len(folded):
                    folded.append((moved[i], places[child][1]))
                moved[child] = at
    return folded, moved


def _best_pairs(left: list[int], right: list[int], size: dict[tuple[int, int], int]) -> list[list[int]]:
    """Table of the largest ordered matching of the first i and j children."""
    table = [[0] * (len(right) + 1)]
    for x in left:
        above, row = table[-1], [0]
        for j, y in enumerate(right):
            row.append(max(row[j], above[j + 1], above[j] + size.get((x, y), 0)))
        table.append(row)
    return table


def match_trees(a: list[tuple[int, str]], b: list[tuple[int, str]]) -> dict[int, int]:
    """Simple tree matching: the largest set of places of ``a`` and ``b`` with equal labels, parents and order."""
    if a == b:
        return {i: i for i in range(len(a))}
    left, right = _children(a), _children(b)
    pairs = [(0, 0)]
    for x, y in pairs:  # grows while it is read
        pairs += [(c, d) for c in left[x] for d in right[y] if a[c][1] == b[d][1]]
    size: dict[tuple[int, int], int] = {}
    for x, y in reversed(pairs):
        size[x, y] = 1 + _best_pairs(left[x], right[y], size)[-1][-1]
    matched, stack = {}, [(0, 0)]
    while stack:
        x, y = stack.pop()
        matched[x] = y
        table, i, j = _best_pairs(left[x], right[y], size), len(left[x]), len(right[y])
        while i and j:
            if table[i][j] == table[i - 1][j]:
                i -= 1
            elif table[i][j] == table[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                stack.append((left[x][i], right[y][j]))
    return matched


def common_places(tree: list[tuple[int, str]], reference: list[tuple[int, str]]) -> list[str]:
    """A name for every place of ``tree`` that the layouts of a host share.

    Places without a partner in ``reference`` are named by their labels below the last one that has one.
    """
    matched, names = match_trees(tree, reference), []
    for i, (parent, label) in enumerate(tree):
        names.append(str(matched[i]) if i in matched else f"{names[parent]}/{label}")
    return names


def _digest(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def read_page(html: str | None) -> dict:
    """``regions`` of a page with their text, ``marks`` (a digest of all text at each place), ``tree`` and ``layout``."""
    places, parts = regions(parse(html))
    tree, moved = fold_repeats(places)
    found = [{"place": moved[r.place], "text": "\n\n".join(text_blocks(r.node)), "article": r.node.tag in CONTENT_TAGS,
              "in_main": r.in_main} for r in parts]
    at_place: dict[int, list[str]] = {}
    for region in found:
        at_place.setdefault(region["place"], []).append(region["text"])
    return {"layout": _digest(repr(tree)), "tree": [{"parent": p, "label": t} for p, t in tree], "regions": found,
            "marks": [{"place": place, "digest": _digest("\n\n".join(texts))} for place, texts in at_place.items()]}


def layout_wrappers(read: DataFrame, store: StepTables) -> DataFrame:
    """``slots`` and ``template`` of each ``host`` and ``layout``: places whose text varies, or is the same on all pages.

    Places seen on one page only are neither.
    """
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            trees = [[[(n["parent"], n["label"]) for n in tree] for tree in batch.column(c).to_pylist()] for c in (2, 3)]
            names = pa.array([common_places(t, r) for t, r in zip(*trees)], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), names], ["host", "layout", "names"])

    layouts = store.keep(read.groupBy("host", "layout").agg(F.count("*").alias("pages"), F.first("tree").alias("tree")))
    most_frequent = layouts.groupBy("host").agg(F.max_by("tree", F.struct("pages", "layout")).alias("reference"))
    names = (layouts.join(most_frequent, "host").select("host", "layout", "tree", "reference")
             .mapInArrow(align, "host string, layout long, names array<string>")
             .select("host", "layout", F.posexplode("names").alias("place", "name")))
    texts = (read.select("host", "layout", F.explode("marks").alias("mark")).groupBy("host", "layout", "mark.place")
             .agg(F.min("mark.digest").alias("low"), F.max("mark.digest").alias("high"), F.count("*").alias("pages")))
    placed = store.keep(texts.join(names, ["host", "layout", "place"]))
    shared = placed.groupBy("host", "name").agg((F.min("low") < F.max("high")).alias("varies"),
                                                F.sum("pages").alias("seen")).where("seen > 1")
    return (placed.join(shared, ["host", "name"]).groupBy("host", "layout")
            .agg(F.expr("collect_list(place) FILTER (WHERE varies)").alias("slots"),
                 F.expr("collect_list(place) FILTER (WHERE NOT varies)").alias("template")))


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                      html_col: str = "html") -> DataFrame:
    """One row per page: id, url and ``text``, its blocks joined by blank lines.

    A page with article elements gives these and the slots beside them in its main
    element; any other page gives all that isn't template, or everything if nothing
    else is left. Null or empty html gives an empty text. Pages without a host
    count as one host.
    """
    store = StepTables(pages.sparkSession, "page-regions")
    source = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"),
                          url_host(F.col(url_col)).alias("host"))
    region = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string()), ("article", pa.bool_()), ("in_main", pa.bool_())]))
    mark = pa.list_(pa.struct([("place", pa.int32()), ("digest", pa.int64())]))
    tree = pa.list_(pa.struct([("parent", pa.int32()), ("label", pa.string())]))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, html in text_chunks(batches, "html"):
            found = [read_page(h) for h in html]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(n)) for n in ("id", "url", "host")),
                 *(pa.array([f[n] for f in found], t) for n, t in (
                     ("layout", pa.int64()), ("tree", tree), ("marks", mark), ("regions", region)))],
                ["id", "url", "host", "layout", "tree", "marks", "regions"])
    id_type = source.schema["id"].dataType.simpleString()
    # Written first: the pages are parsed once, and the short list of wrappers then travels to them.
    pages_read = store.keep(source.mapInArrow(
        read, f"id {id_type}, url string, host string, layout long, tree array<struct<parent: int, label: string>>, "
              "marks array<struct<place: int, digest: long>>, "
              "regions array<struct<place: int, text: string, article: boolean, in_main: boolean>>"))
    wrappers = store.keep(layout_wrappers(pages_read, store))
    content = F.expr("""CASE WHEN exists(regions, r -> r.article AND r.text <> '')
                                  THEN filter(regions, r -> r.article OR r.in_main AND array_contains(slots, r.place))
                             ELSE filter(regions, r -> NOT array_contains(template, r.place)) END""")
    # A layout that shares no place with any page has no wrapper.
    none = F.array().cast("array<int>")
    return (pages_read.drop("marks", "tree").join(wrappers, ["host", "layout"], "left")
            .withColumn("slots", F.coalesce("slots", none)).withColumn("template", F.coalesce("template", none))
            .withColumn("content", content)
            .withColumn("content", F.expr("IF(exists(content, r -> r.text <> ''), content, regions)"))
            .select(F.col("id").alias(id_col), F.col("url").alias(url_col), F.expr(
                "array_join(transform(filter(content, r -> r.text <> ''), r -> r.text), '\n\n')").alias("text")))
