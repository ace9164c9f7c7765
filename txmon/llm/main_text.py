"""Main text of web pages by wrapper induction.

Pages of one host come from one template. Their element trees are aligned by
simple tree matching into a wrapper: a node whose text is the same on nearly all
pages belongs to the template, a node whose text varies is a content slot. Each
task aligns the pages it holds, and the wrappers of a host are then aligned
with each other in several rounds. Nodes that few pages have are dropped on the
way, so every page counts and no host has to fit into one task.

A page's text is then read with its host's wrapper, which leaves out template
texts wherever they stand. ``article`` and ``main`` elements narrow the reading
down where they hold most of the host's text. Menus, page footers, forms and the
like are left out by their tag, and blocks whose class or id is a word such as
``sidebar``, ``ad`` or ``comments`` by that word, unless they hold an article. A
name that only has such a word in it counts if the wrapper shows a side part of
the template. A heading that many pages share stays where a page's own text
follows it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txmon.llm.common import text_or_empty
from txmon.sources.tables import read_table, stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template head title svg canvas iframe object select textarea button dialog".split())
FURNITURE = frozenset("nav footer aside form menu".split())
FURNITURE_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog form menu menubar".split())
#: Parts of class and id names that hint at what is not the article.
FURNITURE_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "gdpr masthead menu modal nav navbar navigation newsletter notice outbrain popup promo promoted recommended related "
    "reply replies respond share sharing sidebar signup social sponsor sponsored subscribe subscription taboola toolbar widget".split())
COMMENT_NAMES = frozenset("comment comments reply replies".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCKS = frozenset(
    "#page address article blockquote body caption center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody tfoot thead tr ul aside".split())
#: Open elements that a start tag closes, up to the nearest of the containers.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
NAME_PARTS = re.compile(r"[a-z]+")
SHARED_NAME = re.compile(r"[a-z]+(?:[-_]+[a-z]+){0,2}")
MAX_DEPTH = 200
#: A text is the template's when at least so many pages have it in one place.
MIN_PAGES = 3
#: By how large a share of its pages a template text leads over other texts in its
#: place: it is on four fifths of them.
MIN_LEAD = 0.6
EQUAL_TEXT = 1_000
MAX_CELLS = 2_500
#: Pages that are aligned one by one before rare nodes are dropped, and the share
#: of pages below which a node is rare.
PAGES_AT_ONCE = 64
RARE = 0.05
#: Into how many groups a host's wrappers are dealt in each round of merging.
MERGE_GROUPS = (1_024, 32, 1)
MAX_HOSTS_HELD = 2_000


class Element:
    __slots__ = ("children", "furniture", "mark", "named", "role", "skip", "tag")

    def __init__(self, tag: str, attributes: list[tuple[str, str | None]] = ()):
        self.tag, self.children = tag, []
        self.mark = self.role = ""
        self.skip, self.named, self.furniture = tag in HIDDEN or tag in FURNITURE, False, False
        if not attributes or self.skip:
            return
        values = {k: v or "" for k, v in attributes}
        self.mark = " ".join(f"{values.get('id', '')} {values.get('class', '')}".lower().split())
        self.role = values.get("role", "").lower()
        self.skip = (
            self.role in FURNITURE_ROLES
            or "hidden" in values or values.get("aria-hidden") == "true" or "display:none" in values.get("style", "").replace(" ", ""))
        words = COMMENT_NAMES if tag in ("article", "main") else FURNITURE_NAMES
        self.furniture = tag not in ("html", "body") and not words.isdisjoint(self.mark.split())
        self.named = bool(self.mark and FURNITURE_NAMES.intersection(NAME_PARTS.findall(self.mark)))


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however badly it is nested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#page")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES:
            self._close(*CLOSES[tag])
        elif tag in BLOCKS:
            self._close({"p"}, BLOCKS - {"p"})
        element = Element(tag, attrs)
        self.open[-1].children.append(element)
        if tag not in VOID and len(self.open) < MAX_DEPTH:
            self.open.append(element)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.open[-1].tag == tag:
            self.open.pop()

    def handle_endtag(self, tag):
        self._close({tag}, ())

    def _close(self, tags, within) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in tags:
                del self.open[i:]
                return
            if self.open[i].tag in within:
                return

    def handle_data(self, data):
        self.open[-1].children.append(data)


def page_tree(html: str, by_name: bool = True) -> Element:
    """The element tree of a page; with ``by_name``, blocks named as furniture
    are marked to be skipped."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    if by_name:
        skip_furniture(builder.root)
    return builder.root


def skip_furniture(element: Element) -> bool:
    """Marks blocks named as furniture that hold no article. Returns whether the
    element is or holds an article."""
    inner = [skip_furniture(c) for c in element.children if not isinstance(c, str) and not c.skip]
    article = any(inner) or kind(element) in ("article", "main") and not element.furniture
    element.skip = element.skip or element.furniture and not article
    return article


# A wrapper node is a list: label, pages, text digest ("" without text, None when
# no text prevails), how many more pages have that text than another, characters
# of text over all pages, children in page order.
LABEL, PAGES, TEXT, VOTES, SIZE, CHILDREN = range(6)


def kind(element: Element) -> str:
    return "main" if element.role == "main" else element.tag


def label(element: Element) -> str:
    """Tag and first telling name of an element. Names with digits or of many
    words belong to single pages, as do the names of articles."""
    if kind(element) in ("article", "main", "body"):
        return kind(element)
    return next((f"{kind(element)} {name}" for name in element.mark.split() if SHARED_NAME.fullmatch(name)), kind(element))


def own_parts(block: Element) -> tuple[str, list[Element]]:
    """Text of a block and the blocks right below it. Text in inline elements
    counts as their block's; what is never content is left out."""
    texts, blocks = [], []

    def gather(inline: Element) -> None:
        for child in inline.children:
            if isinstance(child, str):
                texts.append(child)
            elif child.skip:
                continue
            elif child.tag in BLOCKS:
                blocks.append(child)
            else:
                gather(child)

    gather(block)
    return " ".join("".join(texts).split()), blocks


def text_digest(text: str) -> str:
    return blake2b(text.encode("utf-8", "replace"), digest_size=6).hexdigest() if text else ""


def page_wrapper(element: Element) -> list:
    """The wrapper of a single page: a node for each of its blocks."""
    text, blocks = own_parts(element)
    return [label(element), 1, text_digest(text), 1, len(text), [page_wrapper(b) for b in blocks]]


def similarity(a: list, b: list) -> int:
    """Weight of the best matching of two trees with order and ancestry kept. A
    pair of equal texts outweighs any usual number of pairs with equal labels."""
    if a[LABEL] != b[LABEL]:
        return 0
    own = EQUAL_TEXT if a[TEXT] and a[TEXT] == b[TEXT] else 1
    return own + matching(a[CHILDREN], b[CHILDREN])[0] if a[CHILDREN] and b[CHILDREN] else own


def matching(left: list[list], right: list[list]) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching of two lists of siblings: its weight and the pairs.
    Very long lists are matched half by half, so the work grows with their length."""
    if not left or not right:
        return 0, []
    if len(left) * len(right) > MAX_CELLS:
        i, j = len(left) // 2, len(right) // 2
        first, pairs = matching(left[:i], right[:j])
        second, more = matching(left[i:], right[j:])
        return first + second, pairs + [(i + x, j + y) for x, y in more]
    best = [[0] * (len(right) + 1)]
    for x in left:
        above, row, last = best[-1], [0], 0
        for j, y in enumerate(right):
            last = max(last, above[j + 1], above[j] + similarity(x, y) if x[LABEL] == y[LABEL] else 0)
            row.append(last)
        best.append(row)
    pairs, i, j = [], len(left), len(right)
    while i and j:
        if best[i][j] == best[i - 1][j]:
            i -= 1
        elif best[i][j] == best[i][j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs.append((i, j))
    return best[-1][-1], pairs[::-1]


def merge_wrappers(a: list, b: list) -> list:
    """The wrapper of the pages of two wrappers with one root label."""
    left, right = a[CHILDREN], b[CHILDREN]
    labels = [x[LABEL] for x in left]
    if labels == [y[LABEL] for y in right] and len(set(labels)) == len(labels):
        pairs = [(i, i) for i in range(len(left))]
    else:
        pairs = matching(left, right)[1]
    children, i, j = [], 0, 0
    for x, y in pairs:
        children += [*left[i:x], *right[j:y], merge_wrappers(left[x], right[y])]
        i, j = x + 1, y + 1
    children += left[i:] + right[j:]
    if a[TEXT] == b[TEXT]:
        text, votes = a[TEXT], a[VOTES] + b[VOTES]
    else:
        text, votes = (a if a[VOTES] > b[VOTES] else b)[TEXT], abs(a[VOTES] - b[VOTES])
    return [a[LABEL], a[PAGES] + b[PAGES], text if votes else None, votes, a[SIZE] + b[SIZE], children]


def without_rare(node: list, pages: int) -> list:
    """A wrapper without the nodes that few of its pages have; their text counts
    as their parent's. What is left can't grow with the number of pages."""
    kept = [without_rare(c, pages) for c in node[CHILDREN] if c[PAGES] >= RARE * pages]
    dropped = sum(all_text(c) for c in node[CHILDREN] if c[PAGES] < RARE * pages)
    return [*node[:SIZE], node[SIZE] + dropped, kept]


def merge_many(wrappers: list[list]) -> list:
    """One wrapper from several, merged in pairs."""
    while len(wrappers) > 1:
        pairs = [merge_wrappers(a, b) for a, b in zip(wrappers[::2], wrappers[1::2], strict=False)]
        wrappers = [without_rare(w, w[PAGES]) for w in pairs] + (wrappers[-1:] if len(wrappers) % 2 else [])
    return wrappers[0]


def is_template(node: list, pages: int) -> bool:
    """Whether a node's text belongs to the template of a host with so many pages."""
    return bool(node[TEXT]) and node[VOTES] >= max(MIN_PAGES, MIN_LEAD * node[PAGES]) and 2 * node[PAGES] >= pages


def slot_text(node: list, pages: int) -> int:
    """Characters in the content slots of a tree."""
    return (0 if is_template(node, pages) else node[SIZE]) + sum(slot_text(c, pages) for c in node[CHILDREN])


def all_text(node: list) -> int:
    return node[SIZE] + sum(map(all_text, node[CHILDREN]))


def text_inside(node: list, tag: str, pages: int) -> tuple[int, int]:
    """Characters within the outermost elements of a tag, and those in content
    slots outside of them."""
    if node[LABEL].split(" ", 1)[0] == tag:
        return all_text(node), 0
    parts = [text_inside(c, tag, pages) for c in node[CHILDREN]]
    return sum(p[0] for p in parts), sum(p[1] for p in parts) + (0 if is_template(node, pages) else node[SIZE])


def holds_article(node: list) -> bool:
    return node[LABEL].split(" ", 1)[0] in ("article", "main") or any(map(holds_article, node[CHILDREN]))


def reading_rules(wrapper: list) -> dict:
    """What a wrapper says about reading a page: the ``root`` elements that hold
    the main text, and for each block (``below`` its parent, by label) the digests
    of its template ``texts`` and whether it is a ``side`` part: one that many
    pages have and that holds no article and less than half of the host's text."""
    pages = wrapper[PAGES]
    most = slot_text(wrapper, pages) / 2

    def rules(nodes: list[list]) -> dict:
        groups: dict[str, list] = {}
        for node in nodes:
            for child in node[CHILDREN]:
                groups.setdefault(child[LABEL], []).append(child)
        below = {name: found for name, group in groups.items() if (found := rules(group))}
        texts = sorted({n[TEXT] for n in nodes if is_template(n, pages)})
        side = sum(n[PAGES] for n in nodes) >= MIN_PAGES and not any(map(holds_article, nodes)) and sum(slot_text(n, pages) for n in nodes) < most
        return {k: v for k, v in (("texts", texts), ("below", below), ("side", side)) if v}

    root = "#page"
    for tag in ("main", "article"):
        inside, outside = text_inside(wrapper, tag, pages)
        if inside and inside >= outside:
            root = tag
    return {**rules([wrapper]), "root": root}


def read_blocks(page: Element, rules: dict, root: str) -> str:
    """Text within the ``root`` elements of a page, one line for each block,
    without the template texts of the rules."""
    blocks: list[list[str]] = [[]]
    written = 0

    def read(element: Element, own: dict, inside: bool, in_content: bool, template: bool) -> None:
        nonlocal written
        block = element.tag in BLOCKS
        headings: list[tuple[list[str], str]] = []
        if block:
            blocks.append([])
            inside = inside or kind(element) == root
            in_content = in_content or kind(element) in ("article", "main")
            template = "texts" in own and text_digest(own_parts(element)[0]) in own["texts"]
        for child in element.children:
            if isinstance(child, str):
                if inside and not template:
                    blocks[-1].append(child)
                    written += not child.isspace()
            elif not child.skip and (in_content or child.tag != "header"):
                known = own.get("below", {}).get(label(child), {}) if child.tag in BLOCKS else own
                if child.named and child.tag in BLOCKS and "side" in known:
                    continue
                if child.tag in HEADINGS and inside and element.tag not in ("#page", "body"):
                    text = own_parts(child)[0]
                    if text_digest(text) in known.get("texts", ()):
                        blocks.extend([[], []])
                        headings.append((blocks[-2], text))
                        continue
                if child.tag in ("br", "td", "th", "img"):
                    blocks[-1].append(" ")
                before = written
                read(child, known, inside, in_content, template)
                if written > before:
                    for line, text in headings:
                        line.append(text)
                    headings.clear()
        if block:
            blocks.append([])

    read(page, rules, False, False, False)
    lines = (" ".join("".join(parts).split()) for parts in blocks)
    return "\n".join(line for line in lines if line)


def main_text(html: str, rules: dict | None = None) -> str:
    """Main text of a page, one line for each block, by the reading rules of its
    host or of the page alone. Where nothing but template text is left, the page
    is a copy of the host's others and keeps it. Where the names leave nothing, they
    are taken to mean something else."""
    for page in map(page_tree, (html, html), (True, False)):
        own = rules or reading_rules(page_wrapper(page))
        text = (
            read_blocks(page, own, own["root"]) or read_blocks(page, {}, own["root"])
            or read_blocks(page, own, "#page") or read_blocks(page, {}, "#page"))
        if text or not holds_furniture(page):
            break
    return text


def holds_furniture(element: Element) -> bool:
    return element.furniture or any(holds_furniture(c) for c in element.children if not isinstance(c, str))


def host_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` from rows of ``host`` and ``html``; the wrapper is
    JSON. Pages without a host have none."""

    def induce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: dict[str, list[list]] = {}

        def flush() -> pd.DataFrame:
            rows = pd.DataFrame({"host": list(held), "wrapper": [json.dumps(merge_many(w)) for w in held.values()]}, dtype=object)
            held.clear()
            return rows

        for batch in batches:
            for host, html in zip(batch["host"], batch["html"], strict=True):
                own, parts = page_wrapper(page_tree(html)), held.setdefault(host, [])
                if parts and parts[-1][PAGES] < PAGES_AT_ONCE:
                    parts[-1] = merge_wrappers(parts[-1], own)
                else:
                    if len(parts) == 2:
                        parts[:] = [merge_many(parts)]
                    parts.append(own)
                if len(held) > MAX_HOSTS_HELD:
                    yield flush()
        yield flush()

    @F.pandas_udf("string")
    def combine(parts: pd.Series) -> pd.Series:
        return pd.Series([w[0] if len(w) == 1 else json.dumps(merge_many([json.loads(x) for x in w])) for w in parts], dtype=object)

    wrappers = pages.where("host IS NOT NULL").mapInPandas(induce, "host string, wrapper string")
    for groups in MERGE_GROUPS:
        dealt = wrappers.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(groups)).alias("part"))
        wrappers = dealt.agg(F.sort_array(F.collect_list("wrapper")).alias("parts")).select("host", combine("parts").alias("wrapper"))
    return wrappers


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``(page_id, url, text, n_chars)``, one row per input row.

    Null and empty pages, and pages of furniture only, have an empty text. A
    page without a readable URL, or alone on its host, is read without a
    wrapper. Repeated rows repeat; other columns are ignored."""
    host = F.lower(F.expr("try_parse_url(url, 'HOST')"))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), text_or_empty(html_col).alias("html")).withColumn("host", host)
    wrappers = stored(host_wrappers(rows.select("host", "html")), "host_wrappers")

    @F.pandas_udf("string")
    def read(html: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known: dict[str, dict] = {}
        for texts, hosts in html:
            out = []
            for text, wrapper in zip(texts, hosts, strict=True):
                if wrapper is not None and wrapper not in known:
                    if len(known) > MAX_HOSTS_HELD:
                        known.clear()
                    known[wrapper] = reading_rules(json.loads(wrapper))
                out.append(main_text(text, known.get(wrapper)))
            yield pd.Series(out, dtype=object)

    read_text = rows.join(wrappers, "host", "left").select("page_id", "url", read("html", "wrapper").alias("text"))
    return read_text.withColumn("n_chars", F.length("text").cast("long"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
