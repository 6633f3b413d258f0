"""Main text of web pages by composite text density.

A page is read into a tree of elements.  Every element gets a density: its
characters per tag, lowered the more of them stand in links, relative to the
page as a whole.  The element whose children have the largest sum of
densities is the core of the main text, together with the rest of its
``article`` element if it has one.  The fewest characters per tag on its path up
to the page body give the threshold: other blocks with at least half of that,
mostly not in links, are main text too.

Elements that never have main text, such as navigation and scripts, are left
out.  So are forms and elements with a word like ``ad``, ``comments`` or
``share`` in their class, id or role, but not those that frame an article or,
without one, most of the page.  Within the main text, running text under a vague
word such as ``related`` is kept; comments, adverts and notices never are.

Headlines right before the main text and short paragraphs right after it belong
to it as well.
"""

from __future__ import annotations

import html
import re
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(?P<raw>script|style|textarea|title|iframe|noscript|template|svg|select)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*'|[^\s>]*+))*+)>",
    re.S | re.I,
)
_CUE = re.compile(r"\b(?:class|id|role|aria-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_HIDDEN = re.compile(r"\s(?:aria-)?hidden(?:=\"?(?:true|hidden|)\"?)?(?=\s|$)|display\s*:\s*none", re.I)

#: Elements without article text.
DROPPED = frozenset("nav footer aside button menu dialog head object audio video canvas map datalist".split())
#: Words of a class, id or role that mark such elements.
CUES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner comment comments disqus "
    "reply replies cookie cookies consent gdpr notice notices alert sidebar menu nav navbar navigation breadcrumb "
    "breadcrumbs footer header masthead share sharing social related recommended newsletter subscribe signup login "
    "popup modal overlay widget toolbar pagination pager search contentinfo complementary".split()
)
#: Those of them that running text doesn't refute.
FIRM_CUES = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion comment comments disqus reply "
    "replies cookie cookies consent gdpr notice notices newsletter subscribe".split()
)
#: Words that begin the name of a state, as in ``has-comments``.
STATES = frozenset("has is no with without".split())
#: What became of an element: a vague or firm cue against it, not shown, or never main text.
CUE, FIRM_CUE, HIDDEN, NEVER = 1, 2, 3, 4
#: Characters per tag of running text, at least.
RUNNING = 40
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
#: Start tags that end an open element, which need not be closed itself.
IMPLIED_END = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_SCOPES = frozenset("ul ol dl table article section div td th main body blockquote".split())
_ARTICLE = frozenset(("article", "main"))
_HEADLINES = frozenset(("h1", "h2", "h3"))
#: Elements named after what they say rather than what they are for.
_NAMED = (INLINE - {"a"}) | frozenset("h1 h2 h3 h4 h5 h6 dt pre html body main".split())


class Node:
    __slots__ = ("tag", "parent", "children", "pieces", "dropped", "chars", "tags", "link_chars", "link_tags", "density")

    def __init__(self, tag: str, parent: Node | None, dropped: int):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.children: list[Node] = []
        self.pieces: list[str | Node] = []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = 0.0


def _boilerplate(tag: str, attrs: str, parent: Node) -> int:
    """What speaks against an element, or 0 if it may have main text."""
    if tag in DROPPED:
        return NEVER
    if tag == "header":
        at: Node | None = parent
        while at and at.tag not in _ARTICLE:
            at = at.parent
        return 0 if at else NEVER
    if attrs and tag not in ("html", "body", "main") and _HIDDEN.search(attrs):
        return HIDDEN
    if tag == "form":
        return CUE
    if not attrs or tag in _NAMED:
        return 0
    names = [re.findall(r"[a-z]+", name) for m in _CUE.findall(attrs) for name in m.lower().split()]
    words = {w for name in names if name and name[0] not in STATES for w in name}
    return 0 if words.isdisjoint(CUES) else CUE if words.isdisjoint(FIRM_CUES) else FIRM_CUE


def parse(page: str) -> Node:
    """The tree of a page's elements, with open elements closed as browsers do."""
    root = at = Node("body", None, 0)
    done = 0

    def close(names: set[str] | frozenset[str], node: Node) -> Node:
        found: Node | None = node
        while found and found.parent and found.tag not in names:
            if found.tag in _SCOPES:
                return node
            found = found.parent
        return found.parent if found and found.parent else node

    for match in _TOKEN.finditer(page):
        if match.start() > done:
            at.pieces.append(page[done : match.start()])
        done = match.end()
        tag = (match["tag"] or "").lower()
        if not tag or tag in ("html", "body"):
            continue
        if match["end"]:
            found: Node | None = at
            while found and found.tag != tag:
                found = found.parent
            if found and found.parent:
                at = found.parent
            continue
        if tag not in INLINE:
            at = close({"p"}, at) if tag != "br" else at
            at = close(IMPLIED_END[tag], at) if tag in IMPLIED_END else at
        node = Node(tag, at, _boilerplate(tag, match["attrs"], at))
        if tag in _ARTICLE and not node.dropped:
            above: Node | None = at
            while above:  # a cue on a frame around the whole article says nothing
                above.dropped = above.dropped if above.dropped == NEVER else 0
                above = above.parent
        at.children.append(node)
        at.pieces.append(node)
        if tag not in VOID:
            at = node
    at.pieces.append(page[done:])
    return root


def _in_order(root: Node, most: int = 0) -> list[Node]:
    """Elements dropped for nothing worse than ``most``, parents first."""
    nodes, found = [root], []
    while nodes:
        node = nodes.pop()
        if node.dropped <= most:
            found.append(node)
            nodes += node.children
    return found


def _measure(nodes: list[Node]) -> None:
    for node in nodes:
        node.chars = node.tags = node.link_chars = node.link_tags = 0
    for node in reversed(nodes):
        node.chars += sum(len(x.strip()) for x in node.pieces if isinstance(x, str))
        if node.tag == "a":
            node.link_chars, node.link_tags = node.chars, node.link_tags + 1
        if node.parent:
            up = node.parent
            up.chars, up.tags = up.chars + node.chars, up.tags + node.tags + 1
            up.link_chars, up.link_tags = up.link_chars + node.link_chars, up.link_tags + node.link_tags
    page = nodes[0]
    in_links = page.link_chars / max(page.chars, 1)
    for node in nodes:
        if node.chars:
            plain = max(node.chars - node.link_chars, 1)
            base = log(node.chars / plain * node.link_chars + in_links * node.chars + e)
            ratio = node.chars / max(node.link_chars, 1) * max(node.tags, 1) / max(node.link_tags, 1)
            # a divisor of at least 1 keeps the density of text without links finite
            node.density = node.chars / max(node.tags, 1) * log(max(ratio, 1)) / max(log(base), 1)


def _per_tag(node: Node) -> float:
    return node.chars / max(node.tags, 1)


def _runs(node: Node, least: float) -> bool:
    """Whether an element has ``least`` characters per tag, and most of them outside links."""
    return node.chars > 0 and _per_tag(node) >= least and 2 * node.link_chars <= node.chars


def _is_sentence(node: Node) -> bool:
    """Whether a paragraph without links ends like a sentence and isn't a copyright line."""
    text = "".join(x for x in node.pieces if isinstance(x, str)).strip()
    return not node.link_chars and text.endswith((".", "!", "?", "…", "”", '"')) and not re.search("©|&copy;", text)


def article(root: Node) -> list[Node | str]:
    """The elements and bare texts that make up the main text, in order."""
    nodes = _in_order(root, FIRM_CUE)
    _measure(nodes)
    cued = [n for n in nodes if n.dropped]
    if not any(n.tag in _ARTICLE and not n.dropped for n in nodes):
        for node in cued:
            if 4 * node.chars > 3 * root.chars:  # a frame around the page
                node.dropped = 0
    if cued:
        nodes = _in_order(root)
        _measure(nodes)
    sums = [sum(c.density for c in n.children if not c.dropped) for n in nodes]
    best = nodes[max(range(len(nodes)), key=sums.__getitem__)]
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(map(_per_tag, path)) / 2
    best = next((n for n in path if n.tag == "article"), best)
    above = set(path[path.index(best) + 1 :])

    parts: list[Node | str] = []
    headlines: list[Node | str] = []
    follows = False  # whether nothing else was left out since the last part
    todo: list[Node | str] = [root]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            main = len(item.strip()) >= max(least, 1)
        else:
            main = item is best or not item.dropped and item not in above and _runs(item, least)
        if main:
            parts += [*headlines, item]
            headlines, follows = [], True
        elif isinstance(item, str) or item.dropped:
            continue
        elif item.tag in _HEADLINES and item.chars and not item.link_chars:
            headlines.append(item)
        elif item.tag == "p" and follows and not headlines and _is_sentence(item):
            parts.append(item)
        elif item in above or item.children:
            todo += reversed(item.pieces if item in above else item.children)
        elif item.chars:
            headlines, follows = [], False

    for part in parts:
        inside = [] if isinstance(part, str) else [part]
        while inside:
            node = inside.pop()
            if node.dropped == CUE and _runs(node, min(_per_tag(part), RUNNING)):
                node.dropped = 0
            if not node.dropped:
                inside += node.children
    return parts


def _text(found: list[Node | str]) -> str:
    parts: list[str] = []
    todo = [x for part in reversed(found) for x in (part, " ")]
    while todo:
        item = todo.pop()
        if isinstance(item, str):
            parts.append(html.unescape(item) if "&" in item else item)
        elif not item.dropped:
            if item.tag in INLINE:
                todo += reversed(item.pieces)
            else:
                todo += [" ", *reversed(item.pieces), " "]
    return " ".join("".join(parts).split())


def main_text(page: str | None) -> str:
    """The main text of a page: its blocks joined by single spaces; empty if there is none."""
    return _text(article(parse(page))) if page else ""


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for every row; a null or empty html has an empty text."""

    def extract(batches):
        for batch in batches:
            texts = pa.array([main_text(x.as_py()) for x in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], texts], names=["page_id", "url", "text"])

    rows = pages.select(F.col("page_id").cast("bigint"), "url", "html")
    return rows.mapInArrow(extract, "page_id bigint, url string, text string")
