"""Main text of web pages by composite text density.

Every block element of a page gets a density: its characters outside links for
each tag in it.  An article is a run of dense blocks, so the element whose
children's densities have the largest sum is its core.  The smallest density on
the way from there up to the body is the threshold: the selection grows to each
parent that has another child at least that dense.  An ``article`` or ``main`` that
holds most of the text is the selection itself.

Elements named as menus, adverts and the like are dropped first, but a name such
as ``has-sidebar`` may also stand on the article's own wrapper.  So a name marks
nothing if its elements hold most of the page's text and either the article's
heading or name as well, or hardly any text stands beside them.  Inside an article, a
name with words of its own, such as ``search-algorithms``, marks only lists of links.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that never hold article text.
SKIPPED = frozenset("script style noscript template head title nav footer aside button label select textarea iframe svg canvas object dialog menu".split())
#: Words in class, id or role that mark menus, notices, adverts, comments and the like.
MARKED = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies copyright disqus footer form gdpr "
    "masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo promoted recommended related replies "
    "reply search share sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that say no more about an element's text than that it is part of the layout.
LAYOUT = frozenset("area bar block body bottom box button buttons container content entry footer group holder inner item items left links list main page panel post posts right row section site slot thread top unit wrap wrapper".split())
#: Elements whose id is the target of a link, not a name.
ANCHORS = frozenset("a b blockquote dd dt em h1 h2 h3 h4 h5 h6 i li p pre span strong".split())
#: Marked words of notices, which may be all the text of a page without an article.
NOTICES = frozenset("consent cookie cookies gdpr".split())
#: Words in class or id that name the article itself.
ARTICLE = frozenset("article content entry main post story".split())
#: Elements that stand on their own; all others run on in the text around them.
BLOCKS = frozenset(
    "html body main article section header div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd blockquote pre figure figcaption form table thead tbody tfoot tr caption address details summary hr fieldset".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that an opening tag of the same group ends, and where the search for them stops.
ENDED_BY = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}), "option": ({"option"}, {"select"})}


def _words(name: str) -> set[str]:
    return set(re.split(r"[^a-z]+", name))


class Node:
    """A block or marked element: its parts (texts and elements), characters, characters in links, and tags.

    ``marks`` are its names with a marked word; ``named`` tells that another of its names is the article's.
    """

    __slots__ = ("chars", "kept", "linked", "marks", "named", "parent", "parts", "tag", "tags")

    def __init__(self, tag: str, parent: Node | None, kept: bool):
        self.tag, self.parent, self.kept = tag, parent, kept
        self.parts: list[str | Node] = []
        self.chars = self.linked = 0
        self.tags = 1
        self.marks: frozenset[str] = frozenset()
        self.named = False

    def density(self) -> float:
        return max(0, self.chars - self.linked) / self.tags

    def density_sum(self) -> float:
        blocks = [p for p in self.parts if isinstance(p, Node) and p.kept]
        own = sum(len(p) for p in self.parts if isinstance(p, str)) / self.tags
        return sum(b.density() for b in blocks) + own if blocks else self.density()


class _Page(HTMLParser):
    """Tree of the block elements of a page, with unclosed and stray tags put right."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.node = Node("html", None, True)
        self.open: list[tuple[str, Node, bool]] = []  # tag, block around it, whether its text is kept
        self.keep, self.links = True, 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCKS:
            self._end({"p"}, {"table", "td", "th", "li", "button"})
        if tag in ENDED_BY:
            self._end(*ENDED_BY[tag])
        if tag in VOID:
            self.node.parts.append(" ")
            self.node.tags += 1
            return
        if tag in ("td", "th"):
            self.node.parts.append(" ")
        self.open.append((tag, self.node, self.keep))
        naming = ("class", "role") if tag in ANCHORS else ("class", "id", "role")
        names = " ".join(v.lower() for k, v in attrs if k in naming and v).split()
        names += ["form"] if tag == "form" else []
        page_header = tag == "header" and not any(t in ("article", "main") for t, _, _ in self.open)
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        outer = tag in ("html", "body", "main", "article")
        self.keep = self.keep and not (tag in SKIPPED or page_header or hidden)
        marks = frozenset() if outer else frozenset(n for n in names if MARKED & _words(n))
        self.links += tag == "a"
        self.node.tags += 1
        if tag in BLOCKS or marks:
            child = Node(tag, self.node, self.keep)
            if marks:
                child.marks = marks
                child.named = any(ARTICLE & _words(n) for n in names if n not in marks)
            self.node.parts.append(child)
            self.node = child

    def handle_endtag(self, tag):
        if tag == "p" or tag not in BLOCKS:
            self._end({tag}, BLOCKS - {tag})
        else:
            self._end({tag}, ())

    def handle_data(self, data):
        if self.keep:
            self.node.parts.append(data)
            size = len("".join(data.split()))
            self.node.chars += size
            self.node.linked += size if self.links else 0

    def _end(self, tags, barrier) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] in tags:
                self.links -= sum(t == "a" for t, _, _ in self.open[i:])
                _, self.node, self.keep = self.open[i]
                del self.open[i:]
                return
            if self.open[i][0] in barrier:
                return


def _drop_marked(blocks: list[Node]) -> None:
    """Drop the elements with a mark, unless it is a name of the layout that wraps the article."""
    size = {id(node): node.chars - node.linked for node in blocks}
    linked = {id(node): node.linked for node in blocks}
    headed = {id(node) for node in blocks if node.tag in ("h1", "main")}
    for node in reversed(blocks):
        if node.parent:
            size[id(node.parent)] += size[id(node)]
            linked[id(node.parent)] += linked[id(node)]
            if id(node) in headed:
                headed.add(id(node.parent))
    total, beside = size[id(blocks[0])], 0
    within: dict[int, frozenset[str]] = {}  # the marks of each element and of those around it
    held, wrapping = Counter(), set()
    for node in blocks:
        around = within[id(node.parent)] if node.parent else frozenset()
        within[id(node)] = around | node.marks if node.marks - around else around
        beside += 0 if within[id(node)] else node.chars - node.linked
        for name in node.marks - around:
            held[name] += size[id(node)]
        if node.named or id(node) in headed:
            wrapping |= node.marks
    alone = beside * 4 < total
    held = {name: n for name, n in held.items() if name in wrapping or (alone and not NOTICES & _words(name))}
    layout = sorted((name for name, n in held.items() if n * 2 > total), key=len, reverse=True)

    def own(name: str) -> str:
        """The name without that of the layout which it adds to, as in ``widget-heading``."""
        return next((name[len(x) :] for x in layout if name.startswith(x) and not name[len(x) :][:1].isalpha()), name)

    article = set()
    for node in blocks:
        names = [words for name in node.marks if MARKED & (words := _words(own(name)) - {""})]
        if id(node.parent) in article and size[id(node)] > linked[id(node)]:
            names = [words for words in names if words <= MARKED | LAYOUT]
        node.kept = not names
        if node.tag in ("article", "main") or id(node.parent) in article:
            article.add(id(node))


def _blocks_of(root: Node) -> list[Node]:
    """All kept blocks, parents first."""
    found, todo = [], [root]
    while todo:
        node = todo.pop()
        found.append(node)
        todo += [p for p in reversed(node.parts) if isinstance(p, Node) and p.kept]
    return found


def _lines(root: Node) -> list[str]:
    """Text of each block in page order; text around an inner block makes blocks of its own."""
    lines, run, todo = [], [], [root]
    while todo:
        part = todo.pop()
        if isinstance(part, str):
            run.append(part)
            continue
        if part is not None and part.tag not in BLOCKS:
            todo += reversed(part.parts) if part.kept else ()
            continue
        lines.append("".join(run))
        run = []
        if part is not None and part.kept:
            todo += [None, *reversed(part.parts)]
    return [x for x in (" ".join(line.split()) for line in [*lines, "".join(run)]) if x]


def main_text(html: str | None) -> str:
    """The article of a page, a line for each block; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    blocks = _blocks_of(page.root)
    if any(node.marks for node in blocks):
        _drop_marked(blocks)
        blocks = _blocks_of(page.root)
    for node in reversed(blocks):
        if node.parent:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            node.parent.tags += node.tags
    whole = [n for n in blocks if n.tag in ("article", "main") and 2 * (n.chars - n.linked) > blocks[0].chars - blocks[0].linked]
    if whole:  # each lies in the one before
        return "\n".join(_lines(whole[-1]))
    best = max(blocks, key=Node.density_sum)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density() for node in path)
    chosen = best
    for node, parent in zip(path, path[1:], strict=False):
        if any(isinstance(p, Node) and p.kept and p is not node and p.density() >= threshold for p in parent.parts):
            chosen = parent
    return "\n".join(_lines(chosen))


def extract_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(page, text): the input row as a struct without its html, and the main text of the whole page.

    A null or empty page has an empty text.  Broken markup never fails a page.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c != html_col])

    def extract(batches):
        for batch in batches:
            text = pa.array([main_text(x) for x in batch["html"].to_pylist()], pa.string())
            yield pa.record_batch([batch["page"], text], names=["page", "text"])

    rows = pages.select(rest.alias("page"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(extract, f"page {rows.schema['page'].dataType.simpleString()}, text string")
