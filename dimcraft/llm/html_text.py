"""Main text of web pages by tree scoring.

Paragraphs pass points for their length and commas to their ancestors, less the further up; links take points
away.  The container with most points is kept with the text that stands around it, of any length; menus, notices,
forms and the like are left out wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

_TAG = re.compile(r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>|(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+|[^>]*)>)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Attributes that hide a block; group 1 is a quoted value of another attribute, in which such words mean nothing.
_HIDDEN = re.compile(r"""(?<![^\s"'])(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true|style\s*=\s*(?:"[^"]*?|'[^']*?)\bdisplay\s*:\s*none)|("[^"]*"|'[^']*')""", re.I)
#: Elements whose content is text to the parser, not markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp", "noembed", "noframes"}
_EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements that never hold the article's text.
_DROPPED = _RAW | {"head", "nav", "footer", "aside", "button", "select", "menu", "dialog", "template", "svg", "object",
                   "canvas", "audio", "video", "map", "datalist", "search"}
#: Elements that run within a line of text; all others separate blocks.
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt",
           "u", "var", "wbr", "img", "nobr"}
#: Names that mark what isn't the article.
_MARKS = (r"(?:ads?|advert[a-z]*|adsense|sponsor[a-z]*|promo[a-z]*|banner|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay|"
          r"menus?|nav|navbar|navigation|breadcrumbs?|side-?bar|footer|masthead|header|comments?|disqus|replies|respond|share|"
          r"sharing|social|related|recommend[a-z]*|newsletter|subscri[a-z]*|signup|login|search|toolbar|widget|complementary|"
          r"contentinfo|pagination|pager)")
#: A whole class, id or role of such names, as in "site-header" or "related-posts"; "content-sidebar-wrap" isn't one.
_UNWANTED = re.compile(rf"(?:(?:site|page|main|top)[-_])?{_MARKS}(?:[-_](?:{_MARKS}|list|area|box|bar|form|links|buttons|posts))*[-_]?\d*",
                       re.I)
#: Characters from which on a text within a form counts as the page's, not as a label or hint of the form.
FORM_TEXT = 80
_SELF_CLOSING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
                 "th": {"td", "th"}, "option": {"option"}}


class Node:
    """A block element: ``parts`` holds its texts and child nodes in page order."""

    __slots__ = ("tag", "parent", "parts", "dropped", "named", "form", "points", "held", "chars", "linked", "all_chars", "all_linked")

    def __init__(self, tag: str, parent: Node | None, dropped: bool = False, named: bool = False):
        self.tag, self.parent, self.dropped, self.named = tag, parent, dropped, named
        self.form = tag == "form" or parent is not None and parent.form
        self.parts: list[str | Node] = []
        self.points, self.held = 0.0, 0.0
        self.chars = self.linked = self.all_chars = self.all_linked = 0


def tree(html: str) -> tuple[Node, list[Node]]:
    """The page's block elements as a tree, and all of them in page order; inline markup is dropped."""
    root = node = Node("", None)
    nodes, at, end, links = [root], 0, html.rfind(">") + 1, 0
    while found := _TAG.search(html, at, end):
        _add(node, html[at:found.start()], links)
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if found[1]:
            if tag == "a":
                links = 0
            elif tag not in _INLINE:
                above = node
                while above.parent and above.tag != tag:
                    above = above.parent
                node = above.parent or node
                node.parts.append(" ")
            continue
        if tag in _RAW:
            close = re.compile(rf"</{tag}\b", re.I).search(html, at)
            at = close.start() if close else len(html)
        if tag == "a":
            links = 1
        elif tag in _EMPTY:
            node.parts.append(" " if tag not in _INLINE else "")
        elif tag not in _INLINE:
            links = 0
            if node.tag == "p" or node.tag in _SELF_CLOSING.get(tag, ()):
                node = node.parent
            names = " ".join(map("".join, _NAMED.findall(found[3]))) if "=" in found[3] else ""
            inner = tag in ("body", "html", "article", "main")
            hidden = any(not other[1] for other in _HIDDEN.finditer(found[3]))
            child = Node(tag, node, tag in _DROPPED or tag == "header" and not _within(node, "article"),
                         tag == "form" or not inner and (hidden or any(map(_UNWANTED.fullmatch, names.split()))))
            node.parts.append(child)
            nodes.append(child)
            node = child
    _add(node, html[max(at, 0):], links)
    return root, nodes


def _add(node: Node, text: str, linked: int) -> None:
    if text:
        node.parts.append(text)
        size = len(text.strip())
        node.chars += size
        node.linked += size * linked


def _within(node: Node | None, tag: str) -> Node | None:
    while node and node.tag != tag:
        node = node.parent
    return node


def _own_points(node: Node) -> float:
    """Points of the text that stands in the node itself."""
    if node.chars < (FORM_TEXT if node.form else 1) or node.tag in ("h1", "h2", "h3", "h4", "h5", "h6"):
        return 0.0
    text = "".join(part for part in node.parts if isinstance(part, str))
    return (1 + text.count(",") + min(node.chars / 100, 3)) * (1 - node.linked / node.chars)


def _drop_named(nodes: list[Node]) -> None:
    """Drop forms, hidden blocks and blocks with an unwanted name, but none that holds the page's article.

    That is its largest article element and its largest main element, or without either, most of the page's points.
    """
    articles = [max(found, key=lambda node: node.held) for tag in ("article", "main")
                if (found := [node for node in nodes if node.tag == tag and not node.dropped])]
    for node in articles or [node for node in nodes if node.named and node.held > nodes[0].held / 2]:
        while node:
            node.named, node = False, node.parent
    for node in nodes[1:]:
        node.dropped |= node.named or node.parent.dropped


def main_container(root: Node, nodes: list[Node]) -> Node:
    """The node to keep; what isn't the article is marked as dropped in it."""
    for node in nodes[1:]:
        node.dropped |= node.parent.dropped
    own = [0.0 if node.dropped else _own_points(node) for node in nodes]
    for node, points in zip(reversed(nodes), reversed(own), strict=True):
        node.held += points
        if node.parent:
            node.parent.held += node.held
    _drop_named(nodes)
    for node, points in zip(reversed(nodes), reversed(own), strict=True):
        if node.dropped:
            continue
        node.all_chars, node.all_linked = node.all_chars + node.chars, node.all_linked + node.linked
        if node.parent:
            node.parent.all_chars += node.all_chars
            node.parent.all_linked += node.all_linked
        above, share = (node.parent if node.tag in ("p", "li", "td", "pre", "dd", "blockquote") else node), 1.0
        while above and points:
            above.points += points * share
            above, share = above.parent, share / 2
    best = max((node for node in nodes if not node.dropped), key=lambda node: node.points)
    article = _within(best, "article") or _within(best, "main")
    kept = article or best
    # Around an article element only its siblings belong to it; without one, the text may be spread over all levels.
    while above := kept.parent:
        if above.linked > above.chars / 2:
            above.parts = [part for part in above.parts if isinstance(part, Node)]
        for part in above.parts:
            if isinstance(part, Node) and part is not kept:
                part.dropped |= part.all_linked > part.all_chars / 2
        kept = above
        if article:
            break
    return kept


def main_text(html: str | None) -> str:
    """The article of a page as one line: references decoded, blocks joined by a space; empty if there is none."""
    root, nodes = tree(html or "")
    out: list[str] = []
    stack: list[str | Node] = [main_container(root, nodes)]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.dropped:
            stack += [" ", *reversed(part.parts), " "]
    return " ".join(unescape("".join(out)).split())


def extracted(pages: DataFrame, key: str = "page_id", html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """``key``, the columns ``keep`` and ``text``: the main text of every row, from its whole html.  Null counts as empty."""
    columns = [key, *(keep or [])]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()).encode("utf-8", "replace").decode() for page in batch.column(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], [*columns, "text"])

    schema = ", ".join(f"`{name}` {pages.schema[name].dataType.simpleString()}" for name in columns)
    return pages.select(*columns, html).mapInArrow(run, f"{schema}, text string")
