"""A small, forgiving reader of HTML pages into a tree of blocks."""

from __future__ import annotations

import re
from html import unescape

# A quote delimits a value only right after the equals sign.
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)""",
                 re.DOTALL)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
# Elements whose content is no page text. Tags count as text in the first kind, so only its end tag ends it.
RAW = frozenset("script style noscript title iframe textarea".split())
UNSEEN = RAW | frozenset("template svg object canvas audio video select annotation annotation-xml mphantom".split())
END_TAGS = {tag: re.compile(rf"</{tag}(?=[\s/>]|\Z)", re.ASCII | re.IGNORECASE) for tag in UNSEEN | {"head"}}
# Elements that stand alone, those inside a line of text, and those of formulas.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var".split())
FORMULA = frozenset("math mi mn mo ms mtext mrow mfrac msqrt mroot mstyle merror mpadded msub msup msubsup munder mover "
                    "munderover mmultiscripts mprescripts mspace mphantom mtable mtr mtd semantics annotation "
                    "annotation-xml".split())
# Opening one of these ends an open one of the listed kinds, up to the nearest container.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = frozenset("ul ol dl table tbody thead div section article body html".split())
# Page elements that end an unclosed drawing, and the parts of a drawing that may hold them.
PAGE_ONLY = CONTAINERS | INLINE - {"a", "font"} | frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote center main header footer nav aside figure figcaption form "
    "address br hr img".split())
HOLDS_PAGE = frozenset("foreignobject desc title".split())


class Node:
    """A block element: its tag, attributes, parent, children's places, and counts of its own text."""

    __slots__ = ("attributes", "chars", "link_chars", "parent", "tag")

    def __init__(self, tag: str, attributes: dict[str, str], parent: int):
        self.tag, self.attributes, self.parent, self.chars, self.link_chars = tag, attributes, parent, 0, 0


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): unescape(m[2] or m[3] or m[4] or "") for m in ATTRIBUTE.finditer(text)}


def _drawing_end(html: str, at: int) -> int:
    """Where the content of an svg element ends: at its end tag, or where the page goes on without one."""
    inside, held = ["svg"], None
    for found in TAG.finditer(html, at):
        closing, tag = found[1], (found[2] or "").lower()
        if closing and tag in inside:
            while inside.pop() != tag:
                pass
            if not inside:
                return found.start()
        elif tag in PAGE_ONLY or closing and tag == "a":
            if HOLDS_PAGE.isdisjoint(inside):
                return found.start()
            held = held or found.start()
        elif tag and not closing and tag not in VOID and not found[3].endswith("/"):
            inside.append(tag)
    return held or len(html)


def _unseen_end(html: str, tag: str, at: int) -> int:
    """Where the content of an unseen element ends.

    Without an end tag, it takes the rest of the head or page if tags are text in it, and nothing otherwise.
    """
    if tag == "svg":
        return _drawing_end(html, at)
    end = END_TAGS[tag].search(html, at)
    if not end and tag in RAW:
        end = END_TAGS["head"].search(html, at)
        return end.start() if end else len(html)
    return end.start() if end else at


def read_page(html: str | None) -> tuple[list[Node], list[tuple[int, str]]]:
    """Block elements, parents first, and the page's texts in order as (element's place, text).

    Missing and stray end tags, cut-off pages and unclosed comments are
    tolerated. Character references are decoded; white space inside a text
    becomes one space; texts without visible characters are left out.
    """
    html = html or ""
    nodes, texts = [Node("html", {}, -1)], []
    stack, links, parts, linked = [0], 0, [], 0
    at = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(parts).split())
        if text:
            texts.append((stack[-1], text))
            nodes[stack[-1]].chars += len(text)
            nodes[stack[-1]].link_chars += min(linked, len(text))
        parts.clear()
        linked = 0

    def add(raw: str) -> None:
        nonlocal linked
        if raw:
            parts.append(unescape(raw))
            linked += len(parts[-1]) if links else 0

    while found := TAG.search(html, at):
        add(html[at:found.start()])
        at = found.end()
        if not found[2]:
            continue
        closing, tag = found[1], found[2].lower()
        if tag in UNSEEN and not closing:
            if tag not in FORMULA:
                flush()
            if not found[3].endswith("/"):
                at = _unseen_end(html, tag, at)
        elif tag == "a":
            links = 0 if closing else 1
        elif tag in INLINE or tag == "head":
            # Whatever a head holds besides unseen elements is shown, as its end tag may be missing.
            continue
        elif tag in FORMULA:
            if not closing:
                parts.append(" ")
        elif tag in VOID:
            if tag in ("br", "hr"):
                parts.append(" ")
        elif closing:
            flush()
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
        else:
            flush()
            if nodes[stack[-1]].tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6"):
                stack.pop()
            ends = ENDS.get(tag, ())
            for depth in range(len(stack) - 1, 0, -1):
                open_tag = nodes[stack[depth]].tag
                if open_tag in ends:
                    del stack[depth:]
                elif open_tag in CONTAINERS:
                    break
            links = 0
            nodes.append(Node(tag, _attributes(found[3]), stack[-1]))
            stack.append(len(nodes) - 1)
    add(html[at:])
    flush()
    return nodes, texts
