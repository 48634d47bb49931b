"""A small, forgiving HTML reader: the tree of a page's block elements and the text in each.

Inline markup disappears, character references are decoded and the white space inside a block
becomes one space. Unclosed, stray and truncated tags are put up with. Paragraphs, list items and
table rows that follow each other share one node, so that a page with many looks like one with few.
"""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|textarea|title|iframe|noscript|template|svg|select)\b[^>]*>
        .*?(?:</(?P=raw)\b[^>]*>|\Z)
    |<(?P<end>/?)(?P<tag>[a-z][^\s/>]*)
        (?P<more>(?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*(?:>|\Z))
    |<[!?][^>]*(?:>|\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_NAMES = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE
)
_WORD = re.compile(r"[a-z]+")

INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meter "
    "picture q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose next sibling of the same kind ends them and shares their node.
REPEATED = frozenset("p li dt dd tr td th option".split())
#: Number of like siblings from which further ones share their neighbour's node.
MAX_LIKE = 50


class Node(NamedTuple):
    """A block element: its tag, its classes, id and role, of which the letters count (``post-12``
    is ``post``), and the number of its parent."""

    tag: str
    names: tuple[str, ...]
    parent: int


class Block(NamedTuple):
    node: int
    text: str
    linked: int  # characters inside links


class Page(NamedTuple):
    nodes: tuple[Node, ...]
    blocks: list[Block]


def read_page(html: str | None) -> Page:
    """Nodes in page order, parents first, and blocks of text in page order."""
    html = html or ""
    nodes = [Node("", (), -1)]
    last_child: dict[int, tuple[int, int]] = {}  # by parent: last child and how many like it
    blocks: list[Block] = []
    stack = [0]
    parts: list[str] = []
    link_parts: list[str] = []
    in_link = False

    def flush() -> None:
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                linked = len(" ".join(unescape("".join(link_parts)).split()))
                blocks.append(Block(stack[-1], text, linked))
            parts.clear()
            link_parts.clear()

    at = 0
    for found in _MARKUP.finditer(html):
        if found.start() > at:
            parts.append(html[at : found.start()])
            if in_link:
                link_parts.append(parts[-1])
        at = found.end()
        tag = found["tag"]
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "a":
            in_link = not found["end"]
        if tag in INLINE:
            continue
        if tag == "br":
            parts.append(" ")
            continue
        flush()
        if tag in VOID:
            continue
        if found["end"]:
            for depth in range(len(stack) - 1, 0, -1):
                if nodes[stack[depth]].tag == tag:
                    del stack[depth:]
                    break
            continue
        if tag == "body":
            del stack[1:]
        elif nodes[stack[-1]].tag == "p" or (tag in REPEATED and nodes[stack[-1]].tag == tag):
            stack.pop()  # a paragraph ends where the next block begins
        names = " ".join(filter(None, (x for m in _NAMES.findall(found["more"]) for x in m)))
        spelled = tuple(filter(None, ("-".join(_WORD.findall(n)) for n in names.lower().split())))
        node = Node(tag, spelled, stack[-1])
        last, like = last_child.get(stack[-1], (-1, 0))
        if last >= 0 and nodes[last] == node:
            like += 1
            if tag in REPEATED or like > MAX_LIKE:
                stack.append(last)
                continue
        else:
            like = 0
        nodes.append(node)
        last_child[stack[-1]] = len(nodes) - 1, like
        stack.append(len(nodes) - 1)
    parts.append(html[at:])
    flush()
    return Page(tuple(nodes), blocks)
