"""A small reader for HTML as found on the web: a tree of elements, and text.

Only what text extraction needs: raw-text elements, elements that close each
other (paragraphs, list items, table cells), void elements, and end tags that
match nothing.  Input is read once, left to right, in time linear in its size.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

START = re.compile(r"<(?=/?[A-Za-z]|[!?])")
# Possessive, so an unfinished tag is given up without trying again.
TAG = re.compile(r"""<!--(?:(?!-->).)*+(?:-->)?|<(/?)([A-Za-z][^\s/>]*+)((?:[^>"']|"[^"]*+"|'[^']*+'|["'])*+)>|<[!?][^>]*+>?""", re.S)
#: A tag in which quotes mean nothing, for pages whose quotes don't close.
PLAIN = re.compile(r"""<!--(?:(?!-->).)*+(?:-->)?|<(/?)([A-Za-z][^\s/>]*+)([^>]*+)>|<[!?][^>]*+>?""", re.S)
ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

RAW = frozenset("script style textarea title xmp iframe noembed noframes".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset("""
    address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol option p pre section select
    summary table tbody td tfoot th thead title tr ul
""".split())
#: Elements that end when one of the same group begins inside the same parent.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
            "td": {"td", "th"}, "th": {"td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}}
PARENTS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "option": {"select"}, "tr": {"table"},
           "td": {"table"}, "th": {"table"}, "tbody": {"table"}}


@dataclass
class Element:
    """An element with its children; text children are plain strings."""

    tag: str
    attributes: str = ""
    children: list = field(default_factory=list)

    def names(self) -> set[str]:
        """The classes and roles, in lower case."""
        if not self.attributes:
            return set()
        found = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(self.attributes)}
        return {name for k in ("class", "role") for name in found.get(k, "").lower().split()}


def parse(page: str) -> Element:
    """The element tree of a page; never fails."""
    root = Element("")
    stack, at, pattern = [root], 0, TAG
    nested: Counter[str] = Counter()

    def open_(element: Element) -> None:
        stack.append(element)
        nested[element.tag] += 1

    def close(tags: set[str], limit: set[str]) -> None:
        if not any(nested[t] for t in tags):
            return
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth].tag in tags:
                nested.subtract(e.tag for e in stack[depth:])
                del stack[depth:]
                return
            if stack[depth].tag in limit:
                return

    while at < len(page):
        start = START.search(page, at)
        tag = start and pattern.match(page, start.start())
        if start and not tag:
            # The rest of the page was searched in vain for the end of this tag.
            pattern = PLAIN
            tag = pattern.match(page, start.start())
        end = tag.start() if tag else len(page)
        if end > at:
            stack[-1].children.append(html.unescape(page[at:end]))
        if not tag:
            break
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            close({name}, set())
            continue
        if name in BLOCKS:
            close({"p"}, BLOCKS - {"p"})
        if name in SIBLINGS:
            close(SIBLINGS[name], PARENTS[name])
        element = Element(name, tag[3])
        stack[-1].children.append(element)
        if name in RAW:
            stop = re.compile(f"</{name}", re.I).search(page, at)
            inner = page[at:stop.start() if stop else len(page)]
            element.children.append(html.unescape(inner) if name in ("title", "textarea") else inner)
            at += len(inner)
            open_(element)
        elif name not in VOID and not tag[3].endswith("/"):
            open_(element)
    return root


def text_blocks(element: Element, dropped) -> list[str]:
    """Texts of the blocks below ``element``, each with single spaces, without
    the elements for which ``dropped`` is true.  A line break is white space."""
    blocks, line = [], []

    def flush() -> None:
        text = " ".join("".join(line).split())
        if text:
            blocks.append(text)
        line.clear()

    # A stack instead of recursion: pages nest as deep as they like.
    todo: list = [element]
    while todo:
        node = todo.pop()
        if node is None:
            flush()
        elif isinstance(node, str):
            line.append(node)
        elif not dropped(node):
            if node.tag in BLOCKS:
                flush()
                todo.append(None)
            elif node.tag == "br":
                line.append(" ")
            todo.extend(reversed(node.children))
    flush()
    return blocks
