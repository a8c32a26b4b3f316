"""Text blocks of web pages: what stands between two block-level tags, with its tag path."""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Attributes one by one: a quote opens a value only right after '=', and one that is never closed is a letter
# like any other. Nothing here is tried twice, so broken tags take no squared time.
_ATTRIBUTES = r"""(?>[\s/]++|=?+[^\s/>=]++(?:\s*+=\s*+(?>"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+)?+)?+|=)*+"""
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|<svg(?=[\s/]){_ATTRIBUTES}(?<=/)>"
    r"|<(?P<raw>script|style|noscript|template|title|textarea|svg|iframe)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})(?:>|\Z)"
    r"|<[!?/][^>]*+(?:>|\Z)|(?P<text>[^<]+|<)", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data dfn em font i img ins kbd label mark q s samp "
                    "small span strike strong sub sup time tt u var wbr del".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class Block(NamedTuple):
    """``path``: tags around the text and the words of their classes, ids and roles, innermost last."""

    path: tuple[str, ...]
    text: str
    linked: int  # characters of the text inside links


def blocks(page: str) -> list[Block]:
    """The blocks of ``page`` with any text, in order.

    Character references are decoded, white space is turned into single spaces.
    Comments, scripts, styles and the title hold no block.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked = links = 0

    def flush() -> None:
        nonlocal linked
        if text := " ".join(html.unescape("".join(parts)).split()):
            found.append(Block(tuple(w for _, words in stack for w in words), text, linked))
        parts.clear()
        linked = 0

    for m in _TOKEN.finditer(page):
        if text := m["text"]:
            parts.append(text)
            linked += len(text) if links else 0
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag == "a":
                links = 0 if m["end"] else 1
            if tag in _INLINE:
                if tag == "br":
                    parts.append(" ")
                continue
            flush()
            if m["end"]:
                at = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
                if at is not None:
                    del stack[at:]
            elif tag not in _VOID:
                if stack and (stack[-1][0] == "p" or stack[-1][0] == tag == "li"):
                    stack.pop()
                names = " ".join(filter(None, (x for n in _NAMES.findall(m["attributes"]) for x in n)))
                stack.append((tag, (tag, *re.findall("[a-z]+", names.lower()))))
    flush()
    return found
