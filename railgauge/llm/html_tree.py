"""Lenient single-pass HTML parser that produces text fragments and subtree hashes."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

# Tags grouped by their layout and parsing rules in the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNTRACKED_TAGS = frozenset(("html", "head", "body"))
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?][^>]*+>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the text fragments ``Page.pieces[first:stop]``.

    ``digest`` is a hash of the tags and words in its subtree. Attributes are excluded because
    site templates vary them from page to page.
    """

    tag: str
    attributes: str
    parent: Element | None
    first: int
    stop: int = 0
    digest: int = 0
    parts: list[str] = field(default_factory=list)


class Page:
    """A parsed page: decoded text fragments (``pieces``) and ``elements``, in document order.

    Comments, scripts and styles are skipped. Block boundaries and line breaks each become a single
    space. Missing end tags are inferred and unmatched ones are ignored. Nesting depth is unlimited.
    """

    def __init__(self, html: str) -> None:
        self.pieces: list[str] = []
        self.root = Element("body", "", None, 0)
        self.elements = [self.root]
        self._open, self._open_blocks = [self.root], [self.root]
        self._open_tags: Counter[str] = Counter()

        position = 0
        for match in _MARKUP.finditer(html):
            self._add_text(html[position : match.start()])
            position = match.end()
            _, closing_slash, tag, attributes = match.groups()
            if tag and closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
        self._add_text(html[position:])
        self._close_through("body")

    def _add_text(self, text: str) -> None:
        if text:
            text = unescape(text)
            self.pieces.append(text)
            self._open[-1].parts += text.split()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._open_blocks[-1].tag in tags_to_close:
                self._close_through(self._open_blocks[-1].tag)
        if tag in BLOCK_TAGS or tag == "br":
            self.pieces.append(" ")
        if (
            tag in _VOID_TAGS
            or tag in _UNTRACKED_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return
        element = Element(tag, attributes, self._open[-1], len(self.pieces))
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._open_blocks.append(element)

    def _end(self, tag: str) -> None:
        if self._open_tags[tag] > 0:
            self._close_through(tag)
        elif tag in BLOCK_TAGS:
            self.pieces.append(" ")

    def _close_through(self, tag: str) -> None:
        while True:
            element = self._open.pop()
            self._open_tags[element.tag] -= 1
            element.stop = len(self.pieces)
            subtree = f"{element.tag} {' '.join(element.parts)}"
            element.digest = xxh3_64_intdigest(subtree.encode()) >> 1
            element.parts.clear()
            if element.parent:
                element.parent.parts.append(f"<{element.digest}>")
            if element.tag in BLOCK_TAGS:
                self._open_blocks.pop()
                self.pieces.append(" ")
            if element.tag == tag:
                return
