"""Locate a page's main content and extract its text after removing the site template.

The main content is located first, only to protect it and its ancestors from being removed whole.
Template blocks, detected by frequency, are removed next. Markup heuristics run last and cover what
frequency cannot: hosts with too few pages, and ads and comments found on few of a host's pages.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Collection, Iterable
from itertools import accumulate
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

from railgauge.llm.furniture import is_boilerplate, labels
from railgauge.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element, Page

_NON_WRAPPER_TAGS = ("aside", "footer", "nav", "template")
# Structural elements whose text can legitimately repeat across articles of the same type.
_OUTLINE_TAGS = HEADING_TAGS - {"h1"} | {"dd", "dt", "li", "td", "th", "thead", "tr"}
_PROSE_TAGS = HEADING_TAGS | _OUTLINE_TAGS | {"blockquote", "figcaption", "p", "pre"}
# Text in any other block counts as prose if it ends a sentence or has at least five words.
_SENTENCE = re.compile(r"[.!?。](?:\s|$)|^(?:\S++ ){4}")


class Extraction(NamedTuple):
    """Extracted text, with character counts removed by template matching and then by markup."""

    text: str
    template_chars: int
    markup_chars: int


class PrunedPage:
    """A working copy of a page that supports deleting subtrees."""

    def __init__(self, page: Page, excluded: Iterable[Element] = ()) -> None:
        self.elements = page.elements
        self._pieces = list(page.pieces)
        self.delete(excluded)

    def size(self, element: Element) -> int:
        return self._before[element.stop] - self._before[element.first]

    def has_text_around(self, element: Element, start: int, stop: int) -> bool:
        """Return whether the piece range has text both before and after the element."""
        offsets = self._before
        return (
            offsets[start] < offsets[element.first]
            and offsets[element.stop] < offsets[stop]
        )

    def text(self, *elements: Element) -> str:
        raw_text = " ".join("".join(self._pieces[e.first : e.stop]) for e in elements)
        return " ".join(raw_text.split())

    def tagged(self, *tags: str) -> list[Element]:
        return [element for element in self.elements if element.tag in tags]

    def below(self, roots: Iterable[Element]) -> set[Element]:
        """Return the strict descendants of the given elements."""
        roots, descendants = set(roots), set()
        for element in self.elements if roots else ():
            if element.parent in roots or element.parent in descendants:
                descendants.add(element)
        return descendants

    def delete(self, subtrees: Iterable[Element]) -> None:
        if subtrees := set(subtrees):
            descendants = self.below(subtrees)
            for root in subtrees - descendants:
                self._pieces[root.first : root.stop] = [""] * (root.stop - root.first)
            self.elements = [
                e for e in self.elements if e not in subtrees and e not in descendants
            ]
        self._before = [0, *accumulate(map(len, map(str.strip, self._pieces)))]


def _with_ancestors(elements: Iterable[Element]) -> set[Element]:
    """Return the given elements and all their ancestors."""
    visited: set[Element] = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited


class Layout:
    """A page's boilerplate elements (``furniture``) and main content elements (``content``).

    ``marked`` is true if semantic tags identify the content: a ``main`` element or, failing that,
    all ``article`` elements and their sibling headlines. Otherwise the content is the element that
    contains the headline and all prose, or the whole body if there is no headline.
    """

    def __init__(self, page: Page) -> None:
        self.page, self._whole = page, PrunedPage(page)
        self._headed = _with_ancestors(self._whole.tagged("h1"))
        self.furniture = self._furniture()
        self._bare = PrunedPage(page, self.furniture)
        self.content = self._marked_content()
        self.marked = bool(self.content)
        if not self.marked:
            self._unlinked = PrunedPage(
                page, [*self.furniture, *self._whole.tagged("a")]
            )
            self.content = [self._around_prose()]
        self._inside, protected = self._whole.below(self.content), _with_ancestors(
            self.content
        )
        self.blocks = [
            e
            for e in page.elements
            if e.tag in BLOCK_TAGS and e not in protected and self._whole.size(e)
        ]

    def identity(self) -> int:
        """Return a content hash that is equal for pages with the same article text."""
        return xxh3_64_intdigest(self._bare.text(*self.content).encode()) >> 1

    def shapes(self) -> dict[Element, int]:
        """Return a hash of the DOM path and structure of each non-prose block, ignoring its text.

        The path consists of the tags and labels from the body down. The structure is the subtree's
        tags with identical siblings deduplicated, so a menu's hash does not depend on its entries.
        """
        candidates = [
            e for e in self.page.elements if not (self.marked and e in self._inside)
        ]
        path_hashes: dict[Element | None, int] = {None: 0}
        for element in candidates:
            names = (
                sorted(map(sorted, labels(element.attributes)))
                if element.tag in BLOCK_TAGS
                else ()
            )
            segment = f"{element.tag}{names}".encode()
            path_hashes[element] = xxh3_64_intdigest(
                segment, path_hashes[element.parent]
            )
        structure, child_hashes = {}, defaultdict(set)
        for element in reversed(candidates):
            structure[element] = (
                f"{element.tag}{sorted(child_hashes.pop(element, ()))}".encode()
            )
            child_hashes[element.parent].add(xxh3_64_intdigest(structure[element]))
        return {
            block: xxh3_64_intdigest(structure[block], path_hashes[block]) >> 1
            for block in self.blocks
            if block not in self._inside or self._is_link_list(block)
        }

    def template_blocks(
        self, template: Collection[int], template_in_article: Collection[int]
    ) -> list[Element]:
        """Return the blocks whose text hash or structural hash matches the template.

        Blocks inside semantically marked content are matched against ``template_in_article``.
        Within the content, outline elements are always preserved, as are blocks that have no links
        and have non-template text on both sides.
        """
        shape_hashes = self.shapes() if template else {}
        matches = [
            block
            for block in self.blocks
            if shape_hashes.get(block) in template
            or block.digest
            in (
                template_in_article
                if self.marked and block in self._inside
                else template
            )
        ]
        if self._inside.isdisjoint(matches):
            return matches
        pruned = PrunedPage(self.page, [*matches, *self.furniture])
        span = self.content[0].first, self.content[-1].stop
        with_links = _with_ancestors(self._whole.tagged("a"))

        def is_content(block: Element) -> bool:
            is_embedded = (
                pruned.has_text_around(block, *span) and block not in with_links
            )
            return block in self._inside and (block.tag in _OUTLINE_TAGS or is_embedded)

        return [block for block in matches if not is_content(block)]

    def menus(self) -> list[Element]:
        """Return the link lists that precede all prose, for pages without marked content."""
        if self.marked or not self._unlinked.size(self.content[0]):
            return []
        prose_start = min(e.first for e in self._prose() or self.content)
        return [
            e for e in self.blocks if e.stop <= prose_start and self._is_link_list(e)
        ]

    def _is_link_list(self, block: Element) -> bool:
        if self.marked or block.tag in _PROSE_TAGS or block in self._headed:
            return False
        return not self._unlinked.size(block)

    def _furniture(self) -> list[Element]:
        """Return boilerplate elements, excluding content wrappers such as a page-wide form."""
        full_page, root = self._whole, self.page.root
        in_article = full_page.below(full_page.tagged("article", "main"))
        boilerplate = [
            e for e in full_page.elements if is_boilerplate(e, e in in_article)
        ]
        articles = full_page.tagged("article")
        with_headline = self._headed
        with_prose = with_headline & _with_ancestors(full_page.tagged("p"))
        likely_content = [
            e for e in with_prose if 2 * full_page.size(e) > full_page.size(root)
        ]
        content_roots = [
            *full_page.tagged("main"),
            *with_headline.intersection(articles),
            *likely_content,
        ]
        if not content_roots and not PrunedPage(self.page, boilerplate).size(root):
            content_roots = articles
        wrappers = {
            element
            for element in _with_ancestors(content_roots)
            if element.tag not in _NON_WRAPPER_TAGS
        }
        # The HTML standard represents comments as articles nested in the article with the headline.
        comments = (
            full_page.below(with_headline.intersection(articles)).intersection(articles)
            - with_headline
        )
        return [
            *(element for element in boilerplate if element not in wrappers),
            *comments,
        ]

    def _marked_content(self) -> list[Element]:
        pruned = self._bare
        candidates = {e for e in pruned.tagged("main") if pruned.size(e)}
        if not candidates:
            candidates = {e for e in pruned.tagged("article") if pruned.size(e)}
            parents = {article.parent for article in candidates}
            headlines = pruned.tagged("h1")
            if candidates.isdisjoint(_with_ancestors(headlines)):
                candidates.update(
                    headline for headline in headlines if headline.parent in parents
                )
        return sorted(
            candidates - pruned.below(candidates), key=lambda element: element.first
        )

    def _prose(self) -> list[Element]:
        """Return the blocks that contain prose outside their links and nested blocks."""
        unlinked = self._unlinked
        nearest_block = {}
        direct_size = {}
        for element in unlinked.elements:
            if element.tag not in BLOCK_TAGS:
                nearest_block[element] = nearest_block[element.parent]
                continue
            nearest_block[element], direct_size[element] = element, unlinked.size(
                element
            )
            if element.parent:
                direct_size[nearest_block[element.parent]] -= direct_size[element]

        def is_caption(block: Element) -> bool:
            is_plain = (
                direct_size[block] == unlinked.size(block)
                and block.tag not in _PROSE_TAGS
            )
            return is_plain and not _SENTENCE.search(unlinked.text(block))

        prose_blocks = [
            block
            for block, size in direct_size.items()
            if size and not is_caption(block)
        ]
        return prose_blocks + self._bare.tagged("h1")

    def _around_prose(self) -> Element:
        prose = self._prose()
        if all(block.tag == "h1" for block in prose) or not self._bare.tagged("h1"):
            return self.page.root
        start = min(e.first for e in prose)
        stop = max(e.stop for e in prose)
        container = prose[0]
        while container.first > start or container.stop < stop:
            container = container.parent
        return container


def extract(
    page: Page,
    template: Collection[int] = (),
    template_in_article: Collection[int] = (),
    use_markup: bool = True,
) -> Extraction:
    """Extract text after removing the template and, if ``use_markup``, other non-article content."""
    layout, pruned = Layout(page), PrunedPage(page)
    total_chars = pruned.size(page.root)
    pruned.delete(layout.template_blocks(template, template_in_article))
    remaining_chars = pruned.size(page.root)
    roots = [page.root]
    if use_markup:
        pruned.delete([*layout.furniture, *layout.menus()])
        roots = layout.content
    return Extraction(
        pruned.text(*roots),
        total_chars - remaining_chars,
        remaining_chars - sum(map(pruned.size, roots)),
    )
