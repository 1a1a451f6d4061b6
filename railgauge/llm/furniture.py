"""Detect boilerplate HTML elements from their tags and attributes."""

from __future__ import annotations

import re
from functools import lru_cache

from railgauge.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, Element

# Tags, and words in a class, id or role, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form iframe menu nav noscript select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies dialog footer masthead menu modal "
    "nav navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe teaser toolbar widget".split()
)
# Neutral words that only describe an element's position or layout.
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form global "
    "icons inline inner item items left link links list main mobile outer page panel post posts "
    "primary reader right secondary section side signup site slot stories text thread top unit "
    "user wrap wrapper".split()
)
_LABEL = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN = re.compile(r"(?:^|\s)hidden(?![\w-])", re.IGNORECASE)
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)


@lru_cache(4096)
def labels(attributes: str) -> tuple[frozenset[str], ...]:
    """Tokenize each class, id and role name into a set of lowercase words."""
    names = " ".join(_LABEL.findall(attributes)).split()
    return tuple(frozenset(map(str.lower, _LABEL_WORD.findall(name))) for name in names)


def is_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether an element is hidden or has a boilerplate tag, class, id or role.

    The whole name must match: ``share-buttons`` does, but ``share-price`` and ``has-sidebar``
    do not. Class, id and role names are ignored on headings and inline elements.
    """
    if element.tag in _BOILERPLATE_TAGS or (element.tag == "header" and not in_article):
        return True
    if not (attributes := element.attributes):
        return False
    if _NOT_DISPLAYED.search(attributes) or _HIDDEN.search(_QUOTED.sub("", attributes)):
        return True
    if element.tag not in BLOCK_TAGS or element.tag in HEADING_TAGS:
        return False
    for words in labels(attributes):
        keywords = words - _LAYOUT_WORDS
        is_page_level = not in_article and words.isdisjoint(
            ("article", "entry", "post")
        )
        if keywords and keywords <= _BOILERPLATE_WORDS | (
            {"header"} if is_page_level else set()
        ):
            return True
    return False
