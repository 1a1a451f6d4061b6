"""Detect candidate credential parts in a text, along with the scope that contains each one."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


@dataclass(frozen=True)
class Rule:
    """A detection rule. ``pattern`` captures the part in one group and must work in Python and RE2.

    A match is rejected if the captured value is too short, or if ``mixed`` is set and it lacks an
    uppercase letter, a lowercase letter or a digit. A rule with ``needs`` is weak: its matches
    count only near a part with one of those roles.
    """

    kind: str
    role: str
    pattern: str
    needs: tuple[str, ...] = ()
    min_length: int = 1
    mixed: bool = False

    def accepts(self, value: str) -> bool:
        char_checks = (str.isupper, str.islower, str.isdigit) if self.mixed else ()
        return len(value) >= self.min_length and all(
            any(map(check, value)) for check in char_checks
        )


def _assignment(key_pattern: str, value_pattern: str = r"""[^\s"',;&]+""") -> str:
    return rf"""(?i:{key_pattern})["']? *[:=] *["']?({value_pattern})"""


_SECRET_NAMES = "password|passwd|secret|token|api_?key"
_VAGUE_SECRET_NAMES = (
    r"passphrase|pwd|(?:\b|_)pass|(?:access|account|private|secret)_?key"
)
_IDENTIFIER_NAMES = (
    r"user(?:[_ ]?(?:name|id))?|login|\buid|(?:account|app|client|key)_?(?:id|name)"
)
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?(?::[0-9]+)?"

# Detection rules for credential parts. Matches of the first three are reported even on their own.
RULES = (
    Rule(
        "assign", SECRET, _assignment(_SECRET_NAMES, "[A-Za-z0-9+/_.=-]+"), min_length=6
    ),
    Rule("access", IDENTIFIER, "(AKIA[A-Z0-9]{16,})"),
    Rule("hex", SECRET, "([0-9a-f]{24,})"),
    Rule(
        "password",
        SECRET,
        _assignment(f"{_SECRET_NAMES}|{_VAGUE_SECRET_NAMES}"),
        needs=(IDENTIFIER, ENDPOINT),
    ),
    Rule("url_password", SECRET, r"://[^\s:/@]*:([^\s/@]+)@", needs=(ENDPOINT,)),
    Rule(
        "opaque",
        SECRET,
        "([A-Za-z0-9+/_-]{32,}={0,2})",
        needs=(IDENTIFIER,),
        mixed=True,
    ),
    Rule("session_access", IDENTIFIER, "(ASIA[A-Z0-9]{16,})", needs=(SECRET,)),
    Rule("url_user", IDENTIFIER, r"://([^\s:/@]+):[^\s/@]+@", needs=(SECRET,)),
    Rule("user", IDENTIFIER, _assignment(_IDENTIFIER_NAMES), needs=(SECRET,)),
    Rule(
        "host", ENDPOINT, _assignment("host(?:name)?|server|endpoint"), needs=(SECRET,)
    ),
    Rule("url_host", ENDPOINT, rf"://(?:[^\s/@]+@)?({_HOST})", needs=(SECRET,)),
    Rule(
        "address",
        ENDPOINT,
        r"\b((?:[0-9]{1,3}\.){3}[0-9]{1,3}(?::[0-9]+)?)\b",
        needs=(SECRET,),
    ),
)

# Matches a blank line, a [section] heading, a --- line, or the boundary between two JSON objects.
_SCOPE_BREAK = re.compile(
    r"\n[ \t]*+(?:\[[^\]\n]*+\]|---)?[ \t\r]*+(?=\n)|\}\s*+,?\s*+\{"
)


class Part(NamedTuple):
    """A candidate spanning code points ``[start, end)``; ``rule`` is the matching rule's index.

    The full regex match begins at ``match_start``, which for an assignment is the start of its key.
    """

    start: int
    end: int
    rule: int
    scope: int
    match_start: int


class PartFinder:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._telltale = "|".join(
            r.pattern for r in rules if r.role == SECRET or not r.needs
        )

    def worth_reading(self, texts: pa.Array) -> pa.Array:
        """Return a prefilter mask of texts matching any secret or strong rule, in one regex pass."""
        return pc.match_substring_regex(texts.cast(pa.large_binary()), self._telltale)

    def parts(self, text: str) -> Iterator[Part]:
        """Yield each rule's leftmost matches, skipping weak ones inside a part with the same role."""
        matches = [
            (*match.span(1), rule_index, match.start())
            for rule_index, (rule, pattern) in enumerate(
                zip(self._rules, self._patterns)
            )
            for match in pattern.finditer(text)
            if rule.accepts(match[1])
        ]
        scope_breaks = [match.end() for match in _SCOPE_BREAK.finditer(text)]
        max_end_by_role = dict.fromkeys((IDENTIFIER, SECRET, ENDPOINT), 0)
        matches.sort(key=lambda match: (match[0], -match[1], match[2]))
        for start, end, rule_index, match_start in matches:
            rule = self._rules[rule_index]
            if end > max_end_by_role[rule.role] or not rule.needs:
                yield Part(
                    start,
                    end,
                    rule_index,
                    bisect_right(scope_breaks, start),
                    match_start,
                )
            max_end_by_role[rule.role] = max(end, max_end_by_role[rule.role])
