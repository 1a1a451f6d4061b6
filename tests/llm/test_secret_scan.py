"""Tests for secret scanning. All keys, passwords, usernames and hosts are fake."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from railgauge.llm.credential_parts import RULES, SECRET, PartFinder
from railgauge.llm.queries import secret_spans
from railgauge.llm.secret_scan import LinkingConfig, find_secrets, with_secrets
from tests.inspection import get_physical_plan
from tests.llm.corpus import read_sample_rows, table, tuples, with_conflicting_columns

FAKE_ACCESS_KEY = "AKIA" + "MADEUP00" * 2
FAKE_OPAQUE_SECRET = "MadeUp0/" * 5
FAKE_HEX_SECRET = "0123abcd" * 3
FILLER = "and so on " * 30

CASES = {
    f"{FAKE_ACCESS_KEY} then {FAKE_OPAQUE_SECRET}": [
        ("access", FAKE_ACCESS_KEY),
        ("opaque", FAKE_OPAQUE_SECRET),
    ],
    f"alone {FAKE_OPAQUE_SECRET}": [],
    f"{FAKE_ACCESS_KEY} {'Ab' * 20}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY} {FILLER} {FAKE_OPAQUE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"{FAKE_ACCESS_KEY}\r\n\r\n{FAKE_OPAQUE_SECRET}": [("access", FAKE_ACCESS_KEY)],
    f"https://cdn.example.com {FAKE_OPAQUE_SECRET}": [],
    "user=ann host=db.example.com": [],
    "pwd = x1": [],
    "🚆 Server=db;User Id=ann;Pwd=x!1;": [
        ("host", "db"),
        ("user", "ann"),
        ("password", "x!1"),
    ],
    "postgres://ann:x1@db.example.com:5432/main": [
        ("url_user", "ann"),
        ("url_password", "x1"),
        ("url_host", "db.example.com:5432"),
    ],
    "[one]\nuser=ann\n[two]\npwd=x1\nlogin=bo": [("password", "x1"), ("user", "bo")],
    '[{"user": "ann"}, {"password": "x1"}]': [],
    f'10.0.0.1:22 TOKEN = "{FAKE_HEX_SECRET}"': [
        ("address", "10.0.0.1:22"),
        ("assign", FAKE_HEX_SECRET),
        ("hex", FAKE_HEX_SECRET),
    ],
    "token: token: abcdefg": [],
    "to\u212aen=abcdefg \u017fecret=abcdefg": [],
}
FRAGMENTS = (
    *(
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_OPAQUE_SECRET,
        FAKE_HEX_SECRET,
        FAKE_HEX_SECRET[:-1],
        "ftp://ann:x1@files.example.com",
        "10.1.2.3",
    ),
    *(
        "Password",
        "API_KEY",
        "apikey",
        "secret",
        "token",
        "pwd",
        "user",
        "host",
        "abc",
        "abcdef",
    ),
    *(
        "=",
        "=",
        "=",
        ":",
        ": ",
        '"',
        "'",
        " ",
        " ",
        " ",
        "\n",
        "\n\n",
        "é🚆",
        "and so on " * 3,
    ),
)


def generate_random_documents(count):
    rng = random.Random(5)
    return [
        (n, "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 80)))) for n in range(count)
    ]


def find_strong_spans(text):
    key_pattern = "(password|passwd|secret|token|api_?key)"
    assignment_re = re.compile(
        key_pattern + """["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.ASCII
    )
    spans = [
        [m.span() for m in assignment_re.finditer(text) if len(m[2]) >= 6],
        [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    ]
    sorted_spans = sorted(
        (start, kind, end)
        for kind, matches in enumerate(spans)
        for start, end in matches
    )
    kinds = "assign", "access", "hex"
    return map(len, spans), [
        f"{kinds[kind]}:{start}:{end}" for start, kind, end in sorted_spans
    ]


def link_all_pairs(parts, max_distance):
    def find_nearest(part, candidates):
        gaps = [
            (max(other.start - part.end, part.start - other.end), other.start)
            for other in candidates
            if other.scope == part.scope
            and RULES[other.rule].role in RULES[part.rule].needs
        ]
        return min((gap for gap in gaps if 0 <= gap[0] <= max_distance), default=None)

    reported = {part: None for part in parts if not RULES[part.rule].needs}
    for is_secret_pass in (True, False):
        candidates = parts if is_secret_pass else list(reported)
        for part in parts:
            if (RULES[part.rule].role == SECRET) == is_secret_pass and (
                nearest := find_nearest(part, candidates)
            ):
                reported[part] = nearest[1]
    return [
        (part.start, part.end, part.rule, partner_start)
        for part, partner_start in reported.items()
    ]


@pytest.fixture(scope="module")
def findings(spark):
    rows = with_secrets(table(spark, enumerate(CASES))).collect()
    return {
        row.text: [(f.kind, row.text[f.start : f.end]) for f in row.secrets]
        for row in rows
    }


@pytest.mark.parametrize("text", CASES)
def test_weak_matches_are_reported_only_near_related_credential_parts(findings, text):
    assert findings[text] == CASES[text]


def test_strong_spans_match_reference_regexes(spark, sample_feeds, tmp_path):
    docs = generate_random_documents(500) + [
        (-1 - doc_id, text) for doc_id, text in read_sample_rows(sample_feeds)
    ]
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    actual = tuples(secret_spans(spark, str(tmp_path)))
    for (*row, spans), (doc_id, text) in zip(actual, sorted(docs), strict=True):
        counts, expected_spans = find_strong_spans(text or "")
        assert row == [
            doc_id,
            *counts,
            hashlib.sha256(",".join(expected_spans).encode()).hexdigest(),
        ]
        assert [
            span for span in spans.split(",") if span in expected_spans
        ] == expected_spans


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    docs = [(1, f'🚆 my_Token = "{FAKE_HEX_SECRET}" user=ann')]
    table(spark, docs).write.parquet(f"{tmp_path}/documents.parquet")
    strong_spans = "assign:5:38,hex:14:38"
    assert tuples(secret_spans(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(strong_spans.encode()).hexdigest(),
            f"{strong_spans},user:45:48",
        )
    ]


@pytest.mark.parametrize("reach", [0, 25])
def test_interval_join_matches_all_pairs_comparison(spark, reach):
    docs = generate_random_documents(500)
    finder = PartFinder(RULES)
    expected = [
        (doc_id, *finding)
        for doc_id, text in docs
        for finding in link_all_pairs(list(finder.parts(text)), reach)
    ]
    findings_df = find_secrets(table(spark, docs), LinkingConfig(reach=reach))
    assert not re.search("NestedLoop|Cartesian", get_physical_plan(findings_df))
    columns = "doc_id", "start", "end", "rule", "partner_start"
    assert tuples(findings_df.select(*columns)) == sorted(expected)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    credentials = "user=ann pwd=x1 "
    texts = [
        credentials,
        credentials,
        FAKE_ACCESS_KEY,
        credentials,
        None,
        "",
        credentials * 20_000,
        "a.b://" * 50_000 + FAKE_HEX_SECRET,
    ]
    rows = list(zip([1, 1, 1, None, 2, 3, 4, 5], texts))
    docs_df = with_conflicting_columns(table(spark, rows)).withColumnRenamed(
        "count", "start"
    )
    scanned_df = with_secrets(docs_df.withColumnRenamed("size", "secrets"))
    assert scanned_df.filter("start = 'mine' AND _key = 'mine'").count() == len(rows)
    counts = tuples(scanned_df.selectExpr("doc_id", "size(secrets)"))
    assert counts == [
        (1, 1),
        (1, 2),
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 40_000),
        (5, 34),
        (None, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert with_secrets(table(spark, [])).isEmpty()
