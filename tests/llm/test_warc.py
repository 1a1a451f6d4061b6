from __future__ import annotations

import random
from datetime import UTC, datetime, timedelta

from pyspark.sql.functions import col, desc, lit

from railgauge.llm.urls import canonical_url
from railgauge.llm.warc import parse_records, resolve_revisits
from tests.llm.corpus import table, tuples

# All records and URLs in this module are synthetic.
START = datetime(2026, 1, 1, tzinfo=UTC)
NOT_MODIFIED_HEADER = (
    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/server-not-modified\r\n"
)


def make_warc_record(name, warc_type, url, minute, block, more=""):
    date = (
        "never"
        if minute is None
        else f"{START + timedelta(minutes=minute):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_header = (
        f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nwarc-record-id: {name}\r\nWARC-Target-URI: {url}\r\n"
        f"WARC-Date: {date}\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def message(status, headers, payload=b""):
    return "\r\n".join([f"HTTP/1.1 {status} X", *headers, "", ""]).encode() + payload


def response(name, url, minute, *headers, status=200, more=""):
    return make_warc_record(
        name, "response", url, minute, message(status, headers, name.encode()), more
    )


def revisit(name, url, minute, *headers, more=NOT_MODIFIED_HEADER):
    return make_warc_record(name, "revisit", url, minute, message(304, headers), more)


def parse_raw_records(spark, records):
    return parse_records(
        table(spark, [(record,) for record in records], "record binary")
    )


def test_urls_are_canonicalized(spark):
    cases = {
        " HTTP://Example.ORG.:80#top": "http://example.org/",
        "https://example.org:443/A?b=2&utm_source=x&a=1&": "https://example.org/A?a=1&b=2",
        "https://example.org:80/?gclid=1": "https://example.org:80/",
        "http://Ann@[::1]:8080/é ?": "http://Ann@[::1]:8080/é ",
        "example.org/a": None,
        "http:///a": None,
        None: None,
    }
    urls = table(spark, [(url,) for url in cases], "url string")
    assert dict(urls.select("url", canonical_url(col("url"))).collect()) == cases


def test_records_are_split_by_bytes_not_characters(spark):
    payload = b"\xff\x00\r\n\r\n\xe2tail"
    block = message(200, ["X-Note: é,", "\tfolded: yes", "x-note:again"], payload)
    valid_record = make_warc_record("r", "Response", "<http://é.example/>", 1, block)
    valid_row, *invalid_rows = (
        parse_raw_records(spark, [valid_record, b"junk", b"", None])
        .orderBy(desc("status"))
        .collect()
    )
    assert valid_row[:3] == ("r", "response", "http://é.example/")
    assert valid_row.captured_at.astimezone(UTC) == START + timedelta(minutes=1)
    assert valid_row.headers == [("x-note", "é, folded: yes"), ("x-note", "again")]
    assert valid_row.payload == payload
    assert {value for row in invalid_rows for value in row} == {None}


def test_revisit_outcomes_and_merged_headers(spark):
    url_a, url_b, url_c, url_d = (f"http://{host}.example/" for host in "abcd")
    original_headers = (
        'ETag: "1"',
        "Vary: A",
        "Vary: B",
        "Content-Type: text/html",
        "Expires: soon",
    )
    revisit_headers = (
        'ETag: W/"1"',
        "Vary: C",
        "Content-Type: wrong",
        "Set-Cookie: wrong",
    )
    records = [
        revisit("too early", url_a, 0, 'ETag: "1"'),
        *[response("a1", url_a, 10, *original_headers)] * 2,
        revisit("same moment", url_a, 10, 'ETag: "1"'),
        response("error", url_a, 20, status=500),
        response("cut", url_a, 30, more="WARC-Truncated: length\r\n"),
        *[revisit("good", "HTTP://A.example:80#x", 500, *revisit_headers)] * 2,
        revisit("bare", url_a, 501),
        revisit(
            "other profile",
            url_a,
            502,
            more="WARC-Profile: x/identical-payload-digest\r\n",
        ),
        response("a2", url_a, 600, 'ETag: "2"', "Last-Modified: Monday"),
        revisit("stale", url_a, 601, 'ETag: "1"', "Last-Modified: Monday"),
        revisit("by date", url_a, 602, "Last-Modified: Monday"),
        response("b2", url_b, 0),
        response("b1", url_b, 0),
        revisit("neither", url_b, 1),
        revisit("one-sided", url_b, 1, 'ETag: "1"'),
        revisit("unknown url", url_c, 1),
        response("d", url_d, None),
        revisit("timeless original", url_d, 1),
        revisit("timeless", url_a, None, 'ETag: "1"'),
        response("nowhere", "", 0),
        revisit("placeless", "", 1),
        None,
    ]
    conflicting_columns_df = parse_raw_records(spark, records).withColumns(
        {"outcome": lit(1), "original": lit(2)}
    )
    rows = resolve_revisits(conflicting_columns_df).collect()
    assert sorted(
        (r.record_id, r.outcome, r.original_id, r.status, r.payload) for r in rows
    ) == [
        ("bare", "no_validator", "a1", None, None),
        ("by date", "resolved", "a2", 200, b"a2"),
        ("good", "resolved", "a1", 200, b"a1"),
        ("good", "resolved", "a1", 200, b"a1"),
        ("neither", "resolved", "b2", 200, b"b2"),
        ("one-sided", "validator_mismatch", "b2", None, None),
        ("placeless", "no_original", None, None, None),
        ("same moment", "no_original", None, None, None),
        ("stale", "validator_mismatch", "a2", None, None),
        ("timeless", "no_original", None, None, None),
        ("timeless original", "no_original", None, None, None),
        ("too early", "no_original", None, None, None),
        ("unknown url", "no_original", None, None, None),
    ]
    assert next(row.headers for row in rows if row.record_id == "good") == [
        ("content-type", "text/html"),
        ("expires", "soon"),
        ("etag", 'W/"1"'),
        ("vary", "C"),
    ]


def test_revisits_with_skewed_urls_match_brute_force(spark):
    rng = random.Random(4)
    captures = [
        (minute, f"http://{rng.choice('aaaabcd')}.example/", rng.random() < 0.06)
        for minute in sorted(rng.sample(range(2000), 400))
    ]
    latest_payloads, expected = {}, []
    for minute, url, is_response in captures:
        if is_response:
            latest_payloads[url] = str(minute).encode()
        else:
            expected.append((str(minute), latest_payloads.get(url)))
    records = [
        (response if is_response else revisit)(str(minute), url, minute)
        for minute, url, is_response in captures
    ]
    resolved = resolve_revisits(parse_raw_records(spark, records), revisits_per_task=5)
    assert tuples(resolved.select("record_id", "payload")) == sorted(expected)


def test_empty_archive_has_no_revisits(spark):
    assert resolve_revisits(parse_raw_records(spark, [])).collect() == []


def test_large_payload_is_not_truncated(spark):
    payload = bytes(range(256)) * 20_000
    original = make_warc_record(
        "a", "response", "http://x.example/", 0, message(200, (), payload)
    )
    records = parse_raw_records(spark, [original, revisit("b", "http://x.example/", 1)])
    assert resolve_revisits(records).first().payload == payload
