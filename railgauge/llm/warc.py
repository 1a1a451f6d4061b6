"""Resolve a web archive's not-modified revisit records to full responses.

When a server returns "304 Not Modified", the crawler stores a revisit record without a payload (ISO
28500). Its content comes from the latest earlier full response for the same URL, provided that
the validators match, with some headers refreshed (RFC 9111, sections 3.2 and 4.3.4).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    btrim,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    floor,
    get,
    instr,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    octet_length,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    startswith,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    unix_seconds,
    when,
    xxhash64,
)

from railgauge.llm.frames import materialize
from railgauge.llm.urls import canonical_url
from railgauge.operators.joins import broadcast_if_small
from railgauge.operators.scans import max_before, with_running_aggregates

# Headers that a 304 response may refresh. None of them describes the stored payload bytes.
REFRESHED_HEADERS = (
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)
_NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
_BLANK_LINE = "\r\n\r\n"
_TIME_SLICE_SECONDS = 3600


def _head(message: Column) -> Column:
    return substring_index(message.cast("string"), _BLANK_LINE, 1)


def _body(message: Column, head: Column, length: Column | None = None) -> Column:
    return substr(message, octet_length(head) + len(_BLANK_LINE) + 1, length)


def _unfold_headers(head: Column) -> Column:
    return regexp_replace(make_valid_utf8(head), r"\r\n[ \t]+", " ")


def _field(head: Column, name: str) -> Column:
    return nullif(trim(regexp_extract(head, rf"\r\n(?i:{name}):([^\r]*)", 1)), lit(""))


def _headers(head: Column) -> Column:
    def parse_header(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = substr(line, instr(line, ":") + 1)
        return struct(
            lower(name).alias("name"), btrim(value, lit(" \t")).alias("value")
        )

    return transform(
        regexp_extract_all(head, lit(r"\r\n([^:\r]+:[^\r]*)")), parse_header
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column, which holds one uncompressed WARC record per row.

    Returns only the columns that ``resolve_revisits`` reads. Missing or malformed fields are null,
    and a null record produces a row of nulls.
    """
    record, block, head, http = (
        col(name) for name in ("record", "block", "head", "http")
    )
    length = coalesce(_field(head, "Content-Length").try_cast("int"), F.length(record))
    status = regexp_extract(http, r"^HTTP/\S+ +(\d{3})", 1).try_cast("int")
    return (
        raw_records.select(record, _head(record).alias("head"))
        .select(
            _unfold_headers(head).alias("head"),
            _body(record, head, length).alias("block"),
        )
        .withColumn("http", when(startswith(block, lit(b"HTTP/")), _head(block)))
        .select(
            _field(head, "WARC-Record-ID").alias("record_id"),
            lower(_field(head, "WARC-Type")).alias("record_type"),
            btrim(_field(head, "WARC-Target-URI"), lit("<>")).alias("url"),
            _field(head, "WARC-Date").try_cast("timestamp").alias("captured_at"),
            _field(head, "WARC-Profile").alias("profile"),
            _field(head, "WARC-Truncated").alias("truncated"),
            status.alias("status"),
            _headers(_unfold_headers(http)).alias("headers"),
            _body(block, http).alias("payload"),
        )
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the first value of the header with the given lowercase name, or null if absent."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _outcome(headers: Column, original: Column) -> Column:
    def get_validators(header_list: Column) -> tuple[Column, Column]:
        opaque_tag = regexp_replace(header_value(header_list, "etag"), "^W/", "")
        return opaque_tag, header_value(header_list, "last-modified")

    (etag, date), (stored_etag, stored_date) = get_validators(headers), get_validators(
        original["headers"]
    )
    has_no_validators = coalesce(etag, date, stored_etag, stored_date).isNull()
    return (
        when(original.isNull(), "no_original")
        .when(
            coalesce(etag == stored_etag, date == stored_date, has_no_validators),
            "resolved",
        )
        .when(coalesce(etag, date).isNull(), "no_validator")
        .otherwise("validator_mismatch")
    )


def _merge_headers(
    stored_headers: Column, new_headers: Column, allowed: Sequence[str]
) -> Column:
    updates = F.filter(new_headers, lambda header: header["name"].isin(*allowed))
    stale_names = array_intersect(new_headers["name"], lit(list(allowed)))
    unchanged = F.filter(
        stored_headers, lambda header: ~array_contains(stale_names, header["name"])
    )
    return concat(unchanged, updates)


def _with_payloads(
    revisits: DataFrame, responses: DataFrame, revisits_per_task: int
) -> DataFrame:
    """Left join payloads on ``response_key``, salting hot keys to spread them across tasks."""
    key_counts = (
        revisits.groupBy("response_key")
        .count()
        .filter(col("count") > revisits_per_task)
    )
    hot_keys = broadcast_if_small(
        key_counts.select(
            "response_key", ceil(col("count") / revisits_per_task).alias("copies")
        )
    )
    n_salts = coalesce("copies", lit(1))
    row_hash = xxhash64("record_id", "captured_at")
    salt = when(isnull("response_key"), row_hash).otherwise(pmod(row_hash, n_salts))
    all_salts = explode(sequence(lit(0), n_salts - 1)).alias("salt")
    payloads = (
        responses.join(hot_keys, "response_key", "left")
        .select("response_key", all_salts, "payload")
        .dropDuplicates(["response_key", "salt"])
    )
    return (
        revisits.join(hot_keys, "response_key", "left")
        .withColumn("salt", salt)
        .join(payloads, ["response_key", "salt"], "left")
        .drop("response_key", "salt", "copies")
    )


def resolve_revisits(
    records: DataFrame,
    allowed_headers: Sequence[str] = REFRESHED_HEADERS,
    revisits_per_task: int = 10_000,
) -> DataFrame:
    """Return one row per not-modified revisit, resolved against its original response.

    ``records`` has ``record_id, record_type, url, captured_at, profile, truncated, status,
    headers`` (an array of lowercase ``name`` and ``value``) and ``payload``; other columns are
    ignored. A full response has status 200 and a payload, and is not truncated. The original is
    the latest full response for the canonical URL strictly before the revisit, with ties broken by
    the highest record ID. There is no fallback to an older response. The ``outcome`` is

    - ``resolved`` if the ETags match under weak comparison; if either ETag is missing and the
      Last-Modified dates match; or if neither record has a validator. ``status``, the merged
      ``headers`` and ``payload`` are populated only for this outcome.
    - ``no_validator`` if only the original has a validator, and ``validator_mismatch`` otherwise.
    - ``no_original`` if none is found, e.g. for a revisit without a timestamp or a valid URL.

    Payloads are returned in full regardless of size, and empty input gives empty output.

    Null headers are treated as empty. Duplicate revisits produce duplicate rows, while duplicate
    responses have no effect. Each URL's captures are searched in hourly buckets to avoid skew from
    hot URLs, and payloads are excluded from the search.
    """
    record_type = col("record_type")
    headers = col("headers")
    original = col("original")
    is_revisit = (record_type == "revisit") & col("profile").endswith(
        _NOT_MODIFIED_PROFILE
    )
    has_full_payload = isnull("truncated") & isnotnull("payload")
    is_full_response = (
        (record_type == "response") & (col("status") == 200) & has_full_payload
    )
    response_key = struct(
        xxhash64("record_id", "url", "captured_at").alias("record"),
        xxhash64("payload").alias("payload"),
    )
    captures = records.select(
        "record_id",
        "url",
        canonical_url(col("url")).alias("canonical_url"),
        "captured_at",
        coalesce(headers, array()).alias("headers"),
        is_revisit.alias("is_revisit"),
        when(is_full_response, response_key).alias("response_key"),
    )
    captures = materialize(captures, "captures").filter(
        "is_revisit OR response_key IS NOT NULL"
    )

    has_url_and_time = isnotnull("canonical_url") & isnotnull("captured_at")
    response = struct("captured_at", "record_id", "response_key", "headers")
    matched = with_running_aggregates(
        captures.filter(has_url_and_time).withColumn(
            "revisits_first", struct("captured_at", isnotnull("response_key"))
        ),
        ["canonical_url"],
        "revisits_first",
        floor(unix_seconds("captured_at") / _TIME_SLICE_SECONDS),
        original=max_before(when(isnotnull("response_key"), response)),
    ).unionByName(captures.filter(~has_url_and_time), allowMissingColumns=True)

    is_resolved = col("outcome") == "resolved"
    merged_headers = _merge_headers(original["headers"], headers, allowed_headers)
    revisits = (
        matched.filter("is_revisit")
        .withColumn("outcome", _outcome(headers, original))
        .select(
            "record_id",
            "url",
            "canonical_url",
            "captured_at",
            "outcome",
            original["record_id"].alias("original_id"),
            original["captured_at"].alias("original_captured_at"),
            when(is_resolved, 200).alias("status"),
            when(is_resolved, merged_headers).alias("headers"),
            when(is_resolved, original["response_key"]).alias("response_key"),
        )
    )
    responses = records.filter(is_full_response).select(
        response_key.alias("response_key"), "payload"
    )
    return _with_payloads(
        materialize(revisits, "revisits"), responses, revisits_per_task
    )
