"""Detect leaked credentials, including those identifiable only from a combination of parts.

A key with a distinctive format is a finding on its own. A short password, random-looking token,
username or host is not, because each is common in harmless text. These weak candidates are reported
only if an interval join finds a complementary part nearby in the same scope: a paragraph, a config
file section or a JSON object. Only positions are stored or shuffled, never secret values.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from railgauge.functions.arithmetic import floor_div
from railgauge.llm.credential_parts import RULES, SECRET, Part, PartFinder, Rule
from railgauge.llm.frames import SMALL_BATCHES, materialize, unique_column_name
from railgauge.operators.joins import broadcast_if_small

_TEXT_KEY_COLUMNS = ["doc_id", "text_hash"]
_PART_TYPE = pa.struct(dict.fromkeys(Part._fields, pa.int32()))


@dataclass(frozen=True)
class LinkingConfig:
    """The detection rules and the maximum gap, in code points, between two related parts."""

    rules: Sequence[Rule] = RULES
    reach: int = 200

    def of_rule(self, field: str) -> Column:
        values = (getattr(rule, field) for rule in self.rules)
        literals = (lit(list(value) if field == "needs" else value) for value in values)
        return array(*literals)[col("rule")]


def _text_key() -> list[Column]:
    """Return the composite key that identifies a text even when ids are duplicated."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]


def candidate_parts(
    docs: DataFrame, config: LinkingConfig = LinkingConfig()
) -> DataFrame:
    """Extract strong and weak credential parts from every text that could contain a finding."""

    def extract_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = PartFinder(config.rules)
        for batch in batches:
            candidates = batch.filter(finder.worth_reading(batch["text"]))
            matches = [list(finder.parts(text.as_py())) for text in candidates["text"]]
            yield candidates.select(_TEXT_KEY_COLUMNS).append_column(
                "parts", pa.array(matches, pa.list_(_PART_TYPE))
            )

    fields = ", ".join(f"{name}: int" for name in Part._fields)
    parts = (
        docs.select(*_text_key(), "text")
        .mapInArrow(
            extract_parts, f"doc_id long, text_hash long, parts array<struct<{fields}>>"
        )
        .select(*_TEXT_KEY_COLUMNS, inline("parts"))
        .distinct()
    )
    rule_columns = {field: config.of_rule(field) for field in ("kind", "role", "needs")}
    return materialize(parts, "parts", SMALL_BATCHES).withColumns(rule_columns)


def _explode_to_cells(parts: DataFrame, bin_size: int, margin: int) -> DataFrame:
    """Explode each part to one row per bin (``cell``) of its scope within ``margin`` of its span."""
    start = col("start").cast("long") - margin
    end = col("end").cast("long") + margin
    bins = sequence(floor_div(start, bin_size), floor_div(end, bin_size))
    exploded = parts.withColumn("cell", explode(bins))
    return exploded.withColumn("cell", struct(*_TEXT_KEY_COLUMNS, "scope", "cell"))


def _match_weak_parts(
    weak_parts: DataFrame, partners: DataFrame, max_gap: int
) -> DataFrame:
    """Return the weak parts with a partner within ``max_gap``, and the nearest partner's start.

    Scopes are split into bins of width ``max_gap``, which turns the interval join into an
    equi-join. A bin can hold only a few parts, so even a long list of credentials is processed in
    linear time and distributed across all tasks.
    """
    bin_size = max(max_gap, 1)
    binned_partners = _explode_to_cells(partners, bin_size, 0).select(
        "cell", struct("start", "end", "role").alias("partner")
    )
    partner = col("partner")
    gap = greatest(partner["start"] - col("end"), col("start") - partner["end"])
    nearest_start = F.min(struct(gap, partner["start"].alias("start")))["start"]
    return (
        _explode_to_cells(weak_parts, bin_size, max_gap)
        .join(binned_partners, "cell")
        .filter(gap.between(0, max_gap) & array_contains("needs", partner["role"]))
        .groupBy(weak_parts.columns)
        .agg(nearest_start.alias("partner_start"))
    )


def find_secrets(docs: DataFrame, config: LinkingConfig = LinkingConfig()) -> DataFrame:
    """Return one row per finding: ``doc_id, text_hash, start, end, rule, kind, role, partner_start``.

    Offsets are in code points, and ``end`` is exclusive. Strong parts are always reported and have
    no partner. A weak secret requires a candidate with a role listed in its rule. Other weak parts
    require a secret that is itself reported. Overlapping parts cannot be partners, and ties between
    equally near partners are broken by the earlier start.

    ``start`` is the offset of the value itself. An additional column, ``match_start``, is the
    offset of the rule's full match, such as the variable name in an assignment.
    """
    parts = candidate_parts(docs, config)
    is_weak = size("needs") > 0
    is_secret = col("role") == SECRET
    strong_parts = parts.filter(~is_weak).withColumn(
        "partner_start", lit(None).cast("int")
    )
    matched_secrets = _match_weak_parts(
        parts.filter(is_weak & is_secret), parts.filter(~is_secret), config.reach
    )
    confirmed = strong_parts.unionByName(matched_secrets)
    context_parts = _match_weak_parts(
        parts.filter(is_weak & ~is_secret), confirmed.filter(is_secret), config.reach
    )
    return confirmed.unionByName(context_parts).drop("scope", "needs")


def with_secrets(docs: DataFrame, config: LinkingConfig = LinkingConfig()) -> DataFrame:
    """Add a ``secrets`` column with all findings in ``text``, sorted by start offset and then rule.

    A null or empty text has no findings. All rows are preserved, including duplicates and rows with
    a null id, and rows that share an id each get the findings for their own text. Empty input gives
    empty output. An existing ``secrets`` column is replaced, and all other columns pass through.
    """
    key_column = unique_column_name(docs, "key")
    findings_column = unique_column_name(docs, "found")
    finding = struct(
        "start", "rule", "end", "kind", "role", "partner_start", "match_start"
    )
    findings_by_text = (
        find_secrets(docs, config)
        .groupBy(struct(*_TEXT_KEY_COLUMNS).alias(key_column))
        .agg(sort_array(collect_list(finding)).alias(findings_column))
    )
    return (
        docs.withColumn(key_column, struct(*_text_key()))
        .join(broadcast_if_small(findings_by_text), key_column, "left")
        .withColumn("secrets", coalesce(findings_column, array()))
        .drop(key_column, findings_column)
    )
