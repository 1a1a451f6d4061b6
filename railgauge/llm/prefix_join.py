"""Exact Jaccard similarity join on ordered shingle sets, using adaptive prefix filtering.

Two sets with a required overlap of ``a`` shingles share at least ``m`` shingles in the prefixes
that exclude the last ``a - m`` of each. Each set chooses its own ``m`` by estimated cost, and a
pair is verified only if its match count reaches the smaller of the two values (Wang, Li and Feng,
"Can we beat the prefix filtering?", 2012). The first match must occur in the base prefixes
(``m`` = 1), so only those are joined. The shingles in the extended prefixes are more frequent and
are only used to count matches for the resulting candidate pairs.

A cluster of near-duplicates has too many pairs to enumerate. Each set is therefore first compared
with one pivot, which connects most clusters in linear time, and the full join then skips pairs that
are already connected. The result stays exact: any edge between two components is still found.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    call_function,
    ceil,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from railgauge.llm.frames import materialize
from railgauge.operators.components import with_components

_POSTINGS_PER_TILE = 1000
# Pivot rounds continue while the full join would need more than this many comparisons per posting
# and each round still reduces the comparison count by at least 10%.
_CHEAP_COMPARISONS = 20
_WORTHWHILE_SHARE = 0.9


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    scaled = value * factor.numerator + (factor.denominator - 1)
    return call_function("div", scaled, lit(factor.denominator))


def _prefix(shingles: str, min_overlap: Column, matches: Column) -> Column:
    return F.slice(shingles, 1, (F.size(shingles) - min_overlap + matches).cast("int"))


def _join_pair_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Join each pair to its two sets, adding their fields as the structs ``one`` and ``other``."""
    set_structs = sets.select("node", struct(*sets.drop("node").columns).alias("one"))
    with_left_set = pairs.select("node", "neighbour").join(set_structs, "node")
    return with_left_set.join(set_structs.toDF("neighbour", "other"), "neighbour")


class PrefixJoin:
    """Similarity self-join on the output of ``ordered_sets``, which should be materialized.

    A posting is one shingle of a set's base prefix. Its ``entry`` holds the set's ``node`` and
    ``size``, and the number of shingles ``remaining``, including the current one.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction) -> None:
        self._sets = sets.filter(isnotnull("matches"))
        self._threshold = threshold

    def links(self) -> DataFrame:
        """Return one ``node, neighbour, jaccard`` row per pair that meets the threshold."""
        return self._verified(
            self._candidates(self._undecided(self._postings(self._sets)))
        )

    def components(self) -> DataFrame:
        """Return ``node, component`` for every set that could have an edge."""
        postings = self._postings(self._sets)
        cost_budget = _CHEAP_COMPARISONS * postings.count()
        edges, previous_cost = None, None
        for attempt in count():
            new_edges = materialize(
                self._verified(self._pivot_pairs(postings, attempt)), "links"
            )
            edges = new_edges if edges is None else edges.union(new_edges)
            labels = self._label(edges)
            relabelled = self._postings(self._sets.join(labels, "node"), "component")
            postings = self._undecided(relabelled)
            cost = (
                postings.filter("outsider").agg(F.sum(col("postings") * 1.0)).first()[0]
                or 0
            )
            if cost <= cost_budget or (
                previous_cost and cost > _WORTHWHILE_SHARE * previous_cost
            ):
                break
            previous_cost = cost
        new_edges = materialize(self._verified(self._candidates(postings)), "links")
        return labels if new_edges.isEmpty() else self._label(edges.union(new_edges))

    def _overlap_needed(self, size: Column, other_size: Column) -> Column:
        return _ceil_multiply(
            size + other_size, self._threshold / (1 + self._threshold)
        )

    def _postings(self, sets: DataFrame, component_column: str = "node") -> DataFrame:
        base_prefix = _prefix(
            "shared", _ceil_multiply(col("size"), self._threshold), lit(1)
        )
        remaining = (col("shared_size") - col("place")).alias("remaining")
        return sets.select(
            "node",
            "size",
            F.size("shared").alias("shared_size"),
            col(component_column).alias("component"),
            posexplode(base_prefix).alias("place", "shingle"),
        ).select(
            "shingle", "component", struct("node", "size", remaining).alias("entry")
        )

    def _matched(self, pairs: DataFrame) -> DataFrame:
        """Count the ``hits`` of each pair, given one ``entry, other`` row per shared shingle.

        Applies a positional filter: a shingle counts only if both sets have enough shingles
        remaining, including that one, to reach the required overlap.
        """
        min_overlap = self._overlap_needed(col("entry.size"), col("other.size"))
        return (
            pairs.filter(least("entry.remaining", "other.remaining") >= min_overlap)
            .groupBy(
                col("entry.node").alias("node"), col("other.node").alias("neighbour")
            )
            .agg(F.count("*").alias("hits"))
        )

    def _pivot_pairs(self, postings: DataFrame, attempt: int) -> DataFrame:
        """Return at most one candidate per set: the pivot for the most shingles in its prefix.

        On the first attempt, a shingle's pivot is the set with the fewest rarer shingles, which
        tends to be the original among duplicates. Later attempts pick it from a random component.
        """
        if attempt:
            priority = F.hash("component", lit(attempt)).cast("long")
        else:
            priority = col("entry.size") - col("entry.remaining")
        rank = priority * (1 << 32) + pmod(xxhash64("entry.node"), 1 << 32)
        fields = postings.schema["entry"].dataType.names
        pivots = postings.groupBy("shingle").agg(
            min_by("component", rank).alias("pivot_component"),
            struct(*[min_by(f"entry.{f}", rank).alias(f) for f in fields]).alias(
                "other"
            ),
        )
        pairs = postings.join(materialize(pivots, "pivots"), "shingle")
        return (
            self._matched(pairs.filter("component != pivot_component"))
            .groupBy("node")
            .agg(max_by("neighbour", "hits").alias("neighbour"))
        )

    def _undecided(self, postings: DataFrame) -> DataFrame:
        """Return the postings that could still connect two components.

        Adds ``postings``, the length of the shingle's posting list, and ``outsider``, which is true
        unless the posting belongs to the component with the most postings for that shingle.
        """
        shingle_stats = (
            postings.groupBy("shingle", "component")
            .agg(F.count("*").alias("members"), F.min("entry.size").alias("smallest"))
            .groupBy("shingle")
            .agg(
                F.count("*").alias("components"),
                F.sum("members").alias("postings"),
                max_by("component", "members").alias("largest"),
                F.min("smallest").alias("smallest"),
            )
            .filter("components > 1")
        )
        min_overlap = self._overlap_needed(col("entry.size"), col("smallest"))
        outside_largest = (col("component") != col("largest")).alias("outsider")
        return materialize(
            postings.join(materialize(shingle_stats, "shingles"), "shingle")
            .filter(col("entry.remaining") >= min_overlap)
            .select("shingle", "component", "entry", "postings", outside_largest),
            "postings",
        )

    def _candidates(self, postings: DataFrame) -> DataFrame:
        """Return cross-component pairs with a base prefix match, salting long posting lists."""
        n_tiles = ceil(col("postings") / _POSTINGS_PER_TILE)
        all_tiles = explode(sequence(lit(0), n_tiles - 1)).alias("tile")
        probes = postings.filter("outsider").select(
            "shingle", all_tiles, "component", "entry"
        )
        index = postings.select(
            "shingle",
            pmod(xxhash64("entry.node"), n_tiles).alias("tile"),
            col("component").alias("other_component"),
            col("entry").alias("other"),
            "outsider",
        )
        pairs = (
            probes.join(index, ["shingle", "tile"])
            .filter(
                "component != other_component AND (NOT outsider OR entry.node < other.node)"
            )
            .select(least("entry", "other"), greatest("entry", "other"))
        )
        return self._matched(pairs.toDF("entry", "other"))

    def _has_enough_matches(self) -> Column:
        """Check whether a pair's extended prefix overlap reaches the smaller ``matches`` value."""
        min_matches = least("one.matches", "other.matches")
        min_overlap = self._overlap_needed(col("one.size"), col("other.size"))
        left, right = (
            _prefix(f"{side}.shared", min_overlap, min_matches)
            for side in ("one", "other")
        )
        return F.size(array_intersect(left, right)) >= min_matches

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs that meet the Jaccard threshold.

        Each side is joined once. Full sets are compared only if they pass the prefix filter.
        """
        sets = self._sets.select("node", "size", "matches", "shared")
        overlap = F.size(array_intersect("one.shared", "other.shared"))
        filtered_overlap = when(self._has_enough_matches(), overlap).otherwise(0)
        sizes = col("one.size"), col("other.size")
        return (
            _join_pair_sets(candidates, sets)
            .filter(filtered_overlap >= self._overlap_needed(*sizes))
            .select(
                "node", "neighbour", (overlap / (sum(sizes) - overlap)).alias("jaccard")
            )
        )

    def _label(self, edges: DataFrame) -> DataFrame:
        def cast_columns(df: DataFrame, data_type: str, *columns: str) -> DataFrame:
            return df.select([col(column).cast(data_type) for column in columns])

        labelled = with_components(
            cast_columns(self._sets, "string", "node"),
            cast_columns(edges, "string", "node", "neighbour"),
        )
        return materialize(
            cast_columns(labelled, "long", "node", "component"), "labels"
        )
