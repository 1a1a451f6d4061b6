"""Mix sources to target weights with hierarchical token budgets, using only Spark expressions.

Documents are grouped into a hierarchy, such as domain, language, source. Each node splits its
budget among its children by weight. A child's unused budget is redistributed to its siblings, and
passes to the parent's siblings only if the whole subtree cannot use it. Each leaf then samples its
documents epoch by epoch, with a different seeded order per epoch, until its budget is exhausted.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    desc,
    explode,
    floor,
    forall,
    get,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    struct,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from railgauge.llm.frames import materialize, unique_column_name
from railgauge.operators.joins import broadcast_if_small

# The cutoff is refined by successive histograms over this many leading bits of the 64-bit sort key.
_HISTOGRAM_BITS = (12, 24, 64)


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration for a corpus.

    ``levels`` maps the hierarchy's columns, from the top down, to each node's weight relative to
    its siblings. A weight may depend on the columns of that level and those above. The budget is
    ``total_tokens`` if set, otherwise ``corpus_share`` of all tokens. No leaf contributes more than
    ``max_epochs`` times its own token count.
    """

    levels: Mapping[str, Column]
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def path(self) -> Column:
        return array(*[col(level).cast("string") for level in self.levels])

    def draw(self, row_key: Column, epoch: Column) -> Column:
        """Return a document's seeded sort key for the given epoch."""
        return xxhash64(lit(self.seed).cast("long"), epoch, row_key)


def lookup(
    column: str, mapping: Mapping[str, float | str], default: float | str
) -> Column:
    """Map a column through ``mapping``, using ``default`` for unmapped values and nulls."""
    map_col = create_map(*[lit(part) for entry in mapping.items() for part in entry])
    return coalesce(try_element_at(map_col, col(column)), lit(default))


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a proxy for the token count before tokenization."""
    return regexp_count(text, lit(r"\S+"))


def _row_key() -> Column:
    return xxhash64("doc_id", "text")


def _token_count(tokens: Column | None) -> Column:
    return greatest(
        (word_count("text") if tokens is None else tokens).cast("long"), lit(0)
    )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each ``parent``'s ``budget`` into whole tokens by ``weight``, capped at ``capacity``.

    Uses water-filling: children saturate in order of capacity per unit weight. Each child's
    candidate level is the remaining budget per unit weight if all earlier children are saturated;
    the highest candidate is the actual level. Tokens lost to rounding go to the largest remainders.
    """
    budget, capacity, weight, share = map(
        col, ("budget", "capacity", "weight", "share")
    )
    parent_window = Window.partitionBy("parent")
    fill_window = parent_window.orderBy(capacity / weight, "node")
    reverse_fill_window = parent_window.orderBy(desc(capacity / weight), desc("node"))
    remaining_budget = budget - (F.sum(capacity).over(fill_window) - capacity)
    floor_share = floor(share)
    remainder_window = parent_window.orderBy(
        floor_share >= capacity, desc(F.round(share - floor_share, 6)), "node"
    )
    leftover = budget - F.sum(floor_share).over(parent_window)
    rounds_up = (row_number().over(remainder_window) <= leftover) & (
        floor_share < capacity
    )
    return (
        children.withColumn(
            "level", remaining_budget / F.sum(weight).over(reverse_fill_window)
        )
        .withColumn(
            "share", least(capacity, weight * F.max("level").over(parent_window))
        )
        .select("node", (floor_share + rounds_up.cast("long")).alias("budget"))
    )


def _leaf_budgets(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``path, tokens, budget`` per leaf from each document's ``path, weights, tokens``."""
    is_eligible = forall("weights", lambda weight: weight > 0)
    capacity = when(is_eligible, floor(col("tokens") * mixture.max_epochs)).otherwise(0)
    leaves = sizes.groupBy("path", "weights").agg(F.sum("tokens").alias("tokens"))
    leaves = materialize(leaves.withColumn("capacity", capacity), "leaves")

    share_budget = floor(F.sum("tokens") * mixture.corpus_share)
    total_budget = (
        share_budget if mixture.total_tokens is None else lit(mixture.total_tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("node")).agg(
        total_budget.alias("budget")
    )
    for depth in range(len(mixture.levels)):
        children = (
            leaves.filter(col("capacity") > 0)
            .groupBy(F.slice("path", 1, depth + 1).alias("node"))
            .agg(
                F.sum("capacity").alias("capacity"),
                F.max(get("weights", depth)).alias("weight"),
            )
            .withColumn("parent", F.slice("node", 1, depth))
        )
        budgets = _allocate_budget(
            children.join(budgets.toDF("parent", "budget"), "parent")
        )
    return leaves.join(budgets.toDF("path", "budget"), "path", "left").select(
        "path", "tokens", zeroifnull("budget").alias("budget")
    )


def _document_sizes(
    docs: DataFrame, mixture: Mixture, tokens: Column | None
) -> DataFrame:
    return docs.select(
        mixture.path().alias("path"),
        array(*mixture.levels.values()).cast("array<double>").alias("weights"),
        _row_key().alias("row_key"),
        _token_count(tokens).alias("tokens"),
    )


def token_budgets(
    docs: DataFrame, mixture: Mixture, tokens: Column | None = None
) -> DataFrame:
    """Return the allocation used by ``mix``: each leaf's ``path``, ``tokens`` and ``budget``."""
    return _leaf_budgets(_document_sizes(docs, mixture, tokens), mixture)


def _last_epoch_cutoffs(
    sizes: DataFrame, plans: DataFrame, mixture: Mixture
) -> DataFrame:
    """Find each leaf's last-epoch cutoff key (``end``) and the budget remaining there (``owed``).

    Avoids sorting a leaf's documents. Each histogram pass keeps only the bin where the running
    total reaches the budget, so the final pass covers about one sixteen-millionth of the leaf.
    """
    sort_key = mixture.draw(col("row_key"), col("full_epochs"))
    remaining_budget = col("owed")
    tokens = col("tokens")
    preceding_tokens = (
        F.sum(tokens).over(Window.partitionBy("path").orderBy("end")) - tokens
    )
    cutoffs = plans.filter(remaining_budget > 0)
    in_bin = lit(True)
    for bits in _HISTOGRAM_BITS:
        key_prefix = shiftright(sort_key, 64 - bits)
        cutoffs = (
            sizes.join(broadcast_if_small(cutoffs), "path")
            .filter(in_bin)
            .groupBy("path", "full_epochs", "owed", key_prefix.alias("end"))
            .agg(F.sum(tokens).alias("tokens"))
            .withColumn("owed", remaining_budget - preceding_tokens)
            .filter(remaining_budget.between(1, tokens))
            .drop("tokens")
        )
        in_bin = key_prefix == col("end")
    return cutoffs.select("path", "end", "owed")


def _drawn(
    docs: DataFrame, mixture: Mixture, tokens: Column | None, struct_name: str
) -> DataFrame:
    """Return the sampled rows with an added struct column named ``struct_name``.

    ``reads`` is the number of times the row is sampled. For a leaf's last document, ``owed`` is the
    token budget remaining for its final read.
    """
    sizes = materialize(_document_sizes(docs, mixture, tokens), "sizes")
    plans = _leaf_budgets(sizes, mixture).filter(col("budget") > 0)
    plans = materialize(
        plans.selectExpr(
            "path", "budget DIV tokens AS full_epochs", "budget % tokens AS owed"
        ),
        "budgets",
    )
    plans = plans.drop("owed").join(
        _last_epoch_cutoffs(sizes, plans, mixture), "path", "left"
    )

    plan = col(struct_name)
    sort_key = mixture.draw(_row_key(), plan["full_epochs"])
    reads = plan["full_epochs"] + when(sort_key <= plan["end"], 1).otherwise(0)
    remaining_budget = when(sort_key == plan["end"], plan["owed"])
    plans = broadcast_if_small(plans.select(struct("*").alias(struct_name)))
    return (
        docs.join(plans, mixture.path() == plan["path"])
        .withColumn(
            struct_name, struct(reads.alias("reads"), remaining_budget.alias("owed"))
        )
        .filter(plan["reads"] > 0)
    )


def mix(docs: DataFrame, mixture: Mixture, tokens: Column | None = None) -> DataFrame:
    """Return a row per sampled document and epoch, adding ``epoch, n_tokens, taken_tokens``.

    ``docs`` must have ``doc_id``, ``text`` and the mixture's level columns; ``tokens`` defaults to
    the word count. Texts are neither shuffled nor truncated. ``taken_tokens`` is less than
    ``n_tokens`` only for a leaf's last document, and sums to the budget, or to the available
    capacity if that is smaller.

    A null at any level is treated as a regular grouping key. Subtrees with a null or non-positive
    weight are excluded, as are documents without tokens, such as null or empty texts. Rows with the
    same id and text are sampled together, and can exceed a leaf's budget if they fall on its
    cutoff. Empty input gives empty output, and existing columns with the new names are overwritten.
    """
    temp_names = unique_column_name(docs, "drawn"), unique_column_name(docs, "size")
    sample_info, n_tokens = map(col, temp_names)
    last_epoch = sample_info["reads"] - 1
    taken_tokens = least(
        n_tokens, when(col("epoch") == last_epoch, sample_info["owed"])
    )
    return (
        _drawn(docs, mixture, tokens, temp_names[0])
        .withColumn(temp_names[1], _token_count(tokens))
        .withColumn("epoch", explode(when(n_tokens > 0, sequence(lit(0), last_epoch))))
        .withColumns({"n_tokens": n_tokens, "taken_tokens": taken_tokens})
        .drop(*temp_names)
    )


def selected_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return each row that ``mix`` samples, once and unchanged, counting words as tokens."""
    struct_name = unique_column_name(docs, "drawn")
    return (
        _drawn(docs, mixture, None, struct_name)
        .filter(col("text").rlike(r"\S"))
        .drop(struct_name)
    )
