from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product

from pyspark.sql.functions import array, lit, xxhash64

from railgauge.llm.mixing import Mixture, lookup, mix, selected_documents, token_budgets
from tests.inspection import get_physical_plan
from tests.llm.corpus import table, tuples

DOCS_SCHEMA = "doc_id long, domain string, lang string, source string, text string"


def levels():
    return {
        "domain": lookup("domain", {"web": 3.0, "spam": 0.0}, 1.0),
        "lang": lit(1),
        "source": lit(1),
    }


def compute_budgets(spark, token_counts, **options):
    docs_df = table(
        spark,
        [(i, *path, "w " * n) for i, (path, n) in enumerate(token_counts.items())],
        DOCS_SCHEMA,
    )
    budget_rows = token_budgets(docs_df, Mixture(levels(), **options)).collect()
    budget_by_path = {tuple(row.path): row.budget for row in budget_rows}
    return [budget_by_path[path] for path in token_counts]


def test_shortfall_is_redistributed_to_siblings_before_parent_level(spark):
    token_counts = {
        ("web", "en", "a"): 10,
        ("web", "en", "b"): 900,
        ("web", "de", "a"): 100,
        ("books", "en", "c"): 900,
        ("books", "en", None): 900,
        ("books", "en", "d"): 900,
        ("spam", "en", "e"): 900,
    }
    # Web fills its 300-token budget: German supplies all its 100 and source b covers a's shortfall.
    # The 100 tokens for books do not split evenly in three, so the first source by name gets the remainder.
    assert compute_budgets(spark, token_counts, total_tokens=400) == [
        10,
        190,
        100,
        33,
        34,
        33,
        0,
    ]
    # Web has only 1,010 tokens for a budget of 1,500, so the shortfall is reallocated to books.
    assert compute_budgets(spark, token_counts, total_tokens=2000) == [
        10,
        900,
        100,
        330,
        330,
        330,
        0,
    ]


def test_leaf_budgets_are_capped_by_max_epochs(spark):
    token_counts = {
        ("web", "en", "a"): 10,
        (None, None, None): 7,
        ("web", "de", "a"): 0,
    }
    assert compute_budgets(spark, token_counts, corpus_share=10, max_epochs=2.5) == [
        25,
        17,
        0,
    ]


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark):
    rng = random.Random(5)
    rows = [
        (
            i,
            rng.choice(["web", "books"]),
            rng.choice(["en"] * 9 + [None]),
            rng.choice("aaab"),
            text,
        )
        for i in range(600)
        for text in [rng.choice([None, "", *[" w\n" * rng.randint(1, 40)] * 20])]
    ]
    docs_df = table(spark, rows, DOCS_SCHEMA)
    mixture = Mixture(levels(), total_tokens=9001, max_epochs=3, seed=7)

    draws = [
        mixture.draw(xxhash64("doc_id", "text"), lit(e).cast("long")) for e in range(3)
    ]
    rows_by_leaf = defaultdict(list)
    for row in (
        docs_df.withColumn("draws", array(*draws)).filter("text != ''").collect()
    ):
        rows_by_leaf[row[1:4]].append(row)
    expected = []
    for path, _, remaining in token_budgets(docs_df, mixture).collect():
        for epoch in range(3):
            for row in sorted(
                rows_by_leaf[tuple(path)], key=lambda row: row.draws[epoch]
            ):
                n_tokens = len(row.text.split())
                if remaining > 0:
                    expected.append(
                        (row.doc_id, epoch, n_tokens, min(n_tokens, remaining))
                    )
                remaining -= n_tokens

    mixed_df = mix(docs_df.repartition(3), mixture).select(
        "doc_id", "epoch", "n_tokens", "taken_tokens"
    )
    assert tuples(mixed_df) == sorted(expected)
    assert sum(row[3] for row in expected) == 9001
    assert {row[1] for row in expected} == {0, 1, 2}
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, "web", "en", "a", "x y")] * 2 + [
        (None, None, None, None, "z " * 200_000)
    ]
    docs_df = table(spark, [*rows, (2, "web", "en", "a", " ")], DOCS_SCHEMA)
    docs_df = docs_df.withColumns(
        dict.fromkeys(["path", "tokens", "epoch", "_drawn"], lit("mine"))
    )
    selected_df = selected_documents(docs_df, Mixture(levels()))
    assert Counter(map(tuple, selected_df.collect())) == Counter(
        (*row, *["mine"] * 4) for row in rows
    )
    assert mix(docs_df.limit(0), Mixture(levels(), total_tokens=5)).collect() == []


def test_budgets_match_reference_iterative_redistribution(spark):
    rng = random.Random(6)
    leaves = product(("web", "news", "books"), "xyz", "abc")
    token_counts = {leaf: int(2 ** rng.uniform(0, 10)) for leaf in leaves}
    expected = {}

    def allocate_budget(node, budget):
        expected[node] = budget
        capacity = Counter()
        for leaf in token_counts:
            if len(node) < 3 and leaf[: len(node)] == node:
                capacity[leaf[: len(node) + 1]] += token_counts[leaf]
        weights, shares = {
            child: 3 if child == ("web",) else 1 for child in capacity
        }, {}
        while weights:
            unit_share = Fraction(budget - sum(shares.values()), sum(weights.values()))
            saturated = {
                path: capacity[path]
                for path in weights
                if capacity[path] <= unit_share * weights[path]
            }
            shares |= saturated or {
                child: unit_share * weight for child, weight in weights.items()
            }
            weights = {
                child: weight
                for child, weight in weights.items()
                if child not in shares
            }
        remainder = budget - sum(map(int, shares.values()))
        for rank, child in enumerate(
            sorted(shares, key=lambda path: (-(shares[path] % 1), path))
        ):
            allocate_budget(child, int(shares[child]) + (rank < remainder))

    total = sum(token_counts.values()) * 2 // 3
    allocate_budget((), total)
    assert compute_budgets(spark, token_counts, total_tokens=total) == [
        expected[leaf] for leaf in token_counts
    ]


def test_duplicate_rows_at_budget_boundary_are_sampled_together(spark):
    docs_df = table(spark, [(1, "web", "en", "a", "one two three")] * 2, DOCS_SCHEMA)
    mixed_df = mix(docs_df, Mixture(levels(), total_tokens=2))
    assert tuples(mixed_df.select("doc_id", "taken_tokens")) == [(1, 2), (1, 2)]
