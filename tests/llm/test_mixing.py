import random
from collections import Counter, defaultdict
from dataclasses import replace
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, explode, lit, xxhash64

from openbell.llm import plans
from openbell.llm.mixing import (
    MixtureConfig,
    allocate_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    query,
    add_clashing_columns,
)

LEVELS = ("lang", "source")


def exact_budgets(token_counts: dict, config: MixtureConfig, budget, node=()) -> dict:
    """Allocate a token budget to the leaves by recursive water-filling with exact fractions.

    Saturated children are capped at capacity and the remainder is split among their siblings.
    """
    if node in token_counts:
        return {node: budget}
    capacity = Counter()
    for leaf, n_tokens in token_counts.items():
        if leaf[: len(node)] == node:
            capacity[leaf[: len(node) + 1]] += n_tokens * config.max_epochs
    allocated, weights = {}, {
        child: Fraction(config.weights.get(child, 1)) for child in capacity
    }
    while weights:
        rate = (budget - sum(allocated.values())) / sum(weights.values())
        saturated = [
            child for child in weights if rate * weights[child] >= capacity[child]
        ]
        allocated |= {
            c: min(capacity[c], rate * weights.pop(c))
            for c in saturated or list(weights)
        }
    subtree_budgets = (
        exact_budgets(token_counts, config, share, child)
        for child, share in allocated.items()
    )
    return {
        leaf: share for budgets in subtree_budgets for leaf, share in budgets.items()
    }


@pytest.mark.parametrize(
    ("total", "expected"),
    [
        (20, [5, 5, 10]),
        (100, [10, 40, 50]),
        (300, [10, 100, 190]),
        (9999, [10, 100, 1000]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_first(spark, total, expected):
    token_counts = [
        (["de", "a"], 10),
        (["de", "b"], 100),
        (["de", "out"], 999),
        (["en", "a"], 1000),
    ]
    leaves_df = spark.createDataFrame(token_counts, "leaf array<string>, supply long")
    config = MixtureConfig({("de", "out"): 0}, LEVELS, total, max_epochs=1)
    assert [
        budget
        for _, budget in sorted(allocate_leaf_budgets(leaves_df, config).collect())
    ] == expected


def test_default_mixture_matches_reference_token_budgets(spark, data_dir):
    domains = {
        name: domain for domain, names in plans.DOMAIN_SOURCES.items() for name in names
    }
    token_counts = Counter()
    for text, lang, source in query(
        data_dir, "SELECT text, lang, source FROM documents"
    ):
        token_counts[domains.get(source, "web"), lang, source] += len(
            text.encode().split()
        )
    total = int(0.9 * token_counts.total())
    sampled_tokens = Counter()
    for row in plans.mix_sources(spark, data_dir).collect():
        sampled_tokens[row.domain, row.lang, row.source] += row.tokens_taken
    assert sampled_tokens.total() == total
    expected = exact_budgets(token_counts, plans.RECIPE, total)
    assert all(
        abs(sampled_tokens[leaf] - share) < 3 for leaf, share in expected.items()
    )


def test_each_leaf_fills_its_budget_in_shuffled_epoch_order(spark):
    rng = random.Random(0)
    sources = ["hot"] * 8 + ["rare", None]
    leaves = [(rng.choice("xy"), rng.choice(sources)) for _ in range(600)]
    docs = make_dataframe(
        spark, [(i, "", *leaf, rng.randint(1, 9)) for i, leaf in enumerate(leaves)]
    )
    config = MixtureConfig({("x",): 0.7, ("y",): 0.3}, LEVELS, max_epochs=3, seed=5)
    actual = plan_mixture(docs.repartition(5), config, col("n_chars")).collect()

    budgets = {(row.lang, row.source): row.leaf_budget for row in actual}
    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    offsets, expected = defaultdict(int), []
    for doc in epochs_df.orderBy(
        "epoch", xxhash64(lit(5), "epoch", "doc_id")
    ).collect():
        leaf, size = (doc.lang, doc.source or ""), doc.n_chars
        offset, budget = offsets[leaf], budgets[leaf]
        if (tokens_taken := min(size, budget - offset)) > 0:
            expected.append(
                (doc.doc_id, *leaf, doc.epoch, size, offset, tokens_taken, budget)
            )
        offsets[leaf] += size
    assert_same_rows(actual, expected)
    assert {row.epoch for row in actual} == {0, 1, 2}
    reseeded = plan_mixture(docs, replace(config, seed=6), col("n_chars")).collect()
    assert {row.doc_id for row in reseeded} != {row.doc_id for row in actual}


def test_handles_edge_case_rows_and_budget_exceeding_corpus(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "One"),
        (5, "a longer row", "en"),
        (None, "no id"),
    ]
    docs = add_clashing_columns(make_dataframe(spark, rows))
    config = MixtureConfig({}, LEVELS, 10**15)
    mixed_df = mix_documents(docs, config).select(
        "doc_id", "text", "epoch", "tokens_taken", "leaf"
    )
    texts = dict(enumerate(EDGE_CASE_TEXTS)) | {5: "a longer row"}
    expected = [
        (i, text, epoch, n_words, "kept")
        for i, text in texts.items()
        for epoch in (0, 1)
        if (n_words := len((text or "").encode().split()))
    ]
    assert_same_rows(mixed_df.collect(), expected)


@pytest.mark.parametrize(
    "wrong",
    [{"weights": {("a",): -1}}, {"weights": {tuple("abcd"): 1}}, {"max_epochs": 0}],
)
def test_rejects_invalid_mixture_config(wrong):
    with pytest.raises(ValueError):
        MixtureConfig(**wrong)
