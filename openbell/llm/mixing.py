"""Mix sources to target weights using hierarchical token budgets.

The budget is allocated top-down over a hierarchy such as domain, language, source. Each node splits
its budget among its children by weight, capped at each subtree's capacity. A shortfall is therefore
redistributed to siblings first, and to other branches only if all siblings are at capacity. Each
leaf then fills its budget from a sequence of epochs, each a seeded shuffle of its documents.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    forall,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from openbell.llm.text import deduplicate_documents, sanitize_text
from openbell.operators.joins import broadcast_if_small
from openbell.sources.files import materialize, scratch

# Weights are rounded to millionths so that budgets can be split with exact integer arithmetic.
_WEIGHT_UNITS = 10**6
_SELECTION_COLUMNS = (
    "epoch",
    "n_tokens",
    "token_offset",
    "tokens_taken",
    "leaf_budget",
)


@dataclass(frozen=True)
class MixtureConfig:
    """Weights and token budget for a data mixture.

    Attributes:
        weights: Each node's weight relative to its siblings, keyed by path, e.g. `("web", "en")`.
            Unlisted nodes default to 1, and a weight of 0 excludes the whole subtree.
        levels: The columns that make up a path. Nulls are treated as empty strings.
        total_tokens: The total token budget. If None, uses `corpus_share` of all tokens.
        max_epochs: The maximum number of times a document may be used.
    """

    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)
    levels: tuple[str, ...] = ("domain", "lang", "source")
    total_tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if any(not 0 < len(path) <= len(self.levels) for path in self.weights):
            raise ValueError(f"a path must name the first of the levels {self.levels}")
        amounts = (*self.weights.values(), self.total_tokens or 0, self.corpus_share)
        if min(amounts) < 0 or self.max_epochs < 1 or not self.levels:
            raise ValueError(
                "a recipe needs a level and an epoch, and no negative amounts"
            )

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at `path`, scaled to an integer."""
        scaled_weights = (
            when(path == lit(list(node)), round(weight * _WEIGHT_UNITS))
            for node, weight in self.weights.items()
        )
        return coalesce(*scaled_weights, lit(_WEIGHT_UNITS)).cast("decimal(18, 0)")


def word_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words as a cheap estimate of the token count."""
    return regexp_count(sanitize_text(text), lit(r"\S+"))


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Return one row per selected `doc_id` and zero-based `epoch`, with the level columns.

    `token_offset` is the document's offset in its leaf's token stream. `tokens_taken` equals
    `n_tokens`, except that a leaf's last document may be truncated to meet `leaf_budget` exactly.
    If the corpus cannot fill the budget, every document is used `max_epochs` times.

    `token_count` gives a document's size and defaults to `word_count`. Documents with no tokens or
    a null id are dropped, and very long ones are truncated like any other. Rows with the same id
    are deduplicated to the largest. Shuffle ties are broken by id, so the result does not depend
    on the cluster. Other columns are ignored, and empty input gives empty output.
    """
    entries = docs.filter(isnotnull("doc_id")).select(
        "doc_id", _token_count_and_leaf(config, token_count).alias("e")
    )
    deduplicated = entries.groupBy("doc_id").agg(F.max("e").alias("e"))
    with scratch(docs.sparkSession) as keep:
        sizes = keep(deduplicated.select("doc_id", "e.*").filter("n_tokens > 0"))
        aggregates = F.sum("n_tokens").alias("supply"), count("*").alias("n_docs")
        leaves = keep(sizes.groupBy("leaf").agg(*aggregates))
        budgets = keep(
            leaves.join(allocate_leaf_budgets(leaves, config), "leaf").filter(
                "leaf_budget > 0"
            )
        )
        selected = _select_within_budget(
            sizes.join(broadcast_if_small(budgets), "leaf"), config.seed
        )
        levels = (
            col("leaf")[depth].alias(name) for depth, name in enumerate(config.levels)
        )
        return materialize(selected.select("doc_id", *levels, *_SELECTION_COLUMNS))


def mix_documents(
    docs: DataFrame, config: MixtureConfig, token_count: Column | None = None
) -> DataFrame:
    """Join the documents to the `plan_mixture` rows; plan columns override same-named columns."""
    plan = plan_mixture(docs, config, token_count).select("doc_id", *_SELECTION_COLUMNS)
    deduplicated = deduplicate_documents(
        docs, _token_count_and_leaf(config, token_count)
    )
    return deduplicated.drop(*_SELECTION_COLUMNS).join(plan, "doc_id")


def _token_count_and_leaf(config: MixtureConfig, token_count: Column | None) -> Column:
    """Build a struct of a document's `n_tokens` and `leaf` path."""
    n_tokens = (word_count() if token_count is None else token_count).cast("long")
    leaf = array(
        *(coalesce(col(name).cast("string"), lit("")) for name in config.levels)
    )
    return struct(n_tokens.alias("n_tokens"), leaf.alias("leaf"))


def allocate_leaf_budgets(leaves: DataFrame, config: MixtureConfig) -> DataFrame:
    """Compute `leaf_budget` for each positively weighted `leaf` path, given its token `supply`."""
    total_budget = config.total_tokens
    if total_budget is None:
        total_budget = int(
            config.corpus_share * (leaves.agg(F.sum("supply")).first()[0] or 0)
        )
    paths = [F.slice("leaf", 1, depth) for depth in range(len(config.levels) + 1)]
    eligible_leaves = leaves.filter(
        forall(array(*paths[1:]), lambda path: config.weight(path) > 0)
    )

    budgets = None
    for parent, path in pairwise(paths):
        nodes = eligible_leaves.groupBy(parent.alias("parent"), path.alias("path")).agg(
            (F.sum("supply") * config.max_epochs).alias("capacity")
        )
        if budgets is None:
            nodes = nodes.withColumn("parent_budget", lit(total_budget).cast("long"))
        else:
            nodes = nodes.join(budgets.toDF("parent", "parent_budget"), "parent")
        budgets = _allocate_child_budgets(
            nodes.withColumn("weight", config.weight(col("path")))
        )
    return budgets.toDF("leaf", "leaf_budget")


def _allocate_child_budgets(nodes: DataFrame) -> DataFrame:
    """Split each parent's budget by weight, capped at each child's capacity (water-filling).

    With children ordered by capacity / weight, a child is capped if its share of the remaining
    budget reaches its capacity. The others split the rest; cumulative rounding loses no tokens.
    """
    capacity = col("capacity")
    weight = col("weight")
    budget = col("parent_budget")
    sibling_window = Window.partitionBy("parent").orderBy(
        capacity.cast("double") / weight, "path"
    )
    running_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = sibling_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    remaining_budget = budget - F.sum(capacity).over(running_window) + capacity
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    nodes = nodes.withColumn(
        "short", capacity * remaining_weight <= remaining_budget * weight
    )

    is_capped = col("short")
    uncapped_weight = when(is_capped, 0).otherwise(weight)
    nodes = nodes.withColumns(
        {
            "rest": budget
            - F.sum(when(is_capped, capacity).otherwise(0)).over(full_window),
            "reached": F.sum(uncapped_weight).over(running_window),
            "whole": F.sum(uncapped_weight).over(full_window),
        }
    )
    share = expr("rest * reached DIV whole - rest * (reached - weight) DIV whole")
    return nodes.select(
        "path", when(is_capped, capacity).otherwise(share).alias("budget")
    )


def _select_within_budget(docs: DataFrame, seed: int) -> DataFrame:
    """Shuffle each leaf's documents per epoch and keep those that start within its budget.

    An epoch of n documents is split into about sqrt(n) range buckets of the shuffle key. Running
    sums are computed within buckets and over bucket totals, so no task processes a whole leaf.
    """
    epochs = sequence(lit(0), expr("int((leaf_budget - 1) DIV supply)"))
    shuffle_key = xxhash64(lit(seed), "epoch", "doc_id")
    bucket = shiftright(shiftright("draw", 32) * ceil(sqrt("n_docs")), 32)
    rows = docs.withColumn("epoch", explode(epochs)).withColumn("draw", shuffle_key)
    rows = rows.withColumn("stretch", bucket)

    def sum_preceding(
        value_col: str, partition_cols: list[str], *order_cols: str
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(value_col).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col(value_col)

    keys = ["leaf", "epoch", "stretch"]
    bucket_totals = rows.groupBy(*keys).agg(F.sum("n_tokens").alias("total"))
    bucket_offsets = bucket_totals.select(
        *keys, sum_preceding("total", keys[:2], "stretch").alias("carry")
    )
    with_local_offset = rows.withColumn(
        "local", sum_preceding("n_tokens", keys, "draw", "doc_id")
    )
    offset = col("epoch") * col("supply") + col("carry") + col("local")
    tokens_taken = least("n_tokens", col("leaf_budget") - offset)
    with_offset = with_local_offset.join(bucket_offsets, keys).withColumn(
        "token_offset", offset
    )
    return with_offset.withColumn("tokens_taken", tokens_taken).filter(
        "tokens_taken > 0"
    )
