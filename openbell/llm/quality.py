"""Text quality classifier based on RuleFit, a sparse rule ensemble (Friedman and Popescu, 2008).

A random forest of shallow trees is trained on text statistics. Every root-to-node path becomes a
candidate rule, and an L1-regularised logistic regression selects and weights a few of them. These
are compiled into one column expression, so scoring is a plain scan with no Python UDF or shuffle.
"""

import math
import operator
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, exp, lit, pmod, when, xxhash64

from openbell.functions.arrays import array_sum
from openbell.llm.text import let
from openbell.llm.text_statistics import STATISTICS, text_statistics
from openbell.session import cached
from openbell.sources.files import scratch

MIN_QUALITY_SCORE = 0.3

# Fixed for reproducibility: the forest's random sampling depends on how the data is partitioned.
_TRAINING_TASKS = 4
_SPLIT = re.compile(
    r"^    ( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$", re.MULTILINE
)


class Condition(NamedTuple):
    """A split predicate: `statistic > threshold` if `above`, else `statistic <= threshold`."""

    statistic: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """Models the log-odds of good quality as the intercept plus the weights of matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is good quality. Null is scored as empty.

        Only statistics referenced by a rule are computed. The expression is evaluated per row, so
        duplicate rows, empty DataFrames and other columns are unaffected.
        """
        names = sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

        def compute_log_odds(stats: Column) -> Column:
            compile_rule = _make_rule_compiler(stats, names)
            terms = (
                when(compile_rule(rule), weight)
                for rule, weight in self.weights.items()
            )
            return array_sum(array(lit(self.intercept), *terms))

        return 1 / (1 + exp(-let(text_statistics(text, names), compute_log_odds)))

    def __str__(self) -> str:
        by_magnitude = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in by_magnitude
        )
        return "\n".join([f"{self.intercept:+.3f} always", *rules])


@dataclass(frozen=True)
class RuleFitConfig:
    """RuleFit hyperparameters. At most `max_examples` labelled documents are sampled by hash."""

    max_examples: int = 20_000
    trees: int = 16
    depth: int = 4
    penalty: float = 0.001
    iterations: int = 40
    seed: int = 0


def fit_rules(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    fitting: RuleFitConfig = RuleFitConfig(),
) -> RuleEnsemble:
    """Fit a rule ensemble on the documents whose `doc_id` is labelled 0 or 1 in `labels`.

    Null IDs and other label values are ignored. Examples are deduplicated by ID, and conflicting
    labels resolve to 0. If either class is missing, the model has no rules and scores every text
    with the smoothed positive rate, which is 1/2 when there are no examples.
    """
    with scratch(docs.sparkSession) as checkpoint:
        examples = checkpoint(
            _build_training_examples(docs, labels, label_col, fitting)
        )
        n_positive, n_negative = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        baseline = RuleEnsemble(math.log((n_positive + 1) / (n_negative + 1)), {})
        if not (n_positive and n_negative):
            return baseline
        partitions = (
            examples.filter(
                pmod(F.hash("doc_id"), _TRAINING_TASKS) == partition_id
            ).coalesce(1)
            for partition_id in range(_TRAINING_TASKS)
        )
        with cached(
            reduce(DataFrame.union, partitions).sortWithinPartitions("doc_id")
        ) as train_df:
            rules = _generate_candidate_rules(train_df, fitting)
            return _fit_rule_weights(train_df, rules, fitting) if rules else baseline


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows whose text scores at least `min_score`, preserving all columns."""
    return docs.filter(model.score() >= min_score)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, label_col: str, fitting: RuleFitConfig
) -> DataFrame:
    sampled_labels = (
        labels.filter(col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min(label_col).cast("double").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(fitting.seed), "doc_id"), "doc_id")
        .limit(fitting.max_examples)
    )
    return (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "label", text_statistics("text").alias("statistics"))
        .groupBy("doc_id", "label")
        .agg(F.max("statistics").alias("statistics"))
    )


def _generate_candidate_rules(
    examples: DataFrame, fitting: RuleFitConfig
) -> list[Rule]:
    forest = RandomForestClassifier(
        numTrees=fitting.trees,
        maxDepth=fitting.depth,
        maxBins=128,
        featureSubsetStrategy="0.5",
        minInstancesPerNode=2,
        seed=fitting.seed,
    ).fit(examples.select("label", array_to_vector("statistics").alias("features")))
    return parse_forest_rules(forest.toDebugString, list(STATISTICS))


def parse_forest_rules(debug_string: str, names: Sequence[str]) -> list[Rule]:
    """Parse the distinct root-to-node paths from a Spark ML forest's `toDebugString`."""
    rules, path = set(), []
    for indent, feature, comparison, threshold in _SPLIT.findall(debug_string):
        path[len(indent) :] = [
            Condition(names[int(feature)], comparison == ">", float(threshold))
        ]
        # For the same statistic and direction, the deeper split is always the tighter bound.
        tightest_bounds = {condition[:2]: condition for condition in path}
        rules.add(tuple(sorted(tightest_bounds.values())))
    return sorted(rules)


def _make_rule_compiler(
    stats: Column, names: Sequence[str]
) -> Callable[[Rule], Column]:
    """Return a function that compiles a rule to a predicate on an array of the named statistics."""

    @cache
    def compile_condition(condition: Condition) -> Column:
        compare = operator.gt if condition.above else operator.le
        return compare(stats[names.index(condition.statistic)], condition.threshold)

    return lambda rule: reduce(operator.and_, map(compile_condition, rule))


def _fit_rule_weights(
    examples: DataFrame, rules: Sequence[Rule], fitting: RuleFitConfig
) -> RuleEnsemble:
    def build_indicators(stats: Column) -> Column:
        return array(*map(_make_rule_compiler(stats, list(STATISTICS)), rules)).cast(
            "array<double>"
        )

    features = array_to_vector(let(col("statistics"), build_indicators)).alias(
        "features"
    )
    lasso = LogisticRegression(
        regParam=fitting.penalty,
        elasticNetParam=1.0,
        standardization=False,
        maxIter=fitting.iterations,
    ).fit(examples.select("label", features))
    weights = zip(rules, lasso.coefficients.toArray().tolist())
    return RuleEnsemble(
        lasso.intercept, {rule: weight for rule, weight in weights if weight}
    )
