"""Drift and skew for categorical features of any cardinality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lag, lead, lit, stack, when

from openbell.functions.divergence import gap, js_term, psi_term, smoothed_proportion
from openbell.operators.drift.values import count_expected_and_observed
from openbell.operators.quality import fill_missing_groups


def compute_categorical_drift(
    training: DataFrame, inference: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute psi, js, linf and counts of total, new and missing categories for each feature."""
    unpivoted = (
        df.unpivot([], list(features), "feature", "value")
        for df in (training, inference)
    )
    distances = _compute_category_distances(
        count_expected_and_observed(*unpivoted), ["feature"]
    )
    return fill_missing_groups(
        distances, "feature", features, ["n_categories", "n_new", "n_gone", "n"]
    )


def compute_categorical_skew(
    inference: DataFrame, group_cols: Sequence[str], feature: str, period: Column
) -> DataFrame:
    """Return n, previous_period and category distribution distances per group and period."""
    counts = inference.groupBy(*group_cols, period.alias("period"), feature).count()
    window = Window.partitionBy(*group_cols).orderBy("period")
    periods = counts.select(*group_cols, "period").distinct()
    periods = periods.withColumns(
        {"earlier": lag("period").over(window), "later": lead("period").over(window)}
    )
    # Emit each count twice: as `observed` for its own period and as `expected` for the next.
    zero = lit(0).cast("long")
    stacked = stack(
        lit(2), "period", "earlier", zero, "count", "later", "period", "count", zero
    )
    pair_keys = [*group_cols, "period", "previous_period"]
    paired_counts = (
        counts.join(periods, [*group_cols, "period"])
        .select(
            *group_cols,
            feature,
            stacked.alias("period", "previous_period", "expected", "observed")
        )
        .filter(isnotnull("period"))
        .groupBy(*pair_keys, feature)
        .agg(F.sum("expected").alias("expected"), F.sum("observed").alias("observed"))
    )
    return _compute_category_distances(paired_counts, pair_keys)


def _compute_category_distances(
    counts: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute distances per group from one row of `expected` and `observed` counts per category.

    Categories with the same pair of counts contribute equally. Aggregating them leaves few rows
    even at high cardinality, so group totals can be computed with a window function.
    """
    count_pairs = counts.groupBy(*group_cols, "expected", "observed").agg(
        count("*").alias("times")
    )
    frequency = col("times")
    window = Window.partitionBy(*group_cols)

    def compute_proportion(count_col: str) -> Column:
        n_rows = F.sum(frequency * col(count_col)).over(window)
        return when(
            n_rows > 0,
            smoothed_proportion(col(count_col), n_rows, F.sum(frequency).over(window)),
        )

    def count_missing_categories(count_col: str) -> Column:
        return F.sum(when(col(count_col) == 0, frequency).otherwise(0))

    p, q = col("p"), col("q")
    return (
        count_pairs.withColumns(
            {"p": compute_proportion("expected"), "q": compute_proportion("observed")}
        )
        .groupBy(*group_cols)
        .agg(
            F.sum(frequency * col("observed")).alias("n"),
            F.sum(frequency).alias("n_categories"),
            count_missing_categories("expected").alias("n_new"),
            count_missing_categories("observed").alias("n_gone"),
            F.sum(frequency * psi_term(p, q)).alias("psi"),
            F.sum(frequency * js_term(p, q)).alias("js"),
            F.max(gap(p, q)).alias("linf"),
        )
    )
