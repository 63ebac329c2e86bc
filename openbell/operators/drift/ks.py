"""Exact and sketch-based Kolmogorov-Smirnov (KS) distances, which require no binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    concat,
    count,
    element_at,
    greatest,
    lit,
    percentile_approx,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from openbell.operators.drift.values import (
    VALUE_ORDER,
    unpivot_finite_features,
    count_expected_and_observed,
)
from openbell.operators.ordering import (
    ChunkBoundaries,
    add_series_aggregates,
    overall,
    so_far,
    assign_chunks,
)
from openbell.operators.quality import QUANTILE_ACCURACY, fill_missing_groups

SKETCH_POINTS = 500


def compute_ks_distance(
    training_df: DataFrame,
    inference_df: DataFrame,
    features: Sequence[str],
    boundaries: ChunkBoundaries | None = None,
) -> DataFrame:
    """Compute the exact KS distance and both one-sided distances for each feature."""
    counts_df = count_expected_and_observed(
        unpivot_finite_features(training_df, features),
        unpivot_finite_features(inference_df, features),
    )
    cumulative_df = add_series_aggregates(
        assign_chunks(counts_df, VALUE_ORDER, boundaries),
        VALUE_ORDER,
        training_so_far=so_far("sum", col("expected")),
        inference_so_far=so_far("sum", col("observed")),
        n_training=overall("sum", col("expected")),
        n_inference=overall("sum", col("observed")),
    )
    training_cdf = try_divide("training_so_far", "n_training")
    inference_cdf = try_divide("inference_so_far", "n_inference")
    distances_df = cumulative_df.groupBy("feature", "n_training", "n_inference").agg(
        F.max(training_cdf - inference_cdf).alias("d_plus"),
        F.max(inference_cdf - training_cdf).alias("d_minus"),
    )
    all_features_df = fill_missing_groups(
        distances_df, "feature", features, ["n_training", "n_inference"]
    )
    return all_features_df.withColumn("ks", greatest("d_plus", "d_minus"))


def approximate_drift(
    training_df: DataFrame,
    inference_df: DataFrame,
    features: Sequence[str],
    period: Column,
) -> DataFrame:
    """Compute the count, approximate KS distance and approximate median per feature and period.

    Each dataset is reduced to evenly spaced quantiles in one pass without sorting. The error in
    the resulting distance is at most 2 / SKETCH_POINTS + 2 / QUANTILE_ACCURACY.
    """
    quantile_levels = lit([(i + 1) / SKETCH_POINTS for i in range(SKETCH_POINTS)])
    sketch = percentile_approx("value", quantile_levels, QUANTILE_ACCURACY)
    baseline_df = (
        unpivot_finite_features(training_df, features)
        .groupBy("feature")
        .agg(sketch.alias("expected"))
    )
    current_df = (
        unpivot_finite_features(inference_df, features, [period.alias("period")])
        .groupBy("feature", "period")
        .agg(count("*").alias("n"), sketch.alias("observed"))
    )
    return current_df.join(broadcast(baseline_df), "feature", "left").select(
        "feature",
        "period",
        "n",
        (
            _max_cumulative_count_diff(col("expected"), col("observed")) / SKETCH_POINTS
        ).alias("ks"),
        element_at("observed", SKETCH_POINTS // 2).alias("median_value"),
    )


def _max_cumulative_count_diff(left: Column, right: Column) -> Column:
    """Return the maximum absolute difference between two arrays' cumulative value counts."""

    def with_sign(values: Column, sign: int) -> Column:
        return transform(
            values, lambda x: struct(x.alias("x"), lit(sign).alias("vote"))
        )

    def make_state(x: Column, count_diff: Column, max_diff: Column) -> Column:
        return struct(x.alias("x"), count_diff.alias("lead"), max_diff.alias("largest"))

    def update_state(acc: Column, point: Column) -> Column:
        previous_diff = when(point.x > acc.x, F.abs(acc.lead))
        return make_state(
            point.x, acc.lead + point.vote, greatest(acc.largest, previous_diff)
        )

    points = sort_array(concat(with_sign(left, 1), with_sign(right, -1)))
    return aggregate(points, make_state(lit(0.0), lit(0), lit(0)), update_state).largest
