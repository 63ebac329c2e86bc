"""Numeric drift and skew over ten bins, whose edges are the training data's exact deciles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_prepend,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    element_at,
    explode,
    last,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    stack,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from openbell.functions.arrays import collect_sorted
from openbell.functions.divergence import divergence_metrics, smoothed_proportions
from openbell.functions.numeric import finite_or_null, total, integer_divide
from openbell.operators.drift.values import (
    VALUE_ORDER,
    unpivot_features,
    unpivot_finite_features,
)
from openbell.operators.joins import salted_join
from openbell.operators.ordering import (
    ChunkBoundaries,
    add_series_aggregates,
    overall,
    so_far,
    assign_chunks,
)
from openbell.operators.quality import fill_missing_groups
from openbell.operators.series import SeriesSpec
from openbell.session import materialize_summary

BINS = 10


def compute_training_baseline(
    training: DataFrame,
    features: Sequence[str],
    boundaries: ChunkBoundaries | None = None,
) -> DataFrame:
    """Return one row per feature with exact decile `edges`, `expected` counts and n_training.

    The result is materialised eagerly and held as a constant.
    """
    counts = (
        unpivot_finite_features(training, features).groupBy(*VALUE_ORDER.place).count()
    )
    deciles = _compute_deciles(assign_chunks(counts, VALUE_ORDER, boundaries))
    return materialize_summary(
        fill_missing_groups(deciles, "feature", features, ["n_training"])
    )


def get_baseline_features(baseline: DataFrame) -> list[str]:
    """Return the feature names in a baseline."""
    return [row.feature for row in baseline.select("feature").collect()]


def _compute_deciles(counts: DataFrame) -> DataFrame:
    """Compute bin edges and counts from value counts, without a second pass over the rows."""
    count = col("count")
    rank = col("rank")
    n_training = col("n_training")
    ranked = add_series_aggregates(
        counts, VALUE_ORDER, rank=so_far("sum", count), n_training=overall("sum", count)
    )
    # With ties, one value is the edge for every decile that falls within its rank range.
    prev_decile = integer_divide((rank - count) * BINS, n_training)
    last_decile = integer_divide(rank * BINS, n_training)
    return (
        ranked.filter(last_decile > prev_decile)
        .withColumn("decile", explode(sequence(prev_decile + 1, last_decile)))
        .groupBy("feature", "n_training")
        .agg(
            F.slice(collect_sorted("value", "decile"), 1, BINS - 1).alias("edges"),
            _bin_sizes(collect_sorted("rank", "decile")).alias("expected"),
        )
    )


def _bin_sizes(end_ranks: Column) -> Column:
    prev_ranks = array_prepend(F.slice(end_ranks, 1, BINS - 1), lit(0).cast("long"))
    return zip_with(end_ranks, prev_ranks, lambda rank, prev_rank: rank - prev_rank)


def _bin_index() -> Column:
    """Return the bin index: the number of edges strictly below the value."""
    return total((col("edges")[k] < col("value")).cast("int") for k in range(BINS - 1))


def _observed_counts() -> Column:
    return array(*(count_if(col("bin") == k) for k in range(BINS))).alias("observed")


def compute_histograms(
    inference: DataFrame, baseline: DataFrame, *group_cols: Column
) -> DataFrame:
    """Compute n_rows, n (finite values) and `observed` bin counts by baseline feature and group."""
    values = unpivot_features(inference, get_baseline_features(baseline), group_cols)
    with_edges = values.join(broadcast(baseline.select("feature", "edges")), "feature")
    return (
        with_edges.withColumn("bin", _bin_index())
        .groupBy(*values.drop("value").columns)
        .agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n"),
            _observed_counts(),
        )
    )


def merge_histograms(histograms: DataFrame, *group_cols: str) -> DataFrame:
    """Sum the output of `compute_histograms` per feature and group."""
    return histograms.groupBy("feature", *group_cols).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n").alias("n"),
        array(*(F.sum(col("observed")[k]) for k in range(BINS))).alias("observed"),
    )


def with_drift(histograms: DataFrame, baseline: DataFrame) -> DataFrame:
    """Add missing_rate and drift from the training data (psi, js, linf, chi2) to histograms."""
    expected = baseline.select("feature", "n_training", "expected")
    return _with_distances(histograms.join(broadcast(expected), "feature"))


def compute_overall_drift(histograms: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute the `with_drift` metrics across all groups, with one row per baseline feature."""
    merged = broadcast(merge_histograms(histograms))
    return _with_distances(
        baseline.join(merged, "feature", "left").fillna(0, ["n_rows", "n"])
    )


def _with_distances(histograms: DataFrame) -> DataFrame:
    n, n_rows = col("n"), col("n_rows")
    proportions = {
        "p": smoothed_proportions(col("expected"), col("n_training")),
        "q": smoothed_proportions(col("observed"), n),
    }
    metrics = divergence_metrics(col("p"), col("q"))
    metrics["chi2"] = n * metrics.pop("chi2_per_row")
    metrics["missing_rate"] = try_divide(n_rows - n, n_rows)
    return histograms.withColumns(proportions).withColumns(metrics).drop(*proportions)


def with_skew(drift: DataFrame, period_col: str) -> DataFrame:
    """Add `psi_previous`, the PSI against the previous non-empty period, to `with_drift` output."""
    proportions = when(
        col("n_training") > 0, smoothed_proportions(col("observed"), col("n"))
    )
    window = Window.partitionBy("feature").orderBy(period_col)
    preceding_periods = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        drift.withColumn("q", proportions)
        .withColumn("p", last("q", ignorenulls=True).over(preceding_periods))
        .withColumn("psi_previous", divergence_metrics(col("p"), col("q"))["psi"])
        .drop("p", "q")
    )


def compute_drift_per_series(
    training: DataFrame,
    inference: DataFrame,
    spec: SeriesSpec,
    features: Sequence[str],
    key_distribution: DataFrame | None = None,
) -> DataFrame:
    """Compute each series' drift and out-of-range rate against its own training deciles and range.

    Training rows per series are bounded. Requests are not, so hot keys are salted;
    `key_distribution` is passed to `salted_join`.
    """
    spec.require_bounded("per-series deciles")
    sorted_values = (
        sort_array(collect_list(finite_or_null(name).cast("double")))
        for name in features
    )
    training_arrays = training.groupBy(*spec.keys).agg(
        array(*sorted_values).alias("sorted")
    )
    baselines = training_arrays.select(
        *spec.keys, transform("sorted", _array_deciles).alias("baselines")
    )
    joined = salted_join(
        inference.select(*spec.keys, *features), baselines, spec.keys, key_distribution
    )
    stack_args = (
        expr
        for i, name in enumerate(features)
        for expr in (
            lit(name),
            finite_or_null(name).cast("double"),
            col("baselines")[i],
        )
    )
    out_of_range = ~col("value").between(col("lo"), col("hi"))
    histograms = (
        joined.select(*spec.keys, stack(lit(len(features)), *stack_args))
        .toDF(*spec.keys, "feature", "value", "baseline")
        .dropna(subset=["value", "baseline"])
        .select(*spec.keys, "feature", "value", "baseline.*")
        .withColumn("bin", _bin_index())
        .groupBy(*spec.keys, "feature", "ranks")
        .agg(
            F.count("*").alias("n"),
            count_if(out_of_range).alias("n_outside"),
            _observed_counts(),
        )
    )
    derived_cols = {
        "n_rows": col("n"),
        "n_training": element_at("ranks", -1),
        "expected": _bin_sizes(col("ranks")),
        "outside_share": col("n_outside") / col("n"),
    }
    return _with_distances(histograms.withColumns(derived_cols))


def _array_deciles(values: Column) -> Column:
    """Return a sorted array's decile edges, bin end ranks, min and max, or null if it is empty."""
    n = size(values)
    decile_values = transform(
        sequence(lit(1), lit(BINS)),
        lambda k: element_at(values, ceil(k * n / BINS).cast("int")),
    )
    ranks = transform(
        decile_values, lambda x: n + 1 - array_position(reverse(values), x)
    )
    deciles = struct(
        F.slice(decile_values, 1, BINS - 1).alias("edges"),
        ranks.alias("ranks"),
        array_min(values).alias("lo"),
        array_max(values).alias("hi"),
    )
    return when(n > 0, deciles)
