"""Evaluate metrics against threshold-based alert rules."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from openbell.functions.numeric import is_finite


def find_threshold_breaches(
    measurements: DataFrame,
    rules: DataFrame,
    features: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Return one row per measurement and rule where the metric strictly exceeds the threshold.

    `measurements` has a `feature` column, and `metrics` maps metric names to column expressions.
    A rule with a null feature applies to all. Rules for other features or metrics, or without a
    finite threshold, never fire. Adds rule_id, metric, threshold, severity and `observed_value`.
    """
    joined = _join_alert_rules(measurements, rules, features, metrics)
    return joined.filter(col("observed_value") > col("threshold"))


def with_alert_count(
    measurements: DataFrame,
    rules: DataFrame,
    features: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    """Add `n_alerts`, the number of threshold breaches per row. Input rows must be distinct."""
    breach_count = count_if(col("observed_value") > col("threshold"))
    joined = _join_alert_rules(measurements, rules, features, metrics)
    return joined.groupBy(*measurements.columns).agg(breach_count.alias("n_alerts"))


def _join_alert_rules(
    measurements: DataFrame,
    rules: DataFrame,
    features: Sequence[str],
    metrics: Mapping[str, Column],
) -> DataFrame:
    rule_features = when(isnull("feature"), lit(list(features))).otherwise(
        array("feature")
    )
    valid_rules = rules.filter(is_finite("threshold") & col("metric").isin(*metrics))
    joined = measurements.join(
        valid_rules.withColumn("feature", explode(rule_features)), "feature", "left"
    )
    metric_cases = (
        when(col("metric") == name, value) for name, value in metrics.items()
    )
    return joined.withColumn("observed_value", coalesce(*metric_cases))
