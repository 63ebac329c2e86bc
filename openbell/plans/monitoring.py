"""Monitoring for deployed models: drift, skew, alerts and live error."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date

from openbell.functions.dates import week_start
from openbell.jobs import monitoring
from openbell.jobs.monitoring import (
    NUMERIC_FEATURES,
    TEXT_FEATURES,
    deduplicate_requests,
)
from openbell.operators import audit, performance
from openbell.operators.alerts import find_threshold_breaches
from openbell.operators.drift import bins, categories, ks, values
from openbell.operators.registry import get_latest_per_version
from openbell.plans.inputs import read_current_prices
from openbell.sources.files import resolve_output_folder
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS

ALERT_METRICS = ("psi", "js", "linf", "missing_rate")


def _read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "daily_prices"), read_table(
        spark, data_dir, "inference_log"
    )


def _read_distinct_requests(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return deduplicate_requests(read_table(spark, data_dir, "inference_log"), *columns)


def _compute_weekly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    prices, inference_log = _read_sources(spark, data_dir)
    baseline = monitoring.compute_baseline(prices)
    histograms = monitoring.compute_weekly_histograms(inference_log, baseline)
    return monitoring.compute_weekly_metrics(histograms, baseline)


def monitoring_run(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write histograms, weekly metrics, reports and alerts; return one summary row per feature."""
    rules = read_table(spark, data_dir, "alert_rules")
    folder = resolve_output_folder(spark, out_dir, "monitoring")
    summary = monitoring.monitor(*_read_sources(spark, data_dir), rules, folder).summary
    return summary.select(
        "feature", "drift_psi", "skew_psi", "missing_rate", "n_alerts"
    )


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dashboard table of drift and weekly skew for numeric and categorical features."""
    return monitoring.build_drift_report(*_read_sources(spark, data_dir))


def drift_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift of each numeric feature's inference values against its training deciles."""
    baseline = monitoring.compute_baseline(read_table(spark, data_dir, "daily_prices"))
    histograms = bins.compute_histograms(
        _read_distinct_requests(spark, data_dir, *NUMERIC_FEATURES), baseline
    )
    return bins.compute_overall_drift(histograms, baseline).select(
        "feature",
        "n_training",
        col("n").alias("n_inference"),
        "psi",
        "js",
        "linf",
        "chi2",
    )


def drift_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical feature drift, with counts of new and missing categories."""
    requests = _read_distinct_requests(spark, data_dir, *TEXT_FEATURES)
    training = monitoring.get_training_features(
        read_table(spark, data_dir, "daily_prices"), TEXT_FEATURES
    )
    return categories.compute_categorical_drift(training, requests, TEXT_FEATURES).drop(
        "n"
    )


def drift_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each symbol's drift against its own training data."""
    prices, inference_log = _read_sources(spark, data_dir)
    training = monitoring.get_training_features(prices, NUMERIC_FEATURES)
    requests = deduplicate_requests(inference_log, "symbol", *NUMERIC_FEATURES)
    drift = bins.compute_drift_per_series(
        training, requests, DAILY_OPENS, NUMERIC_FEATURES, inference_log
    )
    return drift.select(
        "symbol",
        "feature",
        "n_training",
        col("n").alias("n_inference"),
        "psi",
        "outside_share",
    )


def drift_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between training and inference values."""
    prices, inference_log = _read_sources(spark, data_dir)
    boundaries = values.compute_value_boundaries(
        NUMERIC_FEATURES, prices, inference_log
    )
    requests = deduplicate_requests(inference_log, *NUMERIC_FEATURES)
    training = monitoring.get_training_features(prices, NUMERIC_FEATURES)
    return ks.compute_ks_distance(training, requests, NUMERIC_FEATURES, boundaries)


def drift_weekly_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute low-cost weekly estimates of each feature's median and drift from training data."""
    requests = _read_distinct_requests(
        spark, data_dir, "request_time", *NUMERIC_FEATURES
    )
    weekly = ks.approximate_drift(
        read_current_prices(spark, data_dir),
        requests,
        NUMERIC_FEATURES,
        week_start("request_time"),
    )
    return weekly.withColumnRenamed("period", "week_start")


def skew_numeric_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric feature's weekly PSI against the previous week and the training data."""
    weekly = _compute_weekly_metrics(spark, data_dir).filter(col("n") > 0)
    psi_training = col("psi").alias("psi_training")
    return weekly.select("feature", "week_start", "n", psi_training, "psi_previous")


def skew_categorical_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the day-over-day shift in the venue distribution of each model's requests."""
    requests = _read_distinct_requests(
        spark, data_dir, "model_name", "request_time", "venue"
    )
    skew = categories.compute_categorical_skew(
        requests, ["model_name"], "venue", to_date("request_time")
    )
    daily = skew.withColumnsRenamed(
        {"period": "request_day", "previous_period": "previous_day"}
    )
    return daily.select(
        "model_name", "request_day", "n", "previous_day", "psi", "js", "linf"
    )


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return drift and missing-rate threshold breaches by week, feature and rule."""
    rules = read_table(spark, data_dir, "alert_rules")
    metrics = {name: col(name) for name in ALERT_METRICS}
    alerts = find_threshold_breaches(
        _compute_weekly_metrics(spark, data_dir), rules, NUMERIC_FEATURES, metrics
    )
    observed = col("observed_value").alias("observed")
    return alerts.select(
        "week_start", "feature", "rule_id", "metric", observed, "threshold", "severity"
    )


def audit_served_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each request's features with the price table as of the request time."""
    requests = _read_distinct_requests(
        spark, data_dir, "request_time", "symbol", *audit.AS_OF_COLUMNS
    )
    return audit.audit_features(requests, read_table(spark, data_dir, "daily_prices"))


def performance_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly RMSE, RMSE change and coverage for each deployed model version."""
    requests = _read_distinct_requests(spark, data_dir, *performance.REQUEST_COLUMNS)
    weekly = performance.compute_weekly_performance(
        requests, read_current_prices(spark, data_dir)
    )
    metric_columns = ("n_requests", "n_scored", "coverage", "rmse", "rmse_change")
    return weekly.select(*performance.MODEL, "week_start", *metric_columns)


def retraining_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether live error exceeds the registered error for each symbol and model version."""
    requests = _read_distinct_requests(spark, data_dir, *performance.REQUEST_COLUMNS)
    registered = get_latest_per_version(read_table(spark, data_dir, "model_registry"))
    df = performance.compare_to_registered_error(
        requests, read_current_prices(spark, data_dir), registered
    )
    return df.drop("n_requests")
