"""Monitoring job that measures drift, skew and missing values, and writes reports and alerts."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    greatest,
    isnotnull,
    lit,
    when,
)

from openbell.functions.dates import week_start
from openbell.jobs import reports
from openbell.operators.alerts import find_threshold_breaches, with_alert_count
from openbell.operators.drift import bins, categories, values
from openbell.operators.preparation import current_rows
from openbell.operators.series import require_columns
from openbell.session import run_concurrently
from openbell.sources.files import materialize, write_artifact, write_text_file
from openbell.sources.schemas import DAILY_OPENS

log = logging.getLogger(__name__)

NUMERIC_FEATURES = ("open_price", "close_price", "volume")
TEXT_FEATURES = ("venue", "symbol")

# Conventional population stability index (PSI) severity thresholds, as exclusive lower bounds.
PSI_BANDS = {"major": 0.25, "moderate": 0.1}


def deduplicate_requests(inference_log: DataFrame, *columns: str) -> DataFrame:
    """Select `request_id` and the given columns, dropping duplicate rows."""
    return inference_log.select("request_id", *columns).distinct()


def get_training_features(prices: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the given features from the latest record for each symbol and date."""
    required_cols = {
        *DAILY_OPENS.place,
        DAILY_OPENS.version,
        DAILY_OPENS.value,
        *features,
    }
    return current_rows(prices.select(*sorted(required_cols)), DAILY_OPENS)


def compute_baseline(
    prices: DataFrame, features: Sequence[str] = NUMERIC_FEATURES
) -> DataFrame:
    """Compute the training baseline's bins and counts for the latest records in raw prices."""
    boundaries = values.compute_value_boundaries(features, prices)
    return bins.compute_training_baseline(
        get_training_features(prices, features), features, boundaries
    )


def compute_weekly_histograms(
    inference_log: DataFrame,
    baseline: DataFrame,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> DataFrame:
    """Compute histograms of logged requests per feature and week."""
    requests = deduplicate_requests(inference_log, "request_time", *features)
    return bins.compute_histograms(
        requests, baseline, week_start("request_time").alias("week_start")
    )


def compute_weekly_metrics(histograms: DataFrame, baseline: DataFrame) -> DataFrame:
    """Compute drift, skew and missing rate per feature and week."""
    return bins.with_skew(bins.with_drift(histograms, baseline), "week_start")


def build_drift_report(prices: DataFrame, inference_log: DataFrame) -> DataFrame:
    """Build a long-format table of feature, kind, week_start and psi for all monitored features.

    Rows of kind 'drift' compare all requests with the training data and have a null week_start.
    Rows of kind 'skew' compare a week with the previous one. `magnitude` is the PSI severity band.
    """
    baseline = compute_baseline(prices)
    histograms = materialize(compute_weekly_histograms(inference_log, baseline))
    requests = deduplicate_requests(inference_log, "request_time", *TEXT_FEATURES)
    unpivoted = requests.unpivot(
        "request_time", list(TEXT_FEATURES), "feature", "value"
    )
    categorical_skew = categories.compute_categorical_skew(
        unpivoted, ["feature"], "value", week_start("request_time")
    )

    def to_report_rows(
        kind: str, metrics: DataFrame, week: Column, psi_col: str = "psi"
    ) -> DataFrame:
        selected = metrics.select("feature", lit(kind), week.cast("date"), psi_col)
        return selected.toDF("feature", "kind", "week_start", "psi").filter(
            isnotnull("psi")
        )

    training = get_training_features(prices, TEXT_FEATURES)
    null_week = lit(None)
    parts = [
        to_report_rows(
            "drift", bins.compute_overall_drift(histograms, baseline), null_week
        ),
        to_report_rows(
            "drift",
            categories.compute_categorical_drift(training, requests, TEXT_FEATURES),
            null_week,
        ),
        to_report_rows(
            "skew",
            compute_weekly_metrics(histograms, baseline),
            col("week_start"),
            "psi_previous",
        ),
        to_report_rows("skew", categorical_skew, col("period")),
    ]
    bands = (
        when(col("psi") > threshold, name) for name, threshold in PSI_BANDS.items()
    )
    magnitude = coalesce(*bands, lit("slight"))
    return reduce(DataFrame.unionByName, parts).withColumn("magnitude", magnitude)


@dataclass(frozen=True)
class MonitoringResult:
    """Outputs of a monitoring run: summary and weekly metrics per feature, and alerts."""

    summary: DataFrame
    weekly: DataFrame
    alerts: DataFrame


def monitor(
    prices: DataFrame,
    inference_log: DataFrame,
    rules: DataFrame,
    out_dir: str,
    features: Sequence[str] = NUMERIC_FEATURES,
) -> MonitoringResult:
    """Aggregate both sources into histograms once, and derive all metrics and reports from them."""
    require_columns(prices, features, "the training data")
    require_columns(inference_log, features, "the inference log")
    spark = prices.sparkSession
    baseline = compute_baseline(prices, features)
    histograms = write_artifact(
        compute_weekly_histograms(inference_log, baseline, features),
        f"{out_dir}/histograms",
    )
    weekly = write_artifact(
        compute_weekly_metrics(histograms, baseline), f"{out_dir}/weekly"
    )

    skew = weekly.groupBy("feature").agg(F.max("psi_previous").alias("skew_psi"))
    metrics = (
        bins.compute_overall_drift(histograms, baseline)
        .join(skew, "feature", "left")
        .withColumnRenamed("psi", "drift_psi")
        .select(
            "feature", "drift_psi", "skew_psi", "missing_rate", "expected", "observed"
        )
    )
    alert_metrics = {
        "psi": greatest("drift_psi", "skew_psi"),
        "missing_rate": col("missing_rate"),
    }
    metrics_with_alerts = with_alert_count(metrics, rules, features, alert_metrics)
    summary = write_artifact(metrics_with_alerts, f"{out_dir}/summary")
    alerts = find_threshold_breaches(summary, rules, features, alert_metrics).select(
        "severity",
        format_string(
            "%s of %s is %.4f, above %s",
            "metric",
            "feature",
            "observed_value",
            "threshold",
        ).alias("message"),
        "rule_id",
        "feature",
        "metric",
        "observed_value",
        "threshold",
    )

    def write_reports() -> None:
        summary_rows = summary.collect()
        weekly_rows = weekly.collect()
        write_text_file(
            spark,
            f"{out_dir}/report.html",
            reports.render_html_report(summary_rows, weekly_rows),
        )
        write_text_file(
            spark,
            f"{out_dir}/metrics.prom",
            reports.render_prometheus_metrics(summary_rows),
        )
        for row in summary_rows:
            log.info("%s: %d alerts", row.feature, row.n_alerts)

    run_concurrently(
        spark,
        write_reports,
        lambda: alerts.write.json(f"{out_dir}/alerts"),
        lambda: write_artifact(baseline, f"{out_dir}/baseline"),
    )
    return MonitoringResult(summary, weekly, alerts)
