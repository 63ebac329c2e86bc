"""Streaming jobs over the tables in a data directory.

Each job processes the available files, stops, and returns its output table. When rerun with the same
`out_dir`, it resumes from its checkpoint and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from openbell.jobs.monitoring import compute_baseline
from openbell.session import materialize_summary
from openbell.sources.files import resolve_output_folder, write_once
from openbell.sources.readers import read_table, stream_table
from openbell.sources.schemas import NUMERIC_PRICE_COLUMNS
from openbell.streaming.inference import LinearInference
from openbell.streaming.monitors import (
    DriftAlerts,
    FeedQuality,
    ModelPerformance,
    VenueHistogram,
)
from openbell.streaming.prices import DailyBars, PriceUpsert
from openbell.streaming.windows import DailyWindowCounts


def stream_window_histogram(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count requests per day, model and venue, separating out those logged over a day late."""
    requests = stream_table(spark, data_dir, "inference_log")
    folder = resolve_output_folder(spark, out_dir, "venue_histogram")
    return VenueHistogram(requests, folder).catch_up()


def stream_closed_windows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count requests per daily window, model and venue; count arrivals after close separately."""
    requests = stream_table(spark, data_dir, "inference_log")
    return DailyWindowCounts(
        requests, resolve_output_folder(spark, out_dir, "closing_days")
    ).catch_up()


def stream_drift_alerts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Check each day's features for drift against a baseline saved on the first invocation."""
    folder = resolve_output_folder(spark, out_dir, "drift_alerts")
    prices = read_table(spark, data_dir, "daily_prices")
    path = f"{folder}/baseline"
    write_once(
        spark, path, lambda temp_path: compute_baseline(prices).write.parquet(temp_path)
    )
    baseline = materialize_summary(spark.read.parquet(path))
    rules = read_table(spark, data_dir, "alert_rules")
    requests = stream_table(spark, data_dir, "inference_log")
    return DriftAlerts(requests, baseline, rules, folder).catch_up()


def stream_data_quality(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count duplicate, incomplete and late rows in the trade feed per hour."""
    ticks = stream_table(spark, data_dir, "price_ticks")
    folder = resolve_output_folder(spark, out_dir, "feed_quality")
    return FeedQuality(ticks, folder).catch_up()


def stream_model_performance(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each model version's daily error as new and corrected prices arrive."""
    requests = stream_table(spark, data_dir, "inference_log")
    prices = stream_table(spark, data_dir, "daily_prices")
    folder = resolve_output_folder(spark, out_dir, "model_performance")
    return ModelPerformance(requests, prices, folder).catch_up()


def stream_inference(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Score each request exactly once with the deployed linear model."""
    requests = stream_table(spark, data_dir, "scoring_requests")
    weights = read_table(spark, data_dir, "model_weights")
    folder = resolve_output_folder(spark, out_dir, "answers")
    job = LinearInference(requests, weights, folder)
    return job.catch_up().select("request_id", "model_version", "status", "prediction")


def stream_daily_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Incrementally update daily OHLCV bars from the trade feed."""
    ticks = stream_table(spark, data_dir, "price_ticks")
    folder = resolve_output_folder(spark, out_dir, "daily_bars")
    bars = DailyBars(ticks, folder).catch_up()
    return bars.drop("turnover", "n_ticks")


def stream_price_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected price records into the training table."""
    price_updates = stream_table(spark, data_dir, "daily_prices")
    folder = resolve_output_folder(spark, out_dir, "current_prices")
    table = PriceUpsert(price_updates, folder).catch_up()
    return table.select(
        "symbol", "trade_date", "row_id", *NUMERIC_PRICE_COLUMNS, "venue"
    )
