"""Ingestion and data quality profiling for the price tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, to_date

from openbell.jobs import ingest
from openbell.operators import quality
from openbell.sources.files import resolve_output_folder
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS, NUMERIC_PRICE_COLUMNS

PRICE_QUANTILES = {"price_p01": 0.01, "price_p50": 0.5, "price_p99": 0.99}


def quarantine_price_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest one record per symbol and date; return the quarantined rows with their reasons."""
    raw_prices = read_table(spark, data_dir, "daily_prices")
    _, quarantine = ingest.ingest_prices(
        raw_prices, resolve_output_folder(spark, out_dir, "prices")
    )
    return quarantine.select(
        "row_id", "symbol", "trade_date", "reason", "copies", "kept_row_id"
    )


def build_daily_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Aggregate ticks into daily OHLCV bars with turnover, then write and return them."""
    ticks = read_table(spark, data_dir, "price_ticks")
    return ingest.ingest_trades(
        ticks, resolve_output_folder(spark, out_dir, "daily_prices")
    )


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, range, spread and distinct counts for each raw numeric column."""
    prices = read_table(spark, data_dir, "daily_prices")
    return quality.compute_exact_profile(prices, NUMERIC_PRICE_COLUMNS)


def data_quality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ticks by day with approximate distinct counts and price quantiles."""
    ticks = read_table(spark, data_dir, "price_ticks")
    probabilities = list(PRICE_QUANTILES.values())
    profile = quality.compute_approximate_profile(
        ticks, to_date("tick_time"), "price", "symbol", probabilities
    )
    return profile.select(
        col("period").alias("tick_day"),
        "n_rows",
        col("n_values").alias("n_prices"),
        col("n_distinct_values").alias("n_distinct_prices"),
        col("n_keys").alias("n_symbols"),
        *(get("quantiles", i).alias(name) for i, name in enumerate(PRICE_QUANTILES)),
    )


def series_gaps_and_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing trading days and duplicate dates for each symbol."""
    return quality.find_gaps_and_duplicates(
        read_table(spark, data_dir, "daily_prices"), DAILY_OPENS
    )
