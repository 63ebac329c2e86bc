"""Feature engineering and feature store plans for daily prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from openbell.jobs.feature_store import BatchFeatureStore, IncrementalFeatureStore
from openbell.models import windows
from openbell.operators import features
from openbell.plans.inputs import read_current_prices, daily_series
from openbell.sources.files import resolve_output_folder
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS, NUMERIC_PRICE_COLUMNS

Z_SCORES = {
    "open_price": "open_z",
    "close_price": "close_z",
    "volume": "volume_z",
    "turnover": "turnover_z",
}


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each symbol's prices to [0, 1], keeping the bounds for inverse scaling."""
    scaled = features.scaled_value(DAILY_OPENS).alias("scaled")
    series = daily_series(spark, data_dir)
    return series.select(*DAILY_OPENS.place, "open_price", "lo", "hi", scaled)


def lag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the supervised dataset: each scaled price as the target, with 40 lags as features."""
    df = windows.build_lag_windows(daily_series(spark, data_dir), DAILY_OPENS)
    return df.select(*DAILY_OPENS.place, "split", "features", "target")


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in numeric columns with the per-symbol median."""
    df = features.impute(
        read_current_prices(spark, data_dir), DAILY_OPENS, NUMERIC_PRICE_COLUMNS
    )
    return df.select(*DAILY_OPENS.place, *NUMERIC_PRICE_COLUMNS, "n_imputed")


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute z-scores from each symbol's training statistics to avoid validation leakage."""
    df = features.standardize(
        read_current_prices(spark, data_dir), DAILY_OPENS, Z_SCORES
    )
    return df.select(*DAILY_OPENS.place, "split", *Z_SCORES.values())


def label_next_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label whether the next opening price is higher and add balanced class weights."""
    labelled = features.label_next_direction(daily_series(spark, data_dir), DAILY_OPENS)
    next_date = col("next_time").alias("next_date")
    return labelled.select(*DAILY_OPENS.place, next_date, "next_up", "class_weight")


def balance_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undersample deterministically to balance the `next_up` classes for each symbol."""
    labelled = features.label_next_direction(daily_series(spark, data_dir), DAILY_OPENS)
    balanced = features.undersample(labelled, DAILY_OPENS)
    return balanced.select(*DAILY_OPENS.place, "open_price", "next_up")


def build_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    build_id: str = "latest",
) -> DataFrame:
    """Write filled, derived, scaled and labelled features under `build_id` and read them back."""
    store = BatchFeatureStore(
        spark, resolve_output_folder(spark, out_dir, "feature_store")
    )
    store.build(read_table(spark, data_dir, "daily_prices"), build_id)
    return store.features(build_id)


def refresh_feature_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_date: date = date(2024, 6, 1),
) -> DataFrame:
    """Build features from rows loaded before the cutoff, merge the rest, and return the result."""
    prices = read_table(spark, data_dir, "daily_prices")
    before_cutoff = col("loaded_at") < lit(cutoff_date).cast("timestamp_ntz")
    store = IncrementalFeatureStore(
        spark, resolve_output_folder(spark, out_dir, "live_features")
    )
    store.build(prices.filter(before_cutoff))
    store.merge(prices.filter(~before_cutoff))
    return store.read()
