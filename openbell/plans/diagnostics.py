"""Pre-modelling diagnostics for daily series: stationarity, seasonality and readiness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from openbell.kernels.arima import SearchSpace
from openbell.models.windows import LAGS, filter_trainable_series
from openbell.operators import quality, stationarity
from openbell.operators.decomposition import decompose, seasonal_strength
from openbell.operators.preparation import (
    backfill_within_split,
    fill_and_number,
    add_train_split,
)
from openbell.plans.inputs import read_current_prices, daily_series
from openbell.sources.schemas import DAILY_OPENS, NUMERIC_PRICE_COLUMNS


def stationarity_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling mean and standard deviation of prices and log differences per symbol."""
    return stationarity.rolling_variants(daily_series(spark, data_dir), DAILY_OPENS)


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the augmented Dickey-Fuller (ADF) test on each symbol's opening prices."""
    return stationarity.dickey_fuller(daily_series(spark, data_dir), DAILY_OPENS)


def adf_test_log_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ADF test to check whether each symbol's log differences are stationary."""
    log_returns = stationarity.log_differences(
        daily_series(spark, data_dir), DAILY_OPENS
    )
    return stationarity.dickey_fuller(log_returns, DAILY_OPENS)


def difference_if_nonstationary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare ARIMA input by differencing only the training sets that have a unit root."""
    df = stationarity.difference_unit_roots(daily_series(spark, data_dir), DAILY_OPENS)
    return df.select("symbol", "trade_date", "differenced", "x")


def backfill_and_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward-fill and difference prices without leakage across the train/validation split."""
    df = backfill_within_split(read_current_prices(spark, data_dir), DAILY_OPENS)
    return df.select("symbol", "trade_date", "split", "backfilled", "difference")


def seasonal_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose opening prices multiplicatively into trend, 30-day seasonality and residual."""
    return decompose(daily_series(spark, data_dir), DAILY_OPENS, "multiplicative")


def seasonal_decompose_additive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose opening prices additively, which supports zero and negative values."""
    return decompose(daily_series(spark, data_dir), DAILY_OPENS, "additive")


def choose_seasonal_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each training set's seasonal strength and whether ARIMA needs seasonal differencing."""
    series = filter_trainable_series(daily_series(spark, data_dir))
    return seasonal_strength(series, DAILY_OPENS, SearchSpace().period)


def column_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chart data: monthly range and mean per symbol of numeric columns except the open."""
    columns = [name for name in NUMERIC_PRICE_COLUMNS if name != DAILY_OPENS.value]
    filled = fill_and_number(read_current_prices(spark, data_dir), DAILY_OPENS, columns)
    return quality.compute_monthly_profiles(filled, DAILY_OPENS, columns)


def series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's row count, split sizes, missing values and supported analyses."""
    filled = fill_and_number(
        read_current_prices(spark, data_dir), DAILY_OPENS, [DAILY_OPENS.value]
    )
    return quality.assess_readiness(add_train_split(filled), DAILY_OPENS, LAGS).select(
        "symbol",
        "n",
        "n_missing",
        "n_train",
        "n_valid",
        col("first_valid_time").alias("first_valid_date"),
        "can_validate",
        "can_window",
        "can_decompose",
    )
