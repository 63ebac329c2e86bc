"""Lag windows for supervised learning: each scaled value is predicted from the preceding values."""

from collections.abc import Callable

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import col, collect_list

from openbell.functions.numeric import inverse_min_max_scale
from openbell.operators.features import scaled_value
from openbell.operators.ordering import add_window_columns
from openbell.operators.preparation import is_training, n_valid
from openbell.operators.series import SeriesSpec

LAGS = 40


def build_lag_windows(
    series: DataFrame, spec: SeriesSpec, lags: int = LAGS
) -> DataFrame:
    """Add the scaled `target` and lagged `features`, keeping only rows with a full lag window."""

    def build_features(window: WindowSpec) -> dict[str, Column]:
        return {"features": collect_list("target").over(window.rowsBetween(-lags, -1))}

    scaled = series.withColumn("target", scaled_value(spec))
    return add_window_columns(scaled, spec, build_features, before=lags).filter(
        col("pos") > lags
    )


def select_model_input(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Prune a prepared series to the columns that models read, for caching or writing."""
    required_cols = [*spec.place, spec.value, "pos", "n", "n_train", "lo", "hi"]
    return series.select(*dict.fromkeys(required_cols))


def filter_trainable_series(series: DataFrame, lags: int = LAGS) -> DataFrame:
    """Keep series whose training split contains at least one window and its target."""
    return series.filter(col("n_train") > lags)


def get_scaling_params(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return each series' `lo` and `hi` for inverse-scaling model output, and its split sizes."""
    first_rows = series.filter(col("pos") == 1)
    return first_rows.select(
        *spec.keys, "lo", "hi", "n_train", n_valid().alias("n_valid")
    )


def get_validation_values(
    series: DataFrame, spec: SeriesSpec, *extra_cols: Column
) -> DataFrame:
    """Return each validation row's key, `step` after the end of training, and `actual` value."""
    step = (col("pos") - col("n_train")).alias("step")
    validation = series.filter(~is_training())
    return validation.select(
        *spec.place, step, col(spec.value).alias("actual"), *extra_cols
    )


def forecast_one_step(
    series: DataFrame,
    spec: SeriesSpec,
    lags: int,
    score_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Predict each validation value from the actual values before it.

    `score_fn` adds the scaled `output` to rows with `features`. Windows are built only where
    needed, at the end of each series. Returns the row key, step, actual and prediction.
    """
    tail = filter_trainable_series(series, lags).filter(
        col("pos") > col("n_train") - lags
    )
    scored = score_fn(build_lag_windows(tail, spec, lags).filter(~is_training()))
    prediction = inverse_min_max_scale(col("output"), col("lo"), col("hi"))
    return get_validation_values(scored, spec, prediction.alias("prediction"))


def window_matrix(values: np.ndarray, lags: int) -> np.ndarray:
    """Return a sliding-window view in which each row is `lags` values followed by the target."""
    return (
        sliding_window_view(values, lags + 1)
        if len(values) > lags
        else np.empty((0, lags + 1))
    )
