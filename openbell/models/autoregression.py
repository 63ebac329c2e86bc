"""Least-squares ARIMA(p,1,0) with a constant, for series of any length.

Fitting needs only a small Gram matrix and the last few values, both additive across segments.
Forecasting is a linear recurrence, so a matrix power can jump directly to any block of steps.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    least,
    lit,
    pandas_udf,
    posexplode,
    sequence,
    size,
    struct,
)

from openbell.kernels.least_squares import NestedRegressions
from openbell.models.windows import (
    filter_trainable_series,
    get_validation_values,
    window_matrix,
)
from openbell.operators.ordering import pack_segments, sum_vectors
from openbell.operators.preparation import is_training, n_valid
from openbell.operators.series import SeriesSpec
from openbell.session import task_count

MAX_ORDER = 5


def fit(series: DataFrame, spec: SeriesSpec, max_p: int = MAX_ORDER) -> DataFrame:
    """Fit each series that has enough training values, choosing p by AIC on a common sample.

    Returns the series keys, n_valid, p, `constant`, `phi` and the initial forecast state:
    `last_value` and `last_changes`. Both arrays are ordered with the most recent lag first.
    """
    gram_size = max_p + 2

    def compute_segment_stats(values: np.ndarray, is_last: bool) -> np.ndarray:
        windows = window_matrix(np.diff(values), max_p)
        design = np.column_stack(
            [np.ones(len(windows)), windows[:, -2::-1], windows[:, -1]]
        )
        tail = values[-max_p - 1 :] if is_last else np.zeros(max_p + 1)
        return np.append(design.T @ design, tail)

    def fit_from_stats(stats: np.ndarray) -> tuple:
        gram = stats[: gram_size * gram_size].reshape(gram_size, gram_size)
        tail = stats[gram_size * gram_size :]
        regressions = NestedRegressions(gram)
        constant, *phi = regressions.coefficients(
            regressions.best_size(gram[0, 0], at_least=1)
        )
        return len(phi), constant, phi, tail[-1], np.diff(tail)[::-1][: len(phi)]

    @pandas_udf("array<double>")
    def segment_stats_udf(values: pd.Series, is_last: pd.Series) -> pd.Series:
        return pd.Series(
            list(map(compute_segment_stats, values, is_last)), dtype=object
        )

    @pandas_udf(
        "p int, constant double, phi array<double>, last_value double, last_changes array<double>"
    )
    def fit_udf(stats: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(fit_from_stats, stats))

    size_cols = ["n_train", "n_valid"]
    training = (
        filter_trainable_series(series)
        .where(is_training())
        .withColumn("n_valid", n_valid())
    )
    segments = pack_segments(training, spec, col(spec.value), max_p + 1, keep=size_cols)
    length = size("values")
    is_last = (length > max_p + 1) & (col("start") + length - 1 == col("n_train"))
    stats = segments.withColumn("sums", segment_stats_udf("values", is_last))
    if not spec.bounded:
        stats = sum_vectors(stats, [*spec.keys, *size_cols], "sums")
    fitted = stats.withColumn("model", fit_udf("sums"))
    return fitted.select(*spec.keys, "n_valid", "model.*")


def forecast(models: DataFrame, series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Forecast each validation period; return the row key, step, p, actual and prediction."""

    @pandas_udf("array<double>")
    def forecast_udf(blocks: pd.DataFrame) -> pd.Series:
        return pd.Series(
            [_forecast_steps(*block) for block in blocks.itertuples(index=False)],
            dtype=object,
        )

    block_starts = sequence(lit(1), col("n_valid"), lit(spec.block_rows))
    blocks = models.where(col("n_valid") > 0).withColumn("first", explode(block_starts))
    if not spec.bounded:
        blocks = blocks.repartition(
            task_count(models.sparkSession), *spec.keys, "first"
        )
    n_steps = least(col("n_valid") - col("first") + 1, lit(spec.block_rows))
    inputs = struct("constant", "phi", "last_value", "last_changes", "first", n_steps)
    points = posexplode(forecast_udf(inputs)).alias("offset", "prediction")
    block_predictions = blocks.select(*spec.keys, "p", "first", points)
    predictions = block_predictions.withColumn("step", col("first") + col("offset"))
    joined = get_validation_values(series, spec).join(predictions, [*spec.keys, "step"])
    return joined.select(*spec.place, "step", "p", "actual", "prediction")


def _forecast_steps(
    constant: float,
    phi: np.ndarray,
    last_value: float,
    last_changes: np.ndarray,
    first_step: int,
    n_steps: int,
) -> np.ndarray:
    """Forecast `n_steps` values from `first_step`, using the state vector (value, 1, changes)."""
    change_coefs = np.array([0.0, constant, *phi])
    transition = np.eye(len(change_coefs), k=-1)
    transition[:2] = np.eye(2, len(change_coefs))
    transition[0] += change_coefs
    transition[2:3] = change_coefs
    states = (
        np.linalg.matrix_power(transition, first_step)
        @ np.array([[last_value, 1.0, *last_changes]]).T
    )
    while states.shape[1] < n_steps:
        states = np.hstack([states, transition @ states])
        transition = transition @ transition
    return states[0, :n_steps]
