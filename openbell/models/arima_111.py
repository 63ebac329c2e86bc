"""Fixed-order ARIMA(1,1,1) by conditional least squares, far cheaper than order selection."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, array_min, col, element_at, pandas_udf

from openbell.models.arima import spread_training_sets
from openbell.operators.series import SeriesSpec

COEFFICIENT_LIMIT = 0.95

_GRID_STEP = 0.05
_MAX_BATCH_VALUES = 300_000


def fit(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Fit each non-constant training series by minimising its squared one-step-ahead errors.

    Returns the keys, n_obs, phi, theta, sse and the forecast `next_value`.
    """

    @pandas_udf("phi double, theta double, sse double, next_change double")
    def arima_111(history: pd.Series) -> pd.DataFrame:
        return pd.concat(map(_fit_batch, _batch_by_length(history))).loc[history.index]

    training_sets = spread_training_sets(series, spec)
    non_constant = training_sets.where(array_min("history") < array_max("history"))
    return non_constant.withColumn("fit", arima_111("history")).select(
        *spec.keys,
        (col("n_train") - 2).alias("n_obs"),
        "fit.phi",
        "fit.theta",
        "fit.sse",
        (element_at("history", -1) + col("fit.next_change")).alias("next_value"),
    )


def _batch_by_length(histories: pd.Series) -> Iterator[pd.Series]:
    """Batch series by length, limiting each batch's size once padded to its longest series."""
    remaining = histories.sort_values(
        key=lambda column: column.map(len), ascending=False
    )
    while len(remaining):
        batch_size = max(1, _MAX_BATCH_VALUES // len(remaining.iloc[0]))
        yield remaining.iloc[:batch_size]
        remaining = remaining.iloc[batch_size:]


def _padded_differences(histories: pd.Series) -> np.ndarray:
    """Return first differences and their lag-1 values, with shape (time, 2, series).

    Shorter series are left-padded with zeros, which produce zero residuals.
    """
    pairs = np.zeros((max(map(len, histories)) - 2, 2, len(histories)))
    for series_idx, history in enumerate(histories):
        diffs = np.diff(history)
        pairs[1 - len(diffs) :, :, series_idx] = np.column_stack(
            [diffs[1:], diffs[:-1]]
        )
    return pairs


def _fit_batch(histories: pd.Series) -> pd.DataFrame:
    """Fit theta by coarse-to-fine grid search. For a fixed theta, residuals are linear in phi."""
    pairs = _padded_differences(histories)
    series_idx = np.arange(len(histories))
    theta = np.zeros(len(series_idx))
    grid_radius = round(COEFFICIENT_LIMIT / _GRID_STEP)
    for spacing in (_GRID_STEP, _GRID_STEP / grid_radius):
        grid = theta[:, None] + spacing * np.arange(-grid_radius, grid_radius + 1)
        grid = grid.clip(-COEFFICIENT_LIMIT, COEFFICIENT_LIMIT)
        filtered = np.zeros((2, *grid.shape))
        gram = np.zeros((2, 2, *grid.shape))
        for pair in pairs:
            filtered = pair[..., None] - grid * filtered
            gram += filtered * filtered[:, None]
        (sum_yy, sum_xy), (_, sum_xx) = gram
        phis = np.divide(sum_xy, sum_xx, out=np.zeros_like(sum_xy), where=sum_xx > 0)
        phis = phis.clip(-COEFFICIENT_LIMIT, COEFFICIENT_LIMIT)
        best_idx = np.argmin(sum_yy - phis * (2 * sum_xy - phis * sum_xx), axis=1)
        phi = phis[series_idx, best_idx]
        theta = grid[series_idx, best_idx]

    residual, sse = np.zeros((2, len(series_idx)))
    for diff, lagged_diff in pairs:
        residual = diff - phi * lagged_diff - theta * residual
        sse += residual**2
    next_change = phi * pairs[-1, 0] + theta * residual
    columns = {"phi": phi, "theta": theta, "sse": sse, "next_change": next_change}
    return pd.DataFrame(columns, index=histories.index)
