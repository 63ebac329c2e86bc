"""A single linear model trained on the lag windows of all series.

Windows are never materialised as rows for fitting. Each task computes a Gram matrix from its
segments, Spark sums the matrices, and the resulting normal equations have one unknown per lag.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit

from openbell.functions.arrays import dot_product
from openbell.functions.numeric import ceil_fraction
from openbell.kernels.least_squares import fit_ridge
from openbell.models import weights
from openbell.models.windows import (
    LAGS,
    forecast_one_step,
    filter_trainable_series,
    window_matrix,
)
from openbell.operators.features import scaled_value
from openbell.operators.ordering import pack_segments, sum_vectors
from openbell.operators.preparation import TRAIN_FRACTION, is_training
from openbell.operators.registry import DEFAULT_VERSION
from openbell.operators.series import SeriesSpec

LAG_CHOICES = (10, 20, 40)
PENALTY_CHOICES = (0.0, 0.0001, 0.01)

_WINDOW_BATCH_SIZE = 8192
_TRIALS_SCHEMA = "n_lags int, penalty double, n_fit bigint, n_check bigint, rmse double, is_best boolean"


@dataclass(frozen=True)
class LinearModel:
    """Predicts the next scaled value as bias + dot(kernel, window), ordered oldest value first."""

    bias: float
    kernel: np.ndarray

    def forecast(self, series: DataFrame, spec: SeriesSpec) -> DataFrame:
        """Predict each validation value one step ahead."""
        output = self.bias + dot_product(lit(self.kernel), col("features"))
        return forecast_one_step(
            series,
            spec,
            len(self.kernel),
            lambda windows: windows.withColumn("output", output),
        )

    def save(
        self, spark: SparkSession, path: str, version: str = DEFAULT_VERSION
    ) -> None:
        """Write the coefficients to Parquet as deployable weight rows."""
        tensors = {"kernel": self.kernel[:, None], "bias": np.array([[self.bias]])}
        weights.to_rows(spark, "linear", version, tensors).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load a model written by `save`."""
        tensors = weights.load(spark, path)
        return cls(tensors["bias"].item(), tensors["kernel"][:, 0])


def fit(
    series: DataFrame, spec: SeriesSpec, lags: int = LAGS, penalty: float = 0.0
) -> LinearModel:
    """Fit on the training windows of all prepared series in a single pass."""
    training = filter_trainable_series(series, lags).where(is_training())
    gram, _ = _compute_gram_matrices(training, spec, lags, col("n_train"))
    return LinearModel(*fit_ridge(gram, penalty))


def tune(
    training: DataFrame,
    spec: SeriesSpec,
    lag_choices: Sequence[int] = LAG_CHOICES,
    penalties: Sequence[float] = PENALTY_CHOICES,
) -> tuple[DataFrame, LinearModel]:
    """Grid-search window length and penalty on a chronological holdout from the training data.

    `training` must hold only training values, with positions and scaling computed from them alone.
    A shorter window's Gram matrix is a submatrix of the longest one's, so a single pass covers the
    whole grid and the refit. Returns the trials and the best model, refitted on all targets.
    """
    max_lags = max(lag_choices)
    fit_gram, holdout_gram = _compute_gram_matrices(
        training, spec, max_lags, ceil_fraction(col("n"), TRAIN_FRACTION)
    )
    n_fit = int(fit_gram[0, 0])
    n_holdout = int(holdout_gram[0, 0])

    def compute_holdout_rmse(lags: int, penalty: float) -> float:
        bias, kernel = fit_ridge(_truncate_gram_matrix(fit_gram, lags), penalty)
        residual_coefs = np.concatenate([[bias], kernel, [-1.0]])
        return float(
            np.sqrt(
                max(
                    residual_coefs
                    @ _truncate_gram_matrix(holdout_gram, lags)
                    @ residual_coefs,
                    0.0,
                )
                / n_holdout
            )
        )

    grid = list(product(sorted(lag_choices), sorted(penalties)))
    scores = (
        {params: compute_holdout_rmse(*params) for params in grid}
        if n_fit and n_holdout
        else {}
    )
    best_params = min(scores, key=scores.get, default=None)
    trials = [
        {
            "n_lags": lags,
            "penalty": float(penalty),
            "n_fit": n_fit,
            "n_check": n_holdout,
            "rmse": scores.get((lags, penalty)),
            "is_best": (lags, penalty) == best_params,
        }
        for lags, penalty in grid
    ]
    lags, penalty = best_params or grid[0]
    model = LinearModel(
        *fit_ridge(_truncate_gram_matrix(fit_gram + holdout_gram, lags), penalty)
    )
    return (
        training.sparkSession.createDataFrame(
            pa.Table.from_pylist(trials), _TRIALS_SCHEMA
        ),
        model,
    )


def _truncate_gram_matrix(gram: np.ndarray, lags: int) -> np.ndarray:
    """Return the submatrix for the intercept, the most recent `lags` values and the target."""
    indices = [0, *range(len(gram) - lags - 1, len(gram))]
    return gram[np.ix_(indices, indices)]


def _compute_gram_matrices(
    series: DataFrame, spec: SeriesSpec, lags: int, split_pos: Column
) -> np.ndarray:
    """Compute two Gram matrices of (1, window, target): for targets up to and after `split_pos`."""
    shape = (2, lags + 2, lags + 2)

    def compute_partition_grams(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        grams = np.zeros(shape)
        for batch in batches:
            for values, split_index in zip(batch["values"], batch["n_early"]):
                for gram, windows in zip(
                    grams, np.split(window_matrix(values, lags), [split_index])
                ):
                    _accumulate(gram, windows)
        yield pd.DataFrame({"grams": [grams.ravel()]})

    packed = pack_segments(
        series.withColumn("cut", split_pos),
        spec,
        scaled_value(spec),
        lags,
        keep=["cut"],
    )
    split_index = greatest(col("cut") - col("start") - lags + 1, lit(0))
    segments = packed.select("values", split_index.alias("n_early"))
    sums = sum_vectors(
        segments.mapInPandas(compute_partition_grams, "grams array<double>"),
        [],
        "grams",
    ).first()[0]
    return np.reshape(sums, shape) if sums else np.zeros(shape)


def _accumulate(gram: np.ndarray, windows: np.ndarray) -> None:
    for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
        batch = windows[start : start + _WINDOW_BATCH_SIZE]
        design = np.column_stack([np.ones(len(batch)), batch])
        gram += design.T @ design
