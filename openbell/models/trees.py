"""Gradient-boosted regression trees trained on the lag windows of all series with Spark ML.

Trees are piecewise constant and cannot track the level of a series, so they predict the change
from the window's last value, using features that are also relative to that value.
"""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_repeat, col, lit

from openbell.functions.numeric import total
from openbell.models.windows import LAGS, forecast_one_step, build_lag_windows
from openbell.operators.preparation import is_training
from openbell.operators.series import SeriesSpec
from openbell.session import cached

_LAG_OFFSETS = (1, 2, 5, 11, 29)
_ROLLING_MEAN_WINDOWS = (5, LAGS)


@dataclass(frozen=True)
class TreeModel:
    """Gradient-boosted trees that predict the next change in a scaled series."""

    trees: GBTRegressionModel

    def forecast(self, series: DataFrame, spec: SeriesSpec) -> DataFrame:
        """Predict each validation value one step ahead."""

        def score(windows: DataFrame) -> DataFrame:
            predictions = self.trees.transform(_with_inputs(windows))
            return predictions.withColumn(
                "output", col("last") + col("predicted_change")
            )

        return forecast_one_step(series, spec, LAGS, score)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the trees in Spark ML's format."""
        self.trees.write().session(spark).save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load a model written by `save`."""
        return cls(GBTRegressionModel.read().session(spark).load(path))


def fit(
    series: DataFrame, spec: SeriesSpec, n_trees: int = 8, max_depth: int = 3
) -> TreeModel:
    """Fit on the training windows of all prepared series; with none, predict zero change."""
    estimator = GBTRegressor(
        featuresCol="inputs",
        labelCol="change",
        predictionCol="predicted_change",
        maxIter=n_trees,
        maxDepth=max_depth,
        stepSize=0.5,
        minInstancesPerNode=20,
        seed=0,
    )
    windows = _with_inputs(build_lag_windows(series.filter(is_training()), spec))
    change = (col("target") - col("last")).alias("change")
    with cached(windows.select("inputs", change)) as examples:
        if examples.count() == 0:
            zero_cols = {"features": array_repeat(lit(0.0), LAGS), "change": lit(0.0)}
            examples = _with_inputs(series.sparkSession.range(1).withColumns(zero_cols))
        return TreeModel(estimator.fit(examples))


def _with_inputs(windows: DataFrame) -> DataFrame:
    newest_first = [col("features")[i] for i in reversed(range(LAGS))]
    last = newest_first[0]
    changes = [last - newest_first[offset] for offset in _LAG_OFFSETS]
    deviations = [
        last - total(newest_first[:width]) / width for width in _ROLLING_MEAN_WINDOWS
    ]
    inputs = array_to_vector(array(last, *changes, *deviations))
    return windows.withColumns({"last": last, "inputs": inputs})
