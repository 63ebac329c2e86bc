"""A classifier shared by all symbols that predicts whether the next opening price is higher."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    exp,
    isnotnull,
    lit,
    tanh,
    when,
)

from openbell.functions.arrays import dot_product
from openbell.functions.numeric import finite_or_null, log_ratio
from openbell.operators.features import with_features
from openbell.operators.preparation import is_training, renumber, add_train_split
from openbell.operators.series import SeriesSpec

# Log returns are soft-clipped with tanh at these scales, so a bad price cannot dominate the fit.
_MOVE_SCALES = (0.01, 0.05)


def build_examples(prices: DataFrame, spec: SeriesSpec, close_col: str) -> DataFrame:
    """Build labelled examples with a train/validation split and no look-ahead in `inputs`.

    `prices` must be unique by series key and time. Rows without positive opening and closing
    prices are dropped.
    """
    valid_prices = prices.filter(
        (finite_or_null(spec.value) > 0) & (finite_or_null(close_col) > 0)
    )
    labelled = with_features(renumber(valid_prices, spec), spec).filter(
        isnotnull("next_up")
    )
    intraday_return = log_ratio(col(close_col), col(spec.value))
    open_to_open_return = coalesce("log_return", lit(0.0))
    inputs = [tanh(intraday_return / scale) for scale in _MOVE_SCALES]
    inputs.append(tanh(open_to_open_return / _MOVE_SCALES[-1]))
    examples = add_train_split(labelled.withColumn("n", col("n") - 1))
    return examples.select(
        *spec.place, "pos", "n_train", "next_up", array(*inputs).alias("inputs")
    )


def fit(examples: DataFrame) -> LogisticRegressionModel:
    """Fit on the training rows from `build_examples`, using balanced class weights.

    Without training rows the model scores every row 0.5.
    """
    training = examples.filter(is_training()).select("inputs", "next_up")
    class_counts = dict(training.groupBy("next_up").count().collect())
    if not class_counts:
        zero_inputs = array_repeat(lit(0.0), len(_MOVE_SCALES) + 1)
        both_labels = examples.sparkSession.range(2).toDF("next_up")
        training = both_labels.withColumn("inputs", zero_inputs)
    class_weight = when(
        col("next_up") == 1, class_counts.get(0, 1) / class_counts.get(1, 1)
    ).otherwise(1.0)
    estimator = LogisticRegression(
        featuresCol="inputs",
        labelCol="next_up",
        weightCol="weight",
        probabilityCol="probabilities",
        regParam=0.01,
        standardization=False,
        tol=1e-4,
    )
    weighted = training.withColumns(
        {"weight": class_weight, "inputs": array_to_vector("inputs")}
    )
    return estimator.fit(weighted)


def score(model: LogisticRegressionModel, examples: DataFrame) -> DataFrame:
    """Add the predicted `probability` that the next opening price is higher."""
    margin = model.intercept + dot_product(
        lit(model.coefficients.toArray()), col("inputs")
    )
    return examples.withColumn("probability", 1 / (1 + exp(-margin)))
