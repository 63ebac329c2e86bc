"""Feature engineering: returns, rolling statistics, scaling, imputation, labels and balancing."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    median,
    row_number,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from openbell.functions.numeric import finite_or_null, log_ratio, min_max_scale, total
from openbell.operators.ordering import (
    add_series_aggregates,
    overall,
    so_far,
    add_window_columns,
)
from openbell.operators.preparation import is_training, add_train_split
from openbell.operators.series import SeriesSpec

ROLLING_WINDOW = 12


def scaled_value(spec: SeriesSpec) -> Column:
    """Return the value of a prepared series, min-max scaled to [0, 1]."""
    return min_max_scale(col(spec.value), col("lo"), col("hi"))


def with_features(
    series_df: DataFrame, spec: SeriesSpec, window_size: int = ROLLING_WINDOW
) -> DataFrame:
    """Add the standard features to a prepared series. Only those selected downstream are computed.

    difference, log_return      change from the previous value
    rolling_mean, rolling_std   over the last `window_size` values; null until the window is full
    scaled                      min-max scaled value
    next_time, next_up          time of the next value, and 1 if that value is higher, else 0
    """
    value = col(spec.value)
    is_window_full = col("pos") >= window_size

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - window_size, Window.currentRow)
        return {
            "_previous": lag(value).over(window),
            "rolling_mean": when(is_window_full, avg(value).over(rolling_window)),
            "rolling_std": when(
                is_window_full, stddev_samp(value).over(rolling_window)
            ),
            "next_time": lead(spec.time).over(window),
            "next_up": (lead(value).over(window) > value).cast("int"),
        }

    windowed_df = add_window_columns(
        series_df, spec, build_columns, before=max(window_size - 1, 1), after=1
    )
    return windowed_df.withColumns(
        {
            "difference": value - col("_previous"),
            "log_return": log_ratio(value, col("_previous")),
            "scaled": scaled_value(spec),
        }
    ).drop("_previous")


def label_next_direction(series_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add the `next_up` label and a balanced `class_weight`, dropping rows with no next value.

    `n_up` and `n_down` hold the class counts for the row's series.
    """
    label = col("next_up")
    n_up = col("n_up")
    n_down = col("n_down")
    labelled_df = with_features(series_df, spec).filter(label.isNotNull())
    counted_df = add_series_aggregates(
        labelled_df, spec, n_up=overall("sum", label), n_down=overall("sum", 1 - label)
    )
    n_classes = (n_up > 0).cast("int") + (n_down > 0).cast("int")
    class_size = when(label == 1, n_up).otherwise(n_down)
    return counted_df.withColumn(
        "class_weight", (n_up + n_down) / (n_classes * class_size)
    )


def undersample(labelled_df: DataFrame, spec: SeriesSpec, seed: int = 0) -> DataFrame:
    """Downsample the output of `label_next_direction` to the minority class size in each series.

    Rows are sampled by a hash of their key and ordering columns, so retries and reruns select the
    same rows.
    """
    spec.require_bounded("undersampling")
    sample_hash = xxhash64(lit(seed), *spec.place)
    sample_window = Window.partitionBy(*spec.keys, "next_up").orderBy(
        sample_hash, *spec.order
    )
    ranked_df = labelled_df.withColumn("_drawn", row_number().over(sample_window))
    return ranked_df.filter(col("_drawn") <= least("n_up", "n_down")).drop("_drawn")


def impute(
    df: DataFrame, spec: SeriesSpec, columns: Sequence[str], strategy: str = "median"
) -> DataFrame:
    """Impute missing values with the series' exact median or mean; count them in `n_imputed`."""
    spec.require_bounded("imputation")
    agg_func = {"median": median, "mean": avg}[strategy]
    series_window = Window.partitionBy(*spec.keys)
    fill_cols = {name: f"_typical_{name}" for name in columns}
    cleaned_df = df.withColumns(
        {name: finite_or_null(name).cast("double") for name in columns}
    )
    cleaned_df = cleaned_df.withColumns(
        {fill_cols[name]: agg_func(name).over(series_window) for name in columns}
    )
    imputed_flags = (isnull(name) & isnotnull(fill_cols[name]) for name in columns)
    return (
        cleaned_df.withColumn(
            "n_imputed", total(flag.cast("int") for flag in imputed_flags)
        )
        .withColumns({name: coalesce(name, fill_cols[name]) for name in columns})
        .drop(*fill_cols.values())
    )


def standardize(
    df: DataFrame, spec: SeriesSpec, output_cols: Mapping[str, str]
) -> DataFrame:
    """Split each series and add z-scores based only on statistics from its training split.

    `output_cols` maps each input column to its z-score column. The z-score is 0 for missing values
    and zero-variance columns, and null for columns with no training values.
    """
    spec.require_bounded("standardising")
    numbered_df = add_series_aggregates(
        df, spec, pos=so_far("sum", lit(1)), n=overall("sum", lit(1))
    )
    series_window = Window.partitionBy(*spec.keys)

    def z_score(name: str) -> Column:
        value = finite_or_null(name).cast("double")
        training_value = when(is_training(), value)
        mean = avg(training_value).over(series_window)
        score = try_divide(
            value - mean, stddev_samp(training_value).over(series_window)
        )
        return when(mean.isNotNull(), coalesce(score, lit(0.0)))

    return add_train_split(numbered_df).withColumns(
        {output_col: z_score(name) for name, output_col in output_cols.items()}
    )
