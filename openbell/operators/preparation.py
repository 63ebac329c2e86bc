"""Turn raw records into cleaned, numbered series with a train/validation split.

Most operators and models take a *prepared series*. It has one row per row key (`spec.place`),
containing the filled value and these columns:

    pos       1-based position in the series
    n         length of the series
    lo, hi    minimum and maximum value of the series
    n_train   number of training rows in the series
    split     'train' or 'valid'

Catalyst prunes any of these columns that a query does not use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    last,
    lead,
    lit,
    log,
    max_by,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from openbell.functions.numeric import ceil_fraction, finite_or_null
from openbell.operators.ordering import (
    SeriesAggregate,
    add_series_aggregates,
    overall,
    partition_columns,
    so_far,
    assign_chunks,
)
from openbell.operators.series import SeriesSpec, require_columns

TRAIN_FRACTION = 0.9

_ADDED_COLUMNS = {"pos", "n", "lo", "hi", "n_train", "split"}


def has_keys_and_time(spec: SeriesSpec) -> Column:
    """Return whether a row's series keys and time are all non-null."""
    condition = col(spec.time).isNotNull()
    for key in spec.keys:
        condition &= col(key).isNotNull()
    return condition


def get_latest_rows(rows: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Return the highest-version row for each key. Rows with equal versions must be identical.

    Both implementations reduce hot keys before the shuffle. Aggregation is faster as long as Spark
    can use a hash aggregate, which is not possible when an aggregated column is a string.
    """
    non_key_cols = [name for name in rows.columns if name not in keys]
    if any(isinstance(rows.schema[name].dataType, StringType) for name in non_key_cols):
        rank = row_number().over(Window.partitionBy(*keys).orderBy(desc(version)))
        return rows.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
    latest_df = rows.groupBy(*keys).agg(
        *(max_by(name, version).alias(name) for name in non_key_cols)
    )
    return latest_df.select(*rows.columns)


def current_rows(raw_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Deduplicate by row key without changing values. Rows with a null key or time are dropped."""
    require_columns(raw_df, [*spec.place, spec.value, *filter(None, [spec.version])])
    keyed_df = assign_chunks(raw_df, spec).filter(has_keys_and_time(spec))
    dedup_keys = [*partition_columns(spec), *spec.order]
    if spec.version:
        return get_latest_rows(keyed_df, dedup_keys, spec.version)
    return keyed_df.dropDuplicates(dedup_keys)


def numeric_columns(rows: DataFrame, names: Sequence[str]) -> list[str]:
    """Return the columns in `names` that have a numeric type."""
    return [
        name for name in names if isinstance(rows.schema[name].dataType, NumericType)
    ]


def replace_non_finite_with_null(rows: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace NaN and infinite values in the named columns with null."""
    float_types = (DoubleType, FloatType)
    return rows.withColumns(
        {
            name: finite_or_null(name)
            for name in names
            if isinstance(rows.schema[name].dataType, float_types)
        }
    )


def fill_flag_name(name: str) -> str:
    """Return the name of the flag column that marks a column's originally missing values."""
    return f"{name}_was_filled"


def fill_and_number(
    rows: DataFrame, spec: SeriesSpec, names: Sequence[str]
) -> DataFrame:
    """Forward-fill and then backfill the named columns, and number the rows.

    Forward filling leaves only leading nulls, which take the series' first non-null value. Both
    fills and the row numbering can therefore share a single pass in one sort order.
    """
    aggregates = _numbering_aggregates(lit(1), col(spec.value))
    result_exprs = {}
    temp_cols = []
    for name in names:
        previous_col = f"_previous_{name}"
        first_col = f"_first_{name}"
        aggregates[previous_col] = so_far("last", col(name))
        aggregates[first_col] = overall("first", col(name))
        result_exprs[fill_flag_name(name)] = col(name).isNull()
        result_exprs[name] = coalesce(previous_col, first_col)
        temp_cols += [previous_col, first_col]
    return (
        add_series_aggregates(
            replace_non_finite_with_null(rows, names), spec, **aggregates
        )
        .withColumns(result_exprs)
        .drop(*temp_cols)
    )


def renumber(series_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Recompute pos, n, lo and hi after rows were dropped or changed. Nulls are not counted."""
    value = col(spec.value)
    return add_series_aggregates(
        series_df, spec, **_numbering_aggregates(value.isNotNull().cast("int"), value)
    )


def _numbering_aggregates(
    increment: Column, value: Column
) -> dict[str, SeriesAggregate]:
    return {
        "pos": so_far("sum", increment),
        "n": overall("sum", increment),
        "lo": overall("min", value),
        "hi": overall("max", value),
    }


def add_train_split(
    series_df: DataFrame, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Split each numbered series by time, using the first ceil(train_share * n) rows for training."""
    if not 0.5 <= train_share <= 1:
        raise ValueError(f"train_share must lie in 0.5..1, not {train_share}")
    with_train_size_df = series_df.withColumn(
        "n_train", ceil_fraction(col("n"), train_share)
    )
    return with_train_size_df.withColumn(
        "split", when(is_training(), "train").otherwise("valid")
    )


def is_training() -> Column:
    """Return whether a row of a prepared series is in the training split."""
    return col("pos") <= col("n_train")


def n_valid() -> Column:
    """Return the number of validation rows in a prepared series."""
    return col("n") - col("n_train")


def prepare_series(
    raw_df: DataFrame,
    spec: SeriesSpec,
    extra_fill_cols: Sequence[str] = (),
    train_share: float = TRAIN_FRACTION,
    among: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate, fill missing values, number the rows and add the train/validation split.

    A series is dropped if its value or any of `extra_fill_cols` is entirely missing, since it
    cannot be filled. Input columns outside `spec` and `extra_fill_cols` are dropped.

    If `among` is given, only series whose keys appear in it are prepared. Joining afterwards would
    return the same rows, but would needlessly sort and fill all the other series first.
    """
    fill_cols = [spec.value, *extra_fill_cols]
    required_cols = [*spec.place, *filter(None, [spec.version]), *fill_cols]
    require_columns(raw_df, required_cols)
    if conflicting_cols := _ADDED_COLUMNS.intersection(
        name.lower() for name in required_cols
    ):
        raise ValueError(
            f"rename the columns {sorted(conflicting_cols)}; a prepared series has its own"
        )
    projected_df = raw_df.select(*required_cols).withColumn(
        spec.value, col(spec.value).cast("double")
    )
    current_df = current_rows(projected_df, spec)
    if among is not None:
        current_df = current_df.join(among, list(spec.keys), "left_semi")
    filled_df = fill_and_number(current_df, spec, fill_cols)
    return add_train_split(filled_df.dropna(subset=fill_cols), train_share)


def log_transform(
    series_df: DataFrame, spec: SeriesSpec, train_share: float = TRAIN_FRACTION
) -> DataFrame:
    """Drop non-positive values, take the natural log, then renumber and re-split the series."""
    log_df = series_df.filter(col(spec.value) > 0).withColumn(
        spec.value, log(spec.value)
    )
    return add_train_split(renumber(log_df, spec), train_share)


def add_training_range(series_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Compute lo and hi from the training split only, to avoid data leakage when scaling."""
    training_value = when(is_training(), col(spec.value))
    return add_series_aggregates(
        series_df,
        spec,
        lo=overall("min", training_value),
        hi=overall("max", training_value),
    )


def tail_rows(series_df: DataFrame, count: int) -> DataFrame:
    """Return the last `count` rows of each numbered series."""
    return series_df.filter(col("pos") > col("n") - count)


def backfill_within_split(rows: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Backfill and difference the training and validation splits separately to avoid leakage.

    Adds `backfilled` and `difference`. Differences are computed from the unfilled values and then
    backfilled.
    """
    spec.require_bounded("back-filling within a split")
    value = col(spec.value)
    cleaned_df = replace_non_finite_with_null(rows, [spec.value])
    split_df = add_train_split(
        add_series_aggregates(cleaned_df, spec, **_numbering_aggregates(lit(1), value))
    )
    # Reverse the order: an unbounded preceding frame is O(n), while unbounded following is O(n^2).
    reverse_window = Window.partitionBy(*spec.keys, "split").orderBy(desc("pos"))
    backfill_window = reverse_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return split_df.withColumn(
        "difference", value - lead(value).over(reverse_window)
    ).withColumns(
        {
            "backfilled": last(value, ignorenulls=True).over(backfill_window),
            "difference": last("difference", ignorenulls=True).over(backfill_window),
        }
    )
