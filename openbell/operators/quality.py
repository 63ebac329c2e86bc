"""Data quality: column profiling, gap detection, training readiness and rejected records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    first,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    isnull,
    lag,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from openbell.functions.dates import month_start
from openbell.functions.numeric import finite_or_null, is_finite
from openbell.operators.decomposition import SEASONAL_PERIOD
from openbell.operators.joins import salted_join
from openbell.operators.preparation import (
    has_keys_and_time,
    is_training,
    n_valid,
    fill_flag_name,
)
from openbell.operators.series import SeriesSpec

# 2^14 HLL registers give a 0.8% standard error; quantile rank error is <= 1 / QUANTILE_ACCURACY.
DISTINCT_SKETCH_BITS = 14
QUANTILE_ACCURACY = 2000


def unpivot_columns(
    df: DataFrame,
    id_cols: Sequence[str | Column],
    value_cols: Sequence[str],
    variable_col: str,
) -> DataFrame:
    """Unpivot `value_cols` into rows of `id_cols`, `variable_col` and a double-typed `value`."""
    double_cols = [col(name).cast("double").alias(name) for name in value_cols]
    return df.unpivot(list(id_cols), double_cols, variable_col, "value")


def compute_exact_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Profile each numeric column: missing-value counts and exact statistics of finite values."""
    value = finite_or_null("value")
    profile_df = (
        unpivot_columns(df, [], columns, "column_name")
        .groupBy("column_name")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_null"),
            count_if(~is_finite("value")).alias("n_not_finite"),
            ((count("*") - count(value)) / count("*")).alias("missing_rate"),
            count_if(value <= 0).alias("n_not_positive"),
            count_distinct(value).alias("n_distinct"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_samp(value).alias("std_value"),
        )
    )
    count_cols = [name for name in profile_df.columns if name.startswith("n_")]
    return fill_missing_groups(profile_df, "column_name", columns, count_cols)


def fill_missing_groups(
    summary_df: DataFrame,
    group_col: str,
    groups: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add zero-count rows for missing groups. The summary must have at most one row per group."""
    groups_df = summary_df.sparkSession.range(0, 1, 1, 1).select(
        explode(lit([*groups])).alias(group_col)
    )
    return groups_df.join(broadcast(summary_df), group_col, "left").fillna(
        0, subset=list(count_cols)
    )


def compute_approximate_profile(
    df: DataFrame,
    period: Column,
    value_col: str,
    key_col: str,
    quantiles: Sequence[float],
) -> DataFrame:
    """Profile each period: counts, plus distinct counts and quantiles from fixed-size sketches."""

    def approx_distinct(column: Column) -> Column:
        hashed = when(column.isNotNull(), xxhash64(column))
        return hll_sketch_estimate(hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS))

    finite_value = finite_or_null(value_col)
    return (
        df.filter(period.isNotNull())
        .groupBy(period.alias("period"))
        .agg(
            count("*").alias("n_rows"),
            count(finite_value).alias("n_values"),
            approx_distinct(finite_value).alias("n_distinct_values"),
            approx_distinct(col(key_col)).alias("n_keys"),
            percentile_approx(finite_value, list(quantiles), QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
    )


def compute_monthly_profiles(
    filled_df: DataFrame, spec: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Downsample filled columns for charting: counts, range and mean per series, column and month."""
    summaries = (
        struct(
            lit(name).alias("column_name"),
            col("month_start"),
            count("*").alias("n"),
            count_if(fill_flag_name(name)).alias("n_filled"),
            F.min(name).cast("double").alias("min_value"),
            F.max(name).cast("double").alias("max_value"),
            avg(name).alias("mean_value"),
        )
        for name in columns
    )
    return (
        filled_df.withColumn("month_start", month_start(spec.time))
        .groupBy(*spec.keys, "month_start")
        .agg(array(*summaries).alias("summaries"))
        .select(*spec.keys, inline("summaries"))
        .filter(isnotnull("min_value"))
    )


def assess_readiness(split_df: DataFrame, spec: SeriesSpec, lags: int) -> DataFrame:
    """Report counts and readiness flags per filled and split series, including all-null series."""
    summary_df = split_df.groupBy(*spec.keys, "n", "n_train", "lo").agg(
        count_if(fill_flag_name(spec.value)).alias("n_missing"),
        F.min(when(~is_training(), col(spec.time))).alias("first_valid_time"),
    )
    has_values = isnotnull("lo")
    return summary_df.withColumns(
        {
            "n_valid": n_valid(),
            "can_validate": has_values & (n_valid() > 0),
            "can_window": has_values & (col("n_train") > lags),
            "can_decompose": has_values
            & (col("lo") > 0)
            & (col("n") >= 2 * SEASONAL_PERIOD),
        }
    ).drop("lo")


def find_gaps_and_duplicates(raw_df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Find dates in a daily series that are duplicated or follow missing trading days.

    A trading day is any date present in at least one series. The calendar bounds their number, so
    they are safe to collect and broadcast.
    """
    spec.require_bounded("comparing a series with the trading calendar")
    keyed_df = raw_df.filter(has_keys_and_time(spec))
    calendar_df = keyed_df.agg(sort_array(collect_set(spec.time)).alias("dates"))
    day_numbers_df = calendar_df.select(posexplode("dates").alias("day_no", spec.time))
    daily_counts_df = keyed_df.groupBy(*spec.keys, spec.time).agg(
        count("*").alias("n_rows"), count_distinct(spec.version).alias("n_deliveries")
    )
    window = Window.partitionBy(*spec.keys).orderBy(spec.time)
    missed_days = col("day_no") - lag("day_no").over(window) - 1
    return (
        daily_counts_df.join(broadcast(day_numbers_df), spec.time)
        .select(
            *daily_counts_df.columns,
            lag(spec.time).over(window).alias("previous_date"),
            coalesce(missed_days, lit(0)).cast("long").alias("missed_days"),
        )
        .filter((col("n_rows") > 1) | (col("missed_days") > 0))
    )


def find_rejected_records(
    raw_df: DataFrame, accepted_df: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Return each rejected record in full, with its reason, copy count and the accepted version.

    The reason is 'no_<key>', 'no_date' or 'superseded', whichever applies first.
    """
    accepted_version_col = f"kept_{spec.version}"
    accepted_versions_df = accepted_df.select(
        *spec.place, col(spec.version).alias(accepted_version_col)
    )
    matched_df = salted_join(
        raw_df.filter(has_keys_and_time(spec)), accepted_versions_df, spec.place
    )
    superseded_df = matched_df.filter(col(spec.version) < col(accepted_version_col))
    rejected_df = superseded_df.unionByName(
        raw_df.filter(~has_keys_and_time(spec)), allowMissingColumns=True
    )
    null_key_reasons = [when(isnull(key), f"no_{key}") for key in spec.keys]
    reason = coalesce(
        *null_key_reasons, when(isnull(spec.time), "no_date").otherwise("superseded")
    )
    first_value_aggs = (
        first(name).alias(name) for name in rejected_df.columns if name != spec.version
    )
    deduplicated_df = rejected_df.groupBy(spec.version).agg(
        *first_value_aggs, count("*").alias("copies")
    )
    return deduplicated_df.withColumn("reason", reason)
