"""Measure the error of served predictions against actual prices that arrive later.

All requests for a symbol and date join to the same price. The count, mean and variance of their
predictions determine the squared error against any price, so requests are pre-aggregated to these
moments. This prevents frequently requested symbols from skewing the join.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lag,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from openbell.functions.dates import week_start
from openbell.functions.numeric import finite_or_null

MODEL = ("model_name", "model_version")
REQUEST_COLUMNS = (*MODEL, "symbol", "target_date", "prediction")


def compute_prediction_moments(requests_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated requests to moments per model version, symbol and non-null date."""
    prediction = finite_or_null("prediction")
    return (
        requests_df.filter(isnotnull("target_date"))
        .groupBy(*MODEL, "symbol", "target_date")
        .agg(
            count("*").alias("n_requests"),
            count(prediction).alias("n_predictions"),
            avg(prediction).alias("mean"),
            var_pop(prediction).alias("variance"),
        )
    )


def merge_moments(moments: DataFrame) -> DataFrame:
    """Merge a small number of `compute_prediction_moments` results into pooled moments."""
    keys = [*MODEL, "symbol", "target_date"]
    n = col("n_predictions")
    group_window = Window.partitionBy(*keys)
    pooled_mean = try_divide(
        F.sum(n * col("mean")).over(group_window), F.sum(n).over(group_window)
    )
    squared_deviations = n * (col("variance") + (col("mean") - col("pooled")) ** 2)
    return (
        moments.withColumn("pooled", pooled_mean)
        .groupBy(*keys)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum(n).alias("n_predictions"),
            F.max("pooled").alias("mean"),
            try_divide(F.sum(squared_deviations), F.sum(n)).alias("variance"),
        )
    )


def compute_live_error(
    moments: DataFrame, prices_df: DataFrame, *group_cols: Column | str
) -> DataFrame:
    """Compute n_requests, n_scored and rmse per model version and group from current daily prices."""
    actuals_df = prices_df.select(
        "symbol",
        col("trade_date").alias("target_date"),
        finite_or_null("open_price").alias("actual"),
    )
    n_scored = when(isnotnull("actual"), col("n_predictions")).otherwise(0)
    bias = col("mean") - col("actual")
    squared_error = n_scored * (col("variance") + bias * bias)
    return (
        moments.join(actuals_df, ["symbol", "target_date"], "left")
        .groupBy(*MODEL, *group_cols)
        .agg(
            F.sum("n_requests").alias("n_requests"),
            F.sum(n_scored).alias("n_scored"),
            sqrt(try_divide(F.sum(squared_error), F.sum(n_scored))).alias("rmse"),
        )
    )


def compute_weekly_performance(
    requests_df: DataFrame, prices_df: DataFrame
) -> DataFrame:
    """Compute RMSE, coverage and change in RMSE per model version and target week."""
    week = week_start("target_date").alias("week_start")
    window = Window.partitionBy(*MODEL).orderBy("week_start")
    return compute_live_error(
        compute_prediction_moments(requests_df), prices_df, week
    ).withColumns(
        {
            "coverage": col("n_scored") / col("n_requests"),
            "rmse_change": col("rmse") - lag("rmse").over(window),
        }
    )


def compare_to_registered_error(
    requests_df: DataFrame, prices_df: DataFrame, registered_df: DataFrame
) -> DataFrame:
    """Set `retrain` per scored symbol and model version if live RMSE exceeds registered RMSE."""
    live_error_df = compute_live_error(
        compute_prediction_moments(requests_df), prices_df, "symbol"
    ).filter(col("n_scored") > 0)
    baseline_df = registered_df.select(
        "symbol", *MODEL, col("rms").alias("registered_rms")
    )
    return (
        live_error_df.withColumnRenamed("rmse", "live_rmse")
        .join(baseline_df, ["symbol", *MODEL], "left")
        .withColumn("retrain", col("live_rmse") > col("registered_rms"))
    )
