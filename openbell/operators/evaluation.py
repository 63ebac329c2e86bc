"""Score forecasts against actual values and rank the models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_if,
    inline,
    lit,
    rank,
    row_number,
    sort_array,
    sqrt,
    struct,
)

from openbell.functions import metrics_json
from openbell.functions.numeric import (
    METRIC_DECIMALS,
    finite_or_null,
    to_logged_metric,
    root_mean_square,
)
from openbell.operators.predictions import PREDICTION_COLUMNS


def score_runs(forecasts_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Compute n_forecasts, n_scored (finite value pairs), rms and logged_rms per run and model."""
    predicted_df = forecasts_df.dropDuplicates(["run_id", "model_name", "pos"])
    observed_df = actuals_df.select("run_id", "pos", "open_price").dropDuplicates(
        ["run_id", "pos"]
    )
    error = finite_or_null("prediction") - finite_or_null("open_price")
    return (
        predicted_df.join(observed_df, ["run_id", "pos"], "left")
        .groupBy("run_id", "model_name")
        .agg(
            count("*").alias("n_forecasts"),
            count(error).alias("n_scored"),
            root_mean_square(error).alias("rms"),
        )
        .withColumn("logged_rms", to_logged_metric(col("rms")))
    )


def format_metrics_json(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Format one JSON line per key, with the key and an unrounded '<model>_rms' for each model."""
    metric_member = metrics_json.metric_member(
        concat("model_name", lit("_rms")), col("rms")
    )
    members_df = scores_df.groupBy(*keys).agg(
        sort_array(collect_list(metric_member)).alias("members")
    )
    key_members = map(metrics_json.identity_member, keys)
    return members_df.select(
        metrics_json.document(*key_members, col("members")).alias("value")
    )


def build_leaderboard(scores_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute run count, win count and mean rank per configuration and model. Ties share a rank."""
    rank_window = Window.partitionBy("run_id").orderBy(F.round("rms", METRIC_DECIMALS))
    ranked_df = scores_df.filter(col("n_scored") > 0).withColumn(
        "rank", rank().over(rank_window)
    )
    return (
        ranked_df.join(runs_df.select("run_id", "config_name"), "run_id")
        .groupBy("config_name", "model_name")
        .agg(
            count("*").alias("n_runs"),
            count_if(col("rank") == 1).alias("n_wins"),
            avg("rank").alias("mean_rank"),
        )
    )


def compute_error_by_horizon(predictions_df: DataFrame) -> DataFrame:
    """Compute n, rmse and bias per model and forecast step from deduplicated predictions.

    Rows are aggregated by date before ranking, so a window partition has at most one row per date.
    """
    error_aggs = []
    for model_name, prediction_col in PREDICTION_COLUMNS.items():
        error = finite_or_null(prediction_col) - finite_or_null("open_price")
        error_aggs.append(
            struct(
                lit(model_name).alias("model_name"),
                count(error).alias("n"),
                F.sum(error).alias("errors"),
                F.sum(error * error).alias("squares"),
            )
        )
    daily_errors_df = predictions_df.groupBy("run_id", "symbol", "trade_date").agg(
        array(*error_aggs).alias("sums")
    )
    step = row_number().over(
        Window.partitionBy("run_id", "symbol").orderBy("trade_date")
    )
    return (
        daily_errors_df.withColumn("step", step.cast("long"))
        .select("step", inline("sums"))
        .filter(col("n") > 0)
        .groupBy("model_name", "step")
        .agg(
            F.sum("n").alias("n"),
            sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
            (F.sum("errors") / F.sum("n")).alias("bias"),
        )
    )
