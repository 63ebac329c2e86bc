"""Evaluate and compare models from finished runs."""

from pyspark.sql import DataFrame, SparkSession

from openbell.jobs.publish import report_unreadable
from openbell.operators import evaluation, predictions
from openbell.operators.comparison import run_charts
from openbell.operators.registry import logged_metrics
from openbell.plans.inputs import read_current_prices, read_finished_runs
from openbell.sources.files import (
    new_load_folder,
    resolve_output_folder,
    write_artifact,
)
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS


def _compute_run_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    forecasts = read_table(spark, data_dir, "run_forecasts")
    return evaluation.score_runs(forecasts, read_table(spark, data_dir, "run_actuals"))


def evaluate_runs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the RMSE per run and model, and write it as one JSON object per run."""
    load_dir = new_load_folder(resolve_output_folder(spark, out_dir, "evaluation"))
    scores = write_artifact(_compute_run_scores(spark, data_dir), f"{load_dir}/scores")
    evaluation.format_metrics_json(scores, ["run_id"]).write.text(f"{load_dir}/metrics")
    return scores


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's wins and mean rank across the runs of each configuration."""
    runs = read_table(spark, data_dir, "training_runs")
    return evaluation.build_leaderboard(_compute_run_scores(spark, data_dir), runs)


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error by model and horizon to compare one-step and multi-step models fairly."""
    return evaluation.compute_error_by_horizon(
        read_table(spark, data_dir, "stored_predictions").distinct()
    )


def stack_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the prediction table to one row per model prediction, with its horizon and error."""
    df = predictions.stack(read_table(spark, data_dir, "stored_predictions").distinct())
    return df.select(
        "run_id",
        "symbol",
        "trade_date",
        "model_name",
        "horizon",
        "actual",
        "prediction",
        "error",
    )


def log_run_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the logged value for each run and metric, and report unreadable metrics files."""
    runs = read_table(spark, data_dir, "training_runs")
    report_unreadable(runs, resolve_output_folder(spark, out_dir, "run_metrics"))
    return logged_metrics(runs)


def compare_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return chart data per run: history, actuals, and predictions labelled with RMS."""
    finished = read_finished_runs(spark, data_dir)
    prices = read_current_prices(spark, data_dir)
    lines = run_charts(
        finished.runs, finished.actuals, finished.forecasts, prices, DAILY_OPENS
    )
    charts = lines.select("run_id", "line", "pos", "trade_date", "price", "label")
    return write_artifact(
        charts, f"{resolve_output_folder(spark, out_dir, 'comparison')}/charts"
    )
