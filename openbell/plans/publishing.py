"""Publish runs to the model registry and the prediction table.

Tables in the data directory are read-only inputs. A plan writes to `target`, or by default to a
table named after `out_dir`, seeded from the matching input table if there is one. Each invocation
reuses that table and writes its own reports and copies under `loads/`.
"""

from collections.abc import Generator
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, count

from openbell.functions.dates import week_start
from openbell.jobs import publish
from openbell.operators.predictions import VALUE_COLUMNS, latest_runs
from openbell.operators.registry import RECORD_COLUMNS
from openbell.plans.inputs import (
    MODEL_ROOT,
    read_finished_runs,
    open_predictions,
    open_registry,
)
from openbell.session import run_concurrently
from openbell.sources.files import new_load_folder, resolve_output_folder, report_counts
from openbell.sources.readers import read_table

_LOAD_METRICS = (
    "n_runs",
    "registry_loaded",
    "predictions_loaded",
    "registry_total",
    "predictions_total",
)


def register_models(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append a record per finished run and model to the registry; return the new records."""
    folder = resolve_output_folder(spark, out_dir, "registration")
    registry = open_registry(spark, folder, target)
    registry.start_from(read_table(spark, data_dir, "model_registry"))
    runs = read_table(spark, data_dir, "training_runs")
    settings = read_table(spark, data_dir, "model_settings")
    load = publish.register_runs(
        runs, settings, MODEL_ROOT, registry, new_load_folder(folder)
    )
    return registry.read(load).select(*RECORD_COLUMNS)


def store_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Append the finished runs' actuals and predictions to the table; return the new rows."""
    folder = resolve_output_folder(spark, out_dir, "storage")
    table = open_predictions(spark, folder, target)
    table.start_from(read_table(spark, data_dir, "stored_predictions"))
    load = publish.store_runs(
        read_finished_runs(spark, data_dir), table, new_load_folder(folder)
    )
    return table.read(load)


def overwrite_predictions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str | None = None,
) -> DataFrame:
    """Overwrite the prediction table with each symbol's latest run; return the table."""
    table = open_predictions(
        spark, resolve_output_folder(spark, out_dir, "overwrite"), target
    )
    stored = read_table(spark, data_dir, "stored_predictions")
    table.start_from(stored)
    table.overwrite(latest_runs(stored))
    return table.read().select("symbol", "trade_date", "run_id", *VALUE_COLUMNS)


def upsert_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the finished runs, keeping only the latest prediction for each symbol and date."""
    table = publish.LatestPredictions(
        spark, resolve_output_folder(spark, out_dir, "latest_predictions")
    )
    table.merge(read_table(spark, data_dir, "stored_predictions"))
    table.merge(read_finished_runs(spark, data_dir).rows())
    return table.read().select("symbol", "trade_date", "run_id", *VALUE_COLUMNS)


def resume_publishing(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_table: str | None = None,
    prediction_table: str | None = None,
) -> DataFrame:
    """Test recovery by interrupting and restarting publishing; return row counts per run."""
    folder = resolve_output_folder(spark, out_dir, "publishing")

    def start_publishing() -> Generator[int]:
        """Simulate a fresh application by publishing from table names and paths alone."""
        return publish.publish_missing(
            read_finished_runs(spark, data_dir),
            read_table(spark, data_dir, "model_settings"),
            MODEL_ROOT,
            open_registry(spark, folder, registry_table),
            open_predictions(spark, folder, prediction_table),
        )

    interrupted = start_publishing()
    next(interrupted)
    interrupted.close()
    sum(start_publishing())
    if sum(start_publishing()):
        raise RuntimeError("a start after a finished one wrote rows again")

    counts = read_table(spark, data_dir, "training_runs").select("run_id")
    for count_column, table in (
        ("registry_rows", open_registry(spark, folder, registry_table)),
        ("prediction_rows", open_predictions(spark, folder, prediction_table)),
    ):
        table_counts = (
            table.read().groupBy("run_id").agg(count("*").alias(count_column))
        )
        counts = counts.join(table_counts, "run_id", "left")
    return counts.fillna(0)


def publish_successive_loads(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    registry_table: str | None = None,
    prediction_table: str | None = None,
) -> DataFrame:
    """Publish runs in weekly incremental loads; return appended and total row counts per load."""
    folder = resolve_output_folder(spark, out_dir, "loads")

    def publish_week(week: date) -> tuple:
        registry = open_registry(spark, folder, registry_table)
        predictions = open_predictions(spark, folder, prediction_table)
        finished = read_finished_runs(spark, data_dir).filter(
            week_start("finished_at") == week
        )
        settings = read_table(spark, data_dir, "model_settings")
        load_dir = new_load_folder(folder)

        def write_registry() -> int:
            registry.start_from(read_table(spark, data_dir, "model_registry"))
            load = publish.register_runs(
                finished.runs, settings, MODEL_ROOT, registry, load_dir
            )
            return load.rows

        def write_predictions() -> int:
            predictions.start_from(read_table(spark, data_dir, "stored_predictions"))
            return publish.store_runs(finished, predictions, load_dir).rows

        counts = run_concurrently(
            spark, finished.runs.count, write_registry, write_predictions
        )
        counts += run_concurrently(
            spark, registry.read().count, predictions.read().count
        )
        metrics = dict(zip(_LOAD_METRICS, counts))
        report_counts(spark, f"{load_dir}/counts.json", f"the load of {week}", metrics)
        return week, *counts

    runs = read_table(spark, data_dir, "training_runs")
    weeks = sorted(runs.agg(collect_set(week_start("finished_at"))).first()[0])
    schema = ", ".join(
        ["week_start date", *(f"{name} bigint" for name in _LOAD_METRICS)]
    )
    return spark.createDataFrame([publish_week(week) for week in weeks], schema)
