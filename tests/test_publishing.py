import json
import logging
import math

import pytest
from openbell.plans import evaluation, publishing, sql
from openbell.plans.inputs import MODEL_ROOT
from openbell.sources.readers import read_table
from tests.helpers import assert_same_rows, new_table_name

NON_FINITE_STRINGS = {"NaN": "None", "Infinity": "inf", "-Infinity": "-inf"}


def parse_flat_metrics(metrics_json):
    """Parse metrics into registry strings with `json`; return None if not a flat JSON object."""
    try:
        parsed = json.loads(
            metrics_json,
            parse_float=str,
            parse_int=str,
            parse_constant=NON_FINITE_STRINGS.get,
        )
    except (TypeError, ValueError):
        return None
    if isinstance(parsed, dict) and all(
        isinstance(value, str | None) for value in parsed.values()
    ):
        return {key: str(value) for key, value in parsed.items()}
    return None


def expected_records(runs, settings):
    settings_by_key = {(row.config_name, row.model_name): row[2:] for row in settings}
    for run in runs:
        metrics_by_model = {}
        for key, value in (parse_flat_metrics(run.metrics_json) or {}).items():
            model, separator, metric = key.partition("_")
            if separator:
                metrics_by_model.setdefault(model, {})[metric] = value
        for model, metrics in metrics_by_model.items():
            version, model_type = settings_by_key.get(
                (run.config_name, model), (None, None)
            )
            version = "v1" if version is None else version
            model_path = f"{MODEL_ROOT}/{run.config_name}/models/{model}_{version}"
            model_path = (
                model_path if model_type in ("joblib", "pkl", "keras", "h5") else "none"
            )
            metric_arrays = list(metrics), list(metrics.values())
            yield run.run_id, model, run.symbol, version, run.finished_at, model_type, *metric_arrays, model_path


def test_register_models_appends_to_registry_copy(spark, any_dir, tmp_path):
    target_table = new_table_name("registry")
    appended_df = publishing.register_models(
        spark, any_dir, str(tmp_path), target_table
    )
    runs = read_table(spark, any_dir, "training_runs").collect()
    expected = list(
        expected_records(runs, read_table(spark, any_dir, "model_settings").collect())
    )
    history = (
        read_table(spark, any_dir, "model_registry")
        .select(*appended_df.columns)
        .collect()
    )

    assert_same_rows(appended_df.collect(), expected)
    assert_same_rows(
        spark.table(target_table).select(*appended_df.columns).collect(),
        history + expected,
    )
    exported_df = spark.read.parquet(f"{tmp_path}/loads/*/registered")
    assert_same_rows(exported_df.select(*appended_df.columns).collect(), expected)
    assert list(tmp_path.glob("loads/*/registered/*.gz.parquet"))
    unreadable_df = spark.read.parquet(f"{tmp_path}/loads/*/unreadable_runs")
    unreadable_ids = {row.run_id for row in unreadable_df.collect()}
    assert unreadable_ids == {
        run.run_id for run in runs if parse_flat_metrics(run.metrics_json) is None
    }


def test_store_predictions_reports_rejected_runs_and_preserves_history(
    spark, messy_dir, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "openbell")
    target_table = new_table_name("predictions")
    appended_df = publishing.store_predictions(
        spark, messy_dir, str(tmp_path), target_table
    )
    history = read_table(spark, messy_dir, "stored_predictions").collect()
    rows = appended_df.collect()

    assert_same_rows(
        spark.table(target_table).select(*appended_df.columns).collect(), history + rows
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/loads/*/stored").collect(), rows)
    rejected_df = spark.read.parquet(f"{tmp_path}/loads/*/rejected_runs")
    rejected_ids = {row.run_id for row in rejected_df.collect()}
    assert rejected_ids == set(range(25)) - {row.run_id for row in rows}
    assert f"loaded {len(rows)} rows" in caplog.text
    assert caplog.text.count("Row(run_id=") == 4


def test_resume_publishing_is_idempotent(spark, messy_dir, tmp_path):
    counts = publishing.resume_publishing(spark, messy_dir, str(tmp_path)).collect()
    files = sorted(tmp_path.rglob("*.parquet"))
    (schema_dir,) = tmp_path.iterdir()
    for table in ("model_registry", "predictions"):
        spark.sql(f"DROP TABLE {schema_dir.name}.{table}")
    rerun_df = publishing.resume_publishing(spark, messy_dir, str(tmp_path))
    assert_same_rows(rerun_df.collect(), counts)
    assert sorted(tmp_path.rglob("*.parquet")) == files


def test_evaluation_writes_one_metrics_object_per_run(spark, messy_dir, tmp_path):
    scores = evaluation.evaluate_runs(spark, messy_dir, str(tmp_path)).collect()
    lines = spark.read.text(f"{tmp_path}/loads/*/metrics").collect()
    documents = [json.loads(row.value) for row in lines]
    assert_same_rows(
        evaluation.evaluate_runs(spark, messy_dir, str(tmp_path)).collect(), scores
    )
    metrics_by_run = {document.pop("run_id"): document for document in documents}
    assert len(metrics_by_run) == len(documents)
    assert_same_rows(
        (
            (run_id, *item)
            for run_id, document in metrics_by_run.items()
            for item in document.items()
        ),
        (
            (r.run_id, f"{r.model_name}_rms", math.nan if r.rms is None else r.rms)
            for r in scores
        ),
    )
