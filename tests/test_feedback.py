"""Tests for registry-driven deployment, forecasting and retraining. All records are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, udf

from openbell.jobs.refit import forecast_next
from openbell.operators import preparation
from openbell.plans import feedback, sql
from openbell.plans.inputs import daily_series
from openbell.sources.readers import read_table
from tests import brute_force
from tests.helpers import (
    assert_same_rows,
    timestamp_at,
    n_train,
    new_table_name,
    price_rows,
    query,
    record,
    rmse,
    series_arrays,
    write_tables,
)


def predict_next_price(tensors, history, full_series):
    scaled = (history[-40:] - full_series.min()) / brute_force.span(full_series)
    return full_series.min() + brute_force.span(full_series) * brute_force.lstm_output(
        tensors, scaled
    )


def test_model_selection_is_evaluated_once(spark, tmp_path):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("string")
    def get_symbol(_):
        udf_calls.add(1)
        return "A"

    selected_models_df = spark.range(1).select(
        get_symbol("id").alias("symbol"), lit("ma").alias("model_name")
    )
    prices = price_rows({"A": [float(i) for i in range(50)]})
    series_df = daily_series(
        spark, write_tables(tmp_path / "data", daily_prices=prices)
    )
    (row,) = forecast_next(
        series_df, selected_models_df, str(tmp_path / "out")
    ).collect()
    assert (row.prediction, udf_calls.value) == (47.0, 1)


def test_flagged_models_are_retrained_and_registered(spark, data_dir, tmp_path):
    target_table = new_table_name("registry")
    rows_by_key = {}
    result_df = feedback.retrain_flagged_symbols(
        spark, data_dir, str(tmp_path), target_table
    )
    for row in sorted(result_df.collect()):
        rows_by_key.setdefault((row.symbol, row.model_name), []).append(row)

    series = series_arrays(data_dir)
    _, candidates = query(data_dir, sql.build_statement("retraining_candidates"))
    flagged = {row[:2] for row in candidates if row[-1]}
    min_rows = {"ma": 10, "arima": 45, "lstm": 45}
    assert rows_by_key.keys() == {
        key for key in flagged if len(series[key[0]]) >= min_rows[key[1]]
    }
    too_short = spark.read.parquet(f"{tmp_path}/loads/*/too_short").collect()
    assert set(map(tuple, too_short)) == flagged - rows_by_key.keys()

    errors, rmse_ratios = [], {}
    for (symbol, model), model_rows in rows_by_key.items():
        prices, (actual, baseline, prediction) = (
            series[symbol],
            np.array([row[3:] for row in model_rows]).T,
        )
        assert list(actual) == list(prices[n_train(prices) :])
        assert list(baseline) == pytest.approx(brute_force.moving_average(prices))
        errors.append((symbol, model, rmse(prediction - actual)))
        rmse_ratios.setdefault(model, []).append(
            errors[-1][-1] / (rmse(baseline - actual) or 1)
        )
    assert np.median(rmse_ratios["arima"]) < 1.25 and np.median(rmse_ratios["lstm"]) < 1

    history_df = read_table(spark, data_dir, "model_registry")
    registry_df = spark.table(target_table).select(*history_df.columns)
    assert_same_rows(
        registry_df.filter("model_version NOT LIKE 'run-%'").collect(),
        history_df.collect(),
    )
    appended_rows = registry_df.filter("model_version LIKE 'run-%'").collect()
    assert_same_rows(
        ((r.symbol, r.model_name, float(r.metric_values[0])) for r in appended_rows),
        errors,
    )


def test_only_flagged_symbols_are_prepared_for_retraining(spark, tmp_path, monkeypatch):
    prepared_symbols = []
    original_fill_and_number = preparation.fill_and_number

    def spy_fill_and_number(df, *args):
        prepared_symbols.extend(row.symbol for row in df.collect())
        return original_fill_and_number(df, *args)

    monkeypatch.setattr(preparation, "fill_and_number", spy_fill_and_number)
    prices = price_rows({symbol: [float(i) for i in range(10)] for symbol in "AB"})
    log_fields = dict(
        request_time=timestamp_at(0),
        logged_at=timestamp_at(0),
        model_version="v1",
        prediction=5.0,
    )
    models = [("A", "ma", "1"), ("A", "lstm", "1"), ("B", "ma", "9")]
    data_dir = write_tables(
        tmp_path / "data",
        daily_prices=prices * 2,
        model_registry=[record(i, *model) for i, model in enumerate(models)],
        inference_log=[
            dict(
                request_id=i,
                symbol=symbol,
                model_name=name,
                target_date=prices[0]["trade_date"],
            )
            | log_fields
            for i, (symbol, name, _) in enumerate(models)
        ],
    )
    result_df = feedback.retrain_flagged_symbols(spark, data_dir, str(tmp_path / "out"))
    assert_same_rows(
        result_df.drop("trade_date").collect(), [("A", "ma", 9.0, 8.0, 8.0)]
    )
    assert prepared_symbols == ["A"] * 10


@pytest.mark.parametrize(
    "name", ["deploy_best_model", "forecast_with_best_model", "retrain_flagged_symbols"]
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert getattr(feedback, name)(spark, empty_dir).collect() == []
