"""Tests on small synthetic tables with hand-computed results, independent of the SQL checks."""

from math import log, sqrt

from openbell.plans import evaluation, monitoring, registry
from tests.helpers import (
    INF,
    NAN,
    assert_same_rows,
    day,
    timestamp_at,
    price_rows,
    record,
    write_tables,
)

SECONDS_PER_DAY = 86_400
RECORDS = [
    record(1, "A", "ma", "0.5"),
    record(2, "A", "ma", "None"),
    record(3, "A", "arima", "2", "v10"),
    record(4, "A", "arima", "3.5", "v2"),
    record(4, "A", "arima", "3.5", "v2"),
    record(5, "A", "lstm", "2e0"),
    record(6, "B", "ma", "-1"),
]


def make_run(run_id, config_name="nightly", metrics=None):
    fields = dict(
        run_id=run_id, symbol="A", config_name=config_name, metrics_json=metrics
    )
    return fields | dict(finished_at=timestamp_at(0))


def forecasts(run_id, **predictions_by_model):
    return [
        dict(run_id=run_id, model_name=model, pos=pos, prediction=prediction)
        for model, predictions in predictions_by_model.items()
        for pos, prediction in enumerate(predictions)
    ]


def make_duplicated_requests(*request_specs):
    """Build two identical inference log rows for each (request day, field overrides) pair."""
    defaults = dict(
        symbol="A", model_name="ma", model_version="v1", logged_at=timestamp_at(0)
    )
    return 2 * [
        defaults
        | dict(request_id=i, request_time=timestamp_at(SECONDS_PER_DAY * request_day))
        | overrides
        for i, (request_day, overrides) in enumerate(request_specs)
    ]


def test_best_model_is_selected_from_latest_record_per_version(spark, tmp_path):
    # The lowest error, 0.5, is superseded by a null error. The tie at 2 goes to the later record.
    actual_df = registry.select_best_model(
        spark, write_tables(tmp_path, model_registry=RECORDS)
    )
    assert_same_rows(actual_df.collect(), [("A", "lstm", "v1", 5, None, 2.0, 3)])


def test_latest_record_is_compared_with_previous_record(spark, tmp_path):
    actual_df = registry.registry_latest_models(
        spark, write_tables(tmp_path, model_registry=RECORDS)
    )
    expected = [
        ("A", "ma", 2, "v1", timestamp_at(2), None, None, None, 2),
        ("A", "arima", 4, "v2", timestamp_at(4), None, 3.5, 1.5, 2),
        ("A", "lstm", 5, "v1", timestamp_at(5), None, 2.0, None, 1),
        ("B", "ma", 6, "v1", timestamp_at(6), None, -1.0, None, 1),
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_tied_models_share_a_rank(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        training_runs=[make_run(1), make_run(2)],
        run_actuals=[
            dict(run_id=i, pos=pos, open_price=10.0)
            for i in (1, 2, 3)
            for pos in (0, 1)
        ],
        # Errors are 1, 1 and 2 for run 1, and 3, 0 and null for run 2. Run 3 is not in training_runs.
        run_forecasts=forecasts(1, ma=[9, 11], arima=[11.0000001], lstm=[12, 8])
        + forecasts(2, ma=[13, NAN], arima=[10, 10, 99], lstm=[INF])
        + forecasts(3, lstm=[10]),
    )
    expected = [("ma", 2, 1, 1.5), ("arima", 2, 2, 1.0), ("lstm", 1, 0, 3.0)]
    actual = evaluation.model_leaderboard(spark, folder).collect()
    assert_same_rows(actual, [("nightly", *row) for row in expected])


def test_compare_models_returns_chart_series_for_run(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        training_runs=[
            make_run(1, metrics='{"ma_rms": 9, "ma_rms": 1.236, "lstm_rms": "2"}')
        ],
        daily_prices=price_rows({"A": [None, 5, NAN, 7, 8], "B": [1]}),
        run_actuals=[
            dict(run_id=1, pos=0, trade_date=day(3), open_price=7.0),
            dict(run_id=1, pos=1),
        ],
        run_forecasts=forecasts(1, ma=[6, 6.5], lstm=[INF], gru=[1]),
    )
    expected = [
        *((1, "train", pos, day(pos), 5.0, "Model Training Data") for pos in range(3)),
        (1, "actual", 0, day(3), 7.0, "Actual Data"),
        (1, "ma", 0, day(3), 6.0, "Moving Averages Prediction (RMS: 1.24)"),
        (1, "lstm", 0, day(3), None, "LSTM Prediction (RMS: nan)"),
    ]
    assert_same_rows(evaluation.compare_models(spark, folder).collect(), expected)


def test_model_is_flagged_when_live_error_exceeds_registered_error(spark, tmp_path):
    predictions = [
        ("lstm", 0, 13),
        ("lstm", 1, 16),
        ("lstm", 2, 0),
        ("ma", 0, 11),
        ("arima", 1, 22),
    ]
    request_specs = [
        (0, dict(model_name=model, target_date=day(target_day), prediction=prediction))
        for model, target_day, prediction in predictions
    ]
    request_specs[-1][1]["model_version"] = "v10"
    folder = write_tables(
        tmp_path,
        daily_prices=price_rows({"A": [10, 20, None]}),
        model_registry=RECORDS,
        inference_log=make_duplicated_requests(*request_specs),
    )
    expected = [
        ("A", "lstm", "v1", 2, sqrt((9 + 16) / 2), 2.0, True),
        ("A", "ma", "v1", 1, 1.0, None, None),
        ("A", "arima", "v10", 1, 2.0, 2.0, False),
    ]
    assert_same_rows(
        monitoring.retraining_candidates(spark, folder).collect(), expected
    )


def test_weekly_numeric_skew_and_threshold_alerts(spark, tmp_path):
    # Training has one value per bin, so each proportion is 0.1. Five requests in one bin give that
    # bin 0.55 and the others 0.05. Requests fall in the first bin in week 1 and the last in week 3.
    open_prices = [(0, 1.0)] * 5 + [(14, 9.5)] * 5 + [(20, None)] * 5
    rules = [
        (None, "psi", 1.0),
        ("open_price", "linf", 0.5),
        ("open_price", "missing_rate", 0.0),
    ]
    folder = write_tables(
        tmp_path,
        daily_prices=price_rows({"A": range(1, 11)}),
        inference_log=make_duplicated_requests(
            *(
                (request_day, dict(open_price=price))
                for request_day, price in open_prices
            )
        ),
        alert_rules=[
            dict(
                rule_id=i,
                feature=feature,
                metric=metric,
                threshold=threshold,
                severity="high",
            )
            for i, (feature, metric, threshold) in enumerate(rules)
        ],
    )
    psi = 0.45 * log(5.5) + 9 * 0.05 * log(2)
    expected_skew = [
        ("open_price", day(0), 5, psi, None),
        ("open_price", day(14), 5, psi, log(11)),
    ]
    assert_same_rows(
        monitoring.skew_numeric_weekly(spark, folder).collect(), expected_skew
    )
    expected_alerts = [
        (day(0), "open_price", 0, "psi", psi, 1.0, "high"),
        (day(14), "open_price", 0, "psi", psi, 1.0, "high"),
        (day(14), "open_price", 2, "missing_rate", 0.5, 0.0, "high"),
    ]
    assert_same_rows(
        monitoring.threshold_alerts(spark, folder).collect(), expected_alerts
    )


def test_daily_venue_skew(spark, tmp_path):
    # The distribution over the two venues shifts from (3/4, 1/4) to (1/4, 3/4).
    folder = write_tables(
        tmp_path, inference_log=make_duplicated_requests((0, dict(venue="")), (3, {}))
    )
    js_divergence = 0.75 * log(1.5) + 0.25 * log(0.5)
    expected = [
        ("ma", day(0), 1, None, None, None, None),
        ("ma", day(3), 1, day(0), log(3), js_divergence, 0.5),
    ]
    assert_same_rows(
        monitoring.skew_categorical_daily(spark, folder).collect(), expected
    )


def test_audit_uses_prices_loaded_as_of_request_time(spark, tmp_path):
    # Day 1's price is corrected to NaN on day 3, and a stale version of the record arrives on day 5.
    price_updates = [
        (1, 0, 0.9, 10.0),
        (3, 1, 1.9, 11.0),
        (4, 1, 3.5, NAN),
        (2, 1, 5, 12.0),
    ]
    prices = [
        dict(
            row_id=row_id,
            symbol="A",
            trade_date=day(trade_day),
            loaded_at=timestamp_at(SECONDS_PER_DAY * load_day),
            open_price=price,
        )
        for row_id, trade_day, load_day, price in price_updates
    ]
    requests = make_duplicated_requests(
        *(
            (request_day, dict(open_price=11.0))
            for request_day in (0.95, 1.95, 2, 3.4, 3.5, 90)
        )
    )
    folder = write_tables(tmp_path, daily_prices=prices, inference_log=requests)
    actual_df = monitoring.audit_served_features(spark, folder).drop(
        "known_close", "known_volume"
    )
    expected = [
        (0, None, None, 0, 0),
        (1, day(0), 10.0, 1, 1),
        (2, day(1), 11.0, 1, 0),
        (3, day(1), 11.0, 1, 0),
        (4, day(1), 10.0, 1, 1),
        (5, day(1), 10.0, 1, 1),
    ]
    assert_same_rows(actual_df.collect(), expected)
