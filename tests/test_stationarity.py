from dataclasses import replace

import numpy as np
import pytest
from openbell.plans import diagnostics
from tests import brute_force
from tests.helpers import collect_by_symbol, n_train, series_arrays


def assert_adf_matches_reference(result_df, series, max_lag=None):
    actual = {row[0]: tuple(row[1:]) for row in result_df.collect()}
    assert actual.keys() == series.keys()
    for symbol, values in series.items():
        expected = brute_force.dickey_fuller(values, max_lag)
        if expected and None in expected:
            assert actual[symbol] == expected, symbol
        elif expected:
            assert actual[symbol] == pytest.approx(
                expected, rel=1e-7, abs=1e-10
            ), symbol


def test_adf_on_prices_matches_reference(spark, any_dir):
    assert_adf_matches_reference(
        diagnostics.adf_test(spark, any_dir), series_arrays(any_dir)
    )


def test_adf_on_log_differences_matches_reference(spark, any_dir):
    log_returns = {
        symbol: np.log(
            [
                curr / prev
                for prev, curr in zip(prices, prices[1:])
                if prev > 0 and curr > 0
            ]
        )
        for symbol, prices in series_arrays(any_dir).items()
    }
    assert_adf_matches_reference(
        diagnostics.adf_test_log_differences(spark, any_dir), log_returns
    )


def test_only_series_with_a_unit_root_are_differenced(spark, any_dir):
    actual = collect_by_symbol(diagnostics.difference_if_nonstationary(spark, any_dir))
    series = series_arrays(any_dir)
    assert actual.keys() == series.keys()
    for symbol, values in series.items():
        train_values = values[: n_train(values)]
        (is_differenced,) = {row.differenced for row in actual[symbol]}
        if adf_result := brute_force.dickey_fuller(train_values):
            assert is_differenced == (
                adf_result[1] is not None and adf_result[1] > 0.05
            )
        diffs = np.diff(train_values)
        expected = [diffs[0], *diffs] if is_differenced else train_values
        assert [row.x for row in actual[symbol]] == pytest.approx(list(expected))
