"""Tests that physical plans contain the optimizations needed to scale."""

import re

import pytest
from openbell.operators.preparation import current_rows
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS
from tests.helpers import plan_text


def test_superseded_records_are_dropped_before_shuffle(spark, data_dir):
    prices_df = read_table(spark, data_dir, "daily_prices")
    assert re.search(
        r"WindowGroupLimit.*Partial", plan_text(current_rows(prices_df, DAILY_OPENS))
    )
    assert "partial_max_by" in plan_text(
        current_rows(prices_df.drop("venue"), DAILY_OPENS)
    )
