import math

import pytest
from pyspark.sql.functions import col, lit, to_date

from openbell.jobs import ingest
from openbell.operators.features import impute
from openbell.plans import quality
from openbell.sources.readers import read_table
from openbell.sources.schemas import DAILY_OPENS
from tests.helpers import (
    NAN,
    arrow_table,
    assert_same_rows,
    day,
    timestamp_at,
    price_rows,
    query,
    write_tables,
)


def test_ingest_routes_each_distinct_row_to_clean_or_quarantine(
    spark, messy_dir, tmp_path
):
    raw_df = read_table(spark, messy_dir, "daily_prices")
    clean_df, quarantine_df = ingest.ingest_prices(raw_df, str(tmp_path))
    output_rows = clean_df.collect() + quarantine_df.select(*raw_df.columns).collect()
    assert_same_rows(output_rows, raw_df.distinct().collect())


def test_ingest_rejects_column_type_mismatch(spark, messy_dir, tmp_path):
    raw_df = read_table(spark, messy_dir, "daily_prices")
    with pytest.raises(TypeError, match="trade_date is string"):
        ingest.ingest_prices(
            raw_df.withColumn("trade_date", lit("today")), str(tmp_path)
        )


def test_reingesting_trades_overwrites_only_affected_dates(spark, messy_dir, tmp_path):
    ticks_df = read_table(spark, messy_dir, "price_ticks")
    initial_bars = ingest.ingest_trades(ticks_df, str(tmp_path)).collect()
    busiest_bar = max(initial_bars, key=lambda bar: bar.n_ticks)
    day_ticks_df = ticks_df.filter(to_date("tick_time") == busiest_bar.trade_date)
    rerun_df = ingest.ingest_trades(
        day_ticks_df.filter(col("symbol") == busiest_bar.symbol), str(tmp_path)
    )
    unaffected_bars = [
        bar for bar in initial_bars if bar.trade_date != busiest_bar.trade_date
    ]
    assert_same_rows(rerun_df.collect(), [busiest_bar, *unaffected_bars])


def test_approximate_profile_is_within_error_bounds(spark, any_dir):
    profile_by_day = {
        row.tick_day: row
        for row in quality.data_quality_approx(spark, any_dir).collect()
    }
    _, exact_stats = query(
        any_dir,
        """SELECT tick_time::DATE, count(*), count(DISTINCT symbol),
                  list(price ORDER BY price) FILTER (isfinite(price))
           FROM price_ticks WHERE tick_time IS NOT NULL GROUP BY ALL""",
    )
    assert len(profile_by_day) == len(exact_stats)
    for tick_day, n_rows, n_symbols, prices in exact_stats:
        row, n = profile_by_day[tick_day], len(prices)
        assert (row.n_rows, row.n_prices) == (n_rows, n)
        estimates = (row.n_distinct_prices, row.n_symbols)
        assert estimates == pytest.approx((len(set(prices)), n_symbols), rel=0.04)
        for name, quantile in quality.PRICE_QUANTILES.items():
            min_rank = math.floor((quantile - 0.001) * n)
            max_rank = math.ceil((quantile + 0.001) * n)
            assert (
                prices[max(min_rank, 1) - 1]
                <= row[name]
                <= prices[min(max_rank, n - 1)]
            )


def test_day_without_prices_or_symbols_has_no_estimates(spark, tmp_path):
    tick = {
        "tick_id": 1,
        "tick_time": timestamp_at(5),
        "price": NAN,
        "received_at": timestamp_at(6),
    }
    profile_df = quality.data_quality_approx(
        spark, write_tables(tmp_path, price_ticks=[tick])
    )
    assert_same_rows(profile_df.collect(), [(day(0), 1, 0, 0, 0, None, None, None)])


def test_mean_imputation(spark):
    rows = price_rows({"A": [1.0, NAN, 2.0, 9.0], "B": [None]})
    prices_df = spark.createDataFrame(arrow_table("daily_prices", rows))
    imputed = (
        impute(prices_df, DAILY_OPENS, ["open_price"], "mean")
        .orderBy("row_id")
        .collect()
    )
    assert [row.open_price for row in imputed] == [1, 4, 2, 9, None]
    assert [row.n_imputed for row in imputed] == [0, 1, 0, 0, 0]
