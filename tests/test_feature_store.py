import pytest
from pyspark.sql.functions import assert_true, col, isnull

from openbell.jobs.feature_store import BatchFeatureStore, IncrementalFeatureStore
from openbell.plans import sql
from openbell.sources.readers import read_table
from tests.helpers import arrow_table, assert_same_rows, day, price_rows, query


def prices(spark, rows):
    return spark.createDataFrame(arrow_table("daily_prices", rows))


def test_rebuild_overwrites_only_matching_build_id(spark, tmp_path):
    store = BatchFeatureStore(spark, str(tmp_path))
    for build_id in ("1", "01"):
        store.build(prices(spark, price_rows({"A": range(70), "B": [5, 7]})), build_id)
    store.build(prices(spark, price_rows({"A": [2, 4, 3]})), "1")

    assert sorted(row.scaled for row in store.features("1").collect()) == [0, 0.5, 1]
    assert_same_rows(store.ranges("1").collect(), [("A", 2.0, 4.0)])
    assert_same_rows(store.ranges("01").collect(), [("A", 0.0, 69.0), ("B", 5.0, 7.0)])
    assert {
        row.open_price for row in store.features("01", day(8), day(9)).collect()
    } == {8, 9}


def test_failed_rebuild_preserves_data_and_empty_rebuild_clears_it(spark, tmp_path):
    store = BatchFeatureStore(spark, str(tmp_path))
    valid_df = prices(spark, price_rows({"A": [2, 4, 3]}))
    store.build(valid_df, "a/b c")
    with pytest.raises(Exception, match="made-up"):
        store.build(
            valid_df.filter(isnull(assert_true(col("row_id") < 2, "made-up"))), "a/b c"
        )
    assert store.features("a/b c").count() == 3
    store.build(prices(spark, price_rows({"A": [None] * 3})), "a/b c")
    assert store.features("a/b c").collect() == store.ranges("a/b c").collect() == []


def test_correction_rewrites_only_affected_dates(spark, tmp_path):
    rows = price_rows({"A": range(150), "B": range(150)})
    store = IncrementalFeatureStore(spark, str(tmp_path))
    store.build(prices(spark, rows))
    correction_df = prices(spark, [rows[55] | {"row_id": 999, "open_price": 0.0}])

    assert store.merge(correction_df) == set(map(day, range(55, 67)))
    files = sorted(tmp_path.rglob("*.parquet"))
    assert store.merge(correction_df) == store.merge(prices(spark, rows)) == set()
    assert sorted(tmp_path.rglob("*.parquet")) == files
    changed_df = (
        store.read().filter("status <> 'kept'").select("symbol", "trade_date", "status")
    )
    assert_same_rows(changed_df.collect(), [("A", day(55), "restated")])
    with pytest.raises(FileExistsError):
        store.build(correction_df)


def test_out_of_order_incremental_merges_match_full_build(spark, messy_dir, tmp_path):
    raw_df = read_table(spark, messy_dir, "daily_prices")
    store = IncrementalFeatureStore(spark, str(tmp_path))
    for batch_id in (2, 0, 1):
        store.merge(raw_df.filter(col("row_id") % 3 == batch_id))
    _, expected = query(messy_dir, sql.build_statement("refresh_feature_store"))
    assert_same_rows(
        store.read().drop("status").collect(), (row[:-1] for row in expected)
    )
