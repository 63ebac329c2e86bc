"""Streaming jobs that update the daily price table from the trade feed and from daily loads."""

from pyspark.sql import DataFrame

from openbell.operators.bars import (
    TICK_COLUMNS,
    finalize_bars,
    merge_bars,
    build_partial_bars,
)
from openbell.operators.preparation import has_keys_and_time
from openbell.session import run_concurrently
from openbell.sources.schemas import DAILY_OPENS
from openbell.streaming.base import IncrementalSummary, StreamJob


class DailyBars(IncrementalSummary):
    """Maintains daily OHLCV bars per symbol, updating them when late trades arrive."""

    id_column = "tick_id"
    row_time = "tick_time"
    result_time = "trade_date"

    def __init__(self, ticks_df: DataFrame, folder: str):
        valid_df = ticks_df.select(*TICK_COLUMNS).dropna(subset=["symbol", "tick_time"])
        super().__init__(valid_df, folder)

    def summarise(self, new_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        return build_partial_bars(new_df)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return merge_bars(partials_df)

    def finish(self, merged_df: DataFrame) -> DataFrame:
        return finalize_bars(merged_df)


class PriceUpsert(StreamJob):
    """Keeps the row with the highest `row_id` for each symbol and date.

    Rows missing either key go to `rejected`. Each micro-batch is upserted into the affected date
    partitions; superseded versions are not retained.
    """

    def __init__(self, prices_df: DataFrame, folder: str):
        super().__init__(prices_df, folder)
        self.rejected = self._journal("rejected", prices_df, "loaded_at")
        self.table = self._table(prices_df, "trade_date")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        def upsert() -> None:
            valid_df = batch_df.filter(has_keys_and_time(DAILY_OPENS))
            self.table.upsert(valid_df, DAILY_OPENS.place, precedence=["row_id"])

        def write_rejected() -> None:
            invalid_df = batch_df.filter(~has_keys_and_time(DAILY_OPENS))
            self.rejected.record(
                self.rejected.unseen(invalid_df, "row_id", batch_id), batch_id
            )

        run_concurrently(self.spark, upsert, write_rejected)

    def result(self) -> DataFrame:
        return self.table.read()
