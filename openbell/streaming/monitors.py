"""Continuous monitoring of requests, the trade feed and model errors."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, to_date

from openbell.functions.dates import hour_start, is_late
from openbell.functions.numeric import finite_or_null
from openbell.operators.alerts import with_alert_count
from openbell.operators.drift import bins
from openbell.operators.performance import (
    REQUEST_COLUMNS,
    compute_live_error,
    merge_moments,
    compute_prediction_moments,
)
from openbell.operators.preparation import current_rows
from openbell.session import cached, run_concurrently
from openbell.sources.partitioned import empty_dataframe
from openbell.sources.schemas import DAILY_OPENS
from openbell.streaming.base import IncrementalSummary, StreamJob


class VenueHistogram(IncrementalSummary):
    """Counts requests per day, model and venue, routing those logged over a day late to `late`."""

    id_column = "request_id"
    row_time = "logged_at"
    result_time = "request_day"

    def __init__(self, inference_log: DataFrame, folder: str):
        columns = ["request_id", "request_time", "logged_at", "model_name", "venue"]
        super().__init__(inference_log.select(*columns), folder)
        self.late = self._journal("late", self.source, self.row_time)

    def summarise(self, new_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        on_time_df = new_df.filter(~is_late("request_time", "logged_at"))
        day = to_date("request_time").alias("request_day")
        return on_time_df.groupBy(day, "model_name", "venue").agg(count("*").alias("n"))

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return partials_df.groupBy("request_day", "model_name", "venue").agg(
            F.sum("n").alias("n")
        )

    def finish(self, merged_df: DataFrame) -> DataFrame:
        total_requests = F.sum("n").over(
            Window.partitionBy("request_day", "model_name")
        )
        return merged_df.withColumn("share", col("n") / total_requests)

    def set_aside(self, new_df: DataFrame, batch_id: int) -> None:
        self.late.record(new_df.filter(is_late("request_time", "logged_at")), batch_id)


class DriftAlerts(IncrementalSummary):
    """Computes daily PSI per feature against a fixed training baseline and applies alert rules."""

    id_column = "request_id"
    row_time = "logged_at"
    result_time = "request_day"

    def __init__(
        self,
        inference_log: DataFrame,
        baseline_df: DataFrame,
        rules_df: DataFrame,
        folder: str,
    ):
        """`baseline_df` must not change across restarts, because stored counts use its bins."""
        self.baseline, self.rules = baseline_df, rules_df
        self.features = bins.get_baseline_features(baseline_df)
        columns = ["request_id", "request_time", "logged_at", *self.features]
        super().__init__(inference_log.select(*columns), folder)

    def summarise(self, new_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        day = to_date("request_time").alias("request_day")
        return bins.compute_histograms(new_df, self.baseline, day)

    def merge(self, partials_df: DataFrame) -> DataFrame:
        return bins.merge_histograms(partials_df, "request_day")

    def finish(self, merged_df: DataFrame) -> DataFrame:
        daily_df = merged_df.filter(col("n") > 0)
        psi_df = bins.with_drift(daily_df, self.baseline).select(
            "feature", "request_day", "n", "psi"
        )
        return with_alert_count(psi_df, self.rules, self.features, {"psi": col("psi")})


class FeedQuality(IncrementalSummary):
    """Tracks duplicate, incomplete and late trades per arrival hour."""

    id_column = "tick_id"
    row_time = "received_at"
    result_time = "hour_start"

    def __init__(self, ticks_df: DataFrame, folder: str):
        checks = {
            "n_no_key": isnull("symbol") | isnull("tick_time"),
            "n_no_price": finite_or_null("price").isNull(),
            "n_not_positive": finite_or_null("price") <= 0,
            "n_late": is_late("tick_time", "received_at"),
        }
        self.faults = list(checks)
        flagged_df = ticks_df.withColumns(checks).select(
            "tick_id", "received_at", *checks
        )
        super().__init__(flagged_df, folder)

    def summarise(self, new_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        received_df = batch_df.select("received_at", lit(True).alias("n_rows"))
        combined_df = received_df.unionByName(
            new_df.withColumn("n_ticks", lit(True)), True
        )
        counts = (
            count_if(name).alias(name) for name in ("n_rows", "n_ticks", *self.faults)
        )
        return combined_df.groupBy(hour_start("received_at").alias("hour_start")).agg(
            *counts
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_ticks", *self.faults))
        return partials_df.groupBy("hour_start").agg(*sums)


class ModelPerformance(StreamJob):
    """Tracks error per model version and target date, updated as actual prices arrive or change.

    A stream-stream join cannot retract a match when a price is corrected. Instead, both streams
    are unioned into one query that journals them and recomputes the days affected by either.
    """

    def __init__(self, inference_log: DataFrame, prices_df: DataFrame, folder: str):
        requests_df = inference_log.select("request_id", *REQUEST_COLUMNS).dropna(
            subset="target_date"
        )
        actuals_df = prices_df.select(*DAILY_OPENS.place, "row_id", "open_price")
        super().__init__(
            requests_df.unionByName(actuals_df, allowMissingColumns=True), folder
        )
        self._request_columns = requests_df.columns
        self._price_columns = actuals_df.columns

        empty_df = empty_dataframe(self.spark, self.source.schema)
        ids_df = requests_df.select("request_id", "target_date")
        moments_df = compute_prediction_moments(empty_df)
        self.seen = self._journal("seen", ids_df, "target_date")
        self.moments = self._journal(
            "moments", moments_df, "target_date", merge_moments
        )
        get_latest_prices = partial(current_rows, spec=DAILY_OPENS)
        self.prices = self._journal(
            "prices", actuals_df, "trade_date", get_latest_prices
        )
        self.table = self._table(
            compute_live_error(moments_df, empty_df, "target_date"), "target_date"
        )

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        def ingest_requests() -> set:
            requests_df = batch_df.filter(isnotnull("request_id")).select(
                *self._request_columns
            )
            with cached(
                self.seen.unseen(requests_df, "request_id", batch_id)
            ) as new_df:
                target_days = self.moments.record(
                    compute_prediction_moments(new_df), batch_id
                )
                self.seen.record(new_df, batch_id)
            return target_days

        def ingest_prices() -> set:
            prices_df = batch_df.filter(isnotnull("row_id")).select(
                *self._price_columns
            )
            return self.prices.record(current_rows(prices_df, DAILY_OPENS), batch_id)

        target_days, price_days = run_concurrently(
            self.spark, ingest_requests, ingest_prices
        )
        days = target_days | (price_days & self.moments.days())
        actuals_df = current_rows(self.prices.read(days), DAILY_OPENS)
        self.table.replace(
            compute_live_error(self.moments.read(days), actuals_df, "target_date")
        )

    def result(self) -> DataFrame:
        return self.table.read()
