"""Daily window counts that become final after an allowed lateness period.

Spark's watermark would determine lateness per micro-batch and silently drop late rows. Here
lateness depends on each row's `logged_at`, so results are independent of file and batch
boundaries, and every request is either counted or quarantined.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, make_dt_interval, to_date

from openbell.functions.dates import LATE_AFTER_HOURS
from openbell.streaming.base import IncrementalSummary

_GROUP_KEYS = ("request_day", "model_name", "venue")


class DailyWindowCounts(IncrementalSummary):
    """Counts on-time (`n`) and late (`n_late`) requests per day, model and venue.

    A window's cutoff is `hours` after the end of its day. It is marked `closed` once any request
    is logged at or after that time. Requests that miss their cutoff are stored in `late`.
    """

    id_column = "request_id"
    row_time = "logged_at"
    result_time = "request_day"

    def __init__(
        self, inference_log: DataFrame, folder: str, hours: int = LATE_AFTER_HOURS
    ):
        self.hours = hours
        dated_df = inference_log.withColumn("request_day", to_date("request_time"))
        super().__init__(
            dated_df.select("request_id", "logged_at", *_GROUP_KEYS), folder
        )
        self.late = self._journal("late", self.source, self.row_time)

    def summarise(self, new_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        is_late = self._closed_at(col("logged_at"))
        return new_df.groupBy(*_GROUP_KEYS).agg(
            count_if(~is_late).alias("n"),
            count_if(is_late).alias("n_late"),
            F.max("logged_at").alias("logged_at"),
        )

    def merge(self, partials_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n", "n_late"))
        return partials_df.groupBy(*_GROUP_KEYS).agg(
            *sums, F.max("logged_at").alias("logged_at")
        )

    def set_aside(self, new_df: DataFrame, batch_id: int) -> None:
        self.late.record(new_df.filter(self._closed_at(col("logged_at"))), batch_id)

    def result(self) -> DataFrame:
        counts_df = self.table.read()
        is_closed = self._closed_at(counts_df.agg(F.max("logged_at")).scalar())
        return counts_df.select(*_GROUP_KEYS, "n", "n_late", is_closed.alias("closed"))

    def _closed_at(self, timestamp: Column) -> Column:
        cutoff_offset = make_dt_interval(days=lit(1), hours=lit(self.hours))
        return timestamp >= col("request_day").cast("timestamp_ntz") + cutoff_offset
