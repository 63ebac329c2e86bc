"""Streaming inference for scoring requests."""

from pyspark.sql import DataFrame

from openbell.models.serving import REQUEST_COLUMNS, predict_with_linear
from openbell.sources.partitioned import empty_dataframe
from openbell.streaming.base import StreamJob
from openbell.streaming.journal import BATCH_ID


class LinearInference(StreamJob):
    """Appends one prediction per request. The output table also serves as deduplication state."""

    def __init__(self, requests_df: DataFrame, weights: DataFrame, folder: str):
        super().__init__(requests_df.select("request_time", *REQUEST_COLUMNS), folder)
        self.weights = weights
        template_df = predict_with_linear(
            empty_dataframe(self.spark, self.source.schema), weights
        )
        self.answers = self._journal("table", template_df, "request_time")

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.answers.unseen(batch_df, "request_id", batch_id)
        self.answers.record(predict_with_linear(new_df, self.weights), batch_id)

    def result(self) -> DataFrame:
        return self.answers.read().drop(BATCH_ID)
