"""Base classes for streaming jobs.

Rows may be duplicated or arrive arbitrarily late, and must still be counted exactly once. A
watermark would drop late rows, and without one Spark's state would grow unbounded. The jobs
therefore store state in journals, and each micro-batch reads only the date partitions it affects.
Every write overwrites whole partitions from journaled input, so replaying a failed micro-batch
repairs any partial output.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from openbell.session import cached, run_concurrently
from openbell.sources.partitioned import DailyTable, empty_dataframe
from openbell.streaming.journal import Journal


def trigger(every: str | None) -> dict:
    """Return trigger options: processingTime for an interval like '1 minute', else availableNow."""
    return {"processingTime": every} if every else {"availableNow": True}


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables in `folder` and resumes from there."""

    def __init__(self, source: DataFrame, folder: str):
        self.source = source
        self.folder = folder
        self.spark = source.sparkSession
        self.journals: list[Journal] = []

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Compact the journals if needed, then process one micro-batch."""
        run_concurrently(
            self.spark, *(partial(j.compact, batch_id) for j in self.journals)
        )
        self.take_in(batch_df, batch_id)

    @abstractmethod
    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Implementations must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the job in the background; see `trigger`."""
        writer = self.source.writeStream.foreachBatch(self.process).trigger(
            **trigger(every)
        )
        return writer.option("checkpointLocation", f"{self.folder}/checkpoint").start()

    def catch_up(self) -> DataFrame:
        """Process all available input, stop, and return the result."""
        self.start().awaitTermination()
        return self.result()

    def _journal(
        self, name: str, df: DataFrame, time: str, merge: Callable | None = None
    ) -> Journal:
        self.journals.append(
            Journal(self.spark, f"{self.folder}/{name}", df.schema, time, merge)
        )
        return self.journals[-1]

    def _table(self, df: DataFrame, time: str) -> DailyTable:
        return DailyTable(self.spark, f"{self.folder}/table", df.schema, time)


class IncrementalSummary(StreamJob):
    """Incrementally maintains an aggregate over deduplicated rows.

    Each micro-batch is reduced to partial aggregates, and the affected days are recomputed from
    the partial aggregates of all micro-batches. No input row is aggregated twice.

    Attributes:
        id_column: Deduplication key.
        row_time: Input time column used to partition the journal of seen IDs.
        result_time: Output time column used to partition the partial and final aggregates.
    """

    id_column: str
    row_time: str
    result_time: str

    def __init__(self, source: DataFrame, folder: str):
        super().__init__(source, folder)
        empty_df = empty_dataframe(self.spark, source.schema)
        partials_df = self.summarise(empty_df, empty_df)
        ids_df = empty_df.select(self.id_column, self.row_time)
        self.seen = self._journal("seen", ids_df, self.row_time)
        self.parts = self._journal("parts", partials_df, self.result_time, self.merge)
        self.table = self._table(self.finish(self.merge(partials_df)), self.result_time)

    @abstractmethod
    def summarise(self, new_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Compute partial aggregates from the new, deduplicated rows and the raw micro-batch."""

    @abstractmethod
    def merge(self, partials_df: DataFrame) -> DataFrame:
        """Merge the partial aggregates of multiple micro-batches, preserving their schema."""

    def finish(self, merged_df: DataFrame) -> DataFrame:
        """Finalize the merged aggregates of whole days. Returns them unchanged by default."""
        return merged_df

    def set_aside(self, new_df: DataFrame, batch_id: int) -> None:
        """Quarantine new rows that are excluded from the aggregate. No-op by default."""

    def take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(self.seen.unseen(batch_df, self.id_column, batch_id)) as new_df:
            days = self.parts.record(self.summarise(new_df, batch_df), batch_id)
            run_concurrently(
                self.spark,
                lambda: self.table.replace(
                    self.finish(self.merge(self.parts.read(days)))
                ),
                lambda: self.seen.record(new_df, batch_id),
                lambda: self.set_aside(new_df, batch_id),
            )

    def result(self) -> DataFrame:
        return self.table.read()
