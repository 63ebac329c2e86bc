"""Streaming job state, stored as Parquet partitioned by day and micro-batch."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, to_date
from pyspark.sql.types import LongType, StructField, StructType

from openbell.sources.files import list_names
from openbell.sources.partitioned import DailyTable, overwrite_partitions

BATCH_ID = "batch_id"
BATCHES_PER_DAY = 8

_BATCH_FOLDER = "batch"


class Journal(DailyTable):
    """An append-only table in which a replayed micro-batch overwrites its own earlier output.

    Each date partition holds its compacted rows plus a subfolder for each later micro-batch.
    During compaction, `merge` reduces rows from multiple micro-batches to a smaller equivalent set.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        journal_schema = StructType([*schema, StructField(BATCH_ID, LongType())])
        super().__init__(spark, path, journal_schema, time)
        self.partition, self._merge = f"{time}_day", merge
        self._grown = self.days()

    def record(self, df: DataFrame, batch_id: int) -> set[date]:
        """Write a micro-batch and return the dates of the affected partitions."""
        batch_df = self._by_day(df.withColumn(BATCH_ID, lit(batch_id).cast("long")))
        observation = Observation()
        observed_df = batch_df.observe(
            observation, collect_set(self.partition).alias("days")
        )
        output_df = observed_df.withColumn(_BATCH_FOLDER, lit(batch_id))
        overwrite_partitions(output_df, self.path, self.partition, _BATCH_FOLDER)
        self._grown.update(observation.get["days"])
        return set(observation.get["days"])

    def compact(self, next_batch_id: int) -> None:
        """Compact date partitions that have at least BATCHES_PER_DAY micro-batches.

        Call before processing `next_batch_id`; earlier batches will never be replayed. Rows left
        in those partitions by a failed attempt at `next_batch_id` are dropped.
        """
        self.finish_interrupted()
        days_to_compact = [
            day for day in self._grown if self._n_batches(day) >= BATCHES_PER_DAY
        ]
        if days_to_compact:
            df = (
                self.read(days_to_compact)
                .filter(col(BATCH_ID) < next_batch_id)
                .drop(BATCH_ID)
            )
            merged_df = self._merge(df) if self._merge else df
            self._rewrite(
                merged_df.withColumn(BATCH_ID, lit(next_batch_id - 1).cast("long"))
            )
        self._grown.clear()

    def unseen(self, df: DataFrame, id_column: str, batch_id: int) -> DataFrame:
        """Deduplicate `df` and drop rows whose ID was recorded by an earlier micro-batch.

        Duplicates are identical in every column, so the lookup scans only the date partitions
        present in `df`, and within them only the files whose ID range overlaps that of `df`.
        """
        distinct_df = df.distinct()
        if not self.days():
            return distinct_df
        days, min_id, max_id = df.agg(
            collect_set(to_date(self.time)), F.min(id_column), F.max(id_column)
        ).first()
        seen_df = self.read(days).filter(
            (col(BATCH_ID) < batch_id) & col(id_column).between(min_id, max_id)
        )
        return distinct_df.join(seen_df.select(id_column), id_column, "left_anti")

    def _n_batches(self, day: date) -> int:
        return sum("=" in name for name in list_names(self.spark, self._folder(day)))

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
