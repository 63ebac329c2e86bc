"""Date-partitioned Parquet tables with partition-level overwrites and upserts."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    lit,
    raise_error,
    struct,
    to_date,
)
from pyspark.sql.types import DateType, StructType

from openbell.session import cached
from openbell.sources.files import (
    ManagedFolder,
    exists,
    list_committed_folders,
    list_names,
    time_stamp,
    write_text_file,
    write_once,
)

# Include this column in an upsert's `precedence` to prefer incoming rows over existing ones.
INCOMING = "_incoming"

_TAKEN_OVER = "_TAKEN_OVER"


def day_column(schema: StructType, time: str) -> str:
    """Return the partition column name: `time` for a date column, otherwise `<time>_day`."""
    return time if schema[time].dataType == DateType() else f"{time}_day"


class DailyTable:
    """A single-writer, date-partitioned table that accesses only the partitions it needs."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, time: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.time = time
        self.partition = day_column(schema, time)
        self._staging = f"{path}/_staged"

    def days(self) -> set[date]:
        """Return the dates of the existing partitions."""
        partitions = [
            name.split("=") for name in list_names(self.spark, self.path) if "=" in name
        ]
        if any(column != self.partition for column, _ in partitions):
            raise ValueError(f"{self.path} is not partitioned by {self.partition}")
        return {date.fromisoformat(day) for _, day in partitions}

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Read the given days (all by default) without listing files in other partitions."""
        dates = self.days() if days is None else self.days() & set(days)
        if not dates:
            return empty_dataframe(self.spark, self.schema)
        return (
            self._reader()
            .parquet(*map(self._folder, sorted(dates)))
            .select(*self.schema.names)
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, leaving all others unchanged.

        A failed write must be retried, so `df` must not be derived from this table.
        """
        overwrite_partitions(self._by_day(df), self.path, self.partition)

    def upsert(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        precedence: Sequence[str] = (INCOMING,),
    ) -> set[date]:
        """Upsert rows by key, rewriting only the affected partitions, and return their dates.

        For each key, keep the entire row that ranks highest by `precedence`; nulls rank lowest.
        The keys must determine the partition. A crash at any point loses no existing rows.
        """
        self.finish_interrupted()
        source_df = updates_df.select(*self.schema.names).withColumn(
            INCOMING, lit(True)
        )
        if not self.days():
            self.replace(get_max_row_per_key(source_df, keys, precedence))
            return self.days()
        with cached(source_df):
            affected_days = set(
                source_df.agg(collect_set(to_date(self.time))).first()[0]
            )
            if affected_days:
                target_df = self.read(affected_days).withColumn(INCOMING, lit(False))
                self._rewrite(
                    get_max_row_per_key(
                        target_df.unionByName(source_df), keys, precedence
                    )
                )
        return affected_days

    def finish_interrupted(self) -> None:
        """Complete any rewrite that was staged but not fully applied."""
        for staged_path in list_committed_folders(self.spark, self._staging):
            if not exists(self.spark, f"{staged_path}/{_TAKEN_OVER}"):
                self._take_over(staged_path)

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions via a staging folder, because `df` reads from those partitions."""
        staging = ManagedFolder(self.spark, f"{self._staging}/{time_stamp()}")
        write_once(
            self.spark, staging.path, df.select(*self.schema.names).write.parquet
        )
        self._take_over(staging.path)
        staging.remove()

    def _take_over(self, staged_path: str) -> None:
        self.replace(self.spark.read.schema(self.schema).parquet(staged_path))
        write_text_file(self.spark, f"{staged_path}/{_TAKEN_OVER}", "")

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.partition}={day}"

    def _reader(self) -> DataFrameReader:
        return self.spark.read.schema(self.schema).option("basePath", self.path)

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Add the partition column and rebalance: small days get one file, large days are split."""
        null_time_error = raise_error(f"rows of {self.path} need a {self.time}")
        day = coalesce(to_date(self.time), null_time_error)
        dated_df = df.select(*self.schema.names).withColumn(self.partition, day)
        return dated_df.hint("rebalance", self.partition)


def get_max_row_per_key(
    df: DataFrame, keys: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the maximum row per key by `precedence`, breaking ties on the remaining columns."""
    other_columns = [name for name in df.columns if name not in (*keys, *precedence)]
    max_df = df.groupBy(*keys).agg(
        F.max(struct(*precedence, *other_columns)).alias("winner")
    )
    return max_df.select(*keys, "winner.*").select(*df.columns)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in `df`. Nothing changes unless all tasks succeed."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    null_columns = (
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)
