"""Batch and streaming table readers."""

import re

from pyspark.sql import DataFrame, SparkSession

from openbell.session import task_count
from openbell.sources.schemas import TABLES, conform_to_schema

_BYTES_PER_TASK = 128 * 2**20


def read_source(spark: SparkSession, source: str, **options: str) -> DataFrame:
    """Read a JDBC URL, a Parquet path or a catalog table, passing the options to Spark's reader."""
    reader = spark.read.options(**options)
    if source.startswith("jdbc:"):
        return reader.format("jdbc").option("url", source).load()
    return reader.parquet(source) if "/" in source else reader.table(source)


def table_path(data_dir: str, table: str) -> str:
    """Return a table's path under `data_dir`. It may be a single file or a folder of files."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the standard tables and validate it against its declared schema."""
    return conform_to_schema(
        spark.read.parquet(table_path(data_dir, table)), TABLES[table], table
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, **options: str
) -> DataFrame:
    """Read one of the standard tables as a file stream, using its declared schema.

    Unless overridden in `options`, a backlog is read in micro-batches of a few tasks per core.
    """
    if "maxFilesPerTrigger" not in options:
        options.setdefault(
            "maxBytesPerTrigger", str(task_count(spark, 4) * _BYTES_PER_TASK)
        )
    # The file source treats a plain path as a folder; a glob pattern also matches a single file.
    escaped_dir = re.sub(r"([\\*?\[\]{}])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(TABLES[table]).options(**options)
    return reader.parquet(table_path(escaped_dir, "{" + table + "}"))
