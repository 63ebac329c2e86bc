"""Folder and artifact utilities for any file system accessible to the cluster."""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark import SparkFiles
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from openbell.session import early_shuffle_cleanup

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_STAGING_MARKER = ".draft"


def unique_name(prefix: str) -> str:
    """Append a random suffix that is valid in folder names and SQL identifiers."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def time_stamp() -> str:
    """Return the current UTC time as a string that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}"


def resolve_output_folder(spark: SparkSession, out_dir: str | None, prefix: str) -> str:
    """Return `out_dir` if given, otherwise a unique path under the cluster's shared folder."""
    return str(out_dir) if out_dir else f"{_shared_folder(spark)}/{unique_name(prefix)}"


def new_load_folder(folder: str) -> str:
    """Return a timestamped path for the reports and data copies of one run of a recurring job."""
    return f"{folder}/loads/{time_stamp()}"


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    # In local mode all tasks can access the driver's temp folder. Spark deletes it on shutdown.
    return SparkFiles.getRootDirectory()


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop FileSystem and Path via the JVM, as PySpark has no wrapper for them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


class ManagedFolder:
    """A folder with a unique, random name. These are the only folders this library deletes."""

    def __init__(self, spark: SparkSession, prefix: str):
        self.path = unique_name(prefix)
        self._file_system, self._location = _get_fs_and_path(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_artifact(
    df: DataFrame, path: str, compression: str | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to a new Parquet folder and read it back, truncating its lineage."""
    df.write.options(**options).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def report_rows(df: DataFrame, path: str, description: str) -> DataFrame:
    """Write rows that need review, log the row count, and return them read back from `path`."""
    df, observation = observe_row_count(df)
    written_df = write_artifact(df, path)
    log.info("%d %s; see %s", observation.get["rows"], description, path)
    return written_df


def report_counts(
    spark: SparkSession, path: str, label: str, counts: Mapping[str, int]
) -> None:
    """Log the counts and write them to a JSON file."""
    text = json.dumps(counts, sort_keys=True)
    log.info("%s: %s", label, text)
    write_text_file(spark, path, text)


def materialize(df: DataFrame, **options: str) -> DataFrame:
    """Materialize a DataFrame in the shared folder. Its files are deleted on application exit."""
    folder = ManagedFolder(
        df.sparkSession, f"{_shared_folder(df.sparkSession)}/materialized"
    )
    try:
        return write_artifact(df, folder.path, **options)
    finally:
        folder.remove_at_exit()


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function like `materialize` whose tables are deleted when the context exits.

    Each step's shuffle files are deleted as soon as it finishes, so peak shuffle disk usage is
    that of the largest step. The final result must be materialized or collected before exiting.
    """
    folder = ManagedFolder(spark, f"{_shared_folder(spark)}/scratch")

    def materialize_step(df: DataFrame, **options: str) -> DataFrame:
        return write_artifact(df, f"{folder.path}/{unique_name('step')}", **options)

    try:
        with early_shuffle_cleanup(spark):
            yield materialize_step
    finally:
        folder.remove()


def write_once(
    spark: SparkSession, path: str, write_fn: Callable[[str], object]
) -> str:
    """Populate a folder with `write_fn` unless it already exists, and return its path.

    Output is staged and renamed on completion, so `path` never contains a partial write.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        staging = ManagedFolder(spark, path + _STAGING_MARKER)
        try:
            write_fn(staging.path)
            if not fs.rename(_get_fs_and_path(spark, staging.path)[1], hadoop_path):
                raise OSError(f"could not rename {staging.path} to {path}")
        finally:
            staging.remove()
    return path


def list_committed_folders(spark: SparkSession, parent: str) -> list[str]:
    """Return the paths committed by `write_once` under `parent`, sorted by name."""
    return [
        f"{parent}/{name}"
        for name in list_names(spark, parent)
        if _STAGING_MARKER not in name
    ]


def observe_row_count(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach an Observation that reports the row count as 'rows' after the next action."""
    observation = Observation()
    return df.observe(observation, count("*").alias("rows")), observation
