"""SparkSession setup and job execution helpers."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Lock
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# These can only be set before a session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# These apply unless the cluster or the caller overrides them.
TUNING_DEFAULTS = {
    # Series rows compress well and are CPU-heavy per byte, so use all cores even on small shuffles.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Series already sorted by a window can be collected into arrays without hash aggregation.
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}

# In local mode, listing partitions on the driver is faster than launching a listing job.
LOCAL_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4096"}

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per-session stack of values to restore. Contexts in different threads may exit in any order.
_previous_cleanup_settings: dict[SparkSession, list[str]] = {}
_cleanup_lock = Lock()


def build_session(
    app_name: str = "openbell",
    local_cores: int | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings, which do not affect results.

    Runs in local mode if `local_cores` is set; otherwise uses the master from spark-submit.
    """
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    if local_cores:
        builder = builder.master(f"local[{local_cores}]").config(map=LOCAL_SETTINGS)
        builder = builder.config("spark.sql.shuffle.partitions", local_cores)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    for key, value in TUNING_DEFAULTS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def task_count(spark: SparkSession, tasks_per_core: int = 1) -> int:
    """Return a stage's target task count, with the shuffle partition count as the minimum."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        tasks_per_core * spark.sparkContext.defaultParallelism, shuffle_partitions
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame until the context exits. Lost partitions are recomputed from lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def early_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Within this context, delete each query's shuffle files as soon as the query finishes."""
    with _cleanup_lock:
        _previous_cleanup_settings.setdefault(spark, []).append(
            spark.conf.get(_SHUFFLE_CLEANUP)
        )
        spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        with _cleanup_lock:
            spark.conf.set(_SHUFFLE_CLEANUP, _previous_cleanup_settings[spark].pop())


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Collect a summary into a driver-local DataFrame. Its size must not grow with the data."""
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Any failure is raised after all have finished."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
