import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import array, lit

from openbell.sources import partitioned
from openbell.sources.files import (
    resolve_output_folder,
    scratch,
    write_artifact,
    write_once,
)
from openbell.sources.partitioned import DailyTable
from openbell.sources.readers import read_source, read_table
from openbell.sources.schemas import (
    DATE,
    DOUBLE,
    MODEL_REGISTRY,
    TEXT,
    TIMESTAMP,
    conform_to_schema,
    enforce_required,
    build_schema,
)
from tests.helpers import assert_same_rows, day

SCHEMA = build_schema(dict(name=TEXT, day=DATE), dict(value=DOUBLE))
OLD = [("a", day(0), 1.0), ("a", day(0), 1.0), ("b", day(40), None)]
NEW_ROWS = [("a", day(0), 2.0), ("c", day(70), 3.0)]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(
        rows, "name string, day date, value double"
    )


def test_conform_to_schema_casts_narrower_types_and_zoned_timestamps(spark):
    df = spark.sql(
        "SELECT 1 AS value, TIMESTAMP '2024-03-10 02:30:00.5Z' AS time, 0 AS surplus"
    )
    conformed_df = conform_to_schema(
        df, build_schema(dict(time=TIMESTAMP), dict(value=DOUBLE)), "example"
    )
    assert_same_rows(
        conformed_df.collect(), [(datetime(2024, 3, 10, 2, 30, 0, 500_000), 1.0)]
    )


def test_required_arrays_reject_null_elements(spark, messy_dir):
    registry_df = read_table(spark, messy_dir, "model_registry")
    invalid_df = registry_df.withColumn("metric_values", array(lit("1"), lit(None)))
    with pytest.raises(Exception, match="metric_values is required"):
        enforce_required(invalid_df, MODEL_REGISTRY, "registry").collect()


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path, frame):
    table = DailyTable(spark, str(tmp_path), SCHEMA, "day")
    table.upsert(frame(OLD), ["name", "day"])
    unaffected_files = sorted((tmp_path / f"day={day(40)}").iterdir())
    assert table.upsert(frame(NEW_ROWS), ["name", "day"]) == {day(0), day(70)}
    assert sorted((tmp_path / f"day={day(40)}").iterdir()) == unaffected_files
    assert_same_rows(table.read().collect(), [*NEW_ROWS, OLD[2]])
    assert_same_rows(table.read([day(40), day(999)]).collect(), [OLD[2]])
    assert not list(tmp_path.glob("_staged/*"))

    (tmp_path / "month=2024-01-01").mkdir()
    with pytest.raises(ValueError, match="not partitioned by day"):
        table.read()


def test_upsert_recovers_from_failed_commit_without_data_loss(
    spark, tmp_path, frame, monkeypatch
):
    def delete_partition_then_fail(*_):
        shutil.rmtree(tmp_path / f"day={day(0)}")
        raise OSError(
            "made-up failure between removing a day and moving its successor in"
        )

    table = DailyTable(spark, str(tmp_path), SCHEMA, "day")
    unaffected_row = ("z", day(0), 9.0)
    table.upsert(frame([*OLD, unaffected_row]), ["name", "day"])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        patch.setattr(partitioned, "overwrite_partitions", delete_partition_then_fail)
        table.upsert(frame(NEW_ROWS), ["name", "day"])

    reopened_table = DailyTable(spark, str(tmp_path), SCHEMA, "day")
    latest_row = ("a", day(0), 5.0)
    for updates in ([latest_row], []):
        reopened_table.upsert(frame(updates), ["name", "day"])
    assert_same_rows(
        reopened_table.read().collect(),
        [latest_row, unaffected_row, NEW_ROWS[1], OLD[2]],
    )


def test_write_once_is_atomic_and_idempotent(spark, tmp_path, frame):
    def write_then_fail(folder):
        frame(NEW_ROWS).write.parquet(folder)
        raise OSError("made-up failure")

    path = str(tmp_path / "once")
    with pytest.raises(OSError, match="made-up"):
        write_once(spark, path, write_then_fail)
    assert not list(tmp_path.iterdir())
    for write_fn in (frame(OLD).write.parquet, write_then_fail):
        assert_same_rows(
            spark.read.parquet(write_once(spark, path, write_fn)).collect(), OLD
        )


def test_scratch_tables_are_deleted_on_context_exit(spark, frame):
    with scratch(spark) as materialize:
        file = Path(materialize(frame(OLD)).inputFiles()[0].removeprefix("file:"))
        assert file.exists() and file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file.parents[1].exists()


def test_artifacts_default_to_checkpoint_dir_and_are_never_overwritten(spark, frame):
    folder = resolve_output_folder(spark, None, "example")
    assert folder.startswith(spark.conf.get("spark.checkpoint.dir"))
    assert folder != resolve_output_folder(spark, None, "example")
    write_artifact(frame(OLD), folder, "gzip")
    assert list(Path(folder).glob("*.gz.parquet"))
    with pytest.raises(Exception, match="already exists"):
        write_artifact(frame(NEW_ROWS), folder)
    assert_same_rows(read_source(spark, folder).collect(), OLD)
