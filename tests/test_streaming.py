"""Test that streaming results are unaffected by arrival order, batching, restarts and crashes."""

from functools import partial
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from openbell.operators.bars import finalize_bars, build_partial_bars
from openbell.plans import streams
from openbell.session import run_concurrently
from openbell.sources.partitioned import DailyTable
from openbell.sources.readers import read_table, stream_table
from openbell.streaming.journal import BATCHES_PER_DAY, Journal
from openbell.streaming.monitors import VenueHistogram
from openbell.streaming.prices import DailyBars, PriceUpsert
from openbell.streaming.windows import DailyWindowCounts
from tests.helpers import (
    arrow_table,
    assert_matches_sql,
    assert_same_rows,
    day,
    timestamp_at,
    price_rows,
    query,
)
from tests.messy import make_messy_tables

N_BATCHES = 3
STREAMED_TABLES = {
    "stream_window_histogram": ["inference_log"],
    "stream_closed_windows": ["inference_log"],
    "stream_drift_alerts": ["inference_log"],
    "stream_data_quality": ["price_ticks"],
    "stream_model_performance": ["inference_log", "daily_prices"],
    "stream_inference": ["scoring_requests"],
    "stream_daily_prices": ["price_ticks"],
    "stream_price_upsert": ["daily_prices"],
}


class Feed:
    """A test data folder whose streamed tables arrive in batches, with duplicates across batches."""

    def __init__(self, folder, streamed_tables):
        self.folder = folder
        self.tables = make_messy_tables()
        folder.mkdir()
        for table_name, rows in self.tables.items():
            if table_name in streamed_tables:
                (folder / f"{table_name}.parquet").mkdir()
            else:
                pq.write_table(
                    arrow_table(table_name, rows), folder / f"{table_name}.parquet"
                )

    def deliver(self, table_name, batch_index):
        batch = arrow_table(table_name, self.tables[table_name][batch_index::N_BATCHES])
        pq.write_table(
            batch, self.folder / f"{table_name}.parquet" / f"{batch_index}.parquet"
        )


def run_for_all_jobs(spark, scenario):
    """Run a scenario for all jobs concurrently, adding the job name to any exception."""

    def run(job_name):
        try:
            scenario(job_name)
        except BaseException as exc:
            exc.add_note(f"in {job_name}")
            raise

    run_concurrently(spark, *(partial(run, job_name) for job_name in STREAMED_TABLES))


def test_jobs_resume_after_stops_and_crashes(spark, tmp_path, monkeypatch):
    original_record = Journal.record
    failing_jobs = set()

    def record_then_fail(journal, df, batch_id):
        periods = original_record(journal, df, batch_id)
        if Path(journal.path).parent.name in failing_jobs:
            raise OSError("made-up failure between two writes")
        return periods

    def scenario(job_name):
        feed = Feed(tmp_path / f"data_for_{job_name}", STREAMED_TABLES[job_name])
        run_job = partial(
            getattr(streams, job_name),
            spark,
            str(feed.folder),
            str(tmp_path / job_name),
        )
        for batch_index, table_name in product(
            range(N_BATCHES), STREAMED_TABLES[job_name]
        ):
            feed.deliver(table_name, batch_index)
            if batch_index < N_BATCHES - 1:
                failing_jobs.add(job_name)
                with pytest.raises(StreamingQueryException, match="made-up failure"):
                    run_job()
                failing_jobs.remove(job_name)
            run_job()
        assert_matches_sql(run_job(), job_name, str(feed.folder))

    monkeypatch.setattr(Journal, "record", record_then_fail)
    monkeypatch.setattr("openbell.streaming.journal.BATCHES_PER_DAY", 3)
    run_for_all_jobs(spark, scenario)


def test_batch_replay_is_idempotent(spark, tmp_path, monkeypatch):
    replayed_batch_ids = []

    def start_with_replays(job):
        def process_twice(batch_df, batch_id):
            replayed_batch_ids.append(batch_id)
            job.process(batch_df, batch_id)
            job.process(batch_df, batch_id)

        writer = job.source.writeStream.foreachBatch(process_twice).trigger(
            availableNow=True
        )
        return writer.option("checkpointLocation", f"{job.folder}/checkpoint").start()

    def scenario(job_name):
        feed = Feed(tmp_path / job_name, STREAMED_TABLES[job_name])
        for batch_index, table_name in product(
            reversed(range(N_BATCHES)), STREAMED_TABLES[job_name]
        ):
            feed.deliver(table_name, batch_index)
        assert_matches_sql(
            getattr(streams, job_name)(spark, str(feed.folder)),
            job_name,
            str(feed.folder),
        )

    monkeypatch.setattr("openbell.streaming.base.StreamJob.start", start_with_replays)
    monkeypatch.setattr(
        streams, "stream_table", partial(stream_table, maxFilesPerTrigger="2")
    )
    run_for_all_jobs(spark, scenario)
    assert (
        replayed_batch_ids.count(0)
        == replayed_batch_ids.count(1)
        == len(STREAMED_TABLES)
    )


def test_running_job_updates_daily_bars_with_late_trades(spark, tmp_path):
    feed = Feed(tmp_path / "data", ["price_ticks"])
    job = DailyBars(
        stream_table(spark, str(feed.folder), "price_ticks"), str(tmp_path / "job")
    )
    streaming_query = job.start(every="100 milliseconds")
    try:
        for batch_index in range(2):
            feed.deliver("price_ticks", batch_index)
            streaming_query.processAllAvailable()
            assert_matches_sql(job.result(), "build_daily_prices", str(feed.folder))
    finally:
        streaming_query.stop()


def test_requests_are_counted_or_quarantined_and_closed_window_counts_are_final(
    spark, tmp_path
):
    def process_requests(*hour_pairs):
        rows = [
            dict(
                request_id=hash(pair),
                request_time=timestamp_at(3600 * pair[0]),
                model_name="ma",
            )
            | dict(logged_at=timestamp_at(3600 * pair[1]))
            for pair in hour_pairs
        ]
        job = DailyWindowCounts(
            spark.createDataFrame(arrow_table("inference_log", rows)), str(tmp_path)
        )
        job.process(job.source, next(batch_ids))
        return job, sorted(
            map(tuple, job.result().drop("model_name", "venue").collect())
        )

    batch_ids = iter(range(3))
    assert process_requests((1, 1), (2, 47.9))[1] == [(day(0), 2, 0, False)]
    assert process_requests((30, 48), (1, 1))[1] == [
        (day(0), 2, 0, True),
        (day(1), 1, 0, False),
    ]
    job, counts = process_requests((3, 48), (3, 48))
    assert counts == [(day(0), 2, 1, True), (day(1), 1, 0, False)]
    assert [row.request_id for row in job.late.read().collect()] == [hash((3, 48))]


def test_files_read_per_batch_stay_bounded(spark, messy_dir, tmp_path, monkeypatch):
    original_read, file_counts = DailyTable.read, []

    def read_and_count_files(table, days=None):
        file_counts.append(len(original_read(table, days).inputFiles()))
        return original_read(table, days)

    ticks_df = read_table(spark, messy_dir, "price_ticks").dropna(
        subset=["symbol", "tick_time"]
    )
    single_day_df = ticks_df.filter(
        f"date(tick_time) = '{ticks_df.first().tick_time.date()}'"
    )
    job = DailyBars(single_day_df, str(tmp_path))
    monkeypatch.setattr(DailyTable, "read", read_and_count_files)
    for batch_id in range(20):
        job.process(
            job.source.filter(f"pmod(tick_id, 20) IN (0, {batch_id})"), batch_id
        )
    assert 1 < max(file_counts) <= BATCHES_PER_DAY + 1
    expected_df = finalize_bars(build_partial_bars(single_day_df.distinct()))
    assert_same_rows(job.result().collect(), expected_df.collect())


def test_late_record_rewrites_only_its_partition(spark, tmp_path):
    rows = price_rows({"A": range(5), "B": range(5)})
    table_path = tmp_path / "job" / "table"
    source_path = tmp_path / "daily_prices.parquet"
    source_path.mkdir()

    def ingest_batch(file_name, batch_rows):
        pq.write_table(arrow_table("daily_prices", batch_rows), source_path / file_name)
        assert (
            streams.stream_price_upsert(
                spark, str(tmp_path), str(table_path.parent)
            ).count()
            == 10
        )
        return set(table_path.rglob("*.parquet"))

    changed_files = ingest_batch("first", rows) ^ ingest_batch(
        "late", [rows[2] | {"row_id": 99}]
    )
    assert {file.parent.name for file in changed_files} == {f"trade_date={day(2)}"}


def test_late_requests_are_quarantined_once(spark, messy_dir, tmp_path):
    job = VenueHistogram(stream_table(spark, messy_dir, "inference_log"), str(tmp_path))
    job.catch_up()
    late_predicate = "logged_at > request_time + INTERVAL 24 HOUR"
    _, expected = query(
        messy_dir,
        f"SELECT DISTINCT request_id FROM inference_log WHERE {late_predicate}",
    )
    assert_same_rows(job.late.read().select("request_id").collect(), expected)


def test_records_with_null_keys_are_quarantined_once(spark, messy_dir, tmp_path):
    job = PriceUpsert(stream_table(spark, messy_dir, "daily_prices"), str(tmp_path))
    job.catch_up()
    null_key_sql = "SELECT DISTINCT row_id FROM daily_prices WHERE symbol IS NULL OR trade_date IS NULL"
    assert_same_rows(
        job.rejected.read().select("row_id").collect(),
        query(messy_dir, null_key_sql)[1],
    )
