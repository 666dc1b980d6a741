"""Tests that streaming results are unaffected by batching, arrival order or mid-batch failures."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from lakeferry.migration.enrich import read_clean
from lakeferry.plans.travel import CUSTOMERS, HOTELS
from lakeferry.sources import markers
from lakeferry.sources.batches import BatchTable
from lakeferry.streaming import changes, loads, queries
from lakeferry.streaming.base import stream_table
from tests import expectations
from tests.odd_tables import BASE_TIMESTAMP, SCHEMAS
from tests.support import (
    Stopped,
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    run_sql,
    to_sorted_tuples,
    write_file,
)


@pytest.fixture
def run_with_a_stop(spark, odd_folder, monkeypatch):
    """Return a runner that feeds a job one file per micro-batch and restarts it after a failure.

    The failure is injected in the second batch, right after the `stop_after` table is committed.
    """

    def run(make_job, source_table, stop_after):
        original_publish = BatchTable.publish

        def publish_then_fail(self, batch_id, **kwargs):
            original_publish(self, batch_id, **kwargs)
            if batch_id == 1 and self.path.endswith(stop_after):
                raise Stopped

        stream_df = stream_table(
            spark, odd_folder, source_table, maxFilesPerTrigger="1"
        )
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            patch.setattr(BatchTable, "publish", publish_then_fail)
            make_job().catch_up(stream_df)
        job = make_job()
        job.catch_up(stream_df)
        return job

    return run


def test_load_files(run_with_a_stop, warehouse, odd_folder):
    job = run_with_a_stop(
        lambda: loads.LoadFiles(warehouse), "booking_files", "landed_bookings"
    )
    paths = job.paths().toArrow()
    expectations.stream_load_files(paths, odd_folder)
    assert job.table.count() == sum(paths["rows_loaded"].to_pylist())


def test_merge_changes(run_with_a_stop, warehouse, odd_folder):
    job = run_with_a_stop(
        lambda: changes.MergeChanges(warehouse), "booking_changes", "bookings"
    )
    assert_matches_sql(job.bookings.read(), queries.stream_merge_changes, odd_folder)


@pytest.mark.parametrize("stop_after", ["inserts", "new_bookings"])
def test_enrich_new_bookings(spark, run_with_a_stop, warehouse, odd_folder, stop_after):
    dimensions = [read_clean(spark, odd_folder, spec) for spec in (CUSTOMERS, HOTELS)]
    job = run_with_a_stop(
        lambda: changes.EnrichNewBookings(warehouse, *dimensions),
        "booking_changes",
        stop_after,
    )
    assert_matches_sql(
        job.enriched.read(), queries.stream_enrich_new_bookings, odd_folder
    )
    quarantined_df = job.set_aside.read()
    processed_ids_df = (
        job.enriched.read()
        .select("change_id")
        .distinct()
        .union(quarantined_df.select("change_id"))
    )
    insert_ids_sql = (
        "SELECT DISTINCT change_id FROM booking_changes WHERE change_type = 'insert'"
    )
    assert_same_rows(processed_ids_df, run_sql(odd_folder, insert_ids_sql))
    reasons = {row.error_reason for row in quarantined_df.collect()}
    assert reasons == {
        "invalid_status",
        "null_price",
        "null_booking_status",
        "no_clean_customer",
        "no_clean_hotel",
    }


@pytest.mark.parametrize("stop_after", ["counted", "verdicts"])
def test_error_rate_gate(run_with_a_stop, warehouse, odd_folder, stop_after):
    job = run_with_a_stop(
        lambda: changes.ErrorRateGate(warehouse), "booking_changes", stop_after
    )
    assert_matches_sql(job.verdicts.read(), queries.stream_error_rate_gate, odd_folder)


def test_pending_timeouts(run_with_a_stop, warehouse, odd_folder):
    job = run_with_a_stop(
        lambda: changes.PendingTimeouts(warehouse), "booking_changes", "signals"
    )
    assert_matches_sql(job.outcomes.read(), queries.stream_pending_timeouts, odd_folder)


def test_outcome_is_updated_as_event_time_advances_and_late_changes_arrive(
    spark, warehouse, tmp_path
):
    job = changes.PendingTimeouts(warehouse)
    events = [
        (1, 3, BASE_TIMESTAMP.replace(day=10), "OPEN"),
        (2, 1, BASE_TIMESTAMP.replace(day=11), "OPEN"),
        (2, 1, BASE_TIMESTAMP.replace(day=11, microsecond=1), "TIMED_OUT"),
        (1, 2, BASE_TIMESTAMP.replace(day=11), "CANCELLED"),
        (1, 3, BASE_TIMESTAMP.replace(day=2), "TIMED_OUT"),
    ]
    for change_id, (booking_id, status, event_time, expected_outcome) in enumerate(
        events
    ):
        change = (
            change_id,
            "update",
            event_time,
            event_time,
            booking_id,
            *[None] * 6,
            status,
            None,
        )
        path = tmp_path / "booking_changes" / f"{change_id}.parquet"
        write_file(path, make_arrow_table(SCHEMAS["booking_changes"], [change]))
        job.catch_up(stream_table(spark, str(tmp_path), "booking_changes"))
        assert to_sorted_tuples(
            job.outcomes.read().select("booking_id", "outcome")
        ) == [(1, expected_outcome)]


@pytest.mark.parametrize(
    ("make_job", "log"),
    [(changes.PendingTimeouts, "signals"), (changes.ErrorRateGate, "counted")],
)
def test_micro_batch_reads_only_recent_log_batches(
    spark, warehouse, tmp_path, monkeypatch, make_job, log
):
    for day in range(10):
        event_time = BASE_TIMESTAMP + timedelta(day)
        change = (day, "update", event_time, event_time, day, *[None] * 6, 3, None)
        path = tmp_path / "booking_changes" / f"{day}.parquet"
        write_file(path, make_arrow_table(SCHEMAS["booking_changes"], [change]))
        os.utime(path, (day, day))
    job, batches_per_read = make_job(warehouse), []
    table = getattr(job, log)
    original_read = table.read_batches
    monkeypatch.setattr(
        table,
        "read_batches",
        lambda batch_ids: batches_per_read.append(len(batch_ids))
        or original_read(batch_ids),
    )
    job.catch_up(
        stream_table(spark, str(tmp_path), "booking_changes", maxFilesPerTrigger="1")
    )
    assert len(table.batches()) == 10 and max(batches_per_read) <= 3


def test_marker_lookups_per_append_do_not_grow_with_table_history(
    warehouse, monkeypatch
):
    table = warehouse.table("raw", "numbers", {"id": "bigint"})
    lookups = []
    original_exists = markers.exists
    monkeypatch.setattr(
        markers,
        "exists",
        lambda *args: lookups.append(batch_id) or original_exists(*args),
    )
    for batch_id in range(50):
        table.publish(table.next_batch(), has_history=True, stream_batch=batch_id)
    assert lookups.count(49) == lookups.count(2)
    reopened_table = BatchTable(warehouse.spark, table.path, table.schema)
    assert reopened_table.batches_with_history() == list(range(50))
    assert reopened_table.batches_since("stream_batch", 37) == range(37, 50)
