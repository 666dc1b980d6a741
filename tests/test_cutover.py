"""Test that cutover jobs are idempotent, restartable and keep their auxiliary tables consistent."""

from collections import Counter
from datetime import UTC, datetime
from pathlib import Path

import pytest

from lakeferry.crosscheck import load_cross_check_sql, add_layer_ctes
from lakeferry.cutover import changes, queries, repair, snapshots
from lakeferry.cutover.hotels import hotel_refreshes, propagate_snapshot
from lakeferry.cutover.increments import BookingLayers
from lakeferry.cutover.tables import MONTH_COLUMN, bookings_by_month, wide_by_month
from lakeferry.cutover.verdict import check_log_table, evaluate_cutover_readiness
from lakeferry.functions.sql import literal
from lakeferry.migration.enrich import enrich, enrich_exports, read_clean
from lakeferry.migration.layers import error_table, staging_table
from lakeferry.operators import routing
from lakeferry.operators.gates import GateFailed
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS
from lakeferry.sources import revised
from lakeferry.sources.exports import read_table
from tests.odd_tables import BASE_TIMESTAMP
from tests.support import (
    Stopped,
    assert_matches_sql,
    assert_same_rows,
    make_dataframe,
    get_files_by_month,
    run_sql,
    inject_failure,
    to_sorted_tuples,
)


@pytest.fixture
def odd(spark, odd_folder):
    return lambda table: read_table(spark, odd_folder, table)


@pytest.fixture
def dimensions(spark, odd_folder):
    return [read_clean(spark, odd_folder, spec) for spec in (CUSTOMERS, HOTELS)]


def get_changed_months(before, table):
    after = get_files_by_month(table.stored)
    return {
        month for month in {*before, *after} if before.get(month) != after.get(month)
    }


def test_merge_reports_counts_and_is_idempotent(warehouse, odd, odd_folder):
    table = bookings_by_month(warehouse)
    table.replace(odd("bookings"))
    sql = """SELECT change_type = 'delete', EXISTS (FROM bookings WHERE booking_id = c.booking_id)
        FROM last_changes AS c"""
    id_counts = Counter(to_sorted_tuples(run_sql(odd_folder, add_layer_ctes(sql))))
    inserted = id_counts[False, False]
    updated = id_counts[False, True]
    deleted = id_counts[True, True]
    assert min(inserted, updated, deleted) > 0

    assert changes.merge_changes(table, odd("booking_changes")) == changes.MergeCounts(
        inserted, updated, deleted
    )
    assert changes.merge_changes(table, odd("booking_changes")) == changes.MergeCounts(
        0, 0, 0
    )
    assert_matches_sql(
        table.read().drop(MONTH_COLUMN), queries.merge_booking_changes, odd_folder
    )


def test_handles_out_of_order_and_replayed_change_batches(
    spark, warehouse, odd, odd_folder, dimensions, monkeypatch
):
    monkeypatch.setattr(revised, "MAX_REVISIONS", 2)
    table = bookings_by_month(warehouse)
    wide_table = wide_by_month(warehouse)
    table.replace(odd("bookings"))
    wide_table.replace(enrich_exports(spark, odd_folder))
    files_before = get_files_by_month(table.stored), get_files_by_month(
        wide_table.stored
    )
    for i, bucket in enumerate((2, 0, 3, 1, 0)):
        batch_df = odd("booking_changes").filter(f"change_id % 4 = {bucket}")
        changes.merge_changes(table, batch_df)
        changes.refresh_wide_table(
            wide_table, changes.rejected_changes_table(warehouse), batch_df, *dimensions
        )
        is_compacted = i >= 3
        assert (
            (get_files_by_month(table.stored), get_files_by_month(wide_table.stored))
            != files_before
        ) == is_compacted
    for result, query in (
        (table, queries.merge_booking_changes),
        (wide_table, queries.refresh_enriched),
    ):
        for df in (result.read(), spark.table(result.name)):
            assert_matches_sql(df.drop(MONTH_COLUMN), query, odd_folder)


def test_failed_or_replayed_increment_does_not_affect_counts(
    warehouse, odd, odd_folder, dimensions
):
    layers = BookingLayers(warehouse, *dimensions)
    layers.store(odd("bookings"))
    late_df, early_df = (
        odd("booking_changes").filter(f"change_id % 2 = {n}") for n in (0, 1)
    )
    with inject_failure(layers.tables["errors"], "replace_keys"), pytest.raises(
        Stopped
    ):
        layers.apply(early_df, 1)
    for batch_id, batch_df in ((1, early_df), (1, early_df), (3, late_df)):
        layers.apply(batch_df, batch_id)
    assert layers.reports.count() == 3
    expected = to_sorted_tuples(
        run_sql(odd_folder, load_cross_check_sql(queries.migrate_increments))
    )
    assert to_sorted_tuples(layers.reports.read())[-1] == expected[-1]


def test_hotel_and_booking_changes_update_same_wide_table(
    spark, warehouse, odd, odd_folder, dimensions
):
    customers_df, hotels_df = dimensions
    first_date = BASE_TIMESTAMP.date()
    second_date = BASE_TIMESTAMP.date().replace(day=2)
    clean_df = read_clean(spark, odd_folder, BOOKINGS)
    propagate_snapshot(warehouse, first_date, odd("hotels"), clean_df, customers_df)
    wide_table = wide_by_month(warehouse)
    deletes_df = odd("booking_changes").filter(changes.IS_DELETE)
    changes.refresh_wide_table(
        wide_table, changes.rejected_changes_table(warehouse), deletes_df, *dimensions
    )

    clean_df = clean_df.join(deletes_df, "booking_id", "left_anti")
    expected_df = enrich(clean_df, customers_df, hotels_df.filter("hotel_id <> 1"))
    for snapshot_date, removed_id in (
        (second_date, 1),
        (second_date, 2),
        (first_date, 3),
    ):
        snapshot_df = odd("hotels").filter(f"hotel_id <> {removed_id}")
        assert (
            propagate_snapshot(
                warehouse, snapshot_date, snapshot_df, clean_df, customers_df
            )
            == expected_df.count()
        )
    assert_same_rows(spark.table(wide_table.name).drop(MONTH_COLUMN), expected_df)
    refreshes_df = (
        hotel_refreshes(warehouse)
        .read()
        .filter(f"refreshed_on > {literal(first_date)}")
    )
    assert to_sorted_tuples(refreshes_df) == [(1, second_date)]


def test_cutover_readiness_logs_every_check_and_writes_report(warehouse, odd):
    bookings_df = odd("bookings")
    as_of = BASE_TIMESTAMP.replace(day=3)
    months = evaluate_cutover_readiness(
        warehouse, bookings_df, bookings_df, odd("booking_changes"), as_of
    ).collect()
    assert {month.failed_checks for month in months} == {"", "backlog"}
    checks_df = check_log_table(warehouse).read()
    assert checks_df.count() == 3 * len(months)
    assert checks_df.filter("status = 'FAILED'").count() == sum(
        month.backlog > 0 for month in months
    )
    [report] = Path(warehouse.folder("audit", "reports")).glob("cutover_*.txt")
    assert len(report.read_text().splitlines()) == 2 + len(months)


def test_refresh_logs_rejected_changes_once(
    spark, warehouse, odd, odd_folder, dimensions
):
    wide_table = wide_by_month(warehouse)
    errors = changes.rejected_changes_table(warehouse)
    wide_table.replace(enrich_exports(spark, odd_folder))
    for _ in range(2):
        changes.refresh_wide_table(
            wide_table, errors, odd("booking_changes"), *dimensions
        )
    assert_matches_sql(
        wide_table.read().drop(MONTH_COLUMN), queries.refresh_enriched, odd_folder
    )
    rejected_sql = """SELECT change_id FROM last_changes WHERE change_type <> 'delete'
        AND (booking_status = 4 OR price IS NULL AND booking_status IS NOT NULL)"""
    assert errors.count() > 0
    assert_same_rows(
        errors.read().select("change_id"),
        run_sql(odd_folder, add_layer_ctes(rejected_sql)),
    )


def test_backfill_does_not_rewrite_other_partitions(
    spark, warehouse, odd, odd_folder, dimensions
):
    wide_table = wide_by_month(warehouse)
    wide_table.replace(enrich_exports(spark, odd_folder))
    expected = to_sorted_tuples(
        wide_table.read().filter(f"{MONTH_COLUMN} <> '2023-02'")
    )
    files_before = get_files_by_month(wide_table.stored)
    corrected_df = odd("bookings").filter("check_in NOT LIKE '202302%'")
    for _ in range(2):
        repair.backfill_wide_table(
            wide_table, "2023-01", "2023-06", corrected_df, *dimensions
        )
    assert_same_rows(wide_table.read(), expected)
    assert get_changed_months(files_before, wide_table) == {"2023-01", "2023-02"}


@pytest.mark.parametrize(
    "months", [("2023-02", "2023-01"), ("2023-1", "2023-02"), ("2023-01", "../x")]
)
def test_backfill_rejects_invalid_month_range(months):
    with pytest.raises(ValueError):
        repair.month_range(*months)


def test_repair_restores_source_rows_and_is_idempotent(warehouse, odd):
    table = bookings_by_month(warehouse)
    table.replace(odd("bookings_mirror"))
    files_before = get_files_by_month(table.stored)
    actions = dict(
        repair.repair_months(table, odd("bookings"))
        .select(MONTH_COLUMN, "repair_action")
        .collect()
    )
    assert set(actions.values()) == {"kept", "added", "removed", "replaced"}
    assert_same_rows(table.read().drop(MONTH_COLUMN), odd("bookings"))
    assert get_changed_months(files_before, table) == {
        month for month in actions if actions[month] != "kept"
    }
    assert {
        row.repair_action
        for row in repair.repair_months(table, odd("bookings")).collect()
    } == {"kept"}


def test_repair_fails_if_target_still_differs(warehouse, odd, monkeypatch):
    table = bookings_by_month(warehouse)
    table.replace(odd("bookings_mirror"))
    monkeypatch.setattr(table, "replace_months", lambda df, months: None)
    with pytest.raises(GateFailed, match="still differs"):
        repair.repair_months(table, odd("bookings"))


def test_dedupe_accounts_for_every_row_after_restart(spark, warehouse, odd_folder):
    staging = staging_table(BOOKINGS).open(warehouse)
    clean_df = read_clean(spark, odd_folder, BOOKINGS)
    staging.append(clean_df.union(clean_df))
    with inject_failure(staging, "publish"), pytest.raises(Stopped):
        repair.dedupe_staging(warehouse, BOOKINGS)
    repair.dedupe_staging(warehouse, BOOKINGS)

    assert_matches_sql(staging.read(), queries.dedupe_staging_bookings, odd_folder)
    quarantined = repair.quarantine_table(warehouse, BOOKINGS).read().collect()
    assert {row.quarantine_reason for row in quarantined} == {
        "null_id",
        "conflicting_versions",
    }
    assert (
        sum(row.copies for row in quarantined)
        == 2 * clean_df.join(staging.read(), "booking_id", "anti").count()
    )


def test_replay_moves_recovered_rows_exactly_once_after_restart(spark, warehouse):
    recoverable_row = (1, "A", "a@example.com", "2023/01/31")
    rows = [
        recoverable_row,
        recoverable_row,
        (2, "B", None, "2023-01-31"),
        (3, "C", "c@example.com", "30-02-2023"),
    ]
    staging, errors = (
        table_factory(CUSTOMERS).open(warehouse)
        for table_factory in (staging_table, error_table)
    )
    rejected_df = routing.error_rows(
        make_dataframe(spark, CUSTOMERS.columns, rows), CUSTOMERS, datetime.now(UTC)
    )
    errors.append(rejected_df)
    with inject_failure(errors, "publish"), pytest.raises(Stopped):
        repair.replay_rejected_customers(warehouse)
    for _ in range(2):
        repair.replay_rejected_customers(warehouse)
    assert (
        to_sorted_tuples(
            staging.read().selectExpr("customer_id", "string(signup_date)")
        )
        == [(1, "2023-01-31")] * 2
    )
    assert to_sorted_tuples(errors.read().select("customer_id")) == [(2,), (2,), (3,)]

    errors.append(rejected_df)
    repair.replay_rejected_customers(warehouse)
    assert staging.count() == 4


def test_incremental_snapshots_are_idempotent_and_build_full_history(
    warehouse, odd, odd_folder
):
    history = snapshots.history_table(warehouse)
    snapshots_df = odd("hotel_snapshots")
    for snapshot_date in snapshots.get_snapshot_dates(snapshots_df):
        for _ in range(2):
            snapshots.apply_snapshots(
                history,
                snapshots_df.filter(f"snapshot_date = {literal(snapshot_date)}"),
            )
    assert_matches_sql(history.read(), queries.hotel_history, odd_folder)
