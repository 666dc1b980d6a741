"""Cutover jobs exposed as queries that take a SparkSession and a data directory.

Each query writes its working table to a scratch warehouse and never modifies its input.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from lakeferry.cutover import changes, repair, snapshots
from lakeferry.cutover.hotels import hotel_refreshes, propagate_snapshot
from lakeferry.cutover.increments import BookingLayers
from lakeferry.cutover.tables import MONTH_COLUMN, bookings_by_month, wide_by_month
from lakeferry.cutover.verdict import evaluate_cutover_readiness
from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.migration.enrich import (
    enrich,
    enrich_exports,
    read_clean,
    read_dimensions,
)
from lakeferry.migration.layers import error_table, staging_table
from lakeferry.operators.routing import clean_rows, error_rows
from lakeferry.operators.skew import spread_join
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, IS_CONFIRMED
from lakeferry.session import run_concurrently
from lakeferry.sources.exports import read_table
from lakeferry.sources.warehouse import Warehouse

FIRST_INCREMENT_AT = datetime(2024, 3, 16, tzinfo=UTC)
CUTOVER_AT = datetime(2024, 4, 1, tzinfo=UTC)


def merge_booking_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookings table after merging the latest change for each booking."""
    table = bookings_by_month(Warehouse.scratch(spark))
    table.replace(read_table(spark, data_dir, "bookings"))
    changes.merge_changes(table, read_table(spark, data_dir, "booking_changes"))
    return table.read().drop(MONTH_COLUMN)


def refresh_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after incrementally refreshing the changed bookings."""
    warehouse = Warehouse.scratch(spark)
    wide = wide_by_month(warehouse)
    errors = changes.rejected_changes_table(warehouse)
    wide.replace(enrich_exports(spark, data_dir))
    change_log = read_table(spark, data_dir, "booking_changes")
    changes.refresh_wide_table(
        wide, errors, change_log, *read_dimensions(spark, data_dir)
    )
    return wide.read().drop(MONTH_COLUMN)


def migrate_increments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report booking layer row counts and SLO status after the full load and each increment."""
    layers = BookingLayers(Warehouse.scratch(spark), *read_dimensions(spark, data_dir))
    layers.store(read_table(spark, data_dir, "bookings"))
    change_log = read_table(spark, data_dir, "booking_changes")
    for cutoff in (FIRST_INCREMENT_AT, CUTOVER_AT):
        layers.apply(change_log.filter(f"exported_at < {literal(cutoff)}"))
        change_log = change_log.filter(f"exported_at >= {literal(cutoff)}")
    layers.apply(change_log)
    return layers.reports.read()


def propagate_hotel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every hotel snapshot and return the wide rows with each hotel's last refresh date."""
    warehouse = Warehouse.scratch(spark)
    exports = read_table(spark, data_dir, "hotel_snapshots")
    clean_dfs = [read_clean(spark, data_dir, spec) for spec in (BOOKINGS, CUSTOMERS)]
    for snapshot_date in snapshots.get_snapshot_dates(exports):
        propagate_snapshot(
            warehouse,
            snapshot_date,
            exports.filter(f"snapshot_date = {literal(snapshot_date)}"),
            *clean_dfs,
        )
    wide = wide_by_month(warehouse).read()
    projected = wide.select("booking_id", "customer_id", wide.colRegex("`hotel_.*`"))
    refreshes = hotel_refreshes(warehouse).read().groupBy("hotel_id")
    return spread_join(
        projected,
        refreshes.agg(*alias_exprs(refreshed_on="max(refreshed_on)")),
        ["hotel_id"],
    )


def cutover_verdict(
    spark: SparkSession, data_dir: str, cutover_at: datetime = CUTOVER_AT
) -> DataFrame:
    """Check per check-in month that rows and amounts reconcile and no changes are in flight."""
    table_names = ("bookings", "bookings_mirror", "booking_changes")
    inputs = (read_table(spark, data_dir, name) for name in table_names)
    return evaluate_cutover_readiness(Warehouse.scratch(spark), *inputs, cutover_at)


def backfill_enriched(
    spark: SparkSession,
    data_dir: str,
    first_month: str = "2023-01",
    last_month: str = "2023-12",
) -> DataFrame:
    """Backfill a month range in a wide table built from the faulty mirror; summarize by month."""
    wide = wide_by_month(Warehouse.scratch(spark))
    dimensions = read_dimensions(spark, data_dir)
    mirror = clean_rows(read_table(spark, data_dir, "bookings_mirror"), BOOKINGS)
    wide.replace(enrich(mirror, *dimensions))
    source = read_table(spark, data_dir, "bookings")
    repair.backfill_wide_table(wide, first_month, last_month, source, *dimensions)
    agg_exprs = alias_exprs(
        backfilled=f"{MONTH_COLUMN} BETWEEN {literal(first_month)} AND {literal(last_month)}",
        wide_rows="count(*)",
        confirmed_rows=f"count_if({IS_CONFIRMED})",
        distinct_customers="count(DISTINCT customer_id)",
    )
    return wide.read().groupBy(MONTH_COLUMN).agg(*agg_exprs)


def repair_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the mirror from the source and report the action taken for each month."""
    table = bookings_by_month(Warehouse.scratch(spark))
    table.replace(read_table(spark, data_dir, "bookings_mirror"))
    return repair.repair_months(table, read_table(spark, data_dir, "bookings"))


def dedupe_staging_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate staged bookings by id, quarantining ids with conflicting rows."""
    warehouse = Warehouse.scratch(spark)
    staging = staging_table(BOOKINGS).open(warehouse)
    staging.append(read_clean(spark, data_dir, BOOKINGS))
    repair.dedupe_staging(warehouse, BOOKINGS)
    return staging.read()


def replay_rejected_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rejected customers with a recoverable signup date to staging and report each outcome."""
    warehouse = Warehouse.scratch(spark)
    raw = read_table(spark, data_dir, "customers")
    clean = clean_rows(raw, CUSTOMERS)
    rejected = error_rows(raw, CUSTOMERS, datetime.now(UTC))
    run_concurrently(
        spark,
        [
            lambda: staging_table(CUSTOMERS).open(warehouse).append(clean),
            lambda: error_table(CUSTOMERS).open(warehouse).append(rejected),
        ],
    )
    return repair.replay_rejected_customers(warehouse)


def change_feed_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the change log's daily export lag and backlog to show when cutover is safe."""
    return changes.compute_feed_lag(read_table(spark, data_dir, "booking_changes"))


def hotel_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hotels added, removed or changed between consecutive snapshots, and what changed."""
    return snapshots.diff_snapshots(read_table(spark, data_dir, "hotel_snapshots"))


def hotel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 hotel history from earlier snapshots, then apply the latest one."""
    history = snapshots.history_table(Warehouse.scratch(spark))
    exports = read_table(spark, data_dir, "hotel_snapshots")
    latest_date = max(snapshots.get_snapshot_dates(exports), default=None)
    snapshots.apply_snapshots(
        history, exports.filter(f"snapshot_date < {literal(latest_date)}")
    )
    snapshots.apply_snapshots(
        history, exports.filter(f"snapshot_date = {literal(latest_date)}")
    )
    return history.read()


def enrich_as_of_check_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich clean bookings with city and rating from the hotel's last snapshot before check-in."""
    bookings = read_clean(spark, data_dir, BOOKINGS).select(
        "booking_id", "hotel_id", "check_in"
    )
    return snapshots.join_hotels_as_of_check_in(
        bookings, read_table(spark, data_dir, "hotel_snapshots")
    )
