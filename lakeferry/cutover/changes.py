"""Apply the legacy system's change log (CDC) and measure its replication lag."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lakeferry.functions.dates import micros_to_seconds, micros_between, utc_day
from lakeferry.functions.sql import alias_exprs, explode_rows
from lakeferry.migration.enrich import enrich
from lakeferry.operators import routing
from lakeferry.operators.latest import latest
from lakeferry.operators.ordered import with_cumulative_weights, percentile
from lakeferry.operators.skew import spread_join
from lakeferry.plans.travel import BOOKINGS
from lakeferry.session import run_concurrently
from lakeferry.sources.batches import BatchTable, KeyedTable
from lakeferry.sources.revised import RevisedTable
from lakeferry.sources.scratch import materialize, scratch_scope
from lakeferry.sources.warehouse import CatalogTable, Warehouse

log = logging.getLogger(__name__)

IS_DELETE = "change_type = 'delete'"
# Changes arrive out of order, so order by event time and break ties by change id.
CHANGE_ORDER = ("changed_at", "change_id")


@dataclass(frozen=True)
class MergeCounts:
    """Number of booking ids inserted, updated and deleted by a merge."""

    inserted: int
    updated: int
    deleted: int


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each booking's latest change: booking columns, ``CHANGE_ORDER`` and ``is_deleted``."""
    column_exprs = {name: f"if({IS_DELETE}, NULL, {name})" for name in BOOKINGS.columns}
    column_exprs[BOOKINGS.key] = BOOKINGS.key
    versions = changes.select(
        *CHANGE_ORDER, *alias_exprs(**column_exprs, is_deleted=IS_DELETE)
    )
    return latest(versions, [BOOKINGS.key], CHANGE_ORDER)


@contextmanager
def unapplied_changes(table: RevisedTable, changes: DataFrame) -> Iterator[DataFrame]:
    """Yield the ``latest_changes`` that are newer than each booking's last applied version.

    The changes are marked as applied when the context exits without an error. Deletes are tracked
    as tombstones, so the log can arrive in arbitrary batches and in any order: a stale change never
    overwrites newer data or restores a deleted booking.
    """
    schema = {BOOKINGS.key: "bigint", "changed_at": "timestamp", "change_id": "bigint"}
    state = KeyedTable(
        table.spark, f"{table.path}_applied/{table.edition()}", schema, BOOKINGS.key
    )
    version = f"struct({', '.join(CHANGE_ORDER)})"
    applied_versions = state.read().select(BOOKINGS.key, *alias_exprs(applied=version))
    pending = latest_changes(changes).join(applied_versions, BOOKINGS.key, "left")
    with scratch_scope(table.spark):
        pending = pending.filter(f"applied IS NULL OR {version} > applied").drop(
            "applied"
        )
        pending = materialize(pending, "latest-changes")
        yield pending
        state.upsert(pending)


def merge_changes(table: RevisedTable, changes: DataFrame) -> MergeCounts:
    """Upsert or delete each changed booking using its latest change, leaving at most one row.

    Only new rows are written. The merge is idempotent and safe to retry after an interruption.
    """
    with unapplied_changes(table, changes) as pending:
        keys = pending.select(BOOKINGS.key)
        upserts = pending.filter("NOT is_deleted")
        existing = spread_join(
            table.read().select(BOOKINGS.key), keys, [BOOKINGS.key], "left_semi"
        )
        existing = existing.distinct().selectExpr("*", "true AS existed")
        counts = pending.join(existing, BOOKINGS.key, "left").agg(
            *alias_exprs(
                inserted="count_if(NOT is_deleted AND existed IS NULL)",
                updated="count_if(NOT is_deleted AND existed)",
                deleted="count_if(is_deleted AND existed)",
            )
        )
        jobs = [counts.first, lambda: table.replace_keys(keys, upserts)]
        merge_counts = MergeCounts(**run_concurrently(table.spark, jobs)[0].asDict())
    log.info("%s: %s", table.path, merge_counts)
    return merge_counts


def rejected_changes_table(warehouse: Warehouse) -> CatalogTable:
    """Return the error table for changes: ``change_id`` followed by the booking error schema."""
    schema = {"change_id": "bigint", **BOOKINGS.error_schema}
    return warehouse.table("errors", "booking_changes_errors", schema)


def refresh_wide_table(
    wide: RevisedTable,
    errors: BatchTable,
    changes: DataFrame,
    customers: DataFrame,
    hotels: DataFrame,
    run_at: datetime | None = None,
) -> None:
    """Enrich only the changed bookings with the clean dimensions and replace their wide rows.

    A booking whose latest change is rejected is removed from the wide table and appended to
    ``errors`` exactly once, even if the same changes are replayed.
    """
    with unapplied_changes(wide, changes) as pending:
        upserts = pending.filter("NOT is_deleted")
        rejected = routing.error_rows(
            upserts, BOOKINGS, run_at or datetime.now(UTC), "change_id"
        )
        errors.append(rejected.join(errors.read(), "change_id", "left_anti"))
        enriched = enrich(routing.clean_rows(upserts, BOOKINGS), customers, hotels)
        wide.replace_keys(pending.select(BOOKINGS.key), enriched)


def _compute_daily_backlog(lags: DataFrame) -> DataFrame:
    """Count the changes made but not yet exported at the end of each day.

    A change enters the backlog on its change date and leaves on its export date. The unpartitioned
    window for the running total only processes one row per calendar day.
    """
    inflow = {"day": "change_date", "step": "changes"}
    outflow = {"day": "greatest(change_date, export_date)", "step": "-changes"}
    return (
        lags.selectExpr(explode_rows([inflow, outflow]))
        .groupBy("day")
        .agg(*alias_exprs(step="sum(step)"))
        .select(
            *alias_exprs(change_date="day", backlog="sum(step) OVER (ORDER BY day)")
        )
    )


def compute_feed_lag(
    changes: DataFrame, late_threshold_seconds: int = 86_400
) -> DataFrame:
    """Compute volume, duplicates, export lag and end-of-day backlog per UTC change date."""
    timing_cols = alias_exprs(
        change_date=utc_day("changed_at"),
        lag=micros_to_seconds(micros_between("changed_at", "exported_at")),
        export_date=utc_day("exported_at"),
    )
    lags = (
        changes.groupBy("change_id", "changed_at", "exported_at")
        .agg(*alias_exprs(deliveries="count(*)"))
        .groupBy(*timing_cols)
        .agg(*alias_exprs(changes="count(*)", deliveries="sum(deliveries)"))
    )
    lags = materialize(lags, "lags")
    agg_exprs = alias_exprs(
        change_count="sum(changes)",
        repeated_rows="sum(deliveries - changes)",
        p95_lag_seconds=percentile("lag", 95),
        max_lag_seconds="max(lag)",
        late_changes=f"sum(if(lag > {late_threshold_seconds}, changes, 0))",
    )
    by_date = with_cumulative_weights(
        lags, ["change_date"], ["lag", "export_date"], "changes"
    ).groupBy("change_date")
    return by_date.agg(*agg_exprs).join(_compute_daily_backlog(lags), "change_date")
