"""Propagate hotel changes to the wide table, one full snapshot at a time."""

import logging
from datetime import date

from pyspark.sql import DataFrame

from lakeferry.cutover.tables import wide_by_month
from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.migration.enrich import enrich
from lakeferry.migration.layers import staging_table
from lakeferry.operators.compare import row_differences
from lakeferry.operators.listed import filter_by_ids
from lakeferry.operators.routing import is_clean, to_staging_schema
from lakeferry.plans.travel import HOTELS
from lakeferry.sources.scratch import materialize, scratch_scope
from lakeferry.sources.warehouse import CatalogTable, Warehouse

log = logging.getLogger(__name__)


def hotel_refreshes(warehouse: Warehouse) -> CatalogTable:
    """Return the audit table of snapshot dates on which each hotel's wide rows were rebuilt."""
    schema = {"hotel_id": "bigint", "refreshed_on": "date"}
    return warehouse.table("audit", "hotel_refreshes", schema)


def _applied_hotels_table(warehouse: Warehouse) -> CatalogTable:
    return warehouse.table("cutover", "hotels", HOTELS.columns)


def get_current_hotels(warehouse: Warehouse) -> DataFrame:
    """Return the clean hotels from the last propagated snapshot, falling back to staging."""
    if _applied_hotels_table(warehouse).batches():
        return to_staging_schema(_applied_hotels_table(warehouse).read(), HOTELS)
    return staging_table(HOTELS).open(warehouse).read()


def propagate_snapshot(
    warehouse: Warehouse,
    snapshot_date: date,
    hotels: DataFrame,
    bookings: DataFrame,
    customers: DataFrame,
) -> int:
    """Apply a raw ``hotels`` snapshot to the wide table and return the table's row count.

    The clean ``bookings`` are re-enriched only for hotels whose clean rows changed since the last
    snapshot. A hotel with no clean rows is removed from the wide table until it has some again.
    The first snapshot builds the whole table. A snapshot no newer than the last is a no-op.
    """
    wide = wide_by_month(warehouse)
    applied_hotels = _applied_hotels_table(warehouse)
    if snapshot_date.toordinal() > applied_hotels.progress("snapshot_day"):
        with scratch_scope(warehouse.spark):
            clean_hotels = (
                hotels.filter(is_clean(HOTELS))
                .dropna(subset=HOTELS.key)
                .select(*HOTELS.columns)
            )
            changed_ids = (
                row_differences(clean_hotels, applied_hotels.read())
                .select(HOTELS.key)
                .distinct()
            )
            changed_ids, staged_hotels = materialize(
                changed_ids, "changed"
            ), to_staging_schema(clean_hotels, HOTELS)
            if applied_hotels.batches():
                affected_bookings, staged_hotels = (
                    filter_by_ids(df, changed_ids) for df in (bookings, staged_hotels)
                )
                wide.replace_keys(
                    changed_ids, enrich(affected_bookings, customers, staged_hotels)
                )
            else:
                wide.replace(enrich(bookings, customers, staged_hotels))
            refreshes = changed_ids.select(
                "*", *alias_exprs(refreshed_on=literal(snapshot_date))
            )
            hotel_refreshes(warehouse).append(
                refreshes, snapshot_day=snapshot_date.toordinal()
            )
            applied_hotels.replace(clean_hotels, snapshot_day=snapshot_date.toordinal())
    row_count = wide.read().count()
    log.info(
        "%s has %d rows after the hotels of %s", wide.name, row_count, snapshot_date
    )
    return row_count
