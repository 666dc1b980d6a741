"""Cutover tables, partitioned by check-in month.

Load errors cluster in a few months, so this partitioning keeps corrections small. Changes to
individual bookings and hotels are stored separately until there are enough to compact.
"""

from lakeferry.functions.dates import UNKNOWN_MONTH, month_label, parse_month
from lakeferry.migration.enrich import WIDE_COLUMNS
from lakeferry.plans.travel import BOOKINGS
from lakeferry.sources.revised import RevisedTable
from lakeferry.sources.warehouse import Warehouse

MONTH_COLUMN = "check_in_month"
RAW_BOOKING_MONTH_EXPR = f"coalesce({parse_month('check_in')}, '{UNKNOWN_MONTH}')"
_CLEAN_BOOKING_MONTH_EXPR = month_label("check_in")


def bookings_by_month(warehouse: Warehouse) -> RevisedTable:
    """Return the warehouse's raw copy of the legacy bookings table."""
    schema = BOOKINGS.columns
    month_expr = RAW_BOOKING_MONTH_EXPR
    return RevisedTable(
        warehouse, "cutover", "bookings", schema, MONTH_COLUMN, month_expr
    )


def staging_by_month(warehouse: Warehouse) -> RevisedTable:
    """Return the table of cleaned, typed bookings."""
    schema = BOOKINGS.staging_schema
    month_expr = _CLEAN_BOOKING_MONTH_EXPR
    return RevisedTable(
        warehouse, "cutover", "clean_bookings", schema, MONTH_COLUMN, month_expr
    )


def errors_by_month(warehouse: Warehouse) -> RevisedTable:
    """Return the table of bookings whose current version fails validation."""
    schema = BOOKINGS.error_schema
    month_expr = RAW_BOOKING_MONTH_EXPR
    return RevisedTable(
        warehouse, "cutover", "bookings_errors", schema, MONTH_COLUMN, month_expr
    )


def wide_by_month(warehouse: Warehouse) -> RevisedTable:
    """Return the wide table, which is updated incrementally instead of being rebuilt."""
    schema = WIDE_COLUMNS
    month_expr = _CLEAN_BOOKING_MONTH_EXPR
    return RevisedTable(
        warehouse, "cutover", "bookings_enriched", schema, MONTH_COLUMN, month_expr
    )
