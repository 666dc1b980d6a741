"""Reconstruct hotel history from periodic full snapshots.

Each snapshot is deduplicated first. After that a hotel has at most one row per
snapshot, which bounds the size of every window partition in this module.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakeferry.functions.sql import literal, alias_exprs, explode_rows
from lakeferry.functions.values import all_matching_labels, first_matching_label
from lakeferry.operators.as_of import as_of_join
from lakeferry.operators.latest import latest
from lakeferry.sources import schemas
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.frames import from_records
from lakeferry.sources.warehouse import CatalogTable, Warehouse

log = logging.getLogger(__name__)

TRACKED_ATTRIBUTES = ("name", "city", "country_code", "star_rating")
# Sort order for deduplicating a hotel's rows within a snapshot; the greatest row is kept.
ATTRIBUTE_PRECEDENCE = ("star_rating", "name", "city", "country_code")

HISTORY_SCHEMA = {
    "hotel_id": "bigint",
    "valid_from": "date",
    "valid_to": "date",
    "is_current": "boolean",
    **{name: schemas.HOTELS[name] for name in TRACKED_ATTRIBUTES},
}


def get_snapshot_dates(snapshots: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order."""
    return sorted(
        row[0] for row in snapshots.select("snapshot_date").distinct().collect()
    )


def _index_snapshots(snapshots: DataFrame, dates: list[date]) -> DataFrame:
    """Return one row per hotel and given date, with its 1-based ``position`` and ``next_date``."""
    date_records = [
        {"snapshot_date": day, "position": position, "next_date": next_date}
        for position, (day, next_date) in enumerate(
            zip(dates, [*dates[1:], None]), start=1
        )
    ]
    schema = {"snapshot_date": "date", "position": "int", "next_date": "date"}
    calendar_df = broadcast(from_records(snapshots.sparkSession, date_records, schema))
    valid_df = snapshots.filter("hotel_id IS NOT NULL")
    return latest(valid_df, ["hotel_id", "snapshot_date"], ATTRIBUTE_PRECEDENCE).join(
        calendar_df, "snapshot_date"
    )


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive snapshots."""
    window = "OVER (PARTITION BY hotel_id ORDER BY position)"
    change_conditions = {
        name: f"{name} IS DISTINCT FROM lag({name}) {window}"
        for name in TRACKED_ATTRIBUTES
    }
    comparison_df = _index_snapshots(snapshots, get_snapshot_dates(snapshots)).select(
        "*",
        *alias_exprs(
            seen_before=f"lag(position) {window} <=> position - 1",
            seen_next=f"lead(position) {window} <=> position + 1",
            differences=f"nullif(array_join({all_matching_labels(change_conditions)}, ','), '')",
        ),
    )
    upsert_conditions = {
        "insert": "NOT seen_before AND position > 1",
        "update": "seen_before AND differences IS NOT NULL",
    }
    changes_expr = explode_rows(
        [
            {
                "snapshot_date": "snapshot_date",
                "change_type": first_matching_label(upsert_conditions),
                "changed_columns": "if(seen_before, differences, NULL)",
            },
            {
                "snapshot_date": "next_date",
                "change_type": first_matching_label(
                    {"delete": "NOT seen_next AND next_date IS NOT NULL"}
                ),
                "changed_columns": "string(NULL)",
            },
        ]
    )
    return comparison_df.selectExpr("hotel_id", changes_expr).filter(
        "change_type IS NOT NULL"
    )


def history_table(warehouse: Warehouse) -> CatalogTable:
    """Return the SCD Type 2 hotel dimension table."""
    return warehouse.table("analytics", "hotel_history", HISTORY_SCHEMA)


def apply_snapshots(history: BatchTable, snapshots: DataFrame) -> None:
    """Merge any number of new snapshots into the SCD Type 2 history in one pass.

    A version stays open while the hotel is unchanged across consecutive snapshots. Snapshots up
    to the last one applied are skipped, so the operation is idempotent.
    """
    last_applied_ordinal = history.progress("snapshot_day")
    dates = [
        day
        for day in get_snapshot_dates(snapshots)
        if day.toordinal() > last_applied_ordinal
    ]
    if not dates:
        log.info("%s: no snapshot is newer than those applied", history.path)
        return
    history_df = history.read()
    columns = ("hotel_id", *TRACKED_ATTRIBUTES)
    # Treat the current versions as the snapshot immediately before the new ones.
    current_df = history_df.filter("is_current").select(
        *columns,
        *alias_exprs(
            snapshot_date="valid_from", position="0", next_date=literal(dates[0])
        ),
    )
    new_df = _index_snapshots(
        snapshots.filter(f"snapshot_date >= {literal(dates[0])}"), dates
    )
    # Gaps and islands: position minus row number is constant across consecutive identical rows.
    island_expr = f"position - row_number() OVER (PARTITION BY {', '.join(columns)} ORDER BY position)"
    valid_to = "max_by(next_date, position)"
    versions_df = (
        current_df.unionByName(new_df)
        .select("*", *alias_exprs(run=island_expr))
        .groupBy(*columns, "run")
        .agg(
            *alias_exprs(
                valid_from="min(snapshot_date)",
                valid_to=valid_to,
                is_current=f"{valid_to} IS NULL",
            )
        )
        .drop("run")
    )
    expired_df = history_df.filter("NOT is_current")
    history.replace(
        expired_df.unionByName(versions_df), snapshot_day=dates[-1].toordinal()
    )


def join_hotels_as_of_check_in(bookings: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Enrich staged bookings with their hotel's latest city and rating as of check-in."""
    hotels_df = snapshots.filter("hotel_id IS NOT NULL").select(
        "hotel_id",
        "snapshot_date",
        *alias_exprs(hotel_city="city", hotel_star_rating="star_rating"),
    )
    versions_df = latest(
        hotels_df, ["hotel_id", "snapshot_date"], ["hotel_star_rating", "hotel_city"]
    )
    return as_of_join(bookings, versions_df, ["hotel_id"], "check_in", "snapshot_date")
