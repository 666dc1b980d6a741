"""Repair data from earlier loads without a full reload."""

import logging
import re

from pyspark.sql import DataFrame

from lakeferry.functions.dates import parse_date, normalize_date_format
from lakeferry.functions.sql import alias_exprs
from lakeferry.functions.values import first_matching_label
from lakeferry.migration.enrich import enrich
from lakeferry.migration.layers import error_table, staging_table
from lakeferry.migration.load import FILE_RESULT_SCHEMA
from lakeferry.operators.compare import compare_group_checksums
from lakeferry.operators.gates import GateFailed
from lakeferry.operators.routing import clean_rows
from lakeferry.operators.skew import spread_join
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS
from lakeferry.sources.history import LoadHistory
from lakeferry.sources.revised import RevisedTable
from lakeferry.sources.scratch import materialize, materialize_measured
from lakeferry.sources.warehouse import CatalogTable, Warehouse

log = logging.getLogger(__name__)


def _compare_months(
    table: RevisedTable, source: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the monthly checksum comparison of source and target, and the mismatched months."""
    target_df = table.read().drop(table.column)
    comparison_df = compare_group_checksums(
        source, target_df, **{table.column: table.month}
    )
    mismatch_expr = f"collect_set(if(is_equal, NULL, {table.column}))"
    comparison_df, metrics = materialize_measured(
        comparison_df, "fingerprints", months=mismatch_expr
    )
    return comparison_df, sorted(metrics["months"])


def repair_months(table: RevisedTable, source: DataFrame) -> DataFrame:
    """Overwrite the month partitions that differ from the source, then verify the table.

    The partitions are replaced atomically, so an interrupted repair is safe to rerun.
    Returns each month's ``repair_action`` and its row counts before and after.
    """
    comparison_df, mismatched_months = _compare_months(table, source)
    if mismatched_months:
        table.replace_months(source, mismatched_months)
        _, remaining_months = _compare_months(table, source)
        if remaining_months:
            raise GateFailed(
                f"{table.path} still differs from its source in {remaining_months}"
            )
    log.info(
        "%s: rewrote %d months and matches its source",
        table.path,
        len(mismatched_months),
    )
    actions = {
        "kept": "is_equal",
        "added": "target_rows = 0",
        "removed": "source_rows = 0",
    }
    return comparison_df.select(
        table.column,
        *alias_exprs(
            repair_action=first_matching_label(actions, "replaced"),
            rows_before="target_rows",
            rows_after="source_rows",
        ),
    )


def month_range(start: str, end: str) -> list[str]:
    """Return every ``yyyy-MM`` month from ``start`` to ``end``, inclusive."""
    if (
        not all(re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", m) for m in (start, end))
        or start > end
    ):
        raise ValueError(f"{start} to {end} is no range of yyyy-MM months")
    years = range(int(start[:4]), int(end[:4]) + 1)
    months = (f"{year:04d}-{month:02d}" for year in years for month in range(1, 13))
    return [month for month in months if start <= month <= end]


def backfill_wide_table(
    wide_table: RevisedTable,
    first_month: str,
    last_month: str,
    raw_bookings: DataFrame,
    customers: DataFrame,
    hotels: DataFrame,
) -> None:
    """Rebuild a range of check-in months from corrected bookings and the clean dimensions."""
    months = month_range(first_month, last_month)
    # Valid date strings sort chronologically, so the range filter can be pushed down to the scan.
    first_day = first_month.replace("-", "") + "01"
    last_day = last_month.replace("-", "") + "31"
    in_range_df = raw_bookings.filter(
        f"check_in >= '{first_day}' AND check_in <= '{last_day}'"
    )
    wide_table.replace_months(
        enrich(clean_rows(in_range_df, BOOKINGS), customers, hotels), months
    )


def quarantine_table(warehouse: Warehouse, spec: TableSpec) -> CatalogTable:
    """Return the table of rows quarantined by ``dedupe_staging``, each with its reason."""
    schema = {**spec.staging_schema, "copies": "bigint", "quarantine_reason": "string"}
    return warehouse.table("quarantine", spec.name, schema)


def dedupe_staging(warehouse: Warehouse, spec: TableSpec) -> None:
    """Deduplicate a staging table by key.

    Exact duplicates are reduced to one row. If a key has conflicting rows, none can be trusted,
    so all are quarantined. Rows with a null key are also quarantined.
    """
    staging = staging_table(spec).open(warehouse)
    versions_df = (
        staging.read()
        .groupBy(*spec.staging_schema)
        .agg(*alias_exprs(copies="count(*)"))
    )
    versions_df = materialize(versions_df, "versions")
    conflicts_df = (
        versions_df.groupBy(spec.key)
        .agg(*alias_exprs(rivals="count(*)"))
        .filter("rivals > 1")
    )
    reasons = {
        "null_id": f"{spec.key} IS NULL",
        "conflicting_versions": "rivals IS NOT NULL",
    }
    flagged_df = spread_join(
        versions_df, materialize(conflicts_df, "conflicts"), [spec.key], "left"
    )
    flagged_df = flagged_df.select(
        "*", *alias_exprs(quarantine_reason=first_matching_label(reasons))
    )

    # Quarantine first so an interruption loses no rows; the checkpoint makes retries idempotent.
    quarantined_df = flagged_df.filter("quarantine_reason IS NOT NULL")
    quarantine_table(warehouse, spec).append(
        quarantined_df, staging_batch=staging.next_batch()
    )
    LoadHistory(staging, FILE_RESULT_SCHEMA).replace_rows(
        flagged_df.filter("quarantine_reason IS NULL")
    )


def replay_rejected_customers(warehouse: Warehouse) -> DataFrame:
    """Move customers rejected only for their signup date format from the error table to staging.

    Returns the ``outcome`` for every row that was rejected for its date. Staging checkpoints the
    last replayed error batch, so an interruption between the two writes creates no duplicates.
    """
    staging, errors = (
        factory(CUSTOMERS).open(warehouse) for factory in (staging_table, error_table)
    )
    batch_ids = errors.batches()
    failure_conditions = {
        "invalid_date_format": "recovered_date IS NULL",
        "null_email": "email IS NULL",
    }
    is_date_error = "error_reason = 'invalid_date_format'"
    outcome_expr = f"if({is_date_error}, {first_matching_label(failure_conditions, 'recovered')}, NULL)"
    revalidated_df = (
        errors.read_batches(batch_ids)
        .select("*", *alias_exprs(restyled=normalize_date_format("signup_date")))
        .select("*", *alias_exprs(recovered_date=parse_date("restyled")))
        .select("*", *alias_exprs(outcome=outcome_expr))
    )
    if batch_ids:
        last_replayed_batch = staging.progress("error_batch")
        recovered_df = revalidated_df.filter(
            f"outcome = 'recovered' AND batch_id > {last_replayed_batch}"
        )
        recovered_df = recovered_df.withColumn(
            "signup_date", recovered_df["recovered_date"]
        )
        staging.append(recovered_df, error_batch=batch_ids[-1])
        unresolved_df = revalidated_df.filter("outcome IS DISTINCT FROM 'recovered'")
        LoadHistory(errors, FILE_RESULT_SCHEMA).replace_rows(unresolved_df)
    return revalidated_df.filter(is_date_error).select(
        "customer_id",
        "email",
        *alias_exprs(signup_text="signup_date", signup_date="recovered_date"),
        "outcome",
    )
