"""Check, per month, whether the warehouse is ready for cutover from the legacy system."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Row

from lakeferry.cutover.tables import MONTH_COLUMN, RAW_BOOKING_MONTH_EXPR
from lakeferry.functions.sql import literal, alias_exprs, explode_rows
from lakeferry.functions.values import (
    all_matching_labels,
    first_matching_label,
    is_finite,
)
from lakeferry.migration.report import RUN_STAMP_FORMAT
from lakeferry.operators.compare import compare_group_checksums
from lakeferry.sources.filesystem import write_text
from lakeferry.sources.scratch import materialize
from lakeferry.sources.warehouse import CatalogTable, Warehouse

log = logging.getLogger(__name__)

_FAILURE_CONDITIONS = {
    "rows": "NOT is_equal",
    "money": "unbalanced_currencies > 0",
    "backlog": "backlog > 0",
}


def check_log_table(warehouse: Warehouse) -> CatalogTable:
    """Return the audit table of check results, with one row per run, month and check."""
    schema = {
        "run_at": "timestamp",
        MONTH_COLUMN: "string",
        "check_name": "string",
        "status": "string",
    }
    return warehouse.table("audit", "cutover_checks", schema)


def _count_unbalanced_currencies(source: DataFrame, target: DataFrame) -> DataFrame:
    """Count the currencies per month whose source and target totals differ.

    Prices are summed as exact decimals. Only those that overflow the decimal type stay doubles.
    """
    decimal_price = "try_cast(price AS decimal(28, 2))"
    diff_aggregates = alias_exprs(
        gap=f"coalesce(sum(if(is_source, {decimal_price}, -{decimal_price})), 0)",
        huge_gap=f"sum(if({decimal_price} IS NULL, if(is_source, price, -price), 0))",
    )
    combined_df = source.selectExpr("*", "true AS is_source").unionByName(
        target.selectExpr("*", "false AS is_source")
    )
    return (
        combined_df.filter(is_finite("price"))
        .groupBy(*alias_exprs(**{MONTH_COLUMN: RAW_BOOKING_MONTH_EXPR}), "currency")
        .agg(*diff_aggregates)
        .groupBy(MONTH_COLUMN)
        .agg(*alias_exprs(unbalanced_currencies="count_if(gap <> 0 OR huge_gap <> 0)"))
    )


def _count_pending_changes(changes: DataFrame, cutover_at: datetime) -> DataFrame:
    cutoff = literal(cutover_at)
    pending_df = changes.filter(f"changed_at < {cutoff} AND exported_at >= {cutoff}")
    by_month = pending_df.groupBy(
        *alias_exprs(**{MONTH_COLUMN: RAW_BOOKING_MONTH_EXPR})
    )
    return by_month.agg(*alias_exprs(backlog="count(DISTINCT change_id)"))


def _render_report(
    rows: Sequence[Row], run_timestamp: str, cutover_at: datetime
) -> str:
    row_format = "{:<9}{:>16}{:>16}{:>12}{:>12}  {:<20}{}"
    lines = [
        f"Cutover verdict {run_timestamp} UTC, for a switch at {cutover_at.astimezone(UTC).isoformat()}",
        row_format.format(
            "month", "source", "target", "unbalanced", "backlog", "failed", "verdict"
        ),
        *(row_format.format(*row) for row in rows),
    ]
    return "\n".join(lines) + "\n"


def evaluate_cutover_readiness(
    warehouse: Warehouse,
    source: DataFrame,
    target: DataFrame,
    changes: DataFrame,
    cutover_at: datetime,
) -> DataFrame:
    """Check that rows match, amounts reconcile and no changes are pending for each check-in month.

    A change is pending if it was made before ``cutover_at`` and not exported by then. Only
    aggregates are shuffled. Check results and a text report are written to the audit layer.
    Failed checks do not raise an exception.
    """
    run_at = datetime.now(UTC)
    monthly_df = (
        compare_group_checksums(
            source, target, **{MONTH_COLUMN: RAW_BOOKING_MONTH_EXPR}
        )
        .join(_count_unbalanced_currencies(source, target), MONTH_COLUMN, "left")
        .join(_count_pending_changes(changes, cutover_at), MONTH_COLUMN, "full")
        .fillna(0)
        .select(
            "*",
            *alias_exprs(
                failed_checks=f"array_join({all_matching_labels(_FAILURE_CONDITIONS)}, ',')"
            ),
        )
    )
    monthly_df = materialize(monthly_df, "months")
    checks_expr = explode_rows(
        {
            "check_name": literal(name),
            "status": first_matching_label({"FAILED": condition}, "PASSED"),
        }
        for name, condition in _FAILURE_CONDITIONS.items()
    )
    check_log_table(warehouse).append(
        monthly_df.selectExpr(f"{literal(run_at)} AS run_at", MONTH_COLUMN, checks_expr)
    )

    count_columns = ("source_rows", "target_rows", "unbalanced_currencies", "backlog")
    verdict_columns = alias_exprs(verdict="if(failed_checks = '', 'PASSED', 'FAILED')")
    result_df = monthly_df.select(
        MONTH_COLUMN, *count_columns, "failed_checks", *verdict_columns
    )
    run_timestamp = run_at.strftime(RUN_STAMP_FORMAT)
    report = _render_report(sorted(result_df.collect()), run_timestamp, cutover_at)
    write_text(
        warehouse.spark,
        f"{warehouse.folder('audit', 'reports')}/cutover_{run_timestamp}.txt",
        report,
    )
    log.info("%s", report)
    return result_df
