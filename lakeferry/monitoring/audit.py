"""Warehouse audit tables for per-run row counts and quality gate results."""

from pyspark.sql import DataFrame

from lakeferry.monitoring.runs import build_dashboard_series
from lakeferry.operators.gates import build_gate_records
from lakeferry.plans.spec import Thresholds
from lakeferry.sources import schemas
from lakeferry.sources.batches import KeyedTable
from lakeferry.sources.warehouse import CatalogTable, Warehouse

GATE_LOG_SCHEMA = {
    "count_id": "bigint",
    "gate": "string",
    "run_id": "bigint",
    "table_name": "string",
    "measured": "double",
    "threshold": "double",
    "status": "string",
    "message": "string",
}

RUN_HISTORY_SCHEMA = {
    "run_id": "bigint",
    "series": "string",
    "label": "string",
    "amount": "double",
    "slo": "string",
}


def run_counts(warehouse: Warehouse) -> CatalogTable:
    """Return the audit table of source, staging and error row counts."""
    return warehouse.table("audit", "run_counts", schemas.RUN_COUNTS)


def gate_log(warehouse: Warehouse) -> CatalogTable:
    """Return the audit table of results from the two reconciliation gates."""
    return warehouse.table("audit", "gate_log", GATE_LOG_SCHEMA)


def run_history(warehouse: Warehouse) -> KeyedTable:
    """Return the table of dashboard series, keyed by run."""
    path = warehouse.folder("audit", "run_history")
    return KeyedTable(warehouse.spark, path, RUN_HISTORY_SCHEMA, key="run_id")


def save_counts(warehouse: Warehouse, counts_df: DataFrame) -> None:
    """Append row count reports to the audit table."""
    run_counts(warehouse).append(counts_df)


def save_gate_records(
    warehouse: Warehouse, counts_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> None:
    """Evaluate both gates on the row count reports and append the results to the gate log."""
    gate_log(warehouse).append(build_gate_records(counts_df, thresholds))


def save_dashboard_series(
    warehouse: Warehouse,
    counts_df: DataFrame,
    steps_df: DataFrame,
    thresholds: Thresholds = Thresholds(),
) -> None:
    """Upsert the dashboard series for the given runs, replacing any saved for the same run."""
    run_history(warehouse).upsert(
        build_dashboard_series(counts_df, steps_df, thresholds)
    )
