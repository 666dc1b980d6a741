"""Clean each delivery, run the data quality gates, and publish the deliveries that pass."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.functions.values import all_matching_labels, first_matching_label
from lakeferry.landing.checks import CONTENT_DIGEST
from lakeferry.migration.layers import error_table, staging_table
from lakeferry.operators import routing
from lakeferry.operators.listed import filter_by_ids
from lakeferry.plans.spec import TableSpec, Thresholds
from lakeferry.plans.travel import BOOKINGS
from lakeferry.session import run_concurrently
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.history import LoadHistory
from lakeferry.sources.parquet_bytes import decode_files, get_file_rows, read_footers
from lakeferry.sources.warehouse import CatalogTable, Warehouse

GATES = ("volume", "ratio", "errors")
_COUNTED_FILES_SCHEMA = {
    "file_id": "bigint",
    "delivery_id": "bigint",
    "declared_rows": "bigint",
}


def delivery_gates_table(
    warehouse: Warehouse, spec: TableSpec = BOOKINGS
) -> CatalogTable:
    """Return the audit table of row counts and gate results for each validated delivery."""
    count_fields = dict.fromkeys(
        ("delivery_id", "source_rows", "clean_rows", "error_rows"), "bigint"
    )
    outcome_fields = {"failed_gates": "string", "published_rows": "bigint"}
    gate_fields = {f"{gate}_gate": "string" for gate in GATES}
    return warehouse.table(
        "audit", f"{spec.name}_deliveries", count_fields | outcome_fields | gate_fields
    )


def _read_file_rows(
    files: DataFrame, manifest_df: DataFrame, spec: TableSpec
) -> DataFrame:
    files = filter_by_ids(files, manifest_df.select("file_id")).select(
        "delivery_id", "content"
    )
    return get_file_rows(decode_files(files, spec.columns), "delivery_id")


def _validate_new_deliveries(
    audit_log: BatchTable, files: DataFrame, spec: TableSpec, thresholds: Thresholds
) -> None:
    """Validate new deliveries and log the results with a deduplicated manifest of their files."""
    if audit_log.batches():
        delivery_ids_df = files.select("delivery_id").distinct()
        files = filter_by_ids(
            files, delivery_ids_df.join(audit_log.read(), "delivery_id", "left_anti")
        )
    manifest_df = (
        read_footers(files.select("*", *alias_exprs(digest=CONTENT_DIGEST)))
        .groupBy("delivery_id", "file_path", "digest")
        .agg(*alias_exprs(file_id="min(file_id)", declared_rows="max(declared_rows)"))
    )
    history = LoadHistory(audit_log, _COUNTED_FILES_SCHEMA)
    batch_id = audit_log.next_batch()
    if not history.stage(manifest_df, batch_id, files="count(*)")["files"]:
        return
    manifest_df = history.read([batch_id])

    by_delivery = _read_file_rows(files, manifest_df, spec).groupBy("delivery_id")
    pass_conditions = {
        "volume": f"source_rows >= {max(spec.min_rows, 1)}",
        "ratio": f"try_divide(clean_rows, source_rows) >= {literal(thresholds.min_row_ratio)}",
        "errors": f"try_divide(error_rows, source_rows) <= {literal(thresholds.max_error_rate)}",
    }
    gate_exprs = {
        f"{gate}_gate": first_matching_label(
            {"PASSED": pass_conditions[gate]}, "FAILED"
        )
        for gate in GATES
    }
    failed_gates_expr = all_matching_labels(
        {gate: f"{gate}_gate = 'FAILED'" for gate in GATES}
    )
    result_df = (
        manifest_df.groupBy("delivery_id")
        .agg(*alias_exprs(source_rows="sum(declared_rows)"))
        .join(
            by_delivery.agg(*alias_exprs(**routing.route_count_aggregates(spec))),
            "delivery_id",
            "left",
        )
        .fillna(0)
        .select("*", *alias_exprs(**gate_exprs))
        .select("*", *alias_exprs(failed_gates=f"array_join({failed_gates_expr}, ',')"))
        .select(
            "*", *alias_exprs(published_rows="if(failed_gates = '', clean_rows, 0)")
        )
    )
    audit_log.stage(result_df, batch_id)
    history.publish(batch_id)


def migrate_deliveries(
    warehouse: Warehouse,
    files: DataFrame,
    spec: TableSpec = BOOKINGS,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Validate each delivery once, stage the clean rows of those that pass, and return all results.

    To pass, a delivery's footer row count must reach ``spec.min_rows``, and its clean and rejected
    row ratios must meet ``thresholds``. Rows in a bad file count as neither clean nor rejected.
    A file sent twice in a delivery counts once. Rejected rows go to the error table whether or not
    the delivery passes.

    Results are logged first, and each table checkpoints the last audit log batch it processed.
    A failed delivery therefore never reaches staging, and a rerun appends only what an interrupted
    run missed.
    """
    audit_log = delivery_gates_table(warehouse, spec)
    run_at = datetime.now(UTC)
    _validate_new_deliveries(audit_log, files, spec, thresholds)

    def append_pending(table: BatchTable, condition: str, route_rows) -> None:
        if pending_batches := audit_log.batches()[
            table.progress("delivery_batch") + 1 :
        ]:
            deliveries_df = audit_log.read_batches(pending_batches).filter(condition)
            manifest_df = LoadHistory(audit_log, _COUNTED_FILES_SCHEMA).read(
                pending_batches
            )
            rows_df = _read_file_rows(
                files, manifest_df.join(deliveries_df, "delivery_id", "left_semi"), spec
            )
            table.append(route_rows(rows_df), delivery_batch=pending_batches[-1])

    staging, errors = (
        factory(spec).open(warehouse) for factory in (staging_table, error_table)
    )
    run_concurrently(
        warehouse.spark,
        [
            lambda: append_pending(
                staging, "failed_gates = ''", lambda df: routing.clean_rows(df, spec)
            ),
            lambda: append_pending(
                errors,
                "error_rows > 0",
                lambda df: routing.error_rows(df, spec, run_at),
            ),
        ],
    )
    return audit_log.read()
