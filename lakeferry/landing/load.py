"""Load landed files into a table, using one of three policies for bad and duplicate files.

Files are selected by ID and digest, and their rows go directly from the scan into the table,
so neither file content nor rows are shuffled or written twice. The rows and the load result
are committed atomically.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.functions.values import first_matching_label
from lakeferry.landing.checks import CONTENT_DIGEST
from lakeferry.operators.listed import filter_by_ids
from lakeferry.operators.skew import spread_join
from lakeferry.sources import schemas
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.history import LoadHistory
from lakeferry.sources.parquet_bytes import (
    decode_files,
    get_file_rows,
    get_file_results,
)
from lakeferry.sources.scratch import materialize, materialize_measured
from lakeferry.sources.warehouse import CatalogTable, Warehouse

LANDING_RESULT_SCHEMA = {
    "file_id": "bigint",
    "file_path": "string",
    "digest": "string",
    "status": "string",
    "rows_loaded": "bigint",
}

_ROWS_LOADED_EXPR = "if(status = 'LOADED', row_count, 0)"


def landed_bookings(warehouse: Warehouse) -> CatalogTable:
    """Return the raw table of bookings loaded from files, each with its source ``file_id``."""
    return warehouse.table(
        "raw", "landed_bookings", {"file_id": "bigint", **schemas.BOOKINGS}
    )


def _decode(
    table: BatchTable, files: DataFrame, not_null: Sequence[str] = ()
) -> DataFrame:
    schema = {
        name: sql_type for name, sql_type in table.schema.items() if name != "file_id"
    }
    return decode_files(files, schema, not_null)


def _stage_rows(
    table: BatchTable, files: DataFrame, not_null: Sequence[str] = ()
) -> None:
    decoded_df = _decode(table, files.select("file_id", "content"), not_null)
    table.stage(get_file_rows(decoded_df, "file_id"), table.next_batch())


def _stage_valid_files(
    table: BatchTable, files: DataFrame, not_null: Sequence[str] = ()
) -> DataFrame:
    """Stage rows from valid files and return each file's ``problem`` and ``row_count``.

    A file that produced rows is valid, so only the others are decoded again to get the reason.
    """
    _stage_rows(table, files, not_null)
    staged_by_file = table.read_batches([table.next_batch()]).groupBy("file_id")
    valid_df = staged_by_file.agg(
        *alias_exprs(problem="string(NULL)", row_count="count(*)")
    )
    unstaged_df = filter_by_ids(
        files.select("file_id", "content"), valid_df.select("file_id"), "left_anti"
    )
    return valid_df.unionByName(get_file_results(_decode(table, unstaged_df, not_null)))


def _commit_load(table: BatchTable, result_df: DataFrame) -> DataFrame:
    """Write the load result and publish it atomically with the staged rows."""
    history = LoadHistory(table, dict(result_df.dtypes))
    batch_id = table.next_batch()
    history.stage(result_df, batch_id)
    history.publish(batch_id)
    return history.read([batch_id]).drop("batch_id")


def load_skipping_bad_files(
    table: BatchTable, files: DataFrame, not_null: Sequence[str] = ()
) -> DataFrame:
    """Append valid files, skip bad files entirely, and return one result row per file."""
    result_df = _stage_valid_files(table, files, not_null).select(
        "file_id",
        *alias_exprs(
            status="if(problem IS NULL, 'LOADED', 'SKIPPED')",
            skip_reason="problem",
            rows_loaded="row_count",
        ),
    )
    return _commit_load(table, result_df)


def load_whole_deliveries(table: BatchTable, files: DataFrame) -> DataFrame:
    """Append only deliveries whose files are all valid, and return one result row per delivery."""
    decoded_df = _decode(
        table, files.select("file_id", "delivery_id", "landed_at", "content")
    )
    first_bad_file_expr = (
        "min(struct(landed_at, file_id)) FILTER (WHERE problem IS NOT NULL)"
    )
    result_df = (
        get_file_results(decoded_df)
        .groupBy("delivery_id")
        .agg(
            *alias_exprs(
                file_count="count(*)",
                bad_files="count(problem)",
                first_bad_file_id=f"({first_bad_file_expr}).file_id",
                status="if(count(problem) = 0, 'LOADED', 'ABORTED')",
                rows_loaded="if(count(problem) = 0, sum(row_count), 0)",
            )
        )
    )
    result_df = materialize(result_df, "deliveries")
    valid_ids_df = result_df.filter("status = 'LOADED'").select("delivery_id")
    _stage_rows(table, filter_by_ids(files, valid_ids_df))
    return _commit_load(table, result_df)


def read_landing_history(table: BatchTable) -> DataFrame:
    """Return the per-file results of all ``load_new_files`` runs, with each load's ``batch_id``."""
    return LoadHistory(table, LANDING_RESULT_SCHEMA).read()


def load_new_files(table: BatchTable, files: DataFrame) -> DataFrame:
    """Incrementally load new files and return one result row per previously unseen upload.

    A file is ALREADY_LOADED if both its path and content match an earlier upload. New content at
    an existing path and existing content at a new path are both loaded.
    """
    history_df = read_landing_history(table).drop("batch_id")
    if table.batches():
        files = filter_by_ids(
            files, files.select("file_id").join(history_df, "file_id", "left_anti")
        )
    incoming_df = files.select(
        "file_id", "file_path", "landed_at", *alias_exprs(digest=CONTENT_DIGEST)
    )
    incoming_df, metrics = materialize_measured(
        incoming_df, "offered", files="count(*)"
    )
    if not metrics["files"]:
        return history_df.limit(0)

    # Files already loaded take precedence; among new duplicates, keep the earliest upload.
    dedupe_keys = ["file_path", "digest"]
    loaded_df = history_df.filter("status = 'LOADED'")
    loaded_df = loaded_df.join(
        incoming_df.select(*dedupe_keys).distinct(), dedupe_keys, "left_semi"
    )
    candidates_df = incoming_df.unionByName(
        loaded_df.select(*dedupe_keys, "file_id"), allowMissingColumns=True
    )
    first_ids_df = candidates_df.groupBy(*dedupe_keys).agg(
        *alias_exprs(first="min(struct(landed_at, file_id)).file_id")
    )
    incoming_df = materialize(
        spread_join(incoming_df, first_ids_df, dedupe_keys), "offered"
    )

    deduped_df = filter_by_ids(
        files, incoming_df.filter("file_id = first").select("file_id")
    )
    file_results_df = _stage_valid_files(table, deduped_df).withColumnRenamed(
        "file_id", "first"
    )
    status_conditions = {
        "BAD": "problem IS NOT NULL",
        "ALREADY_LOADED": "file_id <> first",
    }
    result_df = (
        spread_join(incoming_df, file_results_df, ["first"], "left")
        .select(
            "*", *alias_exprs(status=first_matching_label(status_conditions, "LOADED"))
        )
        .select(
            "file_id",
            *dedupe_keys,
            "status",
            *alias_exprs(rows_loaded=_ROWS_LOADED_EXPR),
        )
    )
    return _commit_load(table, result_df)
