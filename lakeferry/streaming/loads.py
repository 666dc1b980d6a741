"""Streaming jobs that load and clean bookings as they arrive."""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.landing.load import landed_bookings, read_landing_history, load_new_files
from lakeferry.migration.layers import error_table, staging_table
from lakeferry.operators import routing
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS
from lakeferry.session import run_concurrently
from lakeferry.sources.warehouse import Warehouse
from lakeferry.streaming.base import StreamJob


class LoadFiles(StreamJob):
    """Appends each landed file to the raw table exactly once, skipping bad files.

    The load history records every landed file, so replaying a batch is a no-op.
    """

    name = "load_files"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.table = landed_bookings(warehouse)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        load_new_files(self.table, batch_df)

    def paths(self) -> DataFrame:
        """Return file counts by load status and the total rows loaded for each path."""
        return (
            read_landing_history(self.table)
            .groupBy("file_path")
            .agg(
                *alias_exprs(
                    loaded_files="count_if(status = 'LOADED')",
                    repeated_files="count_if(status = 'ALREADY_LOADED')",
                    bad_files="count_if(status = 'BAD')",
                    rows_loaded="sum(rows_loaded)",
                )
            )
        )


class Transform(StreamJob):
    """Routes incoming raw rows to the staging and error tables and records per-batch counts."""

    def __init__(self, warehouse: Warehouse, spec: TableSpec = BOOKINGS):
        super().__init__(warehouse)
        self.name = f"transform_{spec.name}"
        self.spec = spec
        self.staging = staging_table(spec).open(warehouse)
        self.errors = error_table(spec).open(warehouse)
        counts_schema = dict.fromkeys(
            ["stream_batch", *routing.route_count_aggregates(spec)], "bigint"
        )
        self.counts = warehouse.table("audit", f"{spec.name}_batches", counts_schema)

    def write(self, batch_df: DataFrame, batch_id: int) -> None:
        count_exprs = alias_exprs(
            stream_batch=str(batch_id), **routing.route_count_aggregates(self.spec)
        )
        outputs = [
            (self.staging, routing.clean_rows(batch_df, self.spec)),
            (self.errors, routing.error_rows(batch_df, self.spec, datetime.now(UTC))),
            (self.counts, batch_df.agg(*count_exprs)),
        ]
        append_tasks = [
            partial(table.append, df, stream_batch=batch_id) for table, df in outputs
        ]
        run_concurrently(batch_df.sparkSession, append_tasks)
