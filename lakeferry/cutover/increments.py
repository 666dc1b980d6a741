"""Keep all four booking layers in sync with the change log and reconcile after each increment."""

import logging
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame

from lakeferry.cutover import tables
from lakeferry.cutover.changes import unapplied_changes
from lakeferry.functions.sql import alias_exprs
from lakeferry.migration.enrich import enrich
from lakeferry.operators.gates import slo_verdict_sql
from lakeferry.operators.routing import clean_rows, error_rows
from lakeferry.plans.spec import Thresholds
from lakeferry.plans.travel import BOOKINGS, IS_CONFIRMED
from lakeferry.session import run_concurrently
from lakeferry.sources.frames import union_all
from lakeferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_SCHEMA = {
    "load_round": "int",
    "raw_rows": "bigint",
    "staging_rows": "bigint",
    "error_rows": "bigint",
    "wide_rows": "bigint",
    "confirmed_rows": "bigint",
    "slo": "string",
}


class BookingLayers:
    """Raw, staging, error and wide cutover booking tables, enriched from two clean dimensions."""

    def __init__(
        self,
        warehouse: Warehouse,
        customers: DataFrame,
        hotels: DataFrame,
        thresholds: Thresholds = Thresholds(),
    ):
        self.spark = warehouse.spark
        self.thresholds = thresholds
        self.customers, self.hotels = customers, hotels
        self.tables = {
            "raw": tables.bookings_by_month(warehouse),
            "staging": tables.staging_by_month(warehouse),
            "errors": tables.errors_by_month(warehouse),
            "wide": tables.wide_by_month(warehouse),
        }
        self.reports = warehouse.table("audit", "increments", REPORT_SCHEMA)

    def store(self, bookings: DataFrame) -> None:
        """Run a full load of every layer from raw bookings and reset the reports to round 0."""
        layer_dfs = self._derived(bookings)
        run_concurrently(
            self.spark,
            [
                partial(table.replace, layer_dfs[name])
                for name, table in self.tables.items()
            ],
        )
        self.reports.replace(self._reconciled(0), number=0)

    def apply(self, changes: DataFrame, load_round: int | None = None) -> None:
        """Transform and enrich only the changed bookings, then append a reconciliation report.

        ``load_round`` defaults to the next round. Changes are marked as applied only after all
        layers are written, so an interrupted call is safe to retry. Changes may arrive out of
        order or more than once.
        """
        with unapplied_changes(self.tables["raw"], changes) as pending:
            keys = pending.select(BOOKINGS.key)
            layer_dfs = self._derived(pending.filter("NOT is_deleted"))
            jobs = [
                partial(table.replace_keys, keys, layer_dfs[name])
                for name, table in self.tables.items()
            ]
            run_concurrently(self.spark, jobs)
        load_round = (
            self.reports.progress("number") + 1 if load_round is None else load_round
        )
        self.reports.append(self._reconciled(load_round), number=load_round)
        log.info(
            "Increment %d is applied; its report is in %s",
            load_round,
            self.reports.name,
        )

    def _derived(self, raw_bookings: DataFrame) -> dict[str, DataFrame]:
        clean_bookings = clean_rows(raw_bookings, BOOKINGS)
        return {
            "raw": raw_bookings,
            "staging": clean_bookings,
            "errors": error_rows(raw_bookings, BOOKINGS, datetime.now(UTC)),
            "wide": enrich(clean_bookings, self.customers, self.hotels),
        }

    def _reconciled(self, load_round: int) -> DataFrame:
        all_layers = union_all(
            table.read().select(
                *alias_exprs(
                    layer=f"'{name}'",
                    confirmed=IS_CONFIRMED if name == "wide" else "false",
                )
            )
            for name, table in self.tables.items()
        )
        count_exprs = alias_exprs(
            source_rows="count_if(layer = 'raw')",
            staging_rows="count_if(layer = 'staging')",
            error_rows="count_if(layer = 'errors')",
            wide_rows="count_if(layer = 'wide')",
            confirmed_rows="count_if(confirmed)",
        )
        slo_expr = slo_verdict_sql(self.thresholds)
        return all_layers.agg(*count_exprs).select(
            "*",
            *alias_exprs(
                load_round=str(load_round), raw_rows="source_rows", slo=slo_expr
            ),
        )
