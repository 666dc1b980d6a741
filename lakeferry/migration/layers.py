"""Define the warehouse's raw, staging and error tables and load them from the lake."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from lakeferry.functions.sql import Schema, literal, alias_exprs
from lakeferry.migration.load import FILE_RESULT_SCHEMA, LoadResult, load_folder
from lakeferry.plans.spec import TableSpec
from lakeferry.session import run_concurrently
from lakeferry.sources.folders import MixedLayout
from lakeferry.sources.frames import from_records, union_all
from lakeferry.sources.history import LoadHistory
from lakeferry.sources.lake import Lake, Stage
from lakeferry.sources.warehouse import CatalogTable, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LayerTable:
    """The definition of a typed table in one layer of the warehouse."""

    layer: str
    name: str
    schema: Schema
    not_null: Sequence[str] = ()

    def open(self, warehouse: Warehouse) -> CatalogTable:
        """Return the catalog table, creating an empty one if it does not exist."""
        return warehouse.table(self.layer, self.name, self.schema)


def raw_table(spec: TableSpec) -> LayerTable:
    """Define the raw table, which mirrors an export including its invalid rows."""
    return LayerTable("raw", spec.name, spec.columns)


def staging_table(spec: TableSpec) -> LayerTable:
    """Define the staging table, which holds clean, typed rows."""
    return LayerTable("staging", spec.name, spec.staging_schema, spec.not_null)


def error_table(spec: TableSpec) -> LayerTable:
    """Define the error table, which holds rejected rows."""
    return LayerTable("errors", f"{spec.name}_errors", spec.error_schema)


def get_layer_tables(specs: Sequence[TableSpec]) -> list[LayerTable]:
    """Return all table definitions, ordered by layer: raw, staging, then errors."""
    return [
        factory(spec)
        for factory in (raw_table, staging_table, error_table)
        for spec in specs
    ]


def create_layers(
    warehouse: Warehouse, specs: Sequence[TableSpec]
) -> list[CatalogTable]:
    """Create any missing databases and typed tables, preserving existing rows.

    This also registers an existing warehouse in a session that has no persistent metastore.
    """
    return [table.open(warehouse) for table in get_layer_tables(specs)]


def _register_stage_view(warehouse: Warehouse, stage: Stage, spec: TableSpec) -> None:
    try:
        stage.create_view(warehouse.spark, spec.name, ignoreCorruptFiles="true")
    except (AnalysisException, MixedLayout) as error:
        log.warning(
            "SQL can't read %s in %s as one table: %s", spec.name, stage.name, error
        )


def _load(
    warehouse: Warehouse,
    table: LayerTable,
    stage: Stage,
    spec: TableSpec,
    **load_options: bool,
) -> LoadResult:
    """Load a stage's new files, or all files if it was rewritten, and register its SQL view."""
    folder = stage.locate(warehouse.spark, spec.name)
    load = partial(
        load_folder, table.open(warehouse), folder, not_null=table.not_null, mirror=True
    )
    jobs = [
        partial(load, **load_options),
        partial(_register_stage_view, warehouse, stage, spec),
    ]
    return run_concurrently(warehouse.spark, jobs)[0]


def load_raw(
    warehouse: Warehouse, stage: Stage, spec: TableSpec, replace: bool = False
) -> LoadResult:
    """Load raw files. Any bad file aborts the load, as the raw layer must mirror the source."""
    return _load(warehouse, raw_table(spec), stage, spec, replace=replace)


def load_staging(
    warehouse: Warehouse, lake: Lake, spec: TableSpec, replace: bool = False
) -> LoadResult:
    """Load clean rows, skipping entire files that are corrupt or violate a not-null constraint."""
    table = staging_table(spec)
    return _load(
        warehouse, table, lake.staging, spec, skip_bad_files=True, replace=replace
    )


def load_errors(
    warehouse: Warehouse, lake: Lake, spec: TableSpec, replace: bool = False
) -> LoadResult:
    """Load rejected rows, skipping corrupt files entirely."""
    table = error_table(spec)
    return _load(
        warehouse, table, lake.errors, spec, skip_bad_files=True, replace=replace
    )


def read_load_history(warehouse: Warehouse, tables: Sequence[LayerTable]) -> DataFrame:
    """Read the recorded result of every file loaded or skipped for the given tables."""
    return union_all(
        LoadHistory(table.open(warehouse), FILE_RESULT_SCHEMA)
        .read()
        .select(
            *alias_exprs(layer=literal(table.layer), table_name=literal(table.name)),
            *FILE_RESULT_SCHEMA,
        )
        for table in tables
    )


def count_rows(
    warehouse: Warehouse, tables: Sequence[LayerTable]
) -> dict[tuple[str, str], int]:
    """Return row counts keyed by layer and table name, reading only Parquet footers."""
    counts = run_concurrently(
        warehouse.spark, [table.open(warehouse).count for table in tables]
    )
    return {(table.layer, table.name): count for table, count in zip(tables, counts)}


def build_row_count_report(
    warehouse: Warehouse, tables: Sequence[LayerTable]
) -> DataFrame:
    """Return ``count_rows`` as a DataFrame of ``layer``, ``table_name`` and ``table_rows``."""
    schema = {"layer": "string", "table_name": "string", "table_rows": "bigint"}
    records = [
        {"layer": layer, "table_name": name, "table_rows": row_count}
        for (layer, name), row_count in count_rows(warehouse, tables).items()
    ]
    return from_records(warehouse.spark, records, schema)
