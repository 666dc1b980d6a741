"""Migration job entry points that take a Spark session and an exports folder.

Each job runs against its own scratch lake and warehouse and returns its output.
"""

from dataclasses import asdict
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import literal, alias_exprs
from lakeferry.migration import layers
from lakeferry.migration.enrich import (
    WIDE_TABLE,
    build_wide_table,
    enrich_exports,
    read_clean,
    read_dimensions,
)
from lakeferry.migration.ingest import IngestFailed, copy_to_raw, ingest, read_export
from lakeferry.migration.report import reconcile
from lakeferry.migration.run import Migration
from lakeferry.migration.star import build_star, read_star
from lakeferry.migration.trace import trace_ids
from lakeferry.migration.transform import quarantine_unrouted, transform
from lakeferry.operators import gates, routing
from lakeferry.plans.orders import ORDER_TABLES
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS, TRAVEL_TABLES
from lakeferry.session import run_concurrently
from lakeferry.sources.exports import read_table
from lakeferry.sources.frames import from_records, union_all
from lakeferry.sources.lake import Lake, Stage
from lakeferry.sources.warehouse import Warehouse

_ALL_TABLES = [*layers.get_layer_tables(TRAVEL_TABLES), WIDE_TABLE]


def _get_exports_stage(folder: str) -> Stage:
    """Use the exports folder as the raw stage to avoid copying the files first."""
    return Stage("exports", folder)


def _copy_without_validation(
    spark: SparkSession, folder: str, lake: Lake, spec: TableSpec
) -> None:
    export = read_export(spark, folder, spec.name, spec.columns)
    copy_to_raw(export, export.count(), lake, spec.name)


def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the exports, stopping at the first that is missing or below its minimum row count."""
    try:
        results = ingest(spark, folder, Lake.scratch(spark))
    except IngestFailed as error:
        results = error.results
    schema = {
        "table_name": "string",
        "min_rows": "bigint",
        "source_rows": "bigint",
        "status": "string",
        "copied_rows": "bigint",
    }
    return from_records(spark, map(asdict, results), schema)


def _transform_and_union_outputs(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    error_column_renames: dict[str, str],
) -> DataFrame:
    """Transform a table and union its clean and error rows, renaming unparsed date columns."""
    lake = Lake.scratch(spark)
    transform(spark, spec, lake, source=_get_exports_stage(folder))
    clean_df = lake.staging.read_written(spark, spec.name, spec.staging_schema)
    errors_df = lake.errors.read_written(spark, spec.name, spec.error_schema)
    return clean_df.selectExpr("'clean' AS route", "*").unionByName(
        errors_df.withColumnsRenamed(error_column_renames).selectExpr(
            "'error' AS route", "*"
        ),
        allowMissingColumns=True,
    )


def transform_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Transform hotels; return clean rows and those rejected for a null city or a rating of 0."""
    return _transform_and_union_outputs(spark, folder, HOTELS, {})


def transform_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Transform customers; return clean rows and those rejected for a null email or bad date."""
    return _transform_and_union_outputs(
        spark, folder, CUSTOMERS, {"signup_date": "signup_text"}
    )


def transform_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Label bookings and parse dates; return clean rows and those rejected for status or price."""
    error_column_renames = {"check_in": "check_in_text", "check_out": "check_out_text"}
    return _transform_and_union_outputs(spark, folder, BOOKINGS, error_column_renames)


def transform_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the order tables from their specs alone; count rows by route and error reason."""
    lake = Lake.scratch(spark)

    def transform_and_count(spec: TableSpec) -> DataFrame:
        result = transform(spark, spec, lake, source=_get_exports_stage(folder))
        non_error_counts_df = from_records(
            spark,
            [
                {"route": "clean", "row_count": result.clean_rows},
                {"route": "unrouted", "row_count": result.unrouted_rows},
            ],
            {"route": "string", "error_reason": "string", "row_count": "bigint"},
        )
        errors_df = lake.errors.read_written(
            spark, spec.name, {"error_reason": "string"}
        )
        errors_df = errors_df.groupBy("error_reason").agg(
            *alias_exprs(route="'error'", row_count="count(*)")
        )
        counts_df = non_error_counts_df.filter("row_count > 0").unionByName(errors_df)
        return counts_df.select(*alias_exprs(table_name=literal(spec.name)), "*")

    return union_all(
        run_concurrently(
            spark, [partial(transform_and_count, spec) for spec in ORDER_TABLES]
        )
    )


def split_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total, clean, rejected and unrouted row counts for each export."""
    return union_all(
        read_table(spark, folder, spec.name).agg(
            *alias_exprs(
                table_name=literal(spec.name), **routing.route_count_aggregates(spec)
            )
        )
        for spec in TRAVEL_TABLES
    )


def unrouted_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the rows that are neither clean nor rejected, and return their IDs."""
    lake = Lake.scratch(spark)

    def quarantine_rows(spec: TableSpec) -> DataFrame:
        quarantine_unrouted(spark, spec, lake, source=_get_exports_stage(folder))
        schema = {spec.key: "bigint", "null_column": "string"}
        quarantined_df = lake.quarantine.read_written(spark, spec.name, schema)
        return quarantined_df.select(
            *alias_exprs(table_name=literal(spec.name), row_id=spec.key), "null_column"
        )

    return union_all(
        run_concurrently(
            spark, [partial(quarantine_rows, spec) for spec in TRAVEL_TABLES]
        )
    )


def clean_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the hotels staging table without writing anything."""
    return read_clean(spark, folder, HOTELS)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the customers staging table without writing anything."""
    return read_clean(spark, folder, CUSTOMERS)


def clean_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the bookings staging table without writing anything."""
    return read_clean(spark, folder, BOOKINGS)


def _get_rejected_rows(spark: SparkSession, folder: str, spec: TableSpec) -> DataFrame:
    raw_df = read_table(spark, folder, spec.name)
    return routing.error_rows(raw_df, spec, datetime.now(UTC)).drop("error_timestamp")


def hotels_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the rejected hotels, with one row per rule violation."""
    return _get_rejected_rows(spark, folder, HOTELS)


def customers_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the rejected customers, with one row per rule violation."""
    return _get_rejected_rows(spark, folder, CUSTOMERS)


def bookings_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the rejected bookings, with one row per booking for its first rule violation."""
    return _get_rejected_rows(spark, folder, BOOKINGS)


def gate_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Check raw and clean rows against staging's not-null constraints to verify rule coverage."""
    results = []
    for spec in TRAVEL_TABLES:
        raw_df = read_table(spark, folder, spec.name)
        for layer, df in (
            ("raw", raw_df),
            ("staging", routing.clean_rows(raw_df, spec)),
        ):
            label_columns = alias_exprs(
                layer=literal(layer), table_name=literal(spec.name)
            )
            results.append(
                gates.gate_not_null(df, spec.not_null).select(*label_columns, "*")
            )
    return union_all(results)


def load_raw_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables twice to demonstrate that the load is idempotent."""
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)

    def load_twice(spec: TableSpec) -> dict:
        _copy_without_validation(spark, folder, lake, spec)
        return {
            "table_name": spec.name,
            "first_load_rows": layers.load_raw(warehouse, lake.raw, spec).rows_loaded,
            "second_load_rows": layers.load_raw(warehouse, lake.raw, spec).rows_loaded,
            "table_rows": layers.raw_table(spec).open(warehouse).count(),
        }

    results = run_concurrently(
        spark, [partial(load_twice, spec) for spec in TRAVEL_TABLES]
    )
    schema = {
        name: "string" if name == "table_name" else "bigint" for name in results[0]
    }
    return from_records(spark, results, schema)


def trace_through_stages(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each ID through the raw, staging and error stages, querying them in place with SQL."""
    lake = Lake.scratch(spark)

    def trace_table(spec: TableSpec) -> DataFrame:
        _copy_without_validation(spark, folder, lake, spec)
        transform(spark, spec, lake)
        return trace_ids(spark, lake, spec)

    return union_all(
        run_concurrently(spark, [partial(trace_table, spec) for spec in TRAVEL_TABLES])
    )


def _transform_and_load(
    warehouse: Warehouse, lake: Lake, folder: str, spec: TableSpec
) -> None:
    transform(warehouse.spark, spec, lake, source=_get_exports_stage(folder))
    loaders = (layers.load_staging, layers.load_errors)
    run_concurrently(
        warehouse.spark, [partial(load, warehouse, lake, spec) for load in loaders]
    )


def load_staging_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Transform the exports, load the typed staging and error tables, and return row counts."""
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    jobs = [
        partial(_transform_and_load, warehouse, lake, folder, spec)
        for spec in TRAVEL_TABLES
    ]
    run_concurrently(spark, jobs)
    loaded_tables = [
        table for table in _ALL_TABLES if table.layer in ("staging", "errors")
    ]
    return layers.build_row_count_report(warehouse, loaded_tables)


def bookings_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Build the analytics table by joining each clean booking to its customer and hotel."""
    warehouse = Warehouse.scratch(spark)

    def load_staging_table(spec: TableSpec) -> None:
        layers.staging_table(spec).open(warehouse).append(
            read_clean(spark, folder, spec)
        )

    run_concurrently(
        spark, [partial(load_staging_table, spec) for spec in TRAVEL_TABLES]
    )
    return build_wide_table(warehouse)


def build_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per clean booking, joined to customer and hotel on stable surrogate keys."""
    warehouse = Warehouse.scratch(spark)
    build_star(
        warehouse, read_clean(spark, folder, BOOKINGS), *read_dimensions(spark, folder)
    )
    customer_columns = (
        "customer_key",
        "customer_id",
        "customer_member",
        "customer_email",
    )
    hotel_columns = ("hotel_key", "hotel_id", "hotel_member", "hotel_city")
    return read_star(warehouse).select(
        "booking_id", "price", "currency", *customer_columns, *hotel_columns
    )


def _load_all_layers(spark: SparkSession, folder: str) -> Warehouse:
    lake = Lake.scratch(spark)
    warehouse = Warehouse.scratch(spark)
    layers.create_layers(warehouse, TRAVEL_TABLES)
    jobs = [
        partial(_transform_and_load, warehouse, lake, folder, spec)
        for spec in TRAVEL_TABLES
    ]
    jobs += [
        partial(layers.load_raw, warehouse, _get_exports_stage(folder), spec)
        for spec in TRAVEL_TABLES
    ]
    run_concurrently(spark, jobs)
    return warehouse


def load_result(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw, staging and error tables and return each file's status and row count."""
    history_df = layers.read_load_history(
        _load_all_layers(spark, folder), layers.get_layer_tables(TRAVEL_TABLES)
    )
    file_name = alias_exprs(file_name="substring_index(file_path, '/', -1)")
    return history_df.select(
        "layer", "table_name", *file_name, "status", "skip_reason", "rows_loaded"
    )


def reconciliation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load all layers without minimum row count checks and return each table's SLO result."""
    warehouse = _load_all_layers(spark, folder)
    build_wide_table(warehouse)
    return reconcile(warehouse)


def layer_census(spark: SparkSession, folder: str) -> DataFrame:
    """Dry run: compute row counts for the migration's ten output tables without writing them."""

    def count_table_rows(table: layers.LayerTable, df: DataFrame) -> DataFrame:
        label_exprs = {"layer": literal(table.layer), "table_name": literal(table.name)}
        return df.agg(*alias_exprs(**label_exprs, table_rows="count(*)"))

    counts = [count_table_rows(WIDE_TABLE, enrich_exports(spark, folder))]
    for spec in TRAVEL_TABLES:
        counts += [
            count_table_rows(
                layers.raw_table(spec), read_table(spark, folder, spec.name)
            ),
            count_table_rows(
                layers.staging_table(spec), read_clean(spark, folder, spec)
            ),
            count_table_rows(
                layers.error_table(spec), _get_rejected_rows(spark, folder, spec)
            ),
        ]
    return union_all(counts)


def migrate(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full migration and return row counts for the ten output tables."""
    warehouse = Warehouse.scratch(spark)
    Migration(folder, Lake.scratch(spark), warehouse).run()
    return layers.build_row_count_report(warehouse, _ALL_TABLES)


def migrate_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a restart: stop during the staging loads, resume, then rerun the full migration."""
    warehouse = Warehouse.scratch(spark)
    migration = Migration(folder, Lake.scratch(spark), warehouse)
    migration.run(stop_after="load_staging_hotels")
    migration.resume()
    restart_counts_df = layers.build_row_count_report(warehouse, _ALL_TABLES)
    migration.run()
    rerun_counts_df = layers.build_row_count_report(warehouse, _ALL_TABLES)
    return restart_counts_df.withColumnRenamed("table_rows", "rows_after_restart").join(
        rerun_counts_df.withColumnRenamed("table_rows", "rows_after_rerun"),
        ["layer", "table_name"],
    )
