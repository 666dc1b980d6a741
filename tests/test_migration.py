"""Tests for migration steps, failure handling and restarts, using synthetic exports."""

import logging
import re
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from lakeferry.migration import layers, run
from lakeferry.migration.enrich import WIDE_TABLE, read_clean
from lakeferry.migration.ingest import IngestFailed, ingest
from lakeferry.migration.journal import Journal, read_all_attempts
from lakeferry.migration.report import reconcile
from lakeferry.migration.run import Migration, StepFailed
from lakeferry.migration.star import build_star, get_dimension_table, read_star
from lakeferry.migration.transform import transform
from lakeferry.monitoring import audit, runs
from lakeferry.operators import routing
from lakeferry.operators.gates import MissingColumns
from lakeferry.plans.spec import Thresholds
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS, TRAVEL_TABLES
from lakeferry.rehearsal.subset import write_subset
from lakeferry.rehearsal.synthetic import write_exports
from lakeferry.sources.lake import Lake
from lakeferry.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    make_arrow_table,
    get_file_mtimes,
    inject_failure,
    to_sorted_tuples,
    write_file,
)

EXPECTED_ROW_COUNTS = {
    ("raw", "hotels"): 50,
    ("raw", "customers"): 200,
    ("raw", "bookings"): 500,
    ("staging", "hotels"): 45,
    ("staging", "customers"): 185,
    ("staging", "bookings"): 470,
    ("errors", "hotels_errors"): 5,
    ("errors", "customers_errors"): 15,
    ("errors", "bookings_errors"): 30,
}


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    write_exports(spark, folder)
    return folder


@pytest.fixture(scope="module")
def migrated(spark, exports, tmp_path_factory):
    migration = Migration(
        exports, Lake(str(tmp_path_factory.mktemp("lake"))), Warehouse.scratch(spark)
    )
    return migration, migration.run()


def get_row_counts(warehouse):
    return layers.count_rows(warehouse, layers.get_layer_tables(TRAVEL_TABLES))


def test_all_layers_are_loaded_and_registered_in_catalog(spark, exports, migrated):
    warehouse = migrated[0].warehouse
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS
    raw_df = spark.table(f"{warehouse.prefix}raw.bookings").drop("batch_id")
    assert to_sorted_tuples(raw_df) == to_sorted_tuples(
        spark.read.parquet(f"{exports}/bookings")
    )
    joined_df = spark.sql(
        f"SELECT 1 FROM {warehouse.prefix}staging.bookings "
        f"JOIN {warehouse.prefix}staging.customers USING (customer_id) "
        f"JOIN {warehouse.prefix}staging.hotels USING (hotel_id)"
    )
    assert 0 < WIDE_TABLE.open(warehouse).count() == joined_df.count() < 470


def test_existing_warehouse_can_be_reregistered(spark, migrated):
    warehouse = Warehouse(spark, migrated[0].warehouse.root, "anew_")
    tables = layers.create_layers(warehouse, TRAVEL_TABLES)
    assert [spark.table(table.name).count() for table in tables] == list(
        EXPECTED_ROW_COUNTS.values()
    )


def test_stage_can_be_queried_without_loading(spark, migrated):
    assert (
        spark.table(migrated[0].lake.errors.create_view(spark, "bookings")).count()
        == 30
    )


def test_error_rows_use_run_timestamp(migrated):
    migration, journal = migrated
    for spec in TRAVEL_TABLES:
        errors_df = layers.error_table(spec).open(migration.warehouse).read()
        assert set(to_sorted_tuples(errors_df.select("error_timestamp"))) == {
            (journal.run_at,)
        }


def test_run_writes_gate_log_dashboard_metrics_and_report(migrated):
    migration, journal = migrated
    run_filter = f"run_id = {journal.run_id}"
    gate_log_df = audit.gate_log(migration.warehouse).read().filter(run_filter)
    assert Counter(to_sorted_tuples(gate_log_df.select("gate", "status"))) == {
        ("QG3-ratio", "PASSED"): 3,
        ("QG3-error", "PASSED"): 3,
    }
    metrics = audit.run_history(migration.warehouse).read().filter(run_filter).collect()
    assert Counter(row.series for row in metrics) == {
        "Source": 3,
        "Staging": 3,
        "Errors": 3,
        "Duration": 14,
    }
    assert all(row.amount > 0 for row in metrics)
    reports_dir = Path(migration.warehouse.folder("audit", "reports"))
    report_text = (reports_dir / f"{journal.run_at:%Y-%m-%d_%H-%M-%S}.txt").read_text()
    assert "hotels 50 45 5 0.90 0.10 PASSED" in " ".join(report_text.split())
    assert len(re.findall(r"^Step \w+ +[0-9.]+ s$", report_text, re.MULTILINE)) == 14


def test_slo_failures_are_reported_and_monitoring_reads_run_logs(migrated):
    warehouse = migrated[0].warehouse
    report_df = reconcile(warehouse, thresholds=Thresholds(min_row_ratio=0.93))
    assert [row.slo for row in report_df.collect()] == ["FAILED", "FAILED", "PASSED"]
    assert runs.compute_slo_history(audit.run_counts(warehouse).read()).count() == 6
    assert (
        runs.compute_step_duration_stats(read_all_attempts(warehouse))
        .filter("timed = 1")
        .count()
        == 15
    )


@pytest.mark.parametrize(
    ("customers", "status", "source_rows"),
    [
        (None, "MISSING", None),
        (b"", "EMPTY", 0),
        (0, "EMPTY", 0),
        (149, "TOO_FEW", 149),
    ],
)
def test_ingest_stops_at_first_failed_gate(
    spark, lake, tmp_path, customers, status, source_rows
):
    source = tmp_path / "source"
    write_file(source / "hotels.parquet", pa.table({"hotel_id": range(40)}))
    write_file(source / "bookings.parquet", pa.table({"booking_id": range(400)}))
    if customers == b"":
        write_file(source / "customers" / "_SUCCESS", b"")
    elif customers is not None:
        write_file(
            source / "customers" / "a.parquet",
            pa.table({"id": pa.array(range(customers), pa.int32())}),
        )
    write_file(
        Path(lake.raw.folder("customers")) / "earlier.parquet", pa.table({"id": [1]})
    )
    mtimes_before = get_file_mtimes(lake.raw.folder("customers"))

    with pytest.raises(IngestFailed) as exc_info:
        ingest(spark, str(source), lake)
    results = [(r.status, r.source_rows, r.copied_rows) for r in exc_info.value.results]
    assert results == [
        ("COPIED", 40, 40),
        (status, source_rows, 0),
        ("NOT_RUN", None, 0),
    ]
    assert get_file_mtimes(lake.raw.folder("customers")) == mtimes_before
    assert not Path(lake.raw.folder("bookings")).exists()


def test_ingest_splits_large_file_without_changing_rows(spark, lake, tmp_path):
    export = pa.table({"hotel_id": [*range(70_000), None, 0]})
    write_file(tmp_path / "source" / "hotels.parquet", export)
    for _ in range(2):
        [result] = ingest(spark, str(tmp_path / "source"), lake, [HOTELS])
    assert result.copied_rows == len(export)
    assert to_sorted_tuples(
        spark.read.parquet(lake.raw.folder("hotels"))
    ) == to_sorted_tuples(export)
    assert len(get_file_mtimes(lake.raw.url)) == min(
        3, spark.sparkContext.defaultParallelism
    )


def test_exports_with_32_bit_ids_are_widened(spark, exports, lake, warehouse, tmp_path):
    for spec in TRAVEL_TABLES:
        int32_schema = {
            name: data_type.replace("bigint", "int")
            for name, data_type in spec.columns.items()
        }
        rows = to_sorted_tuples(spark.read.parquet(f"{exports}/{spec.name}"))
        write_file(
            tmp_path / "source" / spec.name / "export.parquet",
            make_arrow_table(int32_schema, rows),
        )
    Migration(str(tmp_path / "source"), lake, warehouse).run(
        stop_after="load_errors_bookings"
    )
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS


def test_exports_are_never_overwritten(spark, exports, migrated):
    lake = migrated[0].lake
    mtimes_before = get_file_mtimes(exports), get_file_mtimes(lake.root)
    with pytest.raises(ValueError, match="raw zone"):
        ingest(spark, f"file://{lake.root}/staging/../raw/", lake)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_subset(spark, exports, exports)
    assert (get_file_mtimes(exports), get_file_mtimes(lake.root)) == mtimes_before


def test_transform_reports_counts_and_overwrites_outputs(spark, lake):
    rows = [
        (1, "A", "Aville", 2**40, 3),
        (2, None, None, 1, 0),
        (3, "C", "Aville", 1, None),
    ]
    write_file(
        Path(lake.raw.folder("hotels")) / "a.parquet",
        make_arrow_table(HOTELS.columns, rows[:1]),
    )
    write_file(
        Path(lake.raw.folder("hotels")) / "x" / "b.parquet",
        make_arrow_table(HOTELS.columns, rows[1:]),
    )
    transform(spark, HOTELS, lake)
    result = transform(spark, HOTELS, lake)
    assert result.null_counts == {
        "hotel_id": 0,
        "name": 1,
        "city": 1,
        "country_code": 0,
        "star_rating": 1,
    }
    assert (
        result.input_rows,
        result.clean_rows,
        result.error_rows,
        result.unrouted_rows,
    ) == (3, 1, 2, 1)
    assert to_sorted_tuples(spark.read.parquet(lake.staging.folder("hotels"))) == [
        (1, "A", "Aville", None, 3)
    ]
    assert spark.read.parquet(lake.errors.folder("hotels")).count() == 2


def test_transform_writes_nothing_if_columns_are_missing(spark, lake):
    write_file(
        Path(lake.raw.folder("hotels")) / "a.parquet",
        pa.table({"hotel_id": [1], "City": ["A"]}),
    )
    with pytest.raises(MissingColumns, match="name, city, country_code, star_rating"):
        transform(spark, HOTELS, lake)
    assert not Path(lake.staging.url).exists()


def test_failed_step_is_retried_reported_and_resumed(
    exports, lake, warehouse, monkeypatch
):
    migration = Migration(exports, lake, warehouse)
    original_load_staging = layers.load_staging

    def load_then_fail(warehouse, lake, spec, replace):
        original_load_staging(warehouse, lake, spec, replace)
        if spec is CUSTOMERS:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="load_staging_customers"
    ):
        patch.setattr(layers, "load_staging", load_then_fail)
        migration.run()
    assert WIDE_TABLE.open(warehouse).count() == 0
    mtimes_before = get_file_mtimes(lake.root)

    journal = migration.resume()
    attempts = Counter(
        to_sorted_tuples(journal.attempts().select("step_name", "outcome"))
    )
    assert attempts.pop(("load_staging_customers", "failed")) == 2
    assert len(attempts) == attempts.total() == 15
    assert get_file_mtimes(lake.root) == mtimes_before
    assert get_row_counts(warehouse) == EXPECTED_ROW_COUNTS


def test_nothing_is_loaded_unless_every_transform_succeeds(exports, lake, warehouse):
    with inject_failure(run, "transform"), pytest.raises(
        StepFailed, match="transform_hotels"
    ):
        Migration(exports, lake, warehouse, retries=0).run()
    assert Journal.latest(warehouse).finished_steps() == {"ingest"}


def test_run_stops_after_specified_step(exports, lake, warehouse):
    migration = Migration(
        exports, lake, warehouse, [HOTELS, replace(BOOKINGS, min_rows=500)]
    )
    with pytest.raises(ValueError, match="no step"):
        migration.run(stop_after="load_staging_customers")
    migration.run(stop_after="load_staging_hotels")
    loaded_counts = {
        table: count for table, count in get_row_counts(warehouse).items() if count
    }
    assert loaded_counts == {
        ("raw", "hotels"): 50,
        ("raw", "bookings"): 500,
        ("staging", "hotels"): 45,
    }


def test_transform_and_load_are_idempotent(spark, exports, lake, warehouse):
    for _ in range(2):
        ingest(spark, exports, lake, [HOTELS])
        transform(spark, HOTELS, lake)
        # Add a synthetic corrupt file.
        write_file(Path(lake.errors.folder("hotels")) / "junk", b"not a data file")
        layers.load_raw(warehouse, lake.raw, HOTELS)
        layers.load_staging(warehouse, lake, HOTELS)
        layers.load_errors(warehouse, lake, HOTELS)
    tables = layers.get_layer_tables([HOTELS])
    assert list(layers.count_rows(warehouse, tables).values()) == [50, 45, 5]
    stage_dfs = [
        spark.table(f"{zone}_stage_hotels") for zone in ("raw", "staging", "errors")
    ]
    assert [df.count() for df in stage_dfs] == [50, 45, 5]
    skipped_df = layers.read_load_history(warehouse, tables).filter(
        "status = 'SKIPPED'"
    )
    assert to_sorted_tuples(skipped_df.select("layer", "skip_reason")) == [
        ("errors", "unreadable")
    ]


def test_null_counts_are_logged_before_writing(spark, exports, lake, caplog):
    ingest(spark, exports, lake, [HOTELS])
    with caplog.at_level(logging.INFO), inject_failure(
        routing, "clean_rows"
    ), pytest.raises(Stopped):
        transform(spark, HOTELS, lake)
    assert "'city': 3" in caplog.text and not Path(lake.staging.url).exists()


def test_surrogate_keys_are_stable_across_star_schema_rebuilds(cluster_like, exports):
    warehouse = Warehouse.scratch(cluster_like)
    hotels, customers, bookings = (
        read_clean(cluster_like, exports, s) for s in TRAVEL_TABLES
    )
    build_star(
        warehouse,
        bookings.filter("hotel_id > 20"),
        customers,
        hotels.filter("hotel_id > 30"),
    )
    hotel_dim = get_dimension_table(warehouse, "hotel")
    keys_before = set(
        to_sorted_tuples(hotel_dim.read().select("hotel_key", "hotel_id"))
    )
    build_star(warehouse, bookings, customers, hotels)
    keys_after = to_sorted_tuples(hotel_dim.read().select("hotel_key", "hotel_id"))
    assert (
        keys_before < set(keys_after) and len(keys_after) == len(dict(keys_after)) == 51
    )
    assert read_star(warehouse).count() == 470
