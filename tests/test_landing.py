"""Tests for decoding and loading binary file content. The corrupt files are synthetic."""

import re
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pytest

from lakeferry.landing import load
from lakeferry.landing.deliveries import migrate_deliveries
from lakeferry.landing.salvage import salvage_files, salvage_quarantine_table
from lakeferry.migration.layers import error_table, staging_table
from lakeferry.migration.load import load_folder
from lakeferry.plans.spec import Thresholds
from lakeferry.plans.travel import BOOKINGS
from lakeferry.sources import parquet_bytes as decoding
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.exports import read_table
from lakeferry.sources.warehouse import Warehouse
from tests.odd_tables import make_corrupt_parquet
from tests.support import (
    Stopped,
    assert_same_rows,
    make_dataframe,
    parquet_bytes,
    inject_failure,
    to_sorted_tuples,
    write_file,
)

FILES_SCHEMA = {"file_id": "bigint", "content": "binary"}
BAD = object()


def decode(spark, contents, schema):
    files_df = make_dataframe(spark, FILES_SCHEMA, enumerate(contents)).coalesce(1)
    decoded_df = decoding.decode_files(files_df, schema)
    return to_sorted_tuples(decoding.get_file_results(decoded_df)), to_sorted_tuples(
        decoding.get_file_rows(decoded_df, "file_id")
    )


@pytest.mark.parametrize(
    ("kind", "conversions"),
    [
        (
            "double",
            [
                ("12.50", 12.5),
                ("-3", -3.0),
                ("+.5", 0.5),
                (7, 7.0),
                (Decimal("1.10"), 1.1),
            ],
        ),
        (
            "double",
            [(text, BAD) for text in ("12,50", "1e3", " 1", "", "NaN", "１", "1\n")],
        ),
        ("double", [(True, BAD), (date(2023, 1, 1), BAD), ([1.0], BAD), (None, None)]),
        (
            "int",
            [
                (7, 7),
                (2**31, BAD),
                (7.0, 7),
                (7.5, BAD),
                ("7", 7),
                ("7.5", BAD),
                ("0x7", BAD),
            ],
        ),
        (
            "bigint",
            [
                (Decimal("12.00"), 12),
                (Decimal("12.50"), BAD),
                ("12.00", 12),
                (1e30, BAD),
            ],
        ),
        ("string", [(" as is ", " as is "), (20230101, "20230101"), (b"\xff", BAD)]),
        (
            "date",
            [("2023-01-31", date(2023, 1, 31)), ("2023-02-30", BAD), (20230131, BAD)],
        ),
    ],
)
def test_only_lossless_casts_are_accepted(
    spark, warehouse, tmp_path, kind, conversions
):
    contents = [parquet_bytes(pa.table({"X": [value]})) for value, _ in conversions]
    file_results, rows = decode(spark, contents, {"x": kind})
    assert rows == [
        (i, expected)
        for i, (_, expected) in enumerate(conversions)
        if expected is not BAD
    ]
    assert [r[1] for r in file_results] == [
        "bad_value" if expected is BAD else None for _, expected in conversions
    ]

    for file_id, content in enumerate(contents):
        write_file(tmp_path / str(file_id), content)
    table = warehouse.table("raw", "converted", {"source_file": "string", "x": kind})
    files_df = load_folder(table, str(tmp_path), skip_bad_files=True).files
    assert (
        to_sorted_tuples(table.read().selectExpr("int(right(source_file, 1))", "x"))
        == rows
    )
    file_id = "int(right(file_path, 1))"
    assert (
        to_sorted_tuples(files_df.selectExpr(file_id, "skip_reason", "rows_loaded"))
        == file_results
    )


def test_multi_chunk_file_is_decoded_atomically(spark):
    row_count = 2 * decoding.CHUNK_ROWS + 5
    table = pa.table({"x": range(row_count), "unused": range(row_count)})
    bad_last_row_table = pa.table({"x": ["1"] * (row_count - 1) + ["1,0"]})
    contents = [
        parquet_bytes(table),
        make_corrupt_parquet(table),
        parquet_bytes(bad_last_row_table),
    ]
    file_results, rows = decode(spark, contents, {"x": "bigint"})
    assert file_results == [
        (0, None, row_count),
        (1, "unreadable", 0),
        (2, "bad_value", 0),
    ]
    assert sorted(rows) == [(0, x) for x in range(row_count)]


def test_ambiguous_column_names_are_rejected(spark):
    file_results, _ = decode(
        spark, [parquet_bytes(pa.table({"x": [1], "X": [2]}))], {"x": "int"}
    )
    assert file_results == [(0, "bad_value", 0)]


def test_corrupt_files_do_not_fail_job(spark):
    valid_bytes = parquet_bytes(pa.table({"x": range(50), "y": ["text", None] * 25}))
    bit_flipped = [
        valid_bytes[:i] + bytes([valid_bytes[i] ^ 0xA5]) + valid_bytes[i + 1 :]
        for i in range(len(valid_bytes))
    ]
    contents = [
        *bit_flipped,
        *(valid_bytes[:end] for end in range(0, len(valid_bytes), 7)),
        b"\xff\xff\xff\xffPAR1",
    ]
    file_results, rows = decode(spark, contents, {"x": "bigint", "y": "string"})
    assert len(file_results) == len(contents) and len(rows) == sum(
        result[2] for result in file_results
    )
    assert decoding.read_footers(
        make_dataframe(spark, FILES_SCHEMA, enumerate(contents))
    ).count() == len(contents)


@pytest.mark.parametrize(
    ("policy", "unit"),
    [
        (
            lambda table, files_df: load.load_skipping_bad_files(
                table, files_df, ["price"]
            ),
            "file_id",
        ),
        (load.load_whole_deliveries, "delivery_id"),
        (load.load_new_files, "file_id"),
    ],
)
def test_table_contents_match_load_result(spark, warehouse, odd_folder, policy, unit):
    table = load.landed_bookings(warehouse)
    files_df = read_table(spark, odd_folder, "booking_files")
    with inject_failure(table, "publish"), pytest.raises(Stopped):
        policy(table, files_df)
    assert table.count() == 0

    result_df = policy(table, files_df)
    loaded_df = files_df.join(
        result_df.filter("status = 'LOADED'"), unit, "semi"
    ).select(*FILES_SCHEMA)
    schema = {
        name: data_type for name, data_type in table.schema.items() if name != "file_id"
    }
    assert_same_rows(
        table.read(),
        decoding.get_file_rows(decoding.decode_files(loaded_df, schema), "file_id"),
    )
    assert 0 < table.count() == sum(row.rows_loaded for row in result_df.collect())


def test_file_content_and_decoded_rows_are_not_shuffled(
    cluster_like, odd_folder, monkeypatch, capsys
):
    original_stage = BatchTable.stage

    def explain_and_stage(self, rows, batch, **metrics):
        rows.explain("formatted")
        return original_stage(self, rows, batch, **metrics)

    monkeypatch.setattr(BatchTable, "stage", explain_and_stage)
    table = load.landed_bookings(Warehouse.scratch(cluster_like))
    files_df = read_table(cluster_like, odd_folder, "booking_files")
    for input_df in (files_df.filter("file_id % 2 = 0"), files_df):
        load.load_new_files(table, input_df)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert shuffle_inputs and not re.search(
        r"\b(content|rows|price)#", " ".join(shuffle_inputs)
    )


def test_only_passing_deliveries_are_staged_exactly_once_after_failure(
    spark, warehouse, odd_folder
):
    files_df = read_table(spark, odd_folder, "booking_files")
    migration_args = replace(BOOKINGS, min_rows=4), Thresholds(0.5, 0.3)
    staging, errors = (
        table_factory(BOOKINGS).open(warehouse)
        for table_factory in (staging_table, error_table)
    )
    with inject_failure(staging, "publish"), pytest.raises(Stopped):
        migrate_deliveries(
            warehouse, files_df.filter("delivery_id < 15"), *migration_args
        )
    assert staging.count() == 0
    for _ in range(2):
        results = migrate_deliveries(warehouse, files_df, *migration_args).collect()
    assert len(results) == files_df.select("delivery_id").distinct().count()
    assert {result.ratio_gate for result in results} == {"PASSED", "FAILED"}
    assert (
        staging.count() == sum(r.clean_rows for r in results if not r.failed_gates) > 0
    )
    assert errors.count() == sum(result.error_rows for result in results)


def test_salvage_loads_recoverable_rows_once_and_quarantines_failures(spark, warehouse):
    prices = pa.table({"Booking_ID": [1, 2], "price": ["1,50", "1.000,50"]})
    lines = "3|None|| 1|None|2,5||1\n4|None|1| 1|None|2,5||1\nstray line\n"
    contents = [
        parquet_bytes(prices),
        make_corrupt_parquet(prices),
        lines.encode(),
        parquet_bytes(prices)[:-9],
        b"\xff",
        b"",
        parquet_bytes(prices.select(["Booking_ID"])),
    ]
    files_df = make_dataframe(spark, FILES_SCHEMA, enumerate(contents))
    assert to_sorted_tuples(salvage_files(warehouse, files_df)) == [
        (0, "bad_value", 1, None, None, None, None, 1.5, None, None),
        (1, "damaged", 1, None, None, None, None, 1.5, None, None),
        (2, "text", 4, None, 1, " 1", None, 2.5, "", 1),
    ]
    assert salvage_files(warehouse, files_df).count() == 0
    assert load.landed_bookings(warehouse).count() == 3
    assert to_sorted_tuples(
        salvage_quarantine_table(warehouse).read().select("file_id", "reason")
    ) == [
        (0, "bad_price"),
        (1, "unreadable_row_group_1"),
        (2, "bad_hotel_id"),
        (2, "wrong_field_count"),
        (3, "no_footer"),
        (4, "no_footer"),
    ]
