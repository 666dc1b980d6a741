"""Tests for loading folders of files. The invalid and corrupt files are synthetic."""

from decimal import Decimal
from unittest import mock

import pyarrow as pa
import pytest

from lakeferry.migration.load import FILE_RESULT_SCHEMA, LoadAborted, load_folder
from lakeferry.sources import folders
from lakeferry.sources.history import LoadHistory
from lakeferry.sources.warehouse import Warehouse
from tests.odd_tables import make_corrupt_parquet
from tests.support import (
    Stopped,
    parquet_bytes,
    inject_failure,
    to_sorted_tuples,
    write_file,
)

SCHEMA = {"id": "bigint", "price": "double"}
VALID_TABLE = pa.table({"id": [1, 1, None], "price": [1.5, 1.5, 2.0]})
VALID_ROWS = to_sorted_tuples(VALID_TABLE)

BAD_FILES = {
    "junk": (b"not a data file", "unreadable"),
    "damaged": (
        make_corrupt_parquet(pa.table({"id": range(20_000), "price": [1.0] * 20_000})),
        "unreadable",
    ),
    "comma": (pa.table({"id": [5, 6], "price": ["1.50", "1,50"]}), "bad_value"),
    "null": (pa.table({"id": [5, 6], "price": [1.0, None]}), "null_price"),
    "absent": (pa.table({"id": [5, 6]}), "null_price"),
}


@pytest.fixture
def table(warehouse):
    return warehouse.table("raw", "prices", SCHEMA)


@pytest.fixture
def folder(tmp_path):
    write_file(tmp_path / "in box" / "sound.parquet", VALID_TABLE)
    return tmp_path / "in box"


def outcomes(result):
    return {
        row.file_path.rsplit("/", 1)[1]: (row.status, row.skip_reason, row.rows_loaded)
        for row in result.files.collect()
    }


def test_files_are_loaded_once_across_sessions(spark, warehouse, table, folder):
    assert load_folder(table, str(folder)).rows_loaded == 3
    reopened = Warehouse(spark, warehouse.root, warehouse.prefix + "later_").table(
        "raw", "prices", SCHEMA
    )
    rerun_result = load_folder(reopened, str(folder))
    assert (rerun_result.rows_loaded, outcomes(rerun_result)) == (0, {})

    write_file(
        folder / "nested" / "more.parquet", pa.table({"id": [7], "price": [7.0]})
    )
    assert outcomes(load_folder(reopened, str(folder))) == {
        "more.parquet": ("LOADED", None, 1)
    }
    assert to_sorted_tuples(
        spark.table(reopened.name).drop("batch_id")
    ) == to_sorted_tuples([*VALID_ROWS, (7, 7.0)])
    assert (folder / "sound.parquet").exists()


def test_modified_file_is_reloaded(table, folder):
    load_folder(table, str(folder))
    write_file(folder / "sound.parquet", pa.table({"id": [7], "price": [7.0]}))
    assert load_folder(table, str(folder)).rows_loaded == 1


def test_columns_are_matched_by_name_and_cast(table, folder):
    write_file(
        folder / "a.parquet",
        pa.table({"note": ["x"], "PRICE": [3.0], "Id": pa.array([3], pa.int16())}),
    )
    write_file(folder / "b.parquet", pa.table({"id": ["4"], "price": ["4.25"]}))
    write_file(folder / "c.parquet", pa.table({"price": [5.0]}))
    write_file(folder / "d.parquet", VALID_TABLE.slice(0, 0))
    write_file(folder / "_SUCCESS", b"")
    write_file(folder / "marker", b"")
    result = load_folder(table, str(folder), not_null=["price"])
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(
        [*VALID_ROWS, (3, 3.0), (4, 4.25), (None, 5.0)]
    )
    assert result.rows_loaded == 6 and outcomes(result)["d.parquet"] == (
        "LOADED",
        None,
        0,
    )


@pytest.mark.parametrize("name", BAD_FILES)
def test_one_bad_file_aborts_the_load(spark, table, folder, name):
    content, reason = BAD_FILES[name]
    write_file(folder / name, content)
    with pytest.raises(LoadAborted, match=f"{name}: {reason}"):
        load_folder(table, str(folder), not_null=["price"])
    assert table.count() == spark.table(table.name).count() == 0


def test_bad_files_are_skipped_entirely(cluster_like, folder, caplog):
    table = Warehouse.scratch(cluster_like).table("staging", "prices", SCHEMA)
    load_folder(table, str(folder))
    for name, (content, _) in BAD_FILES.items():
        write_file(folder / name, content)
    write_file(folder / "second", VALID_TABLE)

    result = load_folder(table, str(folder), not_null=["price"], skip_bad_files=True)
    skipped = {name: ("SKIPPED", reason, 0) for name, (_, reason) in BAD_FILES.items()}
    assert outcomes(result) == {"second": ("LOADED", None, 3), **skipped}
    assert "Skipping 5 bad files" in caplog.text
    assert to_sorted_tuples(table.read()) == to_sorted_tuples(VALID_ROWS * 2)
    assert outcomes(load_folder(table, str(folder), skip_bad_files=True)) == {}


def test_failure_before_publish_does_not_lose_or_duplicate_rows(spark, table, folder):
    with inject_failure(table, "publish"), pytest.raises(Stopped):
        load_folder(table, str(folder))
    assert table.count() == spark.table(table.name).count() == 0

    # Another writer reuses the batch ID under which the failed load wrote its history.
    table.append(spark.sql("SELECT 9 AS id, 9.0 AS price"))
    load_folder(table, str(folder))
    assert to_sorted_tuples(table.read()) == to_sorted_tuples([*VALID_ROWS, (9, 9.0)])


def test_replace_resets_table_and_load_history(spark, table, folder):
    load_folder(table, str(folder))
    assert load_folder(table, str(folder), replace=True).rows_loaded == 3
    assert spark.table(table.name).count() == 3
    assert LoadHistory(table, FILE_RESULT_SCHEMA).read().count() == 1


def test_replace_rows_preserves_load_history(table, folder):
    load_folder(table, str(folder))
    LoadHistory(table, FILE_RESULT_SCHEMA).replace_rows(table.read().distinct())
    assert load_folder(table, str(folder)).rows_loaded == 0
    assert table.count() == 2


def test_load_preserves_decimal_values_and_records_source_file(
    warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "FOOTERS_PER_TASK", 1)
    for name in ("12.00", "12.50"):
        ids = pa.table({"id": pa.array([Decimal(name)], pa.decimal128(10, 2))})
        write_file(tmp_path / name, parquet_bytes(ids, store_decimal_as_integer=True))
    table = warehouse.table("raw", "ids", {"id": "bigint", "source_file": "string"})
    result = load_folder(table, str(tmp_path), skip_bad_files=True)
    assert outcomes(result) == {
        "12.00": ("LOADED", None, 1),
        "12.50": ("SKIPPED", "bad_value", 0),
    }
    assert to_sorted_tuples(table.read()) == [(12, f"file:{tmp_path}/12.00")]


def test_string_prices_load_from_large_file(table, tmp_path):
    content = parquet_bytes(pa.table({"id": [4], "price": ["4.25"]}))
    footer_size = int.from_bytes(content[-8:-4], "little") + 8
    # Seek before writing the footer to create a 3 GiB sparse file that uses almost no disk space.
    with open(tmp_path / "large.parquet", "wb") as file:
        file.write(content[:-footer_size])
        file.seek(3 * 2**30)
        file.write(content[-footer_size:])
    load_folder(table, str(tmp_path))
    assert to_sorted_tuples(table.read()) == [(4, 4.25)]


def test_errors_detected_from_footers_do_not_trigger_rewrite(table, folder):
    for name in ("junk", "comma", "null", "absent"):
        write_file(folder / name, BAD_FILES[name][0])
    write_file(folder / "empty", VALID_TABLE.slice(0, 0))
    write_file(folder / "marker", b"")
    with mock.patch.object(table, "stage", wraps=table.stage) as stage_spy:
        result = load_folder(
            table, str(folder), not_null=["price"], skip_bad_files=True
        )
    assert (stage_spy.call_count, result.rows_loaded) == (1, 3)
    assert outcomes(result)["marker"] == ("SKIPPED", "unreadable", 0)
