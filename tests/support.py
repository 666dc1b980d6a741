"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterable
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from lakeferry.crosscheck import load_cross_check_sql
from lakeferry.functions.sql import Schema
from lakeferry.sources.frames import arrow_schema, from_records

# Columns that the cross-check SQL cannot reproduce; each job's own tests cover them.
IGNORED_COLUMNS = {
    "error_timestamp",
    "run_at",
    "message",
    "source_digest",
    "target_digest",
}


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def make_dataframe(spark, schema: Schema, rows: Iterable[tuple]) -> DataFrame:
    return from_records(
        spark, (dict(zip(schema, row, strict=True)) for row in rows), schema
    )


def make_arrow_table(schema: Schema, rows: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(schema, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema(schema))


def parquet_bytes(table: pa.Table, **options) -> bytes:
    sink = io.BytesIO()
    pq.write_table(table, sink, **options)
    return sink.getvalue()


def write_file(path: Path, content: bytes | pa.Table) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content if isinstance(content, bytes) else parquet_bytes(content))


def get_file_mtimes(folder: str) -> dict[str, int]:
    """Return the modification time of each Parquet file in a folder, keyed by relative path."""
    paths = Path(folder).rglob("*.parquet")
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in paths}


def get_files_by_month(table) -> dict[str, dict[str, int]]:
    """Return the data files and their modification times for each month partition."""
    return {
        month: get_file_mtimes(f"{table.path}/{folder}")
        for month, folder in table.folders().items()
    }


class Stopped(Exception):
    """Raised to simulate the job's process being killed."""


def inject_failure(target, name: str):
    """Return a context manager that patches the named function or method to raise Stopped."""
    return mock.patch.object(target, name, side_effect=Stopped)


def _sort_key(row: tuple) -> tuple:
    """Order by non-float values first, so that rounding errors can't reorder rows."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        math.inf if math.isnan(v) else v for v in row if isinstance(v, float)
    ]


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as sorted tuples, with timestamps in UTC regardless of the session time zone."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        utc_type = pa.timestamp("us", "UTC")
        columns = (
            c.cast(utc_type) if pa.types.is_timestamp(c.type) else c
            for c in rows.columns
        )
        rows = zip(*(column.to_pylist() for column in columns))
    return sorted(map(tuple, rows), key=_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, with a float tolerance of 1e-9."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} instead of {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a data folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).split("[")[0]) for field in table.schema]


def assert_matches_sql(
    result: DataFrame | pa.Table, query: Callable, folder: str
) -> None:
    result = result.toArrow() if isinstance(result, DataFrame) else result
    expected = run_sql(folder, load_cross_check_sql(query))
    result = result.drop_columns(
        IGNORED_COLUMNS & {*result.column_names} - {*expected.column_names}
    )
    assert _get_column_types(result) == _get_column_types(expected)
    assert_same_rows(result, expected)
