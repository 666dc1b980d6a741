"""Decode Parquet files from a binary ``content`` column, accepting or rejecting each in full.

Spark's reader requires paths and returns the leading rows of a partially corrupt file. This
module instead decodes each file with Arrow in the task that holds it, avoiding a shuffle.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lakeferry.functions.sql import Schema, to_ddl
from lakeferry.sources.frames import arrow_schema

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_ROWS = 20_000
UNREADABLE = "unreadable"
BAD_VALUE = "bad_value"

_PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
CONVERSION_ERRORS = (pa.ArrowInvalid, pa.ArrowNotImplementedError, pa.ArrowTypeError)
CORRUPT_FILE_ERRORS = (
    *CONVERSION_ERRORS,
    pa.ArrowIndexError,
    OSError,
    UnicodeDecodeError,
)


def type_family(dtype: pa.DataType) -> str:
    """Return ``integer``, ``float``, ``string`` or ``other``, ignoring width and encoding."""
    if pa.types.is_dictionary(dtype):
        dtype = dtype.value_type
    if pa.types.is_integer(dtype):
        return "integer"
    if pa.types.is_floating(dtype):
        return "float"
    return (
        "string"
        if dtype in (pa.string(), pa.large_string(), pa.string_view())
        else "other"
    )


def _to_number(values: pa.Array, target: pa.DataType) -> pa.Array:
    family = type_family(values.type)
    if family in ("integer", "float"):
        return values.cast(target)
    if family == "other" and not pa.types.is_decimal(values.type):
        raise pa.ArrowInvalid(f"{values.type} is no number")
    strings = values.cast(pa.string())
    if (
        family == "string"
        and not pc.all(pc.match_substring_regex(strings, _PLAIN_DECIMAL)).as_py()
    ):
        raise pa.ArrowInvalid("Text that is no plain decimal")
    exact_values = (
        strings.cast(pa.decimal128(38, 0)) if pa.types.is_integer(target) else strings
    )
    return exact_values.cast(target)


def cast_losslessly(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast values to the target type, raising if the cast is invalid or lossy."""
    if values.type == target:
        return values
    if values.null_count == len(values):
        return pa.nulls(len(values), target)
    if pa.types.is_dictionary(values.type):
        values = values.dictionary_decode()
    if type_family(target) in ("integer", "float"):
        return _to_number(values, target)
    if pa.types.is_temporal(target) and type_family(values.type) in (
        "integer",
        "float",
    ):
        raise pa.ArrowInvalid(f"A number is no {target}")
    return values.cast(target)


def _align_to_schema(batch: pa.RecordBatch, target: pa.Schema) -> pa.StructArray:
    """Select and cast target columns by case-insensitive name, filling missing ones with nulls."""
    names = [name.lower() for name in batch.schema.names]
    columns = []
    for field in target:
        name = field.name.lower()
        if names.count(name) > 1:
            raise pa.ArrowInvalid(f"Several columns are named {name}")
        if name in names:
            columns.append(cast_losslessly(batch.column(names.index(name)), field.type))
        else:
            columns.append(pa.nulls(batch.num_rows, field.type))
    return pa.StructArray.from_arrays(columns, fields=list(target))


def _read_batches(content: pa.Buffer) -> Iterator[pa.RecordBatch]:
    file = pq.ParquetFile(pa.BufferReader(content), page_checksum_verification=True)
    remaining_rows = file.metadata.num_rows
    for batch in file.iter_batches(CHUNK_ROWS, use_threads=False):
        batch.validate(full=True)
        remaining_rows -= batch.num_rows
        yield batch
    if remaining_rows:
        raise pa.ArrowInvalid("The file doesn't hold the rows that its footer declares")


def _inspect_file(content: pa.Buffer, target: pa.Schema, not_null: Sequence[str]):
    """Validate an entire file and return its rejection reason, row count and converted chunks.

    Only one chunk is kept in memory at a time, so a valid multi-chunk file is read twice.
    """
    rejection_reason, row_count, chunk_count, chunk = None, 0, 0, None
    try:
        for batch in _read_batches(content):
            row_count += batch.num_rows
            chunk_count += 1
            try:
                chunk = _align_to_schema(batch, target)
            except CONVERSION_ERRORS:
                rejection_reason = BAD_VALUE
            else:
                violations = (
                    f"null_{name}" for name in not_null if chunk.field(name).null_count
                )
                rejection_reason = rejection_reason or next(violations, None)
    except CORRUPT_FILE_ERRORS:
        rejection_reason = UNREADABLE
    if rejection_reason or not row_count:
        return rejection_reason, 0, [pa.array([], pa.struct(target))]
    if chunk_count == 1:
        return None, row_count, [chunk]
    return (
        None,
        row_count,
        (_align_to_schema(batch, target) for batch in _read_batches(content)),
    )


def get_rejection_reason(content: pa.Buffer, target: pa.Schema) -> str | None:
    """Return the reason a load would reject the file, or None if it is valid."""
    return _inspect_file(content, target, ())[0]


def _build_decoded_batch(
    file_metadata: pa.RecordBatch, pending: list[tuple]
) -> pa.RecordBatch:
    file_indices, rejection_reasons, row_counts, chunk_indices, chunks = zip(*pending)
    offsets = pc.cumulative_sum(pa.array([0, *map(len, chunks)], pa.int32()))
    return (
        file_metadata.take(pa.array(file_indices))
        .append_column("problem", pa.array(rejection_reasons, pa.string()))
        .append_column("row_count", pa.array(row_counts, pa.int64()))
        .append_column("chunk", pa.array(chunk_indices, pa.int32()))
        .append_column(
            "rows", pa.ListArray.from_arrays(offsets, pa.concat_arrays(chunks))
        )
    )


def _decode_batches(
    target: pa.Schema, not_null: Sequence[str], batches: Iterator[pa.RecordBatch]
):
    for batch in batches:
        file_metadata = batch.drop_columns(["content"])
        pending, pending_row_count = [], 0
        for file_index, content in enumerate(batch.column("content")):
            rejection_reason, row_count, chunks = _inspect_file(
                content.as_buffer(), target, not_null
            )
            for chunk_index, chunk in enumerate(chunks):
                pending.append(
                    (file_index, rejection_reason, row_count, chunk_index, chunk)
                )
                pending_row_count += len(chunk)
                if pending_row_count >= CHUNK_ROWS:
                    yield _build_decoded_batch(file_metadata, pending)
                    pending, pending_row_count = [], 0
        if pending:
            yield _build_decoded_batch(file_metadata, pending)


def _metadata_columns_ddl(files_df: DataFrame) -> str:
    return to_ddl({name: dtype for name, dtype in files_df.dtypes if name != "content"})


def decode_files(
    files_df: DataFrame, schema: Schema, not_null: Sequence[str] = ()
) -> DataFrame:
    """Decode files against ``schema``, for use with ``get_file_results`` and ``get_file_rows``.

    Columns match by name, ignoring case and order. Extra columns are dropped and missing ones are
    null. ``problem`` holds the rejection reason, in order of precedence: ``unreadable``,
    ``bad_value`` (a lossless cast failed) or ``null_<column>``. Rejected files produce no rows.
    """
    result_ddl = f"problem string, row_count bigint, chunk int, rows array<struct<{to_ddl(schema)}>>"
    decode = partial(_decode_batches, arrow_schema(schema), tuple(not_null))
    return files_df.mapInArrow(
        decode, f"{_metadata_columns_ddl(files_df)}, {result_ddl}"
    )


def get_file_results(decoded_df: DataFrame) -> DataFrame:
    """Return one row per file with its metadata columns, ``problem`` and accepted ``row_count``."""
    return decoded_df.filter("chunk = 0").drop("chunk", "rows")


def get_file_rows(decoded_df: DataFrame, *metadata_cols: str) -> DataFrame:
    """Explode valid files into rows, each prefixed with its file's ``metadata_cols``."""
    return decoded_df.selectExpr(*metadata_cols, "inline(rows)")


def _read_footer(content: pa.Buffer) -> tuple[int | None, list | None]:
    try:
        file = pq.ParquetFile(pa.BufferReader(content))
        columns = [(field.name, type_family(field.type)) for field in file.schema_arrow]
    except CORRUPT_FILE_ERRORS:
        return None, None
    return file.metadata.num_rows, columns


def _read_footer_batches(batches: Iterator[pa.RecordBatch]):
    column_struct = pa.struct({"column_name": pa.string(), "type_family": pa.string()})
    for batch in batches:
        footers = [
            _read_footer(content.as_buffer()) for content in batch.column("content")
        ]
        yield (
            batch.drop_columns(["content"])
            .append_column(
                "declared_rows", pa.array([count for count, _ in footers], pa.int64())
            )
            .append_column(
                "columns",
                pa.array([cols for _, cols in footers], pa.list_(column_struct)),
            )
        )


def read_footers(files_df: DataFrame) -> DataFrame:
    """Replace ``content`` with ``declared_rows`` and ``columns`` (null if the footer is invalid).

    A Parquet file ends with its footer, the footer's length in four little-endian bytes, and a
    four-byte magic number. Only that tail is sent to the Python worker.
    """
    length_bytes = ", ".join(
        f"substr(content, {offset}, 1)" for offset in (-5, -6, -7, -8)
    )
    footer_length = f"coalesce(bigint(conv(hex(concat({length_bytes})), 16, 10)), 0)"
    tail = f"substr(content, int(greatest(length(content) - {footer_length} - 7, 1))) AS content"
    tails_df = files_df.selectExpr(
        *(name for name in files_df.columns if name != "content"), tail
    )
    footer_ddl = "declared_rows bigint, columns array<struct<column_name string, type_family string>>"
    return tails_df.mapInArrow(
        _read_footer_batches, f"{_metadata_columns_ddl(files_df)}, {footer_ddl}"
    )
