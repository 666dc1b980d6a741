"""Recover readable rows from landed files that the loaders reject entirely.

Three fault types are partially recoverable: a *damaged* Parquet file may have intact row groups,
a file with a *bad_value* may have valid rows, and a plain *text* file may have well-formed lines.
Tasks only decode the bytes; values that need further casting or validation are emitted as strings
and handled by Spark.
"""

import sys
from collections.abc import Iterator
from contextlib import suppress
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from lakeferry.functions.conversions import converted
from lakeferry.functions.sql import to_ddl, alias_exprs
from lakeferry.functions.values import first_matching_label
from lakeferry.landing.load import landed_bookings
from lakeferry.operators.listed import filter_by_ids
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.frames import arrow_schema
from lakeferry.sources.parquet_bytes import (
    BAD_VALUE,
    CHUNK_ROWS,
    CONVERSION_ERRORS,
    CORRUPT_FILE_ERRORS,
    cast_losslessly,
    get_rejection_reason,
)
from lakeferry.sources.schemas import BOOKINGS
from lakeferry.sources.scratch import materialize
from lakeferry.sources.warehouse import CatalogTable, Warehouse

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEPARATOR, NULL_TEXT = "|", "None"

_TEXT_SCHEMA = {f"text_{name}": "string" for name in BOOKINGS}
_DIAGNOSTICS_SCHEMA = {
    "file_id": "bigint",
    "fault": "string",
    "reason": "string",
    "line": "string",
}
_RECOVERED_SCHEMA = _DIAGNOSTICS_SCHEMA | BOOKINGS | _TEXT_SCHEMA


def salvage_quarantine_table(warehouse: Warehouse) -> CatalogTable:
    """Return the table of unrecoverable files, lines and rows, with their rejection reasons."""
    return warehouse.table("quarantine", "landed_bookings", _DIAGNOSTICS_SCHEMA)


def _convert_columns(batch: pa.RecordBatch, target_schema: pa.Schema) -> dict:
    """Cast each column to its target type, falling back to strings if any value fails."""
    source_columns = dict(zip(map(str.lower, batch.schema.names), batch.columns))
    columns = {}
    for name in BOOKINGS:
        values = source_columns.get(name, pa.nulls(len(batch)))
        try:
            columns[name] = cast_losslessly(values, target_schema.field(name).type)
        except CONVERSION_ERRORS:
            columns[f"text_{name}"] = [
                None if v is None else str(v) for v in values.to_pylist()
            ]
    return columns


def _recover_from_parquet(
    file: pq.ParquetFile, target_schema: pa.Schema
) -> Iterator[dict]:
    for index in range(file.num_row_groups):
        row_group = None
        with suppress(*CORRUPT_FILE_ERRORS):
            table = file.read_row_group(index, use_threads=False)
            table.validate(full=True)
            row_group = (
                table if len(table) == file.metadata.row_group(index).num_rows else None
            )
        if row_group is None:
            yield {"reason": [f"unreadable_row_group_{index}"]}
        else:
            yield from (
                _convert_columns(batch, target_schema)
                for batch in row_group.to_batches(CHUNK_ROWS)
            )


def _recover_from_text(text: str) -> Iterator[dict]:
    lines = [
        line.removesuffix("\r").split(SEPARATOR) for line in text.split("\n") if line
    ]
    malformed = [
        SEPARATOR.join(fields) for fields in lines if len(fields) != len(_TEXT_SCHEMA)
    ]
    yield {"line": malformed, "reason": ["wrong_field_count"] * len(malformed)}
    rows = [fields for fields in lines if len(fields) == len(_TEXT_SCHEMA)]
    yield {
        name: [None if fields[index] == NULL_TEXT else fields[index] for fields in rows]
        for index, name in enumerate(_TEXT_SCHEMA)
    }


def _open(
    content: pa.Buffer, target_schema: pa.Schema
) -> tuple[str | None, Iterator[dict]]:
    """Return a file's fault type and an iterator over its recovered column chunks."""
    if not (reason := get_rejection_reason(content, target_schema)):
        return None, iter(())
    with suppress(*CORRUPT_FILE_ERRORS):
        file = pq.ParquetFile(pa.BufferReader(content), page_checksum_verification=True)
        return BAD_VALUE if reason == BAD_VALUE else "damaged", _recover_from_parquet(
            file, target_schema
        )
    with suppress(UnicodeDecodeError):
        if not (raw := content.to_pybytes()).startswith(b"PAR1"):
            return "text", _recover_from_text(raw.decode())
    return reason, iter([{"reason": ["no_footer"]}])


def _recover_rows(
    output_schema: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    target_schema = pa.schema(map(output_schema.field, BOOKINGS))
    for batch in batches:
        for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
            fault, chunks = _open(content.as_buffer(), target_schema)
            for columns in chunks:
                num_rows = len(next(iter(columns.values())))
                defaults = {
                    field.name: pa.nulls(num_rows, field.type)
                    for field in output_schema
                }
                diagnostics = {
                    "file_id": [file_id] * num_rows,
                    "fault": [fault] * num_rows,
                }
                yield pa.RecordBatch.from_pydict(
                    defaults | diagnostics | columns, output_schema
                )


def _cast_and_validate(df: DataFrame) -> DataFrame:
    """Cast string values and record a reason for any failure. Prices may use a decimal comma."""
    values, error_conditions = {}, {}
    for name, data_type in BOOKINGS.items():
        text = "replace(text_price, ',', '.')" if name == "price" else f"text_{name}"
        values[name] = f"coalesce({name}, {converted(text, 'string', data_type)})"
        error_conditions[f"bad_{name}"] = (
            f"text_{name} IS NOT NULL AND {values[name]} IS NULL"
        )
    cast_error = first_matching_label(error_conditions)
    fields = ", ".join(
        f"coalesce(text_{name}, string({name}), '{NULL_TEXT}')" for name in values
    )
    line = f"if({cast_error} IS NULL, line, concat_ws('{SEPARATOR}', {fields}))"
    diagnostics = alias_exprs(reason=f"coalesce(reason, {cast_error})", line=line)
    return df.select("file_id", "fault", *diagnostics, *alias_exprs(**values))


def _append_new_file_rows(table: BatchTable, df: DataFrame) -> DataFrame:
    """Append and return the rows whose ``file_id`` is not yet in the table."""
    if table.batches():
        df = filter_by_ids(df, table.read().select("file_id").distinct(), "left_anti")
    table.append(df)
    return df


def salvage_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    """Append rows recovered from bad files to the raw table and return them; quarantine the rest.

    Valid and empty files produce no rows, and source files are never modified. Reruns are
    idempotent.
    """
    recover = partial(_recover_rows, arrow_schema(_RECOVERED_SCHEMA))
    parsed_df = files.select("file_id", "content").mapInArrow(
        recover, to_ddl(_RECOVERED_SCHEMA)
    )
    parsed_df = materialize(_cast_and_validate(parsed_df), "salvage")
    _append_new_file_rows(
        salvage_quarantine_table(warehouse), parsed_df.filter("reason IS NOT NULL")
    )
    recovered_df = parsed_df.filter("reason IS NULL").drop("reason", "line")
    return _append_new_file_rows(landed_bookings(warehouse), recovered_df)
