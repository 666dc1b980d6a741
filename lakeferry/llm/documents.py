"""Add keys to documents for the corpus operators and apply results back to the original rows.

Only ``doc_id`` and ``text`` are read, so other columns can't collide with internal column names.
Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. IDs may be null or
duplicated: a document is identified by its ID and text, so rows that share both are the same
document.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import slice_batches
from lakeferry.llm.steps import limit_arrow_batch_size

# Both are non-null: a null ID maps to the max bigint so it sorts last, and version is a text hash.
KEY_COLUMNS = ["id", "version"]

_RANGES_TYPE = pa.list_(pa.struct({"start": pa.int32(), "stop": pa.int32()}))


def add_document_keys(documents: DataFrame) -> DataFrame:
    """Return ``KEY_COLUMNS``, ``doc_id``, ``text`` and a ``row`` struct of the original columns."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        *alias_exprs(
            id=f"coalesce(bigint(doc_id), {2**63 - 1})",
            version="xxhash64(isnull(doc_id), coalesce(string(text), ''))",
            doc_id="bigint(doc_id)",
            text="make_valid_utf8(coalesce(string(text), ''))",
            row="struct(*)",
        )
    )


def replace_text(keyed_df: DataFrame, text_column: str) -> DataFrame:
    """Restore the original columns, replacing ``text`` wherever ``text_column`` is not null.

    ``n_chars``, if present, is updated to the length of the new text.
    """
    columns = []
    for field in keyed_df.schema["row"].dataType:
        value = col("row")[field.name]
        if field.name.lower() == "text":
            value = coalesce(text_column, value)
        elif field.name.lower() == "n_chars":
            value = coalesce(length(text_column).try_cast(field.dataType), value)
        columns.append(value.alias(field.name))
    return keyed_df.select(*columns)


def _merge_ranges(ranges: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    merged = []
    for span in ranges:
        if merged and span["start"] <= merged[-1]["stop"]:
            merged[-1]["stop"] = max(merged[-1]["stop"], span["stop"])
        else:
            merged.append(span)
    return merged


def _remove_ranges_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        removed_ranges = [
            _merge_ranges(ranges or []) for ranges in batch["ranges"].to_pylist()
        ]
        cleaned_texts = []
        for text, spans in zip(batch["text"].to_pylist(), removed_ranges):
            starts = [0, *(span["stop"] for span in spans)]
            stops = [*(span["start"] for span in spans), len(text)]
            cleaned_texts.append(
                text[:0].join(text[start:stop] for start, stop in zip(starts, stops))
            )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "kept": pa.array(cleaned_texts, batch["text"].type),
                "removed": pa.array(removed_ranges, _RANGES_TYPE),
            }
        )


def remove_ranges(keyed_df: DataFrame, ranges: DataFrame) -> DataFrame:
    """Remove ``start``-``stop`` ranges from the string or binary ``text`` column of keyed rows.

    Returns ``doc_id``, the remaining text (``kept``) and the merged ranges (``removed``) per row.
    """
    ranges_by_document = ranges.groupBy(*KEY_COLUMNS).agg(
        *alias_exprs(ranges="sort_array(collect_set(struct(start, stop)))")
    )
    text_type = keyed_df.schema["text"].dataType.simpleString()
    schema = (
        f"doc_id bigint, kept {text_type}, removed array<struct<start: int, stop: int>>"
    )
    joined_df = keyed_df.join(ranges_by_document, KEY_COLUMNS, "left")
    return joined_df.select("doc_id", "text", "ranges").mapInArrow(
        _remove_ranges_from_batches, schema
    )
