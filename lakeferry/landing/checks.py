"""Checks on landed files that need only their footers or their checksums."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakeferry.functions.sql import Schema, literal, alias_exprs
from lakeferry.functions.values import (
    all_matching_labels,
    first_matching_label,
    is_in,
    map_value,
)
from lakeferry.operators.skew import spread_join
from lakeferry.sources.frames import arrow_schema
from lakeferry.sources.parquet_bytes import read_footers, type_family
from lakeferry.sources.scratch import materialize

# Files are compared by digest so that their content is never shuffled.
CONTENT_DIGEST = "sha2(content, 256)"


def gate_min_rows(files: DataFrame, min_rows: int) -> DataFrame:
    """Check that each delivery has a data file and at least ``min_rows`` rows, using file footers."""
    failure_conditions = {
        "MISSING": "data_files = 0",
        "EMPTY": "source_rows = 0",
        "TOO_FEW": f"source_rows < {min_rows}",
    }
    totals = alias_exprs(
        data_files="count(declared_rows)", source_rows="coalesce(sum(declared_rows), 0)"
    )
    by_delivery = read_footers(files.select("delivery_id", "content")).groupBy(
        "delivery_id"
    )
    return by_delivery.agg(*totals).select(
        "*", *alias_exprs(verdict=first_matching_label(failure_conditions, "PASSED"))
    )


def gate_columns(files: DataFrame, expected_columns: Iterable[str]) -> DataFrame:
    """Check each file for the expected columns (case-sensitive) and list any that are missing."""
    missing_conditions = {
        name: f"NOT array_contains(columns.column_name, {literal(name)})"
        for name in expected_columns
    }
    missing_expr = f"if(columns IS NULL, NULL, array_join({all_matching_labels(missing_conditions)}, ','))"
    verdict_conditions = {
        "UNREADABLE": "missing_columns IS NULL",
        "PASSED": "missing_columns = ''",
    }
    return (
        read_footers(files.select("file_id", "content"))
        .select("file_id", *alias_exprs(missing_columns=missing_expr))
        .select(
            "file_id",
            *alias_exprs(verdict=first_matching_label(verdict_conditions, "FAILED")),
            "missing_columns",
        )
    )


def detect_schema_drift(files: DataFrame, expected_schema: Schema) -> DataFrame:
    """Report each observed column name and type family, with its drift type and when it was seen."""
    type_families = {
        field.name.lower(): type_family(field.type)
        for field in arrow_schema(expected_schema)
    }
    expected_family = map_value("lower(column_name)", type_families)
    drift_conditions = {
        "extra": f"{expected_family} IS NULL",
        "type": f"{expected_family} <> type_family",
        "case": f"NOT {is_in('column_name', expected_schema)}",
    }
    return (
        read_footers(files.select("landed_at", "content"))
        .selectExpr("landed_at", "inline(array_distinct(columns))")
        .groupBy("column_name", "type_family")
        .agg(
            *alias_exprs(
                drift=first_matching_label(drift_conditions, "none"),
                file_count="count(*)",
                first_landed_at="min(landed_at)",
                last_landed_at="max(landed_at)",
            )
        )
    )


def find_duplicate_uploads(files: DataFrame) -> DataFrame:
    """Return files whose content matches an earlier upload at any path, with the original's ID."""
    content_stats = alias_exprs(
        digest=CONTENT_DIGEST, size_bytes="bigint(length(content))"
    )
    digests_df = files.select(
        "file_id", "file_path", "landed_at", *content_stats
    ).filter("size_bytes > 0")
    digests_df = materialize(digests_df, "digests")
    originals_df = (
        digests_df.groupBy("digest")
        .agg(
            *alias_exprs(
                original="min(struct(landed_at, file_id, file_path))", copies="count(*)"
            )
        )
        .filter("copies > 1")
    )
    duplicates_df = spread_join(
        digests_df, originals_df, ["digest"], condition="file_id <> original.file_id"
    )
    return duplicates_df.select(
        "file_id",
        *alias_exprs(
            original_file_id="original.file_id",
            same_path="file_path = original.file_path",
        ),
        "size_bytes",
    )
