"""Split raw rows into clean, rejected and unrouted rows according to a table spec.

All transformations are row-level, so they need no shuffle and also work on streaming DataFrames.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from lakeferry.functions.sql import literal, quote
from lakeferry.functions.values import all_matching_labels, first_matching_label
from lakeferry.plans.spec import TableSpec


def is_rejected(spec: TableSpec) -> str:
    """Return a SQL predicate that is true if a row violates a rule, and false or null otherwise."""
    return (
        "(" + (" OR ".join(f"({sql})" for sql in spec.rules.values()) or "false") + ")"
    )


def _passes_all_rules(spec: TableSpec) -> list[str]:
    return [f"({sql}) IS NOT TRUE" for sql in spec.rules.values()]


def is_clean(spec: TableSpec) -> str:
    """Return a SQL predicate for rows that go to staging, as a conjunction to allow pushdown."""
    not_null_checks = [f"{quote(name)} IS NOT NULL" for name in spec.required]
    return (
        "(" + (" AND ".join(not_null_checks + _passes_all_rules(spec)) or "true") + ")"
    )


def is_unrouted(spec: TableSpec) -> str:
    """Return a SQL predicate for rows that are neither clean nor rejected."""
    any_required_null = (
        " OR ".join(f"{quote(name)} IS NULL" for name in spec.required) or "false"
    )
    return (
        "(" + " AND ".join([f"({any_required_null})", *_passes_all_rules(spec)]) + ")"
    )


def error_reasons_sql(spec: TableSpec) -> str:
    """Return SQL for the array of a row's error reasons, one per output error row."""
    violations_sql = all_matching_labels(spec.rules)
    return violations_sql if spec.mode == "all" else f"slice({violations_sql}, 1, 1)"


def route_count_aggregates(spec: TableSpec) -> dict[str, str]:
    """Return SQL aggregates for the row count of each route, accounting for every input row."""
    rejected_count = f"count_if({is_rejected(spec)})"
    violation_count = " + ".join(f"count_if({sql})" for sql in spec.rules.values())
    return {
        "input_rows": "count(*)",
        "clean_rows": f"count_if({is_clean(spec)})",
        "error_rows": (
            violation_count
            if violation_count and spec.mode == "all"
            else rejected_count
        ),
        "rejected_rows": rejected_count,
        "unrouted_rows": f"count(*) - count_if({is_clean(spec)}) - {rejected_count}",
    }


def _staging_column_sql(spec: TableSpec, name: str) -> str:
    source_sql = spec.derived.get(name, quote(name))
    return f"try_cast({source_sql} AS {spec.staging_schema[name]}) AS {quote(name)}"


def to_staging_schema(raw: DataFrame, spec: TableSpec, *passthrough: str) -> DataFrame:
    """Cast all rows to the staging schema without validation; ``passthrough`` columns come first."""
    return raw.selectExpr(
        *passthrough, *(_staging_column_sql(spec, name) for name in spec.staging_schema)
    )


def clean_rows(raw: DataFrame, spec: TableSpec, *passthrough: str) -> DataFrame:
    """Return the clean rows in the staging schema; ``passthrough`` columns come first."""
    return to_staging_schema(raw.filter(is_clean(spec)), spec, *passthrough)


def error_rows(
    raw: DataFrame, spec: TableSpec, run_at: datetime, *passthrough: str
) -> DataFrame:
    """Return rejected rows with their original values, error reason and timestamp, in one scan."""
    return raw.filter(is_rejected(spec)).selectExpr(
        *passthrough,
        *(quote(name) for name in spec.columns),
        *(_staging_column_sql(spec, name) for name in spec.error_extras),
        f"explode({error_reasons_sql(spec)}) AS error_reason",
        f"{literal(run_at)} AS error_timestamp",
    )


def unrouted_rows(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return unrouted rows in full, with the first null required column as ``null_column``."""
    null_column_sql = first_matching_label(
        {name: f"{quote(name)} IS NULL" for name in spec.required}
    )
    return raw.filter(is_unrouted(spec)).selectExpr(
        "*", f"{null_column_sql} AS null_column"
    )
