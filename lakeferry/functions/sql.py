"""Helpers for building Spark SQL strings."""

from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Ordered mapping of column names to Spark SQL types.
Schema = Mapping[str, str]


def quote(name: str) -> str:
    """Quote a column or table name, escaping any embedded backticks."""
    return "`" + name.replace("`", "``") + "`"


def join_quoted_names(names: Iterable[str]) -> str:
    """Quote identifiers and join them with commas."""
    return ", ".join(quote(name) for name in names)


def literal(value: str | int | float | date | datetime | None) -> str:
    """Render a SQL literal. Timestamps include an offset, so the session time zone has no effect."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_LTZ '{value.astimezone(UTC).isoformat()}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, float):
        return f"double('{value!r}')"
    return str(value)


def to_ddl(schema: Schema) -> str:
    """Render a schema as a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{quote(name)} {sql_type}" for name, sql_type in schema.items())


def alias_exprs(**expressions: str) -> list[Column]:
    """Build aliased columns for ``select``, ``agg`` or ``observe``."""
    return [expr(f"{sql} AS {quote(name)}") for name, sql in expressions.items()]


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Build SQL that explodes each input row into the given rows, which must have the same fields."""
    structs = (
        "named_struct("
        + ", ".join(f"{literal(name)}, {sql}" for name, sql in row.items())
        + ")"
        for row in rows
    )
    return f"inline(array({', '.join(structs)}))"
