"""Exact column profiles for any table, each computed in a single scan."""

import string
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from lakeferry.functions.dates import parse_date
from lakeferry.functions.sql import literal, alias_exprs, explode_rows, quote


def null_profile(df: DataFrame) -> DataFrame:
    """Return the null count and null rate per column. Blanks, zeros and NaN count as non-null."""

    def build_null_metrics(name: str) -> dict[str, str]:
        null_count = f"count_if({quote(name)} IS NULL)"
        return {
            "column_name": literal(name),
            "row_count": "count(*)",
            "null_rows": null_count,
            "null_rate": f"try_divide({null_count}, count(*))",
        }

    return df.selectExpr(explode_rows(map(build_null_metrics, df.columns)))


def _build_typed_value_exprs(field: StructField) -> dict[str, str]:
    name = quote(field.name)
    is_numeric = isinstance(field.dataType, NumericType)
    is_integral = isinstance(field.dataType, IntegralType)
    is_string = isinstance(field.dataType, StringType)
    has_lossless_column = (
        is_integral or is_string or field.dataType.typeName() in ("double", "float")
    )
    return {
        "column_name": literal(field.name),
        "whole": f"bigint({name if is_integral else 'NULL'})",
        "number": f"double({name if is_numeric else 'NULL'})",
        "text": name if is_string else "string(NULL)",
        "other": f"string({'NULL' if has_lossless_column else name})",
    }


def value_counts(df: DataFrame) -> DataFrame:
    """Return the ``row_count`` per column and value, including nulls, using one shuffle.

    Values are stored in ``number``, ``text`` or ``other`` depending on their type. Integers are
    also stored in ``whole``, because large ones lose precision as doubles.
    """
    unpivoted_df = df.selectExpr(explode_rows(map(_build_typed_value_exprs, df.schema)))
    is_null = "number IS NULL AND text IS NULL AND other IS NULL"
    return unpivoted_df.groupBy(*unpivoted_df.columns).agg(
        *alias_exprs(row_count="count(*)", is_null=is_null)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's exact cardinality, top value frequency, range, lengths and blank count."""
    counts_df = value_counts(df).filter("NOT is_null")
    # Add a zero-count placeholder row per column so that columns without values still appear.
    placeholders_sql = explode_rows(
        {
            "column_name": literal(field.name),
            "row_count": "0L",
            "no_blanks": (
                "0L" if isinstance(field.dataType, StringType) else "bigint(NULL)"
            ),
        }
        for field in df.schema
    )
    placeholders_df = df.sparkSession.sql(f"SELECT {placeholders_sql}")
    return (
        counts_df.unionByName(placeholders_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            *alias_exprs(
                distinct_values="count_if(row_count > 0)",
                top_rows="max(row_count)",
                min_number="min(nanvl(number, NULL))",
                max_number="max(nanvl(number, NULL))",
                min_length="min(length(text))",
                max_length="max(length(text))",
                blank_rows="sum(if(trim(text) = '', row_count, no_blanks))",
            )
        )
    )


def text_pattern_sql(text: str) -> str:
    """Return SQL that replaces each ASCII digit with ``9`` and each ASCII letter with ``A``."""
    replacements = "9" * len(string.digits) + "A" * len(string.ascii_letters)
    return (
        f"translate({text}, '{string.digits}{string.ascii_letters}', '{replacements}')"
    )


def profile_date_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the format patterns in each date string column, with total and parseable row counts.

    Dates have low cardinality, so values are counted first and each distinct one is parsed once.
    """
    unpivot_sql = explode_rows(
        {"column_name": literal(name), "text": quote(name)} for name in columns
    )
    return (
        df.selectExpr(unpivot_sql)
        .groupBy("column_name", "text")
        .agg(*alias_exprs(copies="count(*)", shape=text_pattern_sql("text")))
        .groupBy("column_name", "shape")
        .agg(
            *alias_exprs(
                row_count="sum(copies)",
                valid_rows=f"sum(if({parse_date('text')} IS NULL, 0, copies))",
                example="min(text)",
            )
        )
    )
