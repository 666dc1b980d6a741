"""Deduplicate to the latest or earliest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeferry.functions.sql import join_quoted_names, alias_exprs, quote


def _select_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    other_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        *alias_exprs(
            _row=f"{agg_func}(struct({join_quoted_names([*order_by, *other_columns])}))"
        )
    )
    return deduplicated_df.selectExpr(
        *(quote(name) if name in keys else f"_row.{quote(name)}" for name in df.columns)
    )


def latest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key; nulls sort lowest.

    Uses an aggregate rather than a window, so each task shuffles only one row per key.
    Ties are broken by the remaining columns, which makes the result deterministic.
    """
    return _select_row_per_key(df, keys, order_by, "max")


def earliest(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Return the row with the smallest ``order_by`` values for each key; see ``latest``."""
    return _select_row_per_key(df, keys, order_by, "min")
