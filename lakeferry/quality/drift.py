"""Month-over-month drift in column value distributions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from lakeferry.functions.dates import month_label
from lakeferry.functions.sql import literal, alias_exprs, explode_rows, quote
from lakeferry.sources.scratch import materialize


def compute_monthly_drift(
    df: DataFrame, date_sql: str, columns: Sequence[str]
) -> DataFrame:
    """Compute each column's month-over-month total variation ``distance``, from 0 to 1.

    ``date_sql`` is a SQL expression for a row's date. Rows with a null date are excluded, as are
    months whose previous month has no rows. Null column values count as their own category.
    """
    unpivot_sql = explode_rows(
        {"column_name": literal(c), "value": f"string({quote(c)})"} for c in columns
    )
    # Emit each count twice: as its own month's current count and as the next month's baseline.
    periods_sql = explode_rows(
        [
            {"month": "seen_in", "now": "copies", "before": "0L"},
            {"month": "add_months(seen_in, 1)", "now": "0L", "before": "copies"},
        ]
    )
    counts_df = (
        df.select("*", *alias_exprs(seen_in=f"trunc({date_sql}, 'month')"))
        .selectExpr("seen_in", unpivot_sql)
        .groupBy("column_name", "value", "seen_in")
        .agg(*alias_exprs(copies="count(*)"))
    )
    periods_df = materialize(counts_df, "value-counts").filter("seen_in IS NOT NULL")
    periods_df = periods_df.selectExpr("column_name", "value", periods_sql)
    group_keys = ["column_name", "month"]
    # Small enough to broadcast: one row per column and month.
    totals_df = periods_df.groupBy(*group_keys).agg(
        *alias_exprs(row_count="sum(now)", previous_rows="sum(before)")
    )
    return (
        periods_df.groupBy(*group_keys, "value")
        .agg(*alias_exprs(now="sum(now)", before="sum(before)"))
        .join(
            broadcast(totals_df.filter("row_count > 0 AND previous_rows > 0")),
            group_keys,
        )
        .groupBy(*group_keys, "row_count", "previous_rows")
        .agg(
            *alias_exprs(
                distance="least(sum(abs(now / row_count - before / previous_rows)) / 2, 1)",
                new_values="count_if(before = 0)",
            )
        )
        .withColumn("month", expr(month_label("month")))
    )
