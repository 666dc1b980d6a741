"""As-of join: match each row to the version of its key that was valid on its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeferry.functions.sql import join_quoted_names, literal, alias_exprs
from lakeferry.operators.skew import spread_join
from lakeferry.sources.scratch import materialize


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    valid_from_col: str,
    period_days: int | None = None,
) -> DataFrame:
    """Add the columns of the latest version on or before ``date_col``, or nulls if none exists.

    Versions are converted to disjoint validity intervals, so this is an equi-join that never drops
    or duplicates a row. The input is not sorted, and skewed keys are handled as in any other join.

    Args:
        versions_df: at most one row per key and ``valid_from_col`` date.
        period_days: time bucket size, for keys with many versions. The bucket becomes part of
            the join key, so a row is compared only with the versions that overlap its bucket.
    """
    valid_to_sql = f"lead({valid_from_col}) OVER (PARTITION BY {join_quoted_names(keys)} ORDER BY {valid_from_col})"
    intervals_df = versions_df.select("*", *alias_exprs(_valid_to=valid_to_sql))
    join_condition = f"{date_col} >= {valid_from_col} AND (_valid_to IS NULL OR {date_col} < _valid_to)"
    if period_days:
        # Nothing changes after the last version, so all later dates share its bucket.
        max_date_sql = f"date({literal(versions_df.selectExpr(f'max({valid_from_col})').first()[0])})"

        def period_sql(date_sql: str) -> str:
            return f"unix_date(least({date_sql}, {max_date_sql})) DIV {period_days}"

        covered_periods = f"explode(sequence({period_sql(valid_from_col)}, {period_sql('date_sub(_valid_to, 1)')}))"
        intervals_df = materialize(
            intervals_df.select("*", *alias_exprs(_period=covered_periods)), "periods"
        )
        df = df.select("*", *alias_exprs(_period=period_sql(date_col)))
        keys = [*keys, "_period"]
    return spread_join(df, intervals_df, keys, "left", condition=join_condition).drop(
        "_valid_to", "_period"
    )
