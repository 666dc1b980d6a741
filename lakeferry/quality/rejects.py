"""Breakdowns of rejected rows by error reason and by table slice."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from lakeferry.functions.sql import literal, alias_exprs, explode_rows, quote
from lakeferry.operators import routing
from lakeferry.operators.gates import ERROR_RATE, ROW_RATIO, slo_verdict_sql
from lakeferry.plans.spec import TableSpec, Thresholds


def reason_summary(raw: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each rule's error count, distinct id count, and share of source rows and of errors.

    Rules with no violations are included.
    """
    # Count every row once more under a null reason and id to get the total row count.
    counts_df = (
        raw.selectExpr(
            f"{quote(spec.key)} AS id",
            f"explode(array_append({routing.error_reasons_sql(spec)}, string(NULL))) AS reason",
        )
        .groupBy("reason", *alias_exprs(id="if(reason IS NULL, NULL, id)"))
        .agg(*alias_exprs(copies="count(*)"))
    )

    def count_rows_where(condition: str) -> str:
        return f"coalesce(sum(if({condition}, copies, 0)), 0)"

    def build_reason_metrics(reason: str) -> dict[str, str]:
        matches_reason = f"reason = {literal(reason)}"
        error_count = count_rows_where(matches_reason)
        return {
            "error_reason": literal(reason),
            "error_rows": error_count,
            "distinct_ids": f"count_if({matches_reason} AND id IS NOT NULL)",
            "source_share": f"try_divide({error_count}, {count_rows_where('reason IS NULL')})",
            "error_share": f"try_divide({error_count}, {count_rows_where('reason IS NOT NULL')})",
        }

    return counts_df.selectExpr(explode_rows(map(build_reason_metrics, spec.rules)))


def compute_slo_by_slice(
    raw: DataFrame,
    spec: TableSpec,
    slice_exprs: Mapping[str, str],
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Evaluate the reconciliation gates per slice to expose failures masked by table totals.

    ``slice_exprs`` maps a name to the SQL expression to group by. All are computed in one scan.
    """
    slices_sql = explode_rows(
        {"slice_by": literal(name), "slice_value": f"string({sql})"}
        for name, sql in slice_exprs.items()
    )
    count_exprs = routing.route_count_aggregates(spec)
    return (
        raw.selectExpr("*", slices_sql)
        .groupBy("slice_by", "slice_value")
        .agg(
            *alias_exprs(
                source_rows=count_exprs["input_rows"],
                staging_rows=count_exprs["clean_rows"],
                error_rows=count_exprs["error_rows"],
            )
        )
        .select(
            "*",
            *alias_exprs(
                row_ratio=ROW_RATIO,
                error_rate=ERROR_RATE,
                slo=slo_verdict_sql(thresholds),
            ),
        )
    )
