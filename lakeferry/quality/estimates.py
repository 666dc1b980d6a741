"""Low-cost approximate table statistics from sketches and fixed-size samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from lakeferry.functions.sql import literal, alias_exprs, explode_rows, quote
from lakeferry.functions.values import is_finite
from lakeferry.operators.routing import is_rejected
from lakeferry.operators.sampling import sample_exactly
from lakeferry.operators.skew import hash_bucket_sql
from lakeferry.plans.spec import TableSpec, Thresholds

# 2^14 HyperLogLog registers: at most 16 KB per sketch, and a standard error of 0.8%.
SKETCH_PRECISION = 14


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count (``values``) and approximate ``distinct`` count."""

    def build_column_metrics(name: str) -> dict[str, str]:
        # Hash first to support every data type and to count empty strings, which the sketch skips.
        hash_sql = f"if({quote(name)} IS NULL, NULL, xxhash64({quote(name)}))"
        return {
            "column_name": literal(name),
            "values": f"count({quote(name)})",
            "distinct": f"hll_sketch_estimate(hll_sketch_agg({hash_sql}, {SKETCH_PRECISION}))",
        }

    return df.selectExpr(explode_rows(map(build_column_metrics, df.columns)))


def estimate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate percentiles of finite values to within ``rank_error``, one row per group and ``pct``."""
    fractions_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    quantiles_sql = f"percentile_approx({quote(value_column)}, array({fractions_sql}), {round(1 / rank_error)})"
    unpivot_sql = explode_rows(
        {
            "pct": str(percentile),
            "row_count": "_rows",
            value_column: f"_estimates[{position}]",
        }
        for position, percentile in enumerate(percentiles)
    )
    return (
        df.filter(is_finite(quote(value_column)))
        .groupBy(*keys)
        .agg(*alias_exprs(_rows="count(*)", _estimates=quantiles_sql))
        .selectExpr(*keys, unpivot_sql)
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Find ids that account for at least ``min_share`` of all rows, without counting every id.

    The first pass counts rows per hash bucket. A heavy hitter can only be in a bucket that meets
    the threshold, and a column has at most ``1 / min_share`` of those, so the second pass counts
    only the ids in those buckets.
    """
    total = df.count()
    meets_threshold = f"estimated_rows >= {total} * {min_share!r}BD"
    unpivot_sql = explode_rows(
        {"column_name": literal(c), "key_id": f"bigint({quote(c)})"} for c in columns
    )
    ids_df = df.selectExpr(unpivot_sql).filter("key_id IS NOT NULL")
    ids_df = ids_df.select(
        "*", *alias_exprs(slot=hash_bucket_sql(["key_id"], round(16 / min_share)))
    )
    bucket_counts_df = ids_df.groupBy("column_name", "slot").agg(
        *alias_exprs(estimated_rows="count(*)")
    )
    return (
        ids_df.join(
            broadcast(bucket_counts_df.filter(meets_threshold)),
            ["column_name", "slot"],
            "left_semi",
        )
        .groupBy("column_name", "key_id")
        .agg(*alias_exprs(estimated_rows="count(*)", total_rows=f"{total}L"))
        .filter(meets_threshold)
    )


def sampled_error_rate(
    raw: DataFrame,
    spec: TableSpec,
    sample_rows: int = 10_000,
    seed: int = 42,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return one row with a random sample's rejection rate and whether it would fail the gate."""
    total = raw.count()
    rejection_rate = f"try_divide(count_if({is_rejected(spec)}), count(*))"
    return sample_exactly(raw, sample_rows, total, seed).agg(
        *alias_exprs(
            source_rows=f"{total}L",
            sample_rows="count(*)",
            rejected_rate=rejection_rate,
            at_risk=f"coalesce({rejection_rate} > {literal(thresholds.max_error_rate)}, true)",
        )
    )
