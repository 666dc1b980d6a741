"""Reconcile a source with its target by row, by column and by checksum.

The two sides are unioned and aggregated rather than joined. This makes comparisons null-safe
and lets partial aggregation collapse duplicate rows before the shuffle.
"""

from pyspark.sql import DataFrame

from lakeferry.functions.sql import literal, alias_exprs, explode_rows, quote
from lakeferry.functions.values import first_matching_label, row_hash

SIDE_FILTERS = {"source": "_is_source", "target": "NOT _is_source"}


def _union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    return source.selectExpr("*", "true AS _is_source").unionByName(
        target.selectExpr("*", "false AS _is_source")
    )


def _count_occurrences(source: DataFrame, target: DataFrame) -> DataFrame:
    count_exprs = {
        f"{side}_rows": f"count_if({predicate})"
        for side, predicate in SIDE_FILTERS.items()
    }
    return (
        _union_sides(source, target)
        .groupBy(*map(quote, source.columns))
        .agg(*alias_exprs(**count_exprs))
    )


def row_differences(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return the distinct rows whose occurrence counts differ between source and target."""
    finding_conditions = {
        "missing": "target_rows = 0",
        "unexpected": "source_rows = 0",
        "fewer": "target_rows < source_rows",
    }
    mismatched_df = _count_occurrences(source, target).filter(
        "source_rows <> target_rows"
    )
    return mismatched_df.select(
        "*", *alias_exprs(finding=first_matching_label(finding_conditions, "more"))
    )


def count_column_differences(
    source: DataFrame, target: DataFrame, key: str
) -> DataFrame:
    """Count the lost, filled and changed values in each column.

    Only keys with exactly one distinct row on each side are compared; for the others, use
    ``row_differences``.
    """
    value_columns = [name for name in source.columns if name != key]
    row_struct = f"struct({', '.join(map(quote, value_columns))})"
    min_max_exprs = {
        f"{side}_{agg_func}": f"{agg_func}(if({predicate}, {row_struct}, NULL))"
        for side, predicate in SIDE_FILTERS.items()
        for agg_func in ("min", "max")
    }
    pairs_df = (
        _union_sides(source, target)
        .filter(f"{quote(key)} IS NOT NULL")
        .groupBy(quote(key))
        .agg(*alias_exprs(**min_max_exprs))
        .filter("source_min = source_max AND target_min = target_max")
    )

    def build_column_metrics(name: str) -> dict[str, str]:
        source_value = f"source_min.{quote(name)}"
        target_value = f"target_min.{quote(name)}"
        return {
            "column_name": literal(name),
            "compared_rows": "count(*)",
            "lost_values": f"count_if({source_value} IS NOT NULL AND {target_value} IS NULL)",
            "filled_values": f"count_if({source_value} IS NULL AND {target_value} IS NOT NULL)",
            "changed_values": f"count_if({source_value} <> {target_value})",
            "match_rate": f"try_divide(count_if({source_value} <=> {target_value}), count(*))",
        }

    return pairs_df.selectExpr(explode_rows(map(build_column_metrics, value_columns)))


def compare_group_checksums(
    source: DataFrame, target: DataFrame, **group_exprs: str
) -> DataFrame:
    """Return each side's row count and digest per group, with an ``is_equal`` flag.

    ``group_exprs`` maps grouping column names to SQL expressions. A digest covers the row count
    and the exact sums of two independent row hashes. Sums are order-independent and, unlike XOR,
    detect duplicated rows. Only one row per task and group is shuffled.
    """
    hash_exprs = {
        f"_hash{seed}": row_hash(source.columns, "digest", seed) for seed in (1, 2)
    }
    hash_sums = ", ".join(f"sum(CAST({name} AS DECIMAL(28, 0)))" for name in hash_exprs)
    checksums_df = (
        _union_sides(source, target)
        .select("_is_source", *alias_exprs(**group_exprs, **hash_exprs))
        .groupBy(*group_exprs, "_is_source")
        .agg(
            *alias_exprs(
                row_count="count(*)",
                digest=f"md5(concat_ws(':', count(*), {hash_sums}))",
            )
        )
    )
    count_exprs = {
        f"{side}_rows": f"sum(if({predicate}, row_count, 0))"
        for side, predicate in SIDE_FILTERS.items()
    }
    digest_exprs = {
        f"{side}_digest": f"max(if({predicate}, digest, NULL))"
        for side, predicate in SIDE_FILTERS.items()
    }
    comparison_df = checksums_df.groupBy(*group_exprs).agg(
        *alias_exprs(**count_exprs, **digest_exprs)
    )
    return comparison_df.select(
        "*", *alias_exprs(is_equal="source_digest <=> target_digest")
    )
