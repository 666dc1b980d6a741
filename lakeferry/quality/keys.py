"""Audits of key uniqueness and referential integrity, and their impact on the wide table.

The exports enforce neither constraint. Lookup tables are aggregated to one row per id before
joining, so duplicate keys never cause fan-out in the audits themselves.
"""

from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs, quote
from lakeferry.functions.values import first_matching_label
from lakeferry.operators.routing import is_clean, is_rejected, is_unrouted
from lakeferry.operators.skew import spread_join
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Find duplicate ids and classify their rows as exact copies or conflicting versions."""
    return (
        df.filter(f"{quote(key)} IS NOT NULL")
        .groupBy(*map(quote, df.columns))
        .agg(*alias_exprs(_copies="count(*)"))
        .groupBy(*alias_exprs(key_id=quote(key)))
        .agg(
            *alias_exprs(
                row_count="sum(_copies)",
                distinct_rows="count(*)",
                kind="if(count(*) = 1, 'copy', 'conflict')",
            )
        )
        .filter("row_count > 1")
    )


def _count_rows_per_key(dimension: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    keys_df = dimension.selectExpr(
        f"{key} AS key_id", "true AS in_dimension"
    ).unionByName(facts.selectExpr(f"{key} AS key_id", "false AS in_dimension"))
    count_exprs = alias_exprs(
        key_rows="count_if(in_dimension)", booking_rows="count_if(NOT in_dimension)"
    )
    return keys_df.filter("key_id IS NOT NULL").groupBy("key_id").agg(*count_exprs)


def find_orphan_keys(dimension: DataFrame, bookings: DataFrame, key: str) -> DataFrame:
    """Find ids present only in bookings (``orphan``) or only in the dimension (``unused``)."""
    unmatched_df = _count_rows_per_key(dimension, bookings, key).filter(
        "key_rows = 0 OR booking_rows = 0"
    )
    return unmatched_df.select(
        "key_id",
        *alias_exprs(
            finding="if(key_rows = 0, 'orphan', 'unused')",
            row_count="key_rows + booking_rows",
        ),
    )


def compute_join_fanout(
    dimension: DataFrame, bookings: DataFrame, key: str
) -> DataFrame:
    """Return the dimension's duplicate ids and the ``extra_rows`` each adds through join fan-out."""
    duplicates_df = _count_rows_per_key(dimension, bookings, key).filter("key_rows > 1")
    return duplicates_df.select(
        "*", *alias_exprs(extra_rows="booking_rows * (key_rows - 1)")
    )


def _with_match_counts(
    bookings: DataFrame, customers: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Add ``clean_customers`` and ``clean_hotels`` match counts to bookings; null for unmatched ids."""

    def count_clean_rows_per_key(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
        count_exprs = {f"clean_{spec.name}": f"count_if({is_clean(spec)})"}
        return raw_df.groupBy(spec.key).agg(*alias_exprs(**count_exprs))

    joined_df = bookings
    for raw_df, spec in ((customers, CUSTOMERS), (hotels, HOTELS)):
        joined_df = spread_join(
            joined_df,
            count_clean_rows_per_key(raw_df, spec),
            [spec.key],
            "left",
            keys_like=bookings,
        )
    return joined_df


def find_join_losses(
    bookings: DataFrame, customers: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Given the raw tables, find clean bookings that the wide table's joins drop, with the reason."""

    def build_match_state_sql(spec: TableSpec) -> str:
        states = {
            "null_id": f"{spec.key} IS NULL",
            "ok": f"clean_{spec.name} > 0",
            "not_clean": f"clean_{spec.name} = 0",
        }
        return first_matching_label(states, "absent")

    id_columns = ("booking_id", "customer_id", "hotel_id")
    clean_df = bookings.filter(is_clean(BOOKINGS)).select(*id_columns)
    return (
        _with_match_counts(clean_df, customers, hotels)
        .select(
            *id_columns,
            *alias_exprs(
                customer_state=build_match_state_sql(CUSTOMERS),
                hotel_state=build_match_state_sql(HOTELS),
            ),
        )
        .filter("customer_state <> 'ok' OR hotel_state <> 'ok'")
    )


def reconcile_amounts(
    bookings: DataFrame, customers: DataFrame, hotels: DataFrame
) -> DataFrame:
    """Given the raw tables, reconcile booking amounts per currency across pipeline stages.

    A booking produces one wide row per matching pair of clean customer and clean hotel, so the
    wide amount is derived from the two match counts without building the wide table.
    """
    wide_row_count = "coalesce(clean_customers * clean_hotels, 0)"
    is_staged = is_clean(BOOKINGS)

    def sum_if(condition: str, amount: str = "price") -> str:
        return f"coalesce(sum(if({condition}, {amount}, NULL)), 0)"

    return (
        _with_match_counts(bookings, customers, hotels)
        .groupBy("currency")
        .agg(
            *alias_exprs(
                source_amount=sum_if("true"),
                error_amount=sum_if(is_rejected(BOOKINGS)),
                unrouted_amount=sum_if(is_unrouted(BOOKINGS)),
                staging_amount=sum_if(is_staged),
                dropped_amount=sum_if(f"{is_staged} AND {wide_row_count} = 0"),
                wide_amount=sum_if(
                    f"{is_staged} AND {wide_row_count} > 0", f"price * {wide_row_count}"
                ),
            )
        )
    )
