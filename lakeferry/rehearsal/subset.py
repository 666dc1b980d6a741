"""Sample the exports, preserving referential integrity from bookings to customers and hotels."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.migration.ingest import read_export
from lakeferry.operators.sampling import is_key_sampled
from lakeferry.operators.skew import spread_join
from lakeferry.sources.writing import save


def write_subset(
    spark: SparkSession,
    source: str,
    target: str,
    fraction: float = 0.05,
    seed: int = 42,
) -> dict[str, DataFrame]:
    """Write a ``fraction`` of the customers, all their bookings and the hotels of those bookings.

    Sampling uses a hash of the customer id, so most bookings are filtered out at the scan and
    only the sample is joined. Invalid and duplicate rows are preserved. Returns the three exports
    as written; existing exports are never overwritten.
    """
    is_sampled = is_key_sampled("bigint(customer_id)", fraction, seed)

    def semi_join(df: DataFrame, sampled: DataFrame, join_key: str) -> DataFrame:
        return spread_join(
            df, sampled.select(join_key).distinct(), [join_key], "left_semi"
        )

    customers, bookings, hotels = (
        read_export(spark, source, table)
        for table in ("customers", "bookings", "hotels")
    )
    customers = save(customers.filter(is_sampled), f"{target}/customers")
    bookings = semi_join(bookings.filter(is_sampled), customers, "customer_id")
    bookings = save(bookings, f"{target}/bookings")
    hotels = save(semi_join(hotels, bookings, "hotel_id"), f"{target}/hotels")
    return {"customers": customers, "bookings": bookings, "hotels": hotels}
