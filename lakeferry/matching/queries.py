"""Entry points for the matching jobs, each taking a Spark session and a data folder."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.matching import entities
from lakeferry.sources.exports import read_table
from lakeferry.sources.warehouse import Warehouse


def customer_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the mapping from customer id to master id, the person's lowest id."""
    identity_table = entities.get_identity_table(Warehouse.scratch(spark))
    identity_table.replace(
        entities.cluster_identities(read_table(spark, folder, "customers"))
    )
    return identity_table.read()


def similar_hotels(spark: SparkSession, folder: str) -> DataFrame:
    """Return pairs of hotel ids in the same city whose names differ by at most two edits."""
    return entities.find_similar_hotels(read_table(spark, folder, "hotels"))


def rebooking_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Return each rebooking's root booking and hop count, flagging chains that contain a cycle."""
    return entities.resolve_rebooking_chains(
        read_table(spark, folder, "booking_changes")
    )
