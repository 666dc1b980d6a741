"""Register stored tables in the catalog as external tables over their active partitions."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from lakeferry.functions.sql import Schema, to_ddl, join_quoted_names, literal
from lakeferry.sources.filesystem import create_folder


def create_external_table(
    spark: SparkSession,
    table_name: str,
    path: str,
    schema: Schema,
    partitioned_by: Schema,
) -> None:
    """Create an external table if it doesn't exist, without registering any partitions."""
    create_folder(spark, path)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({to_ddl({**schema, **partitioned_by})}) USING parquet "
        f"PARTITIONED BY ({join_quoted_names(partitioned_by)}) LOCATION {literal(path)}"
    )


def _partition_clause(partition_path: str) -> str:
    partition_spec = (segment.split("=") for segment in partition_path.split("/"))
    return f"PARTITION ({', '.join(f'{column} = {literal(value)}' for column, value in partition_spec)})"


def add_partition(spark: SparkSession, table_name: str, partition_path: str) -> None:
    """Add the partition in one ``column=value`` folder, without looking at the others."""
    spark.sql(
        f"ALTER TABLE {table_name} ADD IF NOT EXISTS {_partition_clause(partition_path)}"
    )


def set_partitions(
    spark: SparkSession, table_name: str, partition_paths: Iterable[str]
) -> None:
    """Give a table exactly the partitions in some ``column=value`` folders; no file is touched."""
    desired = set(partition_paths)
    existing = {row[0] for row in spark.sql(f"SHOW PARTITIONS {table_name}").collect()}
    if existing - desired:
        spark.sql(
            f"ALTER TABLE {table_name} DROP {', '.join(map(_partition_clause, existing - desired))}"
        )
    if desired - existing:
        spark.sql(
            f"ALTER TABLE {table_name} ADD {' '.join(map(_partition_clause, desired - existing))}"
        )
