"""Helpers for building DataFrames from in-memory records or other DataFrames."""

from collections.abc import Iterable, Mapping
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakeferry.functions.sql import Schema, to_ddl


def arrow_schema(schema: Schema) -> pa.Schema:
    """Convert a schema to its Arrow equivalent."""
    return to_arrow_schema(StructType.fromDDL(to_ddl(schema)))


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from records, using Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), arrow_schema(schema))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)
