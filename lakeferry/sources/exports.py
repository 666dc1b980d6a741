"""Read tables from a folder that holds one Parquet file or Parquet directory per table.

All exports are read through this module. It reads every file, merges their schemas and includes
``name=value`` partition columns. It raises an error rather than silently dropping or altering data.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lakeferry.functions.conversions import converted, resolve_read_type
from lakeferry.functions.sql import Schema, to_ddl, literal, quote
from lakeferry.operators.gates import MissingColumns
from lakeferry.sources import schemas
from lakeferry.sources.filesystem import exists
from lakeferry.sources.folders import Folder, MixedLayout


def resolve_export_path(spark: SparkSession, folder: str, table: str) -> str:
    """Return ``<folder>/<table>.parquet`` if it exists, otherwise ``<folder>/<table>``."""
    path = f"{str(folder).rstrip('/')}/{table}"
    return f"{path}.parquet" if exists(spark, f"{path}.parquet") else path


def _infer_schema(folder: Folder, schema_hints: Schema) -> StructType:
    # ignoreCorruptFiles is only needed to skip empty marker files; a corrupt file still fails the scan.
    options = dict.fromkeys(
        ("recursiveFileLookup", "mergeSchema", "ignoreCorruptFiles"), "true"
    )
    try:
        df = folder.spark.read.options(**options).parquet(folder.path)
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise MixedLayout(
            f"The files under {folder.path} disagree on a column's type"
        ) from error
    for name, dtype in folder.partitioning.items():
        df = df.withColumn(name, lit(None).cast(schema_hints.get(name, dtype)))
    return df.schema


def scan_parquet(
    spark: SparkSession, path: str, schema_hints: Schema = {}, **options: str
) -> DataFrame:
    """Read all rows and columns under a path as stored; columns missing from a file are null.

    Raises ``MixedLayout`` if files have conflicting column types. Partition columns have no stored
    type, so they use the one in ``schema_hints``, or else the narrowest type that fits.
    """
    folder = Folder(spark, path)
    reader = spark.read.schema(_infer_schema(folder, schema_hints))
    return reader.options(**folder.options, **options).parquet(path)


def _infer_column_types(folder: Folder, declared_schema: Schema) -> Schema:
    """Infer a folder's column types, falling back to the declared schema if it has no files."""
    try:
        return folder.types_of_file() or {
            field.name: field.dataType.simpleString()
            for field in _infer_schema(folder, declared_schema)
        }
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return declared_schema


def read_with_schema(
    reader: DataFrameReader | DataStreamReader,
    folder: Folder,
    schema: Schema,
    path: str,
) -> DataFrame:
    """Read a folder in batch or streaming mode, enforcing the given schema.

    Raises ``MissingColumns`` if a column matches no file or partition column, ignoring case. A
    value that can't be cast losslessly fails the job that reads it.
    """
    stored_types = {
        name.lower(): dtype
        for name, dtype in _infer_column_types(folder, schema).items()
    }
    if missing := [name for name in schema if name.lower() not in stored_types]:
        raise MissingColumns(folder.path, missing)

    read_schema = {
        name: resolve_read_type(stored_types[name.lower()], dtype)
        for name, dtype in schema.items()
    }

    def cast_to_declared_type(name: str) -> str:
        column = quote(name)
        if read_schema[name] == schema[name]:
            return column
        error_message = literal(
            f"{folder.path}: a value of {name} is no {schema[name]}"
        )
        error_expr = f"if({column} IS NULL, NULL, raise_error({error_message}))"
        return f"coalesce({converted(column, read_schema[name], schema[name])}, {error_expr}) AS {column}"

    df = reader.options(**folder.options).schema(to_ddl(read_schema)).parquet(path)
    matches_schema = read_schema == schema and not folder.partitioning
    return df if matches_schema else df.selectExpr(*map(cast_to_declared_type, schema))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a known input table with its declared schema."""
    path = resolve_export_path(spark, folder, table)
    return read_with_schema(
        spark.read, Folder(spark, path), schemas.TABLES[table], path
    )
