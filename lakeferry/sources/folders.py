"""Inspect a folder of Parquet files using its listing and footers, without reading any rows."""

import math
import sys
from collections.abc import Callable, Iterator
from functools import cached_property, partial
from urllib.parse import unquote, urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from lakeferry.functions.sql import Schema, to_ddl, alias_exprs
from lakeferry.functions.values import first_matching_label
from lakeferry.operators.gates import GateFailed
from lakeferry.sources.filesystem import is_file, qualify_uri, read_end
from lakeferry.sources.parquet_bytes import CORRUPT_FILE_ERRORS

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A file overwritten at the same path is treated as a new file.
FILE_IDENTITY = ("file_path", "file_size", "file_modification_time")
FOOTERS_PER_TASK = 256

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# URI schemes and type names that differ between Arrow and Spark.
_SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}
_ARROW_TO_SPARK_TYPES = {
    "uint8": "smallint",
    "uint16": "int",
    "uint32": "bigint",
    "uint64": "decimal(20,0)",
    "null": "int",
    "string_view": "string",
}
_COLUMN_METADATA_TYPE = pa.struct(
    {"name": pa.string(), "type": pa.string(), "nulls": pa.int64()}
)


class MixedLayout(GateFailed):
    """Raised when the files in a folder can't be read as a single table."""


def _to_spark_type(kind: pa.DataType, physical_type: str | None) -> str | None:
    kind = kind.value_type if pa.types.is_dictionary(kind) else kind
    if pa.types.is_timestamp(kind) and kind.unit == "ns":
        return "timestamp" if physical_type == "INT96" else None
    try:
        return (
            _ARROW_TO_SPARK_TYPES.get(str(kind))
            or from_arrow_type(kind, True).simpleString()
        )
    except TypeError:
        return None


def _extract_column_metadata(footer: pq.FileMetaData) -> list[tuple]:
    leaf_indices = {footer.schema.column(i).path: i for i in range(footer.num_columns)}
    row_groups = [footer.row_group(i) for i in range(footer.num_row_groups)]
    columns = []
    for field in footer.schema.to_arrow_schema():
        physical_type = null_count = None
        if (index := leaf_indices.get(field.name)) is not None:
            physical_type = footer.schema.column(index).physical_type
            group_stats = [
                group.column(index).statistics for group in row_groups if group.num_rows
            ]
            if all(stats and stats.has_null_count for stats in group_stats):
                null_count = sum(stats.null_count for stats in group_stats)
        columns.append(
            (field.name, _to_spark_type(field.type, physical_type), null_count)
        )
    return columns


def _parse_footer(read_tail: Callable[[int], bytes]) -> tuple[int | None, list | None]:
    """Return the row count and columns, both None if corrupt. Storage errors propagate."""
    trailer = read_tail(8)
    tail = (
        read_tail(int.from_bytes(trailer[:4], "little") + 8)
        if trailer[4:] == b"PAR1"
        else b""
    )
    try:
        footer = pq.read_metadata(pa.BufferReader(tail))
        return footer.num_rows, _extract_column_metadata(footer)
    except CORRUPT_FILE_ERRORS:
        return None, None


def _read_footer(fs_cache: dict, uri: str) -> tuple[int | None, list | None]:
    scheme, host, path, *_ = urlsplit(uri)
    if (scheme, host) not in fs_cache:
        fs_cache[scheme, host] = FileSystem.from_uri(
            f"{_SCHEME_ALIASES.get(scheme, scheme)}://{host}/"
        )
    filesystem, root = fs_cache[scheme, host]
    with filesystem.open_input_file(root.rstrip("/") + unquote(path)) as file:
        length = file.size()
        return _parse_footer(
            lambda size: file.read_at(min(size, length), max(length - size, 0))
        )


def _add_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fs_cache = {}
    for batch in batches:
        footers = [
            _read_footer(fs_cache, uri) for uri in batch["file_path"].to_pylist()
        ]
        row_counts = pa.array([count for count, _ in footers], pa.int64())
        columns = pa.array(
            [columns for _, columns in footers], pa.list_(_COLUMN_METADATA_TYPE)
        )
        yield batch.append_column("row_count", row_counts).append_column(
            "columns", columns
        )


class Folder:
    """A single file or all files under a path, excluding hidden files such as ``_SUCCESS``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._is_file = is_file(spark, path)

    def types_of_file(self) -> Schema | None:
        """Return the schema if the path is a single readable file, without running a Spark job."""
        columns = (
            self._is_file and _parse_footer(partial(read_end, self.spark, self.path))[1]
        )
        return {name: dtype for name, dtype, _ in columns if dtype} if columns else None

    @cached_property
    def _listing(self) -> DataFrame:
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        return reader.load(self.path).selectExpr(
            *(f"_metadata.{name}" for name in FILE_IDENTITY)
        )

    @cached_property
    def _found(self):
        """The input file paths, kept in the JVM. Includes empty files, which a scan skips."""
        array_seq = getattr(self.spark._jvm, "scala.collection.immutable.ArraySeq")
        return array_seq.unsafeWrapArray(self._listing._jdf.inputFiles())

    @cached_property
    def _paths(self) -> DataFrame:
        string_encoder = getattr(
            self.spark._jvm, "org.apache.spark.sql.Encoders"
        ).STRING()
        jdf = self.spark._jsparkSession.createDataset(
            self._found, string_encoder
        ).toDF()
        return DataFrame(jdf, self.spark).select(
            *alias_exprs(file_path="replace(value, ':///', ':/')")
        )

    @cached_property
    def partitioning(self) -> Schema:
        """The Hive-style (``name=value``) partition columns, with losslessly inferred types."""
        if self._is_file:
            return {}
        depth = qualify_uri(self.spark, self.path).count("/") + 1
        parts = "split(file_path, '/')"
        levels = alias_exprs(
            levels=f"slice({parts}, {depth + 1}, size({parts}) - {depth + 1})"
        )
        if (
            self._paths.select(*levels)
            .where("contains(concat_ws('/', levels), '=')")
            .isEmpty()
        ):
            return {}

        levels_df = self._listing.select(*levels)
        names_expr = "transform(levels, level -> regexp_extract(level, '^([^=]*)='))"
        layouts = [
            row[0] for row in levels_df.selectExpr(names_expr).distinct().take(2)
        ] or [[]]
        if len(layouts) > 1 or "" in layouts[0]:
            raise MixedLayout(
                f"Not all files under {self.path} lie in like column=value folders"
            )

        def infer_type(level: int) -> str:
            value = f"nullif(regexp_replace(levels[{level}], '^[^=]*=', ''), '{_HIVE_DEFAULT_PARTITION}')"
            candidate_types = ("int", "bigint", "date")
            round_trip_checks = {
                dtype: f"every(string(try_cast({value} AS {dtype})) <=> {value})"
                for dtype in candidate_types
            }
            return first_matching_label(round_trip_checks, "string")

        dtypes = levels_df.selectExpr(
            "count(*)", *map(infer_type, range(len(layouts[0])))
        ).first()[1:]
        return {
            unquote(unquote(name)): dtype for name, dtype in zip(layouts[0], dtypes)
        }

    @property
    def options(self) -> dict[str, str]:
        """The reader options needed to discover all files and partition columns."""
        return (
            {"basePath": self.path}
            if self.partitioning
            else {"recursiveFileLookup": "true"}
        )

    def _in_tasks(self, files: DataFrame) -> DataFrame:
        num_tasks = math.ceil(self._found.size() / FOOTERS_PER_TASK)
        return (
            files.repartition(num_tasks, "file_path")
            if num_tasks > 1
            else files.coalesce(1)
        )

    def files(self) -> DataFrame:
        """Return each file's ``FILE_IDENTITY`` columns. Empty files get an epoch timestamp."""
        defaults_df = self._paths.selectExpr("*", "0L", "timestamp_micros(0)")
        grouped = self._in_tasks(self._listing.union(defaults_df)).groupBy("file_path")
        return grouped.agg(
            *alias_exprs(**{name: f"max({name})" for name in FILE_IDENTITY[1:]})
        )

    def footers(self, files: DataFrame | None = None) -> DataFrame:
        """Add ``row_count`` and ``columns`` from the footers of ``files`` (default: all files).

        Both are null if the footer is unreadable. Each column entry has a ``name``, a Spark
        ``type`` and a ``nulls`` count, where available. Tasks read only the end of each file,
        so the cost is independent of file size.
        """
        files = self.files() if files is None else self._in_tasks(files)
        footer_ddl = "row_count bigint, columns array<struct<name string, type string, nulls bigint>>"
        return files.mapInArrow(
            _add_footers, f"{to_ddl(dict(files.dtypes))}, {footer_ddl}"
        )
