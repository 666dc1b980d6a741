"""Load a folder of Parquet files into a table, each file atomically and exactly once.

Footers are read first to group files by schema and flag those that need row-level validation. Each
group is read with its stored types, and its values are converted to the target types. The rows and
per-file results are then written as an unpublished batch, verified, and published with a single
commit marker. An interruption at any point therefore neither loses nor duplicates rows.
"""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from lakeferry.functions.conversions import (
    converted,
    resolve_read_type,
    get_safe_source_types,
)
from lakeferry.functions.sql import to_ddl, literal, alias_exprs, quote
from lakeferry.functions.values import first_matching_label, is_in
from lakeferry.operators.gates import GateFailed
from lakeferry.operators.skew import hash_bucket_sql, spread_join
from lakeferry.session import run_concurrently
from lakeferry.sources.batches import BatchTable
from lakeferry.sources.folders import FILE_IDENTITY, Folder
from lakeferry.sources.frames import from_records, union_all
from lakeferry.sources.history import LoadHistory
from lakeferry.sources.parquet_bytes import BAD_VALUE, UNREADABLE
from lakeferry.sources.scratch import materialize_measured

log = logging.getLogger(__name__)

FILE_RESULT_SCHEMA = {
    "file_path": "string",
    "file_size": "bigint",
    "file_modification_time": "timestamp",
    "status": "string",
    "skip_reason": "string",
    "rows_loaded": "bigint",
}
# If the target table has this column, it is populated with each row's source file path.
SOURCE_FILE = "source_file"

_PATH_BUCKET = hash_bucket_sql(["file_path"], 2**16)
_HAS_ROWS = "problem IS NULL AND row_count > 0"
# Zero-byte files are treated as marker files: they are reported but never fail a load.
_IS_BAD = "problem IS NOT NULL AND file_size > 0"


@dataclass(frozen=True)
class LoadResult:
    """The number of rows loaded, and one ``FILE_RESULT_SCHEMA`` row per file processed."""

    rows_loaded: int
    files: DataFrame


class LoadAborted(GateFailed):
    """Nothing was loaded because of bad files; ``files`` lists them with their ``problem``."""

    def __init__(self, folder: str, files: DataFrame):
        count, example = files.selectExpr(
            "count(*)", "min(file_path || ': ' || problem)"
        ).first()
        super().__init__(
            f"Nothing loaded from {folder}; bad files: {count}, such as {example}"
        )
        self.files = files


class _LoadAttempt:
    """A single attempt to load some or all of a folder's files into a table's next batch."""

    def __init__(
        self,
        table: BatchTable,
        folder: Folder,
        files: DataFrame | None,
        not_null: Sequence[str],
    ):
        self.table = table
        self.folder = folder
        self.not_null = not_null
        self.history = LoadHistory(table, FILE_RESULT_SCHEMA)
        self.batch = table.next_batch()
        self._takes_all = files is None
        self._note(self._judged_by_footer(folder.footers(files)))

    def _note(self, files: DataFrame) -> None:
        self.files, self.totals = materialize_measured(
            files.select(*FILE_IDENTITY, "row_count", "layout", "problem", "doubtful"),
            "files",
            files="count(*)",
            bad=f"count_if({_IS_BAD})",
            doubtful=f"count_if(doubtful AND {_HAS_ROWS})",
            row_count=f"coalesce(sum(if({_HAS_ROWS}, row_count, 0)), 0)",
            layouts="collect_set(layout)",
        )

    def _judged_by_footer(self, footers_df: DataFrame) -> DataFrame:
        """Derive ``layout``, ``problem`` and ``doubtful`` (needs row validation) from footers."""
        schema = {name.lower(): dtype for name, dtype in self.table.schema.items()}
        safe_columns = [
            f"{name} {dtype}"
            for name in schema
            for dtype in get_safe_source_types(schema[name])
        ]
        has_safe_type = is_in("concat_ws(' ', lower(c.name), c.type)", safe_columns)
        scan_conditions = [f"NOT forall(used, c -> {has_safe_type})"]
        scan_conditions += [
            f"NOT exists(used, c -> lower(c.name) = {literal(name.lower())} AND c.nulls <=> 0)"
            for name in self.not_null
        ]
        has_duplicate_names = (
            "size(array_distinct(transform(used, c -> lower(c.name)))) < size(used)"
        )
        error_conditions = {
            UNREADABLE: "columns IS NULL",
            BAD_VALUE: f"{has_duplicate_names} OR exists(used, c -> c.type IS NULL)",
        }
        matched_columns = alias_exprs(
            used=f"filter(columns, c -> {is_in('lower(c.name)', schema)})"
        )
        return footers_df.select("*", *matched_columns).select(
            "*",
            *alias_exprs(
                layout="to_json(sort_array(transform(used, c -> array(c.name, c.type))))",
                problem=first_matching_label(error_conditions),
                doubtful=" OR ".join(scan_conditions),
            ),
        )

    def _read_as(self, layout: str) -> DataFrame:
        """Read the folder with one schema as ``file_path``, converted ``row`` and ``fault``."""
        source_columns = {
            name.lower(): (name, dtype) for name, dtype in json.loads(layout)
        }
        source_columns |= {
            name.lower(): (name, "string") for name in self.folder.partitioning
        }
        read_schema = {}
        exprs = {}
        cast_failures = ["false"]
        for name, dtype in self.table.schema.items():
            exprs[name] = (
                "_metadata.file_path"
                if name == SOURCE_FILE
                else f"CAST(NULL AS {dtype})"
            )
            if name.lower() in source_columns:
                column, source_type = source_columns[name.lower()]
                read_schema[column] = resolve_read_type(source_type, dtype)
                exprs[name] = converted(quote(column), read_schema[column], dtype)
                cast_failures.append(
                    f"{quote(column)} IS NOT NULL AND {exprs[name]} IS NULL"
                )
        error_conditions = {BAD_VALUE: " OR ".join(cast_failures)}
        error_conditions |= {
            f"null_{name}": f"{exprs[name]} IS NULL" for name in self.not_null
        }
        fields_sql = ", ".join(f"{sql} AS {quote(name)}" for name, sql in exprs.items())

        # The reader silently skips the rest of a corrupt file; footer row counts expose the gap.
        reader = self.table.spark.read.options(
            ignoreCorruptFiles="true", **self.folder.options
        )
        scan_df = reader.schema(to_ddl(read_schema or {"_none": "int"})).parquet(
            self.folder.path
        )
        output_columns = alias_exprs(
            row=f"struct({fields_sql})", fault=first_matching_label(error_conditions)
        )
        return scan_df.select("_metadata.file_path", *output_columns)

    def _rows(self, condition: str = "true") -> DataFrame:
        """Read the rows of the valid files that match ``condition``.

        Spark applies the hash bucket filter to the file listing, pruning almost all other files.
        """
        layouts = self.totals["layouts"]
        if (
            self._takes_all
            and condition == "true"
            and len(layouts) == 1
            and not self.totals["bad"]
        ):
            return self._read_as(layouts[0])
        files_df = self.files.filter(f"{_HAS_ROWS} AND {condition}")
        row_type = f"struct<{to_ddl(self.table.schema)}>"
        output_schema = {"file_path": "string", "row": row_type, "fault": "string"}
        dfs = [from_records(self.table.spark, [], output_schema)]
        buckets_df = files_df.groupBy("layout").agg(
            *alias_exprs(slots=f"collect_set({_PATH_BUCKET})")
        )
        for layout, buckets in buckets_df.collect():
            paths_df = files_df.filter(col("layout") == layout).select("file_path")
            scan_df = self._read_as(layout).filter(is_in(_PATH_BUCKET, buckets))
            dfs.append(spread_join(scan_df, paths_df, ["file_path"], "left_semi"))
        return union_all(dfs)

    def inspect(self, condition: str = "true") -> None:
        """Fully scan the files that match ``condition`` and record any validation errors."""
        # The checksum forces the reader to decode every column, as the actual load will.
        aggregates = alias_exprs(
            rows_read="count(*)", fault="min(fault)", checksum="max(hash(row))"
        )
        stats_df = self._rows(condition).groupBy("file_path").agg(*aggregates)
        error_sql = f"if(rows_read = row_count AND checksum IS NOT NULL, fault, {literal(UNREADABLE)})"
        problem = expr(f"if({_HAS_ROWS} AND {condition}, {error_sql}, problem)")
        self._note(
            self.files.join(stats_df, "file_path", "left").withColumn(
                "problem", problem
            )
        )

    def stage(self, skip_bad_files: bool) -> bool:
        """Stage valid files' rows and the per-file results; return whether the row counts match."""
        if self.totals["bad"] and not skip_bad_files:
            bad_files_df = self.files.filter(_IS_BAD).select(*FILE_IDENTITY, "problem")
            raise LoadAborted(self.folder.path, bad_files_df)
        valid_df = self._rows().filter("fault IS NULL").select("row.*")
        file_results_df = self.files.select(
            *FILE_IDENTITY,
            *alias_exprs(
                status="if(problem IS NULL, 'LOADED', 'SKIPPED')",
                skip_reason="problem",
                rows_loaded="if(problem IS NULL, row_count, 0)",
            ),
        )
        write_metrics, _ = run_concurrently(
            self.table.spark,
            [
                lambda: self.table.stage(valid_df, self.batch, row_count="count(*)"),
                lambda: self.history.stage(file_results_df, self.batch),
            ],
        )
        return write_metrics["row_count"] == self.totals["row_count"]


def load_folder(
    table: BatchTable,
    folder: str,
    *,
    not_null: Sequence[str] = (),
    skip_bad_files: bool = False,
    replace: bool = False,
    mirror: bool = False,
) -> LoadResult:
    """Append new files under ``folder`` to the table, leaving the source files in place.

    Columns match by name, case-insensitively, and may come from ``name=value`` partition folders.
    A file is bad if its footer or a matched column is unreadable, a value fails to convert, or a
    ``not_null`` column contains a null. Valid files that match the table's types are read once.
    Only corruption that cannot be detected from the footers requires a second write.

    Args:
        skip_bad_files: skip bad files entirely and continue instead of raising ``LoadAborted``.
        replace: discard the load history and atomically overwrite the table with the folder's rows.
        mirror: treat the folder as a full snapshot. If previously loaded files are missing, it was
            rewritten and appending would duplicate rows, so the table is overwritten instead.
    """
    source = Folder(table.spark, folder)
    history = LoadHistory(table, FILE_RESULT_SCHEMA)
    new_files_df = None
    if not replace and table.batches():
        files_df = source.files()
        history_df = history.read()
        join_keys = list(FILE_IDENTITY)
        missing_files_df = history_df.filter("rows_loaded > 0").join(
            files_df, join_keys, "left_anti"
        )
        if replace := mirror and not missing_files_df.isEmpty():
            log.warning(
                "%s was rewritten, so its rows replace those of %s", folder, table.path
            )
        else:
            new_files_df = files_df.join(history_df, join_keys, "left_anti")

    load = _LoadAttempt(table, source, new_files_df, not_null)
    if new_files_df is not None and not load.totals["files"]:
        log.info("%s: no new files in %s", table.path, folder)
        return LoadResult(0, history.read([]))
    if load.totals["doubtful"]:
        load.inspect("doubtful")
    if not load.stage(skip_bad_files):
        load.inspect()
        if not load.stage(skip_bad_files):
            raise OSError(
                f"Files under {folder} changed or failed while they were loaded"
            )
    history.publish(load.batch, replace)

    if load.totals["bad"]:
        log.warning("Skipping %d bad files in %s", load.totals["bad"], folder)
    log.info(
        "%s: loaded %d rows from %s; status and rows per file are in %s",
        table.path,
        load.totals["row_count"],
        folder,
        history.folder(load.batch),
    )
    return LoadResult(load.totals["row_count"], history.read([load.batch]))
