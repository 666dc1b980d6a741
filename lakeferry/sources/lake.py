"""Data lake zones: raw, staging, errors and quarantine."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import Schema, to_ddl
from lakeferry.sources.exports import resolve_export_path, scan_parquet
from lakeferry.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class Stage:
    """A named location to load Parquet files from, with one folder per table."""

    name: str
    url: str

    def folder(self, table: str) -> str:
        """Return the output path for a table."""
        return f"{self.url}/{table}"

    def locate(self, spark: SparkSession, table: str) -> str:
        """Resolve a table's input path: its folder or a single ``<table>.parquet`` file."""
        return resolve_export_path(spark, self.url, table)

    def read_written(
        self, spark: SparkSession, table: str, schema: Schema
    ) -> DataFrame:
        """Read a newly written table with an explicit schema matching the written types."""
        return spark.read.schema(to_ddl(schema)).parquet(self.folder(table))

    def create_view(self, spark: SparkSession, table: str, **options: str) -> str:
        """Register a table's files as the temp view ``<stage>_<table>`` and return its name.

        Calling this again refreshes the view's file listing. The files are not modified.
        """
        view_name = f"{self.name}_{table}"
        scan_parquet(
            spark, self.locate(spark, table), **options
        ).createOrReplaceTempView(view_name)
        return view_name


@dataclass(frozen=True)
class Lake:
    """A set of zones under one root, which may be any URI that Spark can write to.

    Stage names start with ``prefix``, so one session can work with multiple lakes.
    """

    root: str
    prefix: str = ""

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Create an empty temporary lake with a unique root and stage name prefix."""
        return cls(new_scratch_path(spark, "lake"), f"scratch_{uuid.uuid4().hex[:12]}_")

    @property
    def raw(self) -> Stage:
        """Exact copies of the exports."""
        return Stage(f"{self.prefix}raw_stage", f"{self.root}/raw")

    @property
    def staging(self) -> Stage:
        """Cleaned, typed rows."""
        return Stage(f"{self.prefix}staging_stage", f"{self.root}/staging")

    @property
    def errors(self) -> Stage:
        """Rejected rows, with the rejection reason and timestamp."""
        return Stage(f"{self.prefix}errors_stage", f"{self.root}/staging/errors")

    @property
    def quarantine(self) -> Stage:
        """Rows quarantined for manual review."""
        return Stage(f"{self.prefix}quarantine_stage", f"{self.root}/quarantine")
