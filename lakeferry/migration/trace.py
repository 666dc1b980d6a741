"""Reconcile ids across the lake stages with SQL before any data is loaded."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import literal, quote
from lakeferry.plans.spec import TableSpec
from lakeferry.session import run_concurrently
from lakeferry.sources.lake import Lake


def trace_ids(spark: SparkSession, lake: Lake, spec: TableSpec) -> DataFrame:
    """Create a view per stage and return each id's per-stage row counts and outcome (``fate``)."""
    stages = (lake.raw, lake.staging, lake.errors)
    view_jobs = [partial(stage.create_view, spark, spec.name) for stage in stages]
    raw_view, staging_view, errors_view = map(quote, run_concurrently(spark, view_jobs))
    return spark.sql(f"""SELECT
            {literal(spec.name)} AS table_name,
            key_id,
            count_if(stage = 'raw') AS raw_rows,
            count_if(stage = 'staging') AS staging_rows,
            count_if(stage = 'errors') AS error_rows,
            CASE
                WHEN staging_rows = raw_rows THEN 'staged'
                WHEN staging_rows > 0 THEN 'partly'
                WHEN error_rows > 0 THEN 'rejected'
                ELSE 'lost'
            END AS fate
        FROM (
            SELECT bigint({quote(spec.key)}) AS key_id, 'raw' AS stage FROM {raw_view}
            UNION ALL SELECT {quote(spec.key)}, 'staging' FROM {staging_view}
            UNION ALL SELECT {quote(spec.key)}, 'errors' FROM {errors_view}
        )
        GROUP BY key_id""")
