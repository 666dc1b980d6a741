"""Parquet write helpers. Existing data is only overwritten when the caller requests it."""

from pyspark.sql import DataFrame, Observation

from lakeferry.functions.sql import alias_exprs

# Codec for the lake and warehouse, which store several copies of each row with long retention.
TABLE_CODEC = "zstd"


def write_with_metrics(
    rows: DataFrame,
    path: str,
    *,
    replace: bool = False,
    codec: str | None = None,
    **metric_exprs: str
) -> dict:
    """Write Parquet and collect aggregate metrics in one pass. Defaults to the session's codec."""
    observation = Observation()
    if metric_exprs:
        rows = rows.observe(observation, *alias_exprs(**metric_exprs))
    rows.write.mode("overwrite" if replace else "errorifexists").parquet(
        path, compression=codec
    )
    return observation.get if metric_exprs else {}


def save_with_metrics(
    rows: DataFrame, path: str, **metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Write to a new directory and return a DataFrame that reads from it, along with the metrics."""
    metrics = write_with_metrics(rows, path, **metric_exprs)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), metrics


def save(rows: DataFrame, path: str) -> DataFrame:
    """Write to a new directory and return a DataFrame that reads from it."""
    return save_with_metrics(rows, path)[0]
