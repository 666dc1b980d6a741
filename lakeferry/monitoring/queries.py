"""Monitoring jobs, each taking a Spark session and a directory of run logs."""

from pyspark.sql import DataFrame, SparkSession

from lakeferry.functions.sql import alias_exprs
from lakeferry.monitoring import audit, runs
from lakeferry.operators import gates
from lakeferry.sources.exports import read_table
from lakeferry.sources.warehouse import Warehouse

_REPORT_KEY_COLUMNS = ("count_id", "run_id", "table_name")


def gate_row_ratio(spark: SparkSession, log_dir: str) -> DataFrame:
    """Flag reports whose staging row count is under 95% or over 100% of the source count."""
    result_df = gates.gate_row_ratio(
        read_table(spark, log_dir, "run_counts"), max_ratio=1.0
    )
    return result_df.select(*_REPORT_KEY_COLUMNS, "row_ratio", "row_gap", "verdict")


def gate_error_rate(spark: SparkSession, log_dir: str) -> DataFrame:
    """Flag reports whose error row count exceeds 10% of the source count."""
    result_df = gates.gate_error_rate(read_table(spark, log_dir, "run_counts"))
    return result_df.select(*_REPORT_KEY_COLUMNS, "error_rate", "verdict")


def slo_verdict(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return the SLO verdict for every logged report, including superseded ones."""
    return read_table(spark, log_dir, "run_counts").select(
        *_REPORT_KEY_COLUMNS, *alias_exprs(slo=gates.slo_verdict_sql())
    )


def gate_log(spark: SparkSession, log_dir: str) -> DataFrame:
    """Save and return the row ratio and error rate gate results for each logged report."""
    warehouse = Warehouse.scratch(spark)
    audit.save_gate_records(warehouse, read_table(spark, log_dir, "run_counts"))
    return audit.gate_log(warehouse).read()


def slo_history(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return each run's final verdict per table, with its feed's failure streak and pass rate."""
    return runs.compute_slo_history(read_table(spark, log_dir, "run_counts"))


def volume_anomalies(spark: SparkSession, log_dir: str) -> DataFrame:
    """Flag runs whose source row count is far below or above their feed's recent median."""
    return runs.detect_volume_anomalies(read_table(spark, log_dir, "run_counts"))


def dashboard_series(spark: SparkSession, log_dir: str) -> DataFrame:
    """Save and return each run's dashboard series: rows per layer and seconds per step."""
    warehouse = Warehouse.scratch(spark)
    counts_df, steps_df = (
        read_table(spark, log_dir, table) for table in ("run_counts", "run_steps")
    )
    audit.save_dashboard_series(warehouse, counts_df, steps_df)
    return audit.run_history(warehouse).read()


def step_duration_stats(spark: SparkSession, log_dir: str) -> DataFrame:
    """Return attempt, failure and retry counts and duration statistics per step and day."""
    return runs.compute_step_duration_stats(read_table(spark, log_dir, "run_steps"))
