"""Data quality gates. Pre-load gates raise exceptions; post-load gates return verdicts as rows."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from lakeferry.functions.sql import literal, alias_exprs, explode_rows, quote
from lakeferry.functions.values import first_matching_label
from lakeferry.plans.spec import Thresholds

# Metrics over the source_rows, staging_rows and error_rows columns; null for an empty source.
ROW_RATIO = "try_divide(staging_rows, source_rows)"
ERROR_RATE = "try_divide(error_rows, source_rows)"

# The names and message formats of the two reconciliation gates in the audit log.
RATIO_GATE = "QG3-ratio"
ERROR_GATE = "QG3-error"
RATIO_MESSAGE = "ratio=%s (min={limit}) — source=%d, target=%d"
ERROR_MESSAGE = "error_rate=%s (max={limit}) — errors=%d, total=%d"


class GateFailed(Exception):
    """Raised when the data fails a blocking quality check."""


class MissingColumns(GateFailed):
    """Raised when a table is missing expected columns."""

    def __init__(self, table: str, columns: list[str]):
        super().__init__(f"{table} lacks the columns {', '.join(columns)}")
        self.columns = columns


def require_columns(df: DataFrame, table: str, expected_columns: Iterable[str]) -> None:
    """Raise if any expected column is missing (case-sensitive). Reads only the schema."""
    missing_columns = [name for name in expected_columns if name not in df.columns]
    if missing_columns:
        raise MissingColumns(table, missing_columns)


def _verdict_sql(condition: str) -> str:
    return first_matching_label({"PASSED": condition}, "FAILED")


def gate_not_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Check the given columns for nulls in a single pass and return one verdict per column."""
    null_counts = {name: f"count_if({quote(name)} IS NULL)" for name in columns}
    unpivot_sql = explode_rows(
        {"column_name": literal(name), "null_rows": quote(name)} for name in null_counts
    )
    counts_df = df.agg(*alias_exprs(**null_counts)).selectExpr(unpivot_sql)
    return counts_df.select("*", *alias_exprs(verdict=_verdict_sql("null_rows = 0")))


def gate_row_ratio(
    counts_df: DataFrame, min_ratio: float = 0.95, max_ratio: float | None = None
) -> DataFrame:
    """Add ``row_ratio``, ``row_gap`` and ``verdict``; set ``max_ratio`` to catch duplicate loads."""
    failure_conditions = {
        "NO_RATIO": f"{ROW_RATIO} IS NULL",
        "TOO_FEW": f"{ROW_RATIO} < {literal(min_ratio)}",
    }
    if max_ratio is not None:
        failure_conditions["TOO_MANY"] = f"{ROW_RATIO} > {literal(max_ratio)}"
    verdict = first_matching_label(failure_conditions, "PASSED")
    return counts_df.select(
        "*",
        *alias_exprs(
            row_ratio=ROW_RATIO, row_gap="staging_rows - source_rows", verdict=verdict
        ),
    )


def gate_error_rate(
    counts_df: DataFrame, max_rate: float = Thresholds.max_error_rate
) -> DataFrame:
    """Add ``error_rate`` and ``verdict`` columns."""
    failure_conditions = {
        "NO_RATE": f"{ERROR_RATE} IS NULL",
        "TOO_MANY": f"{ERROR_RATE} > {literal(max_rate)}",
    }
    verdict = first_matching_label(failure_conditions, "PASSED")
    return counts_df.select("*", *alias_exprs(error_rate=ERROR_RATE, verdict=verdict))


def _row_ratio_passes(thresholds: Thresholds) -> str:
    return f"{ROW_RATIO} >= {literal(thresholds.min_row_ratio)}"


def _error_rate_passes(thresholds: Thresholds) -> str:
    return f"{ERROR_RATE} <= {literal(thresholds.max_error_rate)}"


def slo_verdict_sql(thresholds: Thresholds = Thresholds()) -> str:
    """Return SQL yielding PASSED if both gates pass; an empty source or missing count is FAILED."""
    gates_pass = f"{_row_ratio_passes(thresholds)} AND {_error_rate_passes(thresholds)}"
    return _verdict_sql(f"source_rows > 0 AND {gates_pass}")


def build_gate_records(
    counts_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build two audit records per input row, each with one gate's metric and status."""

    def build_record(
        gate: str,
        metric: str,
        threshold: float,
        pass_condition: str,
        template: str,
        format_args: str,
    ):
        formatted_metric = f"format_number({metric}, '0.00')"
        message = f"format_string({literal(template.format(limit=threshold))}, {formatted_metric}, {format_args})"
        null_reason = (
            "if(source_rows = 0, 'the source is empty', 'a row count is missing')"
        )
        return {
            "gate": literal(gate),
            "measured": metric,
            "threshold": literal(float(threshold)),
            "status": _verdict_sql(pass_condition),
            "message": f"if({metric} IS NULL, 'not measured: ' || {null_reason}, {message})",
        }

    ratio_record = build_record(
        RATIO_GATE,
        ROW_RATIO,
        thresholds.min_row_ratio,
        _row_ratio_passes(thresholds),
        RATIO_MESSAGE,
        "source_rows, staging_rows",
    )
    error_record = build_record(
        ERROR_GATE,
        ERROR_RATE,
        thresholds.max_error_rate,
        _error_rate_passes(thresholds),
        ERROR_MESSAGE,
        "error_rows, source_rows",
    )
    return counts_df.selectExpr("*", explode_rows([ratio_record, error_record]))
