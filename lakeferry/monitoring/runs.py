"""SLO, data volume and step duration metrics computed from run logs."""

from pyspark.sql import DataFrame

from lakeferry.functions.dates import micros_to_seconds, micros_between, utc_day
from lakeferry.functions.sql import literal, alias_exprs, explode_rows
from lakeferry.functions.values import first_matching_label
from lakeferry.operators.gates import slo_verdict_sql
from lakeferry.operators.ordered import (
    OrderedGroups,
    with_cumulative_weights,
    percentile,
)
from lakeferry.plans.spec import Thresholds

# Maps each dashboard row count series to its column.
COUNT_SERIES = {
    "Source": "source_rows",
    "Staging": "staging_rows",
    "Errors": "error_rows",
}

# The duration is null if the end time is missing or precedes the start time.
_DURATION = (
    f"if(ended_at >= started_at, {micros_between('started_at', 'ended_at')}, NULL)"
)


def get_latest_reports(counts_df: DataFrame) -> DataFrame:
    """Return the latest report for each run and table, which supersedes earlier ones."""
    columns = ("feed_id", "run_at", *COUNT_SERIES.values())
    latest_exprs = {name: f"max_by({name}, count_id)" for name in columns}
    return counts_df.groupBy("run_id", "table_name").agg(*alias_exprs(**latest_exprs))


def _group_by_feed(reports_df: DataFrame) -> OrderedGroups:
    return OrderedGroups.of(reports_df, ["feed_id", "table_name"], ["run_at", "run_id"])


def compute_slo_history(
    counts_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return each run's verdict per table, with its feed's failure streak and running pass rate."""
    columns = ("run_id", "table_name", "feed_id", "run_at")
    verdicts_df = get_latest_reports(counts_df).select(
        *columns, *alias_exprs(slo=slo_verdict_sql(thresholds))
    )
    history = (
        _group_by_feed(verdicts_df)
        .running("sum", reports="1", passes="if(slo = 'PASSED', 1, 0)")
        .running("max", last_pass="if(slo = 'PASSED', reports, 0)")
    )
    return history.rows.select(
        *columns,
        "slo",
        *alias_exprs(failed_streak="reports - last_pass", pass_rate="passes / reports"),
    )


def detect_volume_anomalies(
    counts_df: DataFrame,
    window_size: int = 7,
    min_ratio: float = 0.5,
    max_ratio: float = 1.5,
) -> DataFrame:
    """Compare each source row count with the median of its feed's prior ``window_size`` reports.

    A fixed minimum misses an export that has halved or doubled. The median is robust to
    earlier anomalies, and ``window_size`` must be odd so that the median is an observed value.
    """
    if window_size % 2 == 0:
        raise ValueError("history must be an odd number of reports")
    columns = ("run_id", "table_name", "feed_id", "source_rows")
    reports_df = (
        get_latest_reports(counts_df)
        .filter("source_rows IS NOT NULL")
        .select(*columns, "run_at")
    )
    median_sql = f"if(size(recent) = {window_size}, get(sort_array(recent), {window_size // 2}), NULL)"
    verdict_conditions = {
        "NO_HISTORY": "usual_rows IS NULL",
        "LOW": f"source_rows < usual_rows * {min_ratio}",
        "HIGH": f"source_rows > usual_rows * {max_ratio}",
    }
    return (
        _group_by_feed(reports_df)
        .look_back("source_rows", window_size, "recent")
        .select(*columns, *alias_exprs(usual_rows=median_sql))
        .select(
            "*",
            *alias_exprs(verdict=first_matching_label(verdict_conditions, "NORMAL")),
        )
    )


def build_dashboard_series(
    counts_df: DataFrame, steps_df: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Build each run's three row count series, with per-table verdicts, and seconds per step."""
    series_sql = explode_rows(
        {"series": literal(name), "amount": f"double({column})"}
        for name, column in COUNT_SERIES.items()
    )
    volumes_df = get_latest_reports(counts_df).selectExpr(
        "run_id",
        "table_name AS label",
        series_sql,
        f"{slo_verdict_sql(thresholds)} AS slo",
    )
    durations_df = (
        steps_df.select(
            "attempt_id", "run_id", *alias_exprs(label="step_name", micros=_DURATION)
        )
        .distinct()
        .groupBy("run_id", "label")
        .agg(
            *alias_exprs(
                series="'Duration'",
                amount=micros_to_seconds("sum(micros)"),
                slo="string(NULL)",
            )
        )
    )
    return volumes_df.unionByName(durations_df).select(
        "run_id", "series", "label", "amount", "slo"
    )


def compute_step_duration_stats(steps_df: DataFrame) -> DataFrame:
    """Return attempt, failure and retry counts and duration statistics per step and UTC day.

    Duration statistics are exact and cover successful attempts only.
    """
    group_keys = ["step_name", "run_date"]
    attempts_df = steps_df.select(
        "attempt_id",
        "step_name",
        *alias_exprs(
            run_date=utc_day("started_at"),
            failed="outcome = 'failed'",
            retried="attempt > 1",
            seconds=micros_to_seconds(f"if(outcome = 'success', {_DURATION}, NULL)"),
        ),
    ).distinct()
    histogram_df = attempts_df.groupBy(*group_keys, "seconds").agg(
        *alias_exprs(
            attempts="count(*)",
            failures="count_if(failed)",
            retries="count_if(retried)",
            timed="count(seconds)",
        )
    )
    return (
        with_cumulative_weights(histogram_df, group_keys, ["seconds"], "timed")
        .groupBy(*group_keys)
        .agg(
            *alias_exprs(
                attempts="sum(attempts)",
                failures="sum(failures)",
                retries="sum(retries)",
                timed="sum(timed)",
                mean_seconds="try_divide(sum(seconds * timed), sum(timed))",
                p50_seconds=percentile("seconds", 50),
                p95_seconds=percentile("seconds", 95),
                max_seconds="max(seconds)",
            )
        )
    )
