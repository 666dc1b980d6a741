"""Infer a draft table specification by profiling the table's data.

Most rows in an export are valid, so a property shared by nearly all of them is probably a
constraint. Candidate rules come from column profiles and are kept if their exact violation
count is within tolerance. The draft needs manual review: profiling cannot tell that a
frequent code means "invalid".
"""

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.types import IntegralType, StringType, StructField

from lakeferry.functions.dates import parse_date
from lakeferry.functions.sql import alias_exprs, quote
from lakeferry.functions.values import is_finite, is_in
from lakeferry.operators.routing import route_count_aggregates
from lakeferry.plans.spec import TableSpec, Thresholds
from lakeferry.quality.profile import value_counts

# Minimum fraction of rows for a value to be common, which caps common values at 500 per column.
COMMON_SHARE = 0.002
# A column is categorical if a few values, each with at least this share, cover nearly all of it.
CODE_SHARE = 0.01
MAX_CODES = 12
# Quality gate margins that allow the next export to have fewer rows and a higher error rate.
VOLUME_MARGIN = 0.2
ERROR_MARGIN = 1.5

_EMAIL_PATTERN = r"r'^[^@\s]+@[^@\s]+\.[^@\s]+\z'"

# (rule type, SQL predicate matching violations, supporting evidence)
_Candidate = tuple[str, str, str]


@dataclass(frozen=True)
class RuleSuggestion:
    """A suggested reject rule or quality gate threshold, with supporting evidence."""

    column_name: str | None
    rule: str
    reject_when: str | None
    evidence: str
    threshold: float | None = None
    violating_rows: int | None = None


@dataclass(frozen=True)
class DraftSpec:
    """A ready-to-run specification and thresholds, with the suggestions that justify them."""

    spec: TableSpec
    thresholds: Thresholds
    source_rows: int
    suggestions: list[RuleSuggestion]


def _profile_columns(rows: DataFrame, total_rows: int) -> dict[str, Row]:
    """Compute summary statistics per column, evaluating each distinct value once."""

    def count_if_sql(condition: str) -> str:
        return f"sum(if({condition}, row_count, 0))"

    def percentile_sql(expr: str, percentages: str) -> str:
        """Return SQL for percentiles weighted by row count.

        Dates, lengths and numbers rounded to three significant digits have few enough distinct
        values to fit in memory.
        """
        return f"percentile({expr}, {percentages}, row_count)"

    is_common = f"NOT is_null AND row_count >= {max(total_rows * COMMON_SHARE, 2)}"
    parsed_date = parse_date("text")
    rounded = f"if({is_finite('number')}, double(format_string('%.2e', number)), NULL)"
    day_quartiles = percentile_sql(f"unix_date({parsed_date})", "array(0.25, 0.75)")
    aggs = alias_exprs(
        filled=count_if_sql("NOT is_null"),
        distinct_values="count_if(NOT is_null)",
        dates=count_if_sql(f"{parsed_date} IS NOT NULL"),
        emails=count_if_sql(f"text RLIKE {_EMAIL_PATTERN}"),
        common=f"collect_list(if({is_common}, struct(row_count, whole, text), NULL))",
        day_quartiles=f"transform({day_quartiles}, day -> date_from_unix_date(int(day)))",
        number_quantiles=percentile_sql(rounded, "array(0.25, 0.99)"),
        usual_length=f"int({percentile_sql('length(text)', '0.9')})",
    )
    profiles = value_counts(rows).groupBy("column_name").agg(*aggs).collect()
    return {row.column_name: row for row in profiles}


def _suggest_date_rules(column: str, stats: Row) -> Iterator[_Candidate]:
    q1, q3 = stats.day_quartiles
    margin = 3 * (q3.year - q1.year + 1)
    malformed = f"{column} IS NOT NULL AND {parse_date(column)} IS NULL"
    yield "malformed", malformed, "the text is nearly always a yyyyMMdd date"
    out_of_range = f"year({parse_date(column)}) NOT BETWEEN {q1.year - margin} AND {q3.year + margin}"
    yield "out_of_range", out_of_range, f"half of the days lie from {q1} to {q3}"


def _suggest_code_rules(column: str, code_counts: dict) -> Iterator[_Candidate]:
    unknown = f"NOT {is_in(column, sorted(code_counts))}"
    yield "unknown", unknown, f"{len(code_counts)} codes cover nearly all rows"
    if len(code_counts) > 3 and min(code_counts, key=code_counts.get) == 0:
        yield "sentinel", f"{column} = 0", "0 is the rarest code, and often stands for unknown"


def _suggest_text_rules(
    column: str, stats: Row, min_support: float
) -> Iterator[_Candidate]:
    yield "blank", f"trim({column}) = ''", "the text is nearly never blank"
    yield "padded", f"trim({column}) NOT IN ({column}, '')", "the text is nearly never padded"
    too_long = f"length({column}) > {4 * max(stats.usual_length, 1)}"
    yield "overlong", too_long, f"nine in ten values have up to {stats.usual_length} characters"
    if stats.emails >= min_support:
        malformed = (
            f"trim({column}) <> '' AND NOT trim({column}) RLIKE {_EMAIL_PATTERN}"
        )
        yield "malformed", malformed, "the text is nearly always an email address"
    placeholders = sorted(
        v.text for v in stats.common if v.row_count >= 10 and v.text.strip()
    )
    if placeholders and stats.distinct_values >= min_support:
        yield "placeholder", is_in(
            column, placeholders
        ), "other values hardly ever repeat"


def _suggest_numeric_rules(field: StructField, stats: Row) -> Iterator[_Candidate]:
    column, (p25, p99) = quote(field.name), stats.number_quantiles
    if not isinstance(field.dataType, IntegralType):
        yield "not_finite", f"NOT {is_finite(column)}", "amounts have to be finite"
    if p25 > 0:
        yield "not_positive", f"{column} <= 0", "the number is nearly always positive"
    # Ids increase over time, so they get no upper bound.
    if p25 > 0 and not field.name.lower().endswith(("id", "key")):
        upper_bound = f"1e{min(math.ceil(math.log10(p99)) + 1, 308)}"
        yield "out_of_range", f"{column} > {upper_bound}", f"99% of values are up to {p99:g}"


def _suggest_column_rules(
    field: StructField, stats: Row, tolerance: float
) -> Iterator[_Candidate]:
    """Yield candidate rules for a column based on its predominant value type."""
    column = quote(field.name)
    min_support = (1 - tolerance) * stats.filled
    yield "null", f"{column} IS NULL", "the column is nearly always filled"
    if not stats.filled:
        return
    is_text = isinstance(field.dataType, StringType)
    frequent = (
        value for value in stats.common if value.row_count >= CODE_SHARE * stats.filled
    )
    code_counts = {
        value.text if is_text else value.whole: value.row_count for value in frequent
    }
    if stats.dates >= min_support:
        yield from _suggest_date_rules(column, stats)
    elif (
        None not in code_counts
        and len(code_counts) <= MAX_CODES
        and sum(code_counts.values()) >= min_support
    ):
        yield from _suggest_code_rules(column, code_counts)
    elif is_text:
        yield from _suggest_text_rules(column, stats, min_support)
    elif stats.number_quantiles:
        yield from _suggest_numeric_rules(field, stats)


def _generate_candidate_rules(
    rows: DataFrame, total_rows: int, tolerance: float
) -> Iterator[RuleSuggestion]:
    profile = _profile_columns(rows, total_rows)
    for field in rows.schema:
        for rule_type, condition, evidence in _suggest_column_rules(
            field, profile[field.name], tolerance
        ):
            yield RuleSuggestion(
                field.name, f"{rule_type}_{field.name}", condition, evidence
            )
    date_cols = [
        name
        for name in rows.columns
        if profile[name].dates > (1 - tolerance) * total_rows
    ]
    for start_col, end_col in itertools.permutations(date_cols, 2):
        out_of_order = f"{parse_date(quote(end_col))} <= {parse_date(quote(start_col))}"
        evidence = f"the day nearly always follows {start_col}"
        yield RuleSuggestion(
            end_col, f"{end_col}_not_after_{start_col}", out_of_order, evidence
        )


def suggest_spec(rows: DataFrame, name: str, tolerance: float = 0.10) -> DraftSpec:
    """Suggest rules each violated by at most ``tolerance`` of rows, and gates the data passes."""
    total_rows = rows.count()
    spec = TableSpec(name, dict(rows.dtypes), mode="first")
    if not total_rows:
        return DraftSpec(spec, Thresholds(), 0, [])
    candidates = list(_generate_candidate_rules(rows, total_rows, tolerance))
    violation_counts = rows.selectExpr(
        *(f"count_if({c.reject_when})" for c in candidates)
    ).first()
    rules = [
        replace(candidate, violating_rows=count)
        for candidate, count in zip(candidates, violation_counts)
        if count <= tolerance * total_rows
    ]
    min_rows = max(math.floor(total_rows * (1 - VOLUME_MARGIN)), 1)
    spec = replace(
        spec, rules={rule.rule: rule.reject_when for rule in rules}, min_rows=min_rows
    )

    rejected_rows = rows.selectExpr(
        route_count_aggregates(spec)["rejected_rows"]
    ).first()[0]
    error_pct = min(
        math.ceil(100 * ERROR_MARGIN * rejected_rows / total_rows) or 1, 100
    )
    thresholds = Thresholds(
        min_row_ratio=(100 - error_pct) / 100, max_error_rate=error_pct / 100
    )
    evidence = f"together the rules reject {rejected_rows} of {total_rows} rows"
    gates = [
        RuleSuggestion(
            None, "min_rows", None, f"the export holds {total_rows} rows", min_rows
        ),
        RuleSuggestion(None, "min_row_ratio", None, evidence, thresholds.min_row_ratio),
        RuleSuggestion(
            None, "max_error_rate", None, evidence, thresholds.max_error_rate
        ),
    ]
    return DraftSpec(spec, thresholds, total_rows, rules + gates)
