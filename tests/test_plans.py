"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from lakeferry.catalog import get_all_queries
from lakeferry.migration.enrich import enrich_exports
from tests.support import data_folder


def get_query_plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def parse_operators(plan: str) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.fixture
def plan_of(spark, capsys):
    return lambda query_name: get_query_plan(
        get_all_queries()[query_name](spark, data_folder("sf0.001")), capsys
    )


@pytest.mark.parametrize("table", ["hotels", "customers", "bookings"])
def test_routing_queries_use_single_scan_without_shuffle_or_python_udfs(plan_of, table):
    for query_name in (f"clean_{table}", f"{table}_errors"):
        operators = parse_operators(plan_of(query_name))
        assert operators.count("Scan") == 1
        assert set(operators) <= {
            "Scan",
            "ColumnarToRow",
            "Filter",
            "Project",
            "Generate",
        }


def test_validation_rules_are_pushed_down(plan_of):
    assert re.search(r"PushedFilters: .*IsNotNull\(city\)", plan_of("clean_hotels"))
    assert re.search(
        r"PushedFilters: .*EqualTo\(booking_status,4\)", plan_of("bookings_errors")
    )


def test_status_and_date_filters_are_pushed_down(plan_of):
    for query_name in ("revenue_rollup", "nightly_occupancy", "forecast_arrivals"):
        assert re.search(
            r"PushedFilters: .*EqualTo\(booking_status,1\)", plan_of(query_name)
        )
    assert "GreaterThanOrEqual(check_in,20220101)" in plan_of("forecast_arrivals")


def test_report_prunes_unused_columns(plan_of):
    read_schemas = " ".join(
        re.findall(r"ReadSchema: (.*)", plan_of("cancellation_rates"))
    )
    assert not re.search(
        r"booking_id|check_in|check_out|name|country_code", read_schemas
    )


def test_top_hotels_are_limited_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 3, Partial", plan_of("top_hotels_per_city"))


def test_dimensions_are_broadcast_only_when_small_and_salted_otherwise(
    spark, cluster_like, capsys
):
    broadcast_plan, salted_plan = (
        get_query_plan(enrich_exports(session, data_folder("sf0.001")), capsys)
        for session in (spark, cluster_like)
    )
    assert (
        parse_operators(broadcast_plan).count("BroadcastHashJoin") == 2
        and "_salt" not in broadcast_plan
    )
    assert "Broadcast" not in salted_plan and re.search(
        r"hashpartitioning\(hotel_id\S*, _row_salt", salted_plan
    )
