"""End-to-end CLI tests, from export generation through cutover."""

import json
from pathlib import Path

import pytest

from lakeferry.catalog import get_all_queries
from lakeferry.cli import main
from lakeferry.cutover import queries as cutover
from lakeferry.migration.enrich import WIDE_COLUMNS
from lakeferry.sources import schemas
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.chdir(tmp_path)
    return lambda command: main(command.split())


def test_migrates_new_table_with_suggested_spec(run, spark, tmp_path, capsys):
    rooms_df = spark.range(1, 301).selectExpr(
        "id", "if(id = 7, 'x', if(id % 2 = 0, 'twin', 'suite')) AS kind"
    )
    rooms_df.write.parquet(str(tmp_path / "exports" / "rooms"))
    assert run("suggest-spec rooms --source exports") == 0
    (tmp_path / "rooms.json").write_text(capsys.readouterr().out)
    assert "unknown_kind" in json.loads((tmp_path / "rooms.json").read_text())["rules"]

    assert (
        run(
            "migrate --spec rooms.json --source exports --lake lake --warehouse wh --prefix new_"
        )
        == 0
    )
    assert spark.table("new_staging.rooms").count() == 299
    assert spark.table("new_errors.rooms_errors").first().id == 7


def test_failed_quality_gate_exits_with_status_one(run, caplog):
    assert run("generate --target exports") == 0
    assert run("ingest --source exports --lake lake --min-rows customers=201") == 1
    assert "customers is TOO_FEW" in caplog.text


def test_step_by_step_migration_and_cutover(run, spark, odd_folder):
    source_args = f"--source {odd_folder}"
    warehouse_args = "--warehouse wh --prefix steps_"
    commands = [
        f"ingest {source_args} --lake lake",
        "transform --lake lake",
        f"load-raw --lake lake {warehouse_args} --table bookings",
        f"load-staging --lake lake {warehouse_args}",
        f"build-wide {warehouse_args}",
        f"reconcile {warehouse_args}",
        f"begin-cutover {warehouse_args}",
        f"repair {source_args} {warehouse_args}",
        f"backfill 2023-01 2023-02 {source_args} {warehouse_args}",
        f"apply-changes {source_args} {warehouse_args}",
        f"apply-snapshots {source_args} {warehouse_args}",
        f"replay-customers {warehouse_args}",
        f"dedupe {warehouse_args} --table hotels",
        f"stream error-rate-gate {source_args} {warehouse_args}",
    ]
    assert [run(command) for command in commands] == [0] * len(commands)
    merged_df = spark.table("steps_cutover.bookings").select(*schemas.BOOKINGS)
    assert_matches_sql(merged_df, cutover.merge_booking_changes, odd_folder)
    refreshed_df = spark.table("steps_cutover.bookings_enriched").select(*WIDE_COLUMNS)
    assert_matches_sql(refreshed_df, cutover.refresh_enriched, odd_folder)

    remaining_commands = [
        "trace --lake lake --table hotels",
        f"build-star {warehouse_args}",
        f"migrate-deliveries {source_args} {warehouse_args}",
        f"salvage {source_args} {warehouse_args}",
        f"apply-hotels {source_args} {warehouse_args}",
        f"verdict --at 2024-03-03 {source_args} {warehouse_args}",
    ]
    assert [run(command) for command in remaining_commands] == [0] * len(
        remaining_commands
    )


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    for name, query in get_all_queries().items():
        assert f"| `{name}` | {query.__doc__} |" in guide


def test_lists_and_runs_queries(run, spark, odd_folder, tmp_path, capsys):
    assert run("list") == 0 and "null_profile" in capsys.readouterr().out
    assert run(f"subset --source {odd_folder} --target sample --share 0.5") == 0
    assert run("query null_profile --source sample --output nulls") == 0
    assert spark.read.parquet(str(tmp_path / "nulls")).count() == 17
