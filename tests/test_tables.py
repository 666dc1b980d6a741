"""Tests for table storage and scratch space."""

from types import SimpleNamespace

import pytest

from lakeferry.session import run_concurrently
from lakeferry.sources.batches import BatchTable, KeyedTable
from lakeferry.sources.filesystem import exists
from lakeferry.sources.markers import CommitLog
from lakeferry.sources.scratch import materialize, new_scratch_path, scratch_scope
from tests.support import (
    Stopped,
    make_dataframe,
    get_files_by_month,
    inject_failure,
    to_sorted_tuples,
)

SCHEMA = {"id": "bigint", "day": "string"}
JANUARY = [(1, "01-10"), (2, "01-11")]
FEBRUARY = [(3, "02-10")]
MARCH = [(4, "03-10"), (None, "03-11")]


@pytest.fixture
def monthly(spark, warehouse):
    table = warehouse.monthly_table("raw", "days", SCHEMA, "month", "left(day, 2)")
    table.replace(make_dataframe(spark, SCHEMA, JANUARY + FEBRUARY + MARCH))
    return table


def test_scratch_files_are_written_under_checkpoint_dir(spark):
    [path] = materialize(spark.range(1).coalesce(1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_scope_deletes_only_its_own_files(spark):
    unscoped_df = materialize(spark.range(3), "numbers")
    with scratch_scope(spark):
        [scoped_df] = run_concurrently(
            spark, [lambda: materialize(spark.range(3), "numbers")]
        )
    assert not exists(spark, scoped_df.inputFiles()[0])
    assert unscoped_df.count() == 3


def test_scratch_scope_cleans_up_on_failure_but_preserves_retained_data(spark):
    with pytest.raises(Stopped), scratch_scope(spark) as retain:
        scoped_df = materialize(spark.range(3), "numbers")
        retained_df = retain(scoped_df)
        raise Stopped
    assert not exists(spark, scoped_df.inputFiles()[0]) and retained_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "anything"
        )


def test_appends_are_idempotent_and_progress_is_tracked_per_writer(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    df = make_dataframe(spark, SCHEMA, FEBRUARY)
    for stream_batch_id in (0, 0, 5, 4):
        table.append(df, stream_batch=stream_batch_id)
    table.append(df, error_batch=1)
    assert table.replace(table.read()) == 3
    assert (table.progress("stream_batch"), table.progress("error_batch")) == (5, 1)
    assert table.retired_folders() == [
        f"{tmp_path}/batch_id={batch_id}" for batch_id in range(3)
    ]


def test_batch_cannot_be_published_twice(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    table.append(make_dataframe(spark, SCHEMA, FEBRUARY))
    with pytest.raises(FileExistsError):
        table.publish(0)


def test_upsert_replaces_all_rows_with_matching_keys_across_compaction(
    cluster_like, tmp_path
):
    table = KeyedTable(cluster_like, str(tmp_path), SCHEMA, "id", max_batches=3)
    upserts = [
        [(1, "a"), (1, "b"), (2, "a")],
        [(1, "c")],
        [],
        [(1, "d"), (3, "a")],
        [(2, "b"), (2, "b")],
    ]
    expected = []
    for rows in upserts:
        table.upsert(make_dataframe(cluster_like, SCHEMA, rows))
        expected = [row for row in expected if row[0] not in dict(rows)] + rows
        assert to_sorted_tuples(table.read()) == to_sorted_tuples(expected)
    assert len(table.revisions.batches()) == 2


def assert_table_rows(table, expected_rows):
    catalog_df = table.spark.table(table.name)
    assert (
        to_sorted_tuples(table.read().select(*SCHEMA))
        == to_sorted_tuples(catalog_df.select(*SCHEMA))
        == to_sorted_tuples(expected_rows)
    )


def test_replace_months_drops_empty_partitions_and_preserves_unlisted_ones(
    spark, monthly
):
    march_files_before = get_files_by_month(monthly)["03"]
    df = make_dataframe(spark, SCHEMA, [(9, "01-20"), (8, "03-20"), (7, "04-20")])
    monthly.replace_months(df, ["01", "02", "04", "05"])
    assert_table_rows(monthly, [(9, "01-20"), *MARCH, (7, "04-20")])
    assert sorted(monthly.folders()) == ["01", "03", "04"]
    assert monthly.retired_folders() == [
        f"{monthly.path}/batch_id=0/month=0{n}" for n in (1, 2)
    ]
    assert get_files_by_month(monthly)["03"] == march_files_before


def test_replace_keys_rewrites_only_affected_partitions(spark, monthly):
    march_files_before = get_files_by_month(monthly)["03"]
    keys_df = make_dataframe(spark, {"id": "bigint"}, [(1,), (3,), (5,)])
    existing_keys_df = monthly.replace_keys(
        keys_df, make_dataframe(spark, SCHEMA, [(1, "04-01"), (5, "01-01")])
    )
    assert to_sorted_tuples(existing_keys_df) == [(1,), (3,)]
    assert_table_rows(monthly, [(1, "04-01"), (2, "01-11"), (5, "01-01"), *MARCH])
    assert get_files_by_month(monthly)["03"] == march_files_before


def test_failed_rewrite_leaves_table_unchanged_and_does_not_affect_retry(
    spark, monthly
):
    keys_df = make_dataframe(spark, {"id": "bigint"}, [(1,)])
    with inject_failure(CommitLog, "add"), pytest.raises(Stopped):
        monthly.replace_keys(keys_df, make_dataframe(spark, SCHEMA, [(1, "02-01")]))
    assert_table_rows(monthly, JANUARY + FEBRUARY + MARCH)
    monthly.replace_keys(keys_df, make_dataframe(spark, SCHEMA, [(1, "01-31")]))
    assert_table_rows(monthly, [(1, "01-31"), (2, "01-11"), *FEBRUARY, *MARCH])
