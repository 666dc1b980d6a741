"""Test that queries, ingest, loads and streams lose no rows or columns in any directory layout."""

from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException, StreamingQueryException

from lakeferry.migration import layers, queries
from lakeferry.migration.ingest import ingest
from lakeferry.migration.transform import transform
from lakeferry.operators.gates import MissingColumns
from lakeferry.plans.spec import TableSpec
from lakeferry.plans.travel import BOOKINGS, HOTELS
from lakeferry.sources.exports import read_table
from lakeferry.sources.folders import MixedLayout
from lakeferry.sources.lake import Stage
from lakeferry.streaming.base import stream_table
from lakeferry.streaming.loads import Transform
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    assert_same_rows,
    to_sorted_tuples,
    write_file,
)

ROOMS_SPEC = TableSpec("rooms", {"id": "bigint", "name": "string"})


@pytest.fixture(scope="module")
def partitioned(spark, odd_folder, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("day=1 of 2"))
    writer = read_table(spark, odd_folder, "bookings").write.partitionBy(
        "booking_status"
    )
    writer.parquet(f"{folder}/bookings")
    return folder


def test_queries_and_streams_read_partition_directories(
    spark, warehouse, partitioned, odd_folder
):
    job = Transform(warehouse)
    job.catch_up(stream_table(spark, partitioned, "bookings", maxFilesPerTrigger="9"))
    for clean_df in (queries.clean_bookings(spark, partitioned), job.staging.read()):
        assert_matches_sql(clean_df, queries.clean_bookings, odd_folder)


def test_transforms_and_loads_read_partition_directories(
    spark, lake, warehouse, partitioned, odd_folder
):
    flat_result = transform(spark, BOOKINGS, lake, source=Stage("flat", odd_folder))
    nested_result = transform(
        spark, BOOKINGS, lake, source=Stage("nested", partitioned)
    )
    assert (nested_result.null_counts, nested_result.clean_rows) == (
        flat_result.null_counts,
        flat_result.clean_rows,
    )
    layers.load_raw(warehouse, Stage("nested", partitioned), BOOKINGS)
    loaded_df = layers.raw_table(BOOKINGS).open(warehouse).read()
    assert_same_rows(loaded_df, read_table(spark, odd_folder, "bookings"))


def test_stream_fails_if_partition_directories_appear_later(spark, warehouse, tmp_path):
    (tmp_path / "bookings").mkdir()
    stream_df = stream_table(spark, str(tmp_path), "bookings")
    write_file(
        tmp_path / "bookings" / "booking_status=1" / "a", pa.table({"price": [1.0]})
    )
    with pytest.raises(StreamingQueryException, match="column=value"):
        Transform(warehouse).catch_up(stream_df)


def test_ingest_merges_schemas_and_preserves_partition_values(spark, lake, tmp_path):
    rooms_path = tmp_path / "source" / "rooms"
    write_file(rooms_path / "floor=1" / "door=007" / "a", pa.table({"id": [1]}))
    write_file(
        rooms_path / "floor=2" / "door=8" / "b", pa.table({"id": [2], "name": ["Blue"]})
    )
    write_file(rooms_path / "done", b"")
    ingest(spark, str(rooms_path.parent), lake, [ROOMS_SPEC], check_columns=True)
    raw_df = spark.read.parquet(lake.raw.folder("rooms")).select(
        "id", "name", "floor", "door"
    )
    assert to_sorted_tuples(raw_df) == [(1, None, 1, "007"), (2, "Blue", 2, "8")]


@pytest.mark.parametrize(
    ("second", "content", "failure"),
    [
        ("b", pa.table({"id": ["2"], "name": ["Blue"]}), MixedLayout),
        ("floor=2/b", pa.table({"id": [2], "name": ["Blue"]}), MixedLayout),
        ("b", pa.table({"id": [2]}), MissingColumns),
    ],
)
def test_ingest_rejects_mixed_layouts_and_missing_columns(
    spark, lake, tmp_path, second, content, failure
):
    write_file(tmp_path / "source" / "rooms" / "a", pa.table({"id": [1]}))
    write_file(tmp_path / "source" / "rooms" / second, content)
    with pytest.raises(failure):
        ingest(spark, str(tmp_path / "source"), lake, [ROOMS_SPEC], check_columns=True)
    assert not Path(lake.raw.url).exists()


def test_declared_columns_are_required_and_cast_losslessly(spark, tmp_path):
    def round_trip_countries(**columns):
        write_file(
            tmp_path / "countries.parquet", pa.table({"iso_code": ["AAA"], **columns})
        )
        return to_sorted_tuples(read_table(spark, str(tmp_path), "countries"))

    assert round_trip_countries(
        COUNTRY_CODE=[Decimal("12.00")], country_name=["A"]
    ) == [(12, "AAA", "A")]
    with pytest.raises(PySparkException, match="country_code is no bigint"):
        round_trip_countries(country_code=[Decimal("12.50")], country_name=["A"])
    with pytest.raises(MissingColumns, match="country_name"):
        round_trip_countries(country_code=[12])


def test_transform_fails_before_writing_if_any_file_lacks_column(spark, lake):
    valid_table = make_arrow_table(HOTELS.columns, [(1, "A", "Aville", 1, 3)])
    write_file(Path(lake.raw.folder("hotels")) / "a.parquet", valid_table)
    write_file(
        Path(lake.raw.folder("hotels")) / "b.parquet",
        valid_table.drop_columns("star_rating"),
    )
    with pytest.raises(MissingColumns, match="star_rating"):
        transform(spark, HOTELS, lake)
    assert not Path(lake.staging.url).exists()
