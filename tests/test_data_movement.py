"""Test shuffle counts and compression for the large tables. All rows are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from lakeferry.cutover.increments import BookingLayers
from lakeferry.cutover.repair import backfill_wide_table
from lakeferry.cutover.tables import MONTH_COLUMN, wide_by_month
from lakeferry.migration import enrich
from lakeferry.migration.run import Migration
from lakeferry.operators import listed, skew
from lakeferry.operators.routing import clean_rows
from lakeferry.plans.travel import BOOKINGS, CUSTOMERS, HOTELS
from lakeferry.reports.revenue import revenue_rollup
from lakeferry.sources import revised
from lakeferry.sources.monthly import MonthlyTable
from lakeferry.sources.scratch import materialize
from lakeferry.sources.warehouse import Warehouse
from tests.support import assert_same_rows


def exports(session) -> dict:
    columns = {
        "bookings": [
            "id AS booking_id",
            "id % 200 AS customer_id",
            "if(id % 3 = 0, 0, id % 70) AS hotel_id",
            "concat('20230', id % 7 + 1, '10') AS check_in",
            "'20230810' AS check_out",
            "double(id) AS price",
            "if(id % 11 = 0, NULL, 'EUR') AS currency",
            "1 AS booking_status",
        ],
        "customers": [
            "id % 200 AS customer_id",
            "concat('Guest ', id) AS name",
            "concat(id, '@example.com') AS email",
            "'20200101' AS signup_date",
        ],
        "hotels": [
            "id % 50 AS hotel_id",
            "concat('Hotel ', id) AS name",
            "concat('City ', id % 3) AS city",
            "1L AS country_code",
            "3 AS star_rating",
        ],
    }
    row_counts = {"bookings": 1000, "customers": 205, "hotels": 52}
    return {
        name: session.range(0, row_counts[name], 1, 2).selectExpr(*columns[name])
        for name in row_counts
    }


def staged(session) -> list:
    raw_dfs = exports(session)
    specs = (BOOKINGS, CUSTOMERS, HOTELS)
    return [
        materialize(clean_rows(raw_dfs[spec.name], spec), spec.name) for spec in specs
    ]


def get_shuffles(df, capsys) -> list[str]:
    """Return the input columns and partitioning of each shuffle in the physical plan."""
    df.explain("formatted")
    return re.findall(
        r"^\(\d+\) Exchange\n(.*\n.*)", capsys.readouterr().out, re.MULTILINE
    )


def test_hotels_are_broadcast_based_on_measured_size(spark, capsys, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")
    tables = staged(session)
    expected_df = enrich.enrich(*staged(spark))
    assert not any(map(skew.is_small, tables))
    broadcast_join_df = enrich.enrich(*tables)
    assert (
        sum(
            "booking_id" in shuffle
            for shuffle in get_shuffles(broadcast_join_df, capsys)
        )
        == 1
    )
    monkeypatch.setattr(skew, "MEASURED_BROADCAST_FACTOR", 1)
    shuffle_join_df = enrich.enrich(*tables)
    assert (
        sum(
            "booking_id" in shuffle for shuffle in get_shuffles(shuffle_join_df, capsys)
        )
        == 2
    )
    for wide_df in (broadcast_join_df, shuffle_join_df):
        assert_same_rows(wide_df, expected_df)


def test_emails_are_not_shuffled_with_bookings(cluster_like, capsys):
    shuffles = get_shuffles(enrich.enrich(*staged(cluster_like)), capsys)
    assert shuffles and not any(
        "booking_id" in shuffle and "email" in shuffle for shuffle in shuffles
    )


def test_join_parallelism_scales_with_booking_count(
    spark, cluster_like, capsys, monkeypatch
):
    monkeypatch.setattr(enrich, "BOOKINGS_PER_TASK", 100)
    wide_df = enrich.enrich(*staged(cluster_like))
    assert len(get_shuffles(wide_df, capsys)) == 4
    assert wide_df.rdd.getNumPartitions() == 10
    assert_same_rows(wide_df, enrich.enrich(*staged(spark)))


def get_codecs(folder) -> set[str]:
    footers = map(pq.read_metadata, folder.rglob("*.parquet"))
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_bookings_use_zstd_compression_in_every_layer(spark, lake, tmp_path):
    for name, df in exports(spark).items():
        df.write.parquet(str(tmp_path / "exports" / name))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "compact_")
    Migration(str(tmp_path / "exports"), lake, warehouse).run(
        stop_after="build_analytics"
    )
    for zone in ("lake/raw", "lake/staging", "warehouse/raw", "warehouse/staging"):
        assert get_codecs(tmp_path / zone / "bookings") == {"ZSTD"}
    assert get_codecs(tmp_path / "warehouse/analytics") == {"ZSTD"}


@pytest.fixture
def monthly_writes(monkeypatch):
    """Capture the DataFrames written to month-partitioned tables."""
    written_dfs = []
    original_switch = MonthlyTable._switch

    def switch_spy(table, df, replaced):
        written_dfs.append(df)
        original_switch(table, df, replaced)

    monkeypatch.setattr(MonthlyTable, "_switch", switch_spy)
    return written_dfs


def test_layers_are_partitioned_by_month_without_shuffle(
    spark, tmp_path, monthly_writes, capsys
):
    tables = staged(spark)
    layers = BookingLayers(Warehouse(spark, str(tmp_path), "unshuffled_"), *tables[1:])
    layers.store(exports(spark)["bookings"])
    assert [get_shuffles(df, capsys) for df in monthly_writes] == [[]] * 4
    assert get_codecs(tmp_path / "cutover") == {"ZSTD"}
    assert_same_rows(
        layers.tables["wide"].read().drop(MONTH_COLUMN), enrich.enrich(*tables)
    )


def test_backfill_does_not_shuffle_wide_rows(spark, warehouse, monthly_writes, capsys):
    wide_table = wide_by_month(warehouse)
    tables = staged(spark)
    backfill_wide_table(
        wide_table, "2023-02", "2023-03", exports(spark)["bookings"], *tables[1:]
    )
    assert [get_shuffles(df, capsys) for df in monthly_writes] == [[]]
    expected_df = enrich.enrich(*tables).filter("month(check_in) IN (2, 3)")
    assert_same_rows(wide_table.read().drop(MONTH_COLUMN), expected_df)


def test_revenue_rollup_counts_distinct_customers_without_expanding_ids(spark, capsys):
    wide_df = spark.range(600).selectExpr(
        "nullif(id % 23, 0) AS customer_id",
        "string(nullif(id % 2, 0)) AS currency",
        "string(nullif(id % 7 % 3, 0)) AS hotel_city",
        "add_months(DATE '2023-01-05', int(nullif(id % 5, 0))) AS check_in",
        "double(id - 100) AS price",
    )
    rollup_df = revenue_rollup(wide_df)
    rollup_df.explain("formatted")
    [expand_input] = re.findall(
        r"^\(\d+\) Expand.*\n(.*)", capsys.readouterr().out, re.MULTILINE
    )
    assert "customer_id" not in expand_input
    reference_sql = """SELECT decode(grouping_id(), 0, 'month', 1, 'city', 'currency'),
            currency, hotel_city, month, count(*), sum(price), count(DISTINCT customer_id)
        FROM (SELECT *, coalesce(date_format(check_in, 'yyyy-MM'), 'unknown') AS month FROM {wide})
        GROUP BY currency, ROLLUP (hotel_city, month)"""
    assert_same_rows(rollup_df, spark.sql(reference_sql, wide=wide_df))


@pytest.fixture
def revised_wide(cluster_like):
    """Return a wide table with null and duplicate ids and 10% of keys revised, plus its expected rows."""
    df = enrich.enrich(*staged(cluster_like)).replace(1, None, "booking_id")
    df = materialize(df, "wide")
    wide_table = wide_by_month(Warehouse.scratch(cluster_like))
    wide_table.replace(df)
    for key_step, upsert_step in ((10, 20), (40, 80)):
        keys_df = cluster_like.range(0, 1000, key_step).toDF("booking_id")
        wide_table.replace_keys(keys_df, df.filter(f"booking_id % {upsert_step} = 0"))
    return wide_table, df.filter(
        "(booking_id % 20 = 10 OR booking_id % 80 = 40) IS NOT TRUE"
    )


def test_few_revised_keys_do_not_shuffle_wide_rows(revised_wide, capsys):
    wide_table, expected_df = revised_wide
    assert not any(
        "email" in shuffle for shuffle in get_shuffles(wide_table.read(), capsys)
    )
    assert_same_rows(wide_table.read().drop(MONTH_COLUMN), expected_df)


def test_many_revised_keys_prefilter_rows_before_shuffle(revised_wide, monkeypatch):
    (wide_table, expected_df), shuffled_counts = revised_wide, []

    def spread_join_spy(df, *args, **kwargs):
        shuffled_counts.append(df.count())
        return skew.spread_join(df, *args, **kwargs)

    monkeypatch.setattr(revised, "MAX_BROADCAST_KEYS", 10)
    monkeypatch.setattr(listed, "spread_join", spread_join_spy)
    assert_same_rows(wide_table.read().drop(MONTH_COLUMN), expected_df)
    monkeypatch.setattr(listed, "MAX_BROADCAST_IDS", 1)
    assert_same_rows(wide_table.read().drop(MONTH_COLUMN), expected_df)
    selective_filter_count, saturated_filter_count = shuffled_counts
    assert selective_filter_count < expected_df.count() / 4 < saturated_filter_count
