"""Tests that compare the scalable operators with naive reference implementations."""

import itertools
import random
import statistics
from collections import Counter
from datetime import date, timedelta

import pytest

from lakeferry.functions.sql import alias_exprs
from lakeferry.operators import components, edit_join, listed, ordered, sampling
from lakeferry.operators.as_of import as_of_join
from lakeferry.operators.chains import find_roots
from lakeferry.operators.compare import compare_group_checksums
from lakeferry.operators.skew import spread_join
from lakeferry.rehearsal.defects import Defect, mark_defects, apply_defects
from tests.support import assert_same_rows, make_dataframe, to_sorted_tuples


@pytest.fixture
def skewed(cluster_like):
    """Return a DataFrame where a third of the rows are identical and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 = 1 THEN NULL ELSE id % 500 END"
    return cluster_like.range(0, 6000, 1, 24).selectExpr(
        f"{key_expr} AS k", "if(id % 3 = 0, 0, id) AS v"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(cluster_like, skewed, how):
    lookup_df = cluster_like.range(400).selectExpr(
        "nullif(id % 300, 5) AS k", "id AS w"
    )
    assert to_sorted_tuples(
        spread_join(skewed, lookup_df, ["k"], how)
    ) == to_sorted_tuples(skewed.join(lookup_df, "k", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_with_hot_keys_on_both_sides(cluster_like, skewed, how):
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 8 ELSE id END"
    lookup_df = cluster_like.range(0, 60, 1, 6).selectExpr(
        f"{key_expr} AS k", "id AS w"
    )
    joined_df = spread_join(skewed, lookup_df, ["k"], how, lookup_repeats=True)
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        skewed.join(lookup_df, "k", how)
    )
    with pytest.raises(ValueError):
        spread_join(
            skewed, lookup_df, ["k"], "left", condition="v < w", lookup_repeats=True
        )
    with pytest.raises(ValueError):
        spread_join(skewed, lookup_df, ["k"], "left_semi", lookup_repeats=True)


def test_salted_left_join_distributes_key_skewed_only_in_lookup(cluster_like):
    lookup_df = cluster_like.range(0, 3000, 1, 6).selectExpr(
        "if(id % 3 = 0, 7, id) AS k", "id AS w"
    )
    df = cluster_like.range(500).toDF("k")
    joined_df = spread_join(df, lookup_df, ["k"], "left", lookup_repeats=True)
    key_partitions = joined_df.selectExpr("k", "spark_partition_id()").collect()
    assert len({partition_id for k, partition_id in key_partitions if k == 7}) > 1


def test_salted_join_distributes_duplicate_rows_across_partitions(cluster_like, skewed):
    joined_df = spread_join(skewed, cluster_like.range(500).toDF("k"), ["k"])
    rows_per_partition = Counter(
        partition_id
        for v, partition_id in joined_df.selectExpr(
            "v", "spark_partition_id()"
        ).collect()
        if v == 0
    )
    assert len(rows_per_partition) > 1 and rows_per_partition.total() == 2000


def test_salted_join_distributes_hot_key_after_repartition_by_key(cluster_like):
    df = (
        cluster_like.range(3000)
        .selectExpr("if(id % 3 = 0, 7, id) AS k", "id")
        .repartition("k")
    )
    joined_df = spread_join(df, cluster_like.range(500).toDF("k"), ["k"])
    key_partitions = joined_df.selectExpr("k", "spark_partition_id()").collect()
    assert len({partition_id for k, partition_id in key_partitions if k == 7}) > 1


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
@pytest.mark.parametrize("count", [0, 10, 11])
def test_filter_by_ids_broadcasts_only_up_to_limit(
    skewed, monkeypatch, capsys, how, count
):
    monkeypatch.setattr(listed, "MAX_BROADCAST_IDS", 10)
    ids_df = skewed.sparkSession.range(count).toDF("k")
    filtered_df = listed.filter_by_ids(skewed, ids_df, how)
    filtered_df.explain()
    assert ("Broadcast" in capsys.readouterr().out) == (count == 10)
    assert to_sorted_tuples(filtered_df) == to_sorted_tuples(
        skewed.join(ids_df, "k", how)
    )


def test_running_aggregates_and_look_back_match_window_functions_across_boundaries(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(ordered, "LOOK_BACK_BLOCK_ROWS", 10)
    df = cluster_like.range(900).selectExpr(
        "if(id % 4 > 0, NULL, id % 40) AS k", "id", "nullif(id * 7 % 11, 3) AS v"
    )
    groups = ordered.OrderedGroups.of(df, ["k"], ["id"])
    assert groups.rows.filter("k IS NULL").select("_range").distinct().count() > 1

    window_prefix = "OVER (PARTITION BY k ORDER BY id"
    totals_df = groups.running("sum", s="v").running("max", m="s - id").rows
    reference_df = df.selectExpr(
        "*", f"sum(v) {window_prefix}) AS s", "sum(v) OVER (PARTITION BY k) AS s_total"
    )
    assert to_sorted_tuples(
        totals_df.select("id", "s", "s_total", "m")
    ) == to_sorted_tuples(
        reference_df.selectExpr("id", "s", "s_total", f"max(s - id) {window_prefix})")
    )
    look_back_expr = (
        f"collect_list(v) {window_prefix} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)"
    )
    assert to_sorted_tuples(groups.look_back("v", 7, "recent")) == to_sorted_tuples(
        df.selectExpr("*", look_back_expr)
    )


def test_quantiles_are_exact(cluster_like):
    rng = random.Random(3)
    values_by_key = {
        k: [float(rng.randrange(400)) for _ in range(size)]
        for k, size in enumerate([1, 2, 20, 21, 3000])
    }
    df = make_dataframe(
        cluster_like,
        {"k": "int", "v": "double"},
        [(k, v) for k in values_by_key for v in values_by_key[k]],
    )
    cumulative_df = ordered.with_cumulative_weights(
        df.groupBy("k", "v").count(), ["k"], ["v"], "count"
    )
    result_df = cumulative_df.groupBy("k").agg(
        *alias_exprs(median=ordered.median("v"), p95=ordered.percentile("v", 95))
    )
    expected = [
        (k, statistics.median(values), sorted(values)[-(-len(values) * 95 // 100) - 1])
        for k, values in values_by_key.items()
    ]
    assert to_sorted_tuples(result_df) == expected


@pytest.mark.parametrize("period_days", [None, 1, 5])
def test_as_of_join_matches_latest_version_on_or_before_date(cluster_like, period_days):
    days = [date(1969, 12, 1) + timedelta(n) for n in range(70)]
    versions = [
        (k, day) for k in (1, 2) for day in random.Random(k).sample(days[5:-9], 9)
    ]
    rows = [
        (k, day) for k in (1, 2, 3, None) for day in (*days, None, date(9999, 12, 31))
    ]
    joined_df = as_of_join(
        make_dataframe(cluster_like, {"k": "int", "day": "date"}, rows),
        make_dataframe(cluster_like, {"k": "int", "since": "date"}, versions),
        *(["k"], "day", "since", period_days),
    )
    assert_same_rows(
        joined_df,
        [
            (
                k,
                day,
                max(
                    (
                        since
                        for version_key, since in versions
                        if version_key == k and day and since <= day
                    ),
                    default=None,
                ),
            )
            for k, day in rows
        ],
    )


def test_connected_components_across_multiple_tasks_and_iterations(spark, monkeypatch):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 100)
    rng = random.Random(5)
    edges = [(n, n + 1) for n in range(300)] + [(2**62, n) for n in range(1000, 1300)]
    edges += [(-rng.randrange(1, 500), -rng.randrange(1, 500)) for _ in range(250)] + [
        (5000, 5000)
    ]
    component_by_node = {}
    for left, right in edges:
        merged = component_by_node.get(left, frozenset([left])) | component_by_node.get(
            right, frozenset([right])
        )
        component_by_node.update(dict.fromkeys(merged, merged))

    labels_df = components.connected_components(
        make_dataframe(spark, {"left": "bigint", "right": "bigint"}, edges * 2)
    )
    actual = (
        labels_df.groupBy("component")
        .agg(*alias_exprs(nodes="collect_list(node)"))
        .collect()
    )
    assert sorted(sorted(row.nodes) for row in actual) == sorted(
        sorted(nodes) for nodes in set(component_by_node.values()) if len(nodes) > 1
    )


def test_find_roots_handles_deep_chains_and_cycles(spark):
    deep_chain = [(n, n - 1) for n in range(1, 1501)]
    cycle_with_tail = [(2000, 2002), *((n, n - 1) for n in range(2001, 2040))]
    edges_df = make_dataframe(
        spark,
        {"node": "bigint", "parent": "bigint"},
        [*deep_chain, *cycle_with_tail, (3000, 3000)],
    )
    expected = [(node, parent, 0, node) for node, parent in deep_chain]
    expected += [(*edge, None, None) for edge in (*cycle_with_tail, (3000, 3000))]
    assert_same_rows(find_roots(edges_df), expected)


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize(("pairs_per_entry", "max_edits"), [(10**6, 2), (1, 2), (1, 1)])
def test_find_similar_texts_returns_all_pairs_even_in_oversized_buckets(
    spark, monkeypatch, pairs_per_entry, max_edits
):
    monkeypatch.setattr(edit_join, "PAIRS_PER_ENTRY", pairs_per_entry)
    rng = random.Random(7)
    words = ["".join(rng.choices("ab😀é", k=rng.randint(1, 7))) for _ in range(330)]
    texts = {("short", word) for word in words[:150]} | {
        ("framed", f"grand {word} hotel") for word in words[150:]
    }
    texts |= {
        ("framed", text)
        for text in (
            "grund aa hotl",
            "rand b hotel!",
            "grand aa hotel",
            "grand b hotel",
        )
    }
    expected = [
        (block, text, other_text, edits)
        for (block, text), (other_block, other_text) in itertools.combinations(
            sorted(texts), 2
        )
        if block == other_block
        and (edits := edit_distance(text, other_text)) <= max_edits
    ]
    pairs_df = edit_join.find_similar_texts(
        make_dataframe(spark, {"block": "string", "text": "string"}, texts), max_edits
    )
    assert_same_rows(
        [(block, *sorted(pair), edits) for block, *pair, edits in pairs_df.collect()],
        expected,
    )


def test_find_similar_texts_handles_long_common_prefix_and_suffix(spark):
    infixes = sorted(
        {"".join(random.Random(n).choices("abc", k=5)) for n in range(120)}
    )
    texts = [
        ("town", "by the sea " * 2_000 + infix + " with a view" * 900)
        for infix in infixes
    ]
    df = make_dataframe(spark, {"block": "string", "text": "string"}, texts)
    distances = itertools.starmap(edit_distance, itertools.combinations(infixes, 2))
    expected = [(edits,) for edits in distances if edits <= 2]
    assert_same_rows(edit_join.find_similar_texts(df, 2).select("edits"), expected)


def test_checksums_ignore_row_order_and_detect_data_changes(spark):
    base_rows = [("a", None), ("b", "x")]
    variants = {
        "reordered": base_rows[::-1],
        "tripled": [*base_rows, base_rows[0], base_rows[0]],
        "moved to another row": [("a", "x"), ("b", None)],
        "moved to another column": [(None, "a"), ("b", "x")],
        "null made empty": [("a", ""), ("b", "x")],
        "lost": [],
    }
    schema = {"case": "string", "p": "string", "q": "string"}
    source_df = make_dataframe(
        spark, schema, [(case, *row) for case in variants for row in base_rows]
    )
    target_df = make_dataframe(
        spark, schema, [(case, *row) for case, rows in variants.items() for row in rows]
    )
    for row in compare_group_checksums(source_df, target_df, name="`case`").collect():
        assert (
            row.is_equal
            == (row.source_digest == row.target_digest)
            == (row.name == "reordered")
        )
        assert (row.target_digest is None) == (row.name == "lost")


def test_defect_sampling_is_exact_uniform_and_independent_of_partitioning(
    skewed, monkeypatch
):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 300)
    monkeypatch.setattr(sampling, "_BITS_PER_PASS", 4)
    defects = [Defect("a", "v", 1500), Defect("b", "k", 3000, (0,))]
    marked_rows = to_sorted_tuples(mark_defects(skewed, defects))
    assert marked_rows == to_sorted_tuples(
        mark_defects(skewed.orderBy(skewed.v.desc()).coalesce(2), defects)
    )
    assert marked_rows != to_sorted_tuples(mark_defects(skewed, defects, seed=1))
    assert to_sorted_tuples(row[:2] for row in marked_rows) == to_sorted_tuples(skewed)
    assert (sum(row[2] for row in marked_rows), sum(row[3] for row in marked_rows)) == (
        1500,
        3000,
    )
    assert sum(row[2] for row in marked_rows if row[1] == 0) == pytest.approx(
        500, abs=70
    )
    assert sum(row[2] and row[3] for row in marked_rows) == pytest.approx(750, abs=80)


def test_defect_values_are_distributed_evenly_across_rows(spark):
    corrupted_df = apply_defects(
        spark.range(100), [Defect("bad", "id", 8, (-1, -2, -3))]
    )
    assert Counter(n for n, in corrupted_df.collect() if n < 0) == {-1: 3, -2: 3, -3: 2}
