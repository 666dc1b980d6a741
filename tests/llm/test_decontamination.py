"""Test q-gram decontamination against brute-force alignment of every passage with every document."""

import random
import re
from itertools import groupby

import numpy as np
import pytest

from lakeferry.llm.decontamination import (
    MatchRule,
    drop_contaminated,
    find_contamination,
)
from lakeferry.llm.queries import benchmark_leaks
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    given,
    generate_text,
)
from tests.support import data_folder, make_dataframe

BENCHMARK_SCHEMA = {"item_id": "bigint", "text": "string"}


def normalize_text(text):
    return re.sub(r"[\W_]+", " ", text.lower())


def substring_edit_distances(passages, text):
    text_chars = np.array([*map(ord, text)])
    offsets = np.arange(len(text) + 1, dtype=np.int32)
    distances = np.zeros((len(passages), len(text) + 1), np.int32)
    for passage_chars in np.array([[*map(ord, passage)] for passage in passages]).T:
        costs = distances + 1
        costs[:, 1:] = np.minimum(
            costs[:, 1:], distances[:, :-1] + (text_chars != passage_chars[:, None])
        )
        distances = np.minimum.accumulate(costs - offsets, axis=1) + offsets
    return distances.min(axis=1).tolist()


def extract_passages(item, rule):
    size, words = rule.passage_chars, item.split()
    yield from (
        item[start : start + size] for start in range(max(len(item) - size, 0) + 1)
    )
    for start in range(len(words) - rule.passage_words + 1):
        if (
            rule.min_chars
            <= len(passage := " ".join(words[start : start + rule.passage_words]))
            < size
        ):
            yield passage


def brute_force(rows, items, rule):
    for item_id, item in items:
        passages = sorted(extract_passages(normalize_text(item).strip(), rule), key=len)
        for doc_id, text in rows:
            match_distances = [
                edits
                for length, group in groupby(passages, len)
                for edits in substring_edit_distances(list(group), normalize_text(text))
                if edits <= rule.edit_budget(length)
            ]
            if match_distances:
                yield doc_id, item_id, min(match_distances)


@pytest.mark.parametrize("rule", [MatchRule(), MatchRule(40, 0.2, 4, 20)])
def test_finds_all_matches_within_edit_budget(cluster_like, rule):
    rng = random.Random(4)
    items = [
        (n, generate_text(500 + n, n_words))
        for n, n_words in enumerate([7, 12, 16, 35])
    ]
    rows = []
    for n in range(160):
        item = items[n % 4][1]
        leak = apply_random_edits(item, rng.randrange(len(item) // 4), rng)
        rows.append(
            (
                n,
                generate_text(n, 20) * (n % 3 > 0)
                + leak
                + generate_text(-n, 20) * (n % 5 > 0),
            )
        )
    # Heavier synthetic edits produce texts that must not match even under the lenient rule.
    rows += [
        (160 + n, apply_random_edits(item, len(item), rng))
        for n, (_, item) in enumerate(items * 4)
    ]
    docs_df = documents(cluster_like, rows)
    benchmark_df = make_dataframe(cluster_like, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(docs_df, benchmark_df, rule, passages_per_block=6)
    expected = list(brute_force(rows, items, rule))
    assert 40 < len(expected) < len(rows)
    assert to_multiset(
        result_df.selectExpr("doc_id", "inline(leaks)").drop("start", "stop")
    ) == to_multiset(expected)


@pytest.mark.parametrize("edits", [0, 10, 11])
def test_detects_excerpts_at_every_offset(spark, edits):
    item = "".join(random.Random(1).choices("abcdefghij", k=1_300))
    excerpts = [list(item[start : start + 100]) for start in range(len(item) - 99)]
    # Inject synthetic character substitutions.
    for excerpt in excerpts:
        excerpt[7 : 7 + 8 * edits : 8] = "x" * edits
    docs_df = documents(
        spark, [(n, f"zzz {''.join(text)} zzz") for n, text in enumerate(excerpts)]
    )
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, BENCHMARK_SCHEMA, [(1, item)])
    )
    assert clean_df.count() == (len(excerpts) if edits > 10 else 0)


def test_detects_thirteen_word_overlap_at_every_offset(spark):
    words = generate_text(700, 300).split()
    rows = [
        (start, f"zzz {' '.join(words[start : start + 13])} zzz")
        for start in range(len(words) - 12)
    ]
    docs_df = documents(spark, [*rows, (-1, " ".join(words[20:26]))])
    clean_df = drop_contaminated(
        docs_df, make_dataframe(spark, BENCHMARK_SCHEMA, [(1, " ".join(words))])
    )
    assert to_multiset(clean_df.select("doc_id")) == to_multiset([(-1,)])


def test_handles_edge_case_documents_and_benchmark_items(cluster_like):
    item = generate_text(600, 30)[:-1]
    long_text = generate_text(6, 20_000)
    items = [(1, item), (1, item), (2, None), (3, ""), (4, "one"), (None, "a" * 120)]
    rows = [*EDGE_CASE_ROWS, (20, f"{long_text}  {item.upper()}")]
    docs_df = documents(cluster_like, rows)
    benchmark_df = make_dataframe(cluster_like, BENCHMARK_SCHEMA, items)
    results = find_contamination(docs_df, benchmark_df).collect()
    leaks = {row.doc_id: row.leaks for row in results if row.leaks}
    assert len(results) == len(rows) and set(leaks) == {7, 20}
    ((item_id, start, stop, edits),) = leaks[20]
    assert (item_id, stop, edits) == (1, len(rows[-1][1]), 0) and abs(
        start - len(long_text)
    ) <= 12
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (7, 20)")
    )


def test_query_flags_exact_copies_and_only_valid_matches(spark):
    items = [text for (text,) in given("benchmark", "text")]
    doc_rows = given("documents", "doc_id", "text")
    exact_match_ids = {
        doc_id for doc_id, text in doc_rows if any(item in text for item in items)
    }
    flagged = (
        benchmark_leaks(spark, data_folder("sf0.01")).filter("contaminated").collect()
    )
    assert exact_match_ids and exact_match_ids <= {row.doc_id for row in flagged}
    for row in flagged:
        item_id = int(row.items.split(",")[0])
        assert list(
            brute_force(
                [doc_rows[row.doc_id]], [(item_id, items[item_id])], MatchRule()
            )
        )
