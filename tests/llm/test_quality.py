"""Test quality metrics against SQL and Python references, and predictions against held-out labels."""

import re
from collections import Counter
from importlib.resources import files

import pytest

from lakeferry.llm import quality
from lakeferry.llm.quality import QualityModel, drop_low_quality, evaluate_quality
from lakeferry.llm.queries import quality_verdicts
from lakeferry.llm.tables import read_corpus_table, read_trusted_document_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    given,
    generate_text,
)
from tests.support import assert_same_rows, data_folder, make_dataframe, run_sql


def reference_quality_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(5)
        }
    )
    n_symbols, n_duplicate_lines = len(re.findall("[#*$%&|<>]", text)), len(
        lines
    ) - len(set(lines))
    base_failed = len(words) < 10 or 5 * n_repeated_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        base_failed,
    )


def ids(spark, doc_ids):
    return make_dataframe(
        spark, {"doc_id": "bigint"}, [(doc_id,) for doc_id in doc_ids]
    )


def test_metrics_match_sql_without_python_udfs(spark, capsys):
    folder = data_folder("sf0.001")
    result_df = quality_verdicts(spark, folder)
    sql = (files("lakeferry.llm") / "sql" / "quality_measures.sql").read_text("utf-8")
    assert_same_rows(result_df.drop("kept", "log_ratio"), run_sql(folder, sql))
    result_df.explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_edge_case_rows_use_only_heuristics_without_trusted_documents(cluster_like):
    text_at_repetition_limit = " ".join(f"w{n}" for n in [*range(45), *range(5)])
    rows = [
        *EDGE_CASE_ROWS,
        (20, text_at_repetition_limit),
        (21, "a <b>\n\n \n \na <b>\na <b>\r\n"),
        (22, "a a a a a a"),
    ]
    docs_df = documents(cluster_like, rows)
    zero_threshold_model = QualityModel(threshold=0.0)
    scored_df = evaluate_quality(
        docs_df, ids(cluster_like, [None]), zero_threshold_model
    )
    expected = [
        (n, *(metrics := reference_quality_metrics(text or "")), 0.0, not metrics[-1])
        for n, text in rows
    ]
    assert to_multiset(scored_df) == to_multiset(expected)


def test_clean_corpus_is_unchanged(spark):
    docs_df = documents(spark, [(n, generate_text(n)) for n in range(300)])
    assert to_multiset(
        drop_low_quality(docs_df, ids(spark, range(100)))
    ) == to_multiset(docs_df)


@pytest.mark.parametrize(
    "trusted, broadcast_ids", [(range(100), 10), (range(200, 450), 0)]
)
def test_high_duplicate_rate_does_not_affect_filtering(
    cluster_like, monkeypatch, trusted, broadcast_ids
):
    monkeypatch.setattr(quality, "MAX_BROADCAST_IDS", broadcast_ids)
    docs_df = documents(
        cluster_like, [(n, generate_text(min(n, 300))) for n in range(450)]
    )
    assert drop_low_quality(docs_df, ids(cluster_like, trusted)).count() == 450


@pytest.mark.parametrize("is_trusted", [False, True])
def test_scores_do_not_depend_on_duplicate_count(spark, is_trusted):
    def compute_scores(n_copies):
        docs_df = documents(
            spark, [(n, generate_text(min(n, 20), 12)) for n in range(20 + n_copies)]
        )
        trusted_ids_df = ids(spark, range(10, 20 + n_copies * is_trusted))
        scored_df = evaluate_quality(docs_df, trusted_ids_df).where("doc_id <= 20")
        return to_multiset(scored_df.select("doc_id", "log_ratio"))

    assert compute_scores(1) == compute_scores(2_521) == compute_scores(5_041)


def test_log_ratio_classifies_held_out_documents(spark):
    folder = data_folder("sf0.1")
    trusted_ids_df = read_trusted_document_ids(spark, folder).where("doc_id % 3 <> 0")
    scored_df = evaluate_quality(
        read_corpus_table(spark, folder, "documents").repartition(8), trusted_ids_df
    )
    predictions = dict(
        scored_df.where("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = given("labels", "doc_id", "quality", scale="sf0.1")
    confusion_matrix = Counter(
        (label, predictions[n])
        for n, label in labels
        if n % 3 == 0 and n in predictions
    )
    assert confusion_matrix[1, False] <= 0.005 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
