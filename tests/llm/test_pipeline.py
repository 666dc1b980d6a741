"""Test the full pipeline and each stage on a synthetic corpus, and every query on empty tables."""

import pytest
from pyspark.errors import SparkRuntimeException
from tokenizers import Tokenizer

import corpus_pipeline
from lakeferry.catalog import get_area_queries
from lakeferry.llm.__main__ import main
from lakeferry.llm.stored import StageStore
from lakeferry.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    generate_text,
)
from tests.support import make_arrow_table, write_file

BENCHMARK_ITEM = generate_text(900, 40)
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
QUERIES = get_area_queries("llm")


def write_corpus(folder, rows) -> str:
    tables = {
        "documents": (DOCUMENTS_SCHEMA, rows),
        "labels": (LABELS_SCHEMA, [(0, 1, 0)][: len(rows)]),
        "benchmark": (
            {"item_id": "bigint", "text": "string"},
            [(0, BENCHMARK_ITEM)][: len(rows)],
        ),
        "pages": ({"page_id": "bigint", "url": "string", "html": "string"}, []),
    }
    for name, (schema, table_rows) in tables.items():
        write_file(folder / f"{name}.parquet", make_arrow_table(schema, table_rows))
    return str(folder)


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 3_000 if n == 1 else 80)) for n in range(20)]
    rows_to_drop = [
        (20, "too short"),
        (21, generate_text(0).upper().replace("É", "é")),
        (22, f"{generate_text(1, 3_000)} more"),
        (23, f"{generate_text(23)} {BENCHMARK_ITEM}"),
    ]
    folder = write_corpus(
        tmp_path,
        [*clean_rows, *rows_to_drop, (24, f"{generate_text(24)} jo.1984@mail.example")],
    )
    packed_counts_df = (
        corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("n_tokens")
    )
    expected_df = documents(spark, [*clean_rows, (24, f"{generate_text(24)} [EMAIL]")])
    assert to_multiset(packed_counts_df) == to_multiset(
        count_tokens(expected_df, resolve_tokenizer_path()).drop("n_bytes")
    )


def test_export_resumes_after_failure_and_writes_redacted_tokens(
    spark, tmp_path, monkeypatch
):
    rows = [
        (0, generate_text(0)),
        (1, f"{generate_text(1)} jo@mail.example"),
        (2, generate_text(0)),
        (3, "too short"),
    ]
    source = write_corpus(tmp_path, rows)
    output = str(tmp_path / "corpus")
    stages = corpus_pipeline.STAGES

    def failing_stage(spark, docs, folder):
        return docs.filter("isnull(assert_true(doc_id < 0))")

    failing_stages = [(name, failing_stage) for name, _ in stages]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:2] + failing_stages[2:])
    with pytest.raises(SparkRuntimeException):
        corpus_pipeline.export(spark, source, output)
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages[:2] + stages[2:])
    assert list(corpus_pipeline.export(spark, source, output).values()) == [
        3,
        2,
        2,
        2,
        1,
    ]

    ((_, token_ids, pieces),) = StageStore(spark, output).read("sequences").collect()
    decode = Tokenizer.from_file(str(resolve_tokenizer_path())).decode
    texts = {
        doc_id: decode(token_ids[start : start + size])
        for start, size, doc_id, _ in pieces
    }
    assert texts == {0: generate_text(0), 1: f"{generate_text(1)} [EMAIL]"}
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.export(spark, write_corpus(tmp_path / "other", rows), output)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows(spark, tmp_path, name, stage):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    result_df = stage(spark, docs_df, write_corpus(tmp_path, EDGE_CASE_ROWS))
    assert 10 in {row.doc_id for row in result_df.collect()}
    assert result_df.dtypes == docs_df.dtypes or name == corpus_pipeline.STAGES[-1][0]


@pytest.mark.parametrize("query", [*QUERIES.values(), corpus_pipeline.run])
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path, [])).collect() == []


@pytest.mark.parametrize("name", sorted(set(QUERIES) - {"page_texts"}))
def test_query_preserves_rows_when_all_text_is_null_or_empty(spark, tmp_path, name):
    result_df = QUERIES[name](spark, write_corpus(tmp_path, [(0, None), (1, "")]))
    assert sorted(row.doc_id for row in result_df.collect()) == [0, 1]


def test_cli_runs_query(spark, tmp_path):
    source = write_corpus(tmp_path, [(7, "two words")])
    output = str(tmp_path / "counts")
    main(["token_counts", "--source", source, "--output", output])
    assert to_multiset(spark.read.parquet(output)) == to_multiset([(7, 9, 2, False)])
