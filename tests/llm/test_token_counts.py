"""Test token counts against the reference tokenizers."""

import pyarrow as pa
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeferry.llm.pre_tokens import load_tokenizer, read_tokenizer_definition
from lakeferry.llm.queries import token_counts
from lakeferry.llm.token_counts import count_tokens, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, given
from tests.support import data_folder

TOKENIZER = Tokenizer.from_file(str(resolve_tokenizer_path()))
SPLITTER = load_tokenizer(read_tokenizer_definition(resolve_tokenizer_path()))
SENTENCEPIECE_FILE = resolve_tokenizer_path("piece_bpe_32k.model")
SENTENCEPIECE_MODEL = SentencePieceProcessor(model_file=str(SENTENCEPIECE_FILE))
SENTENCEPIECE_SPLITTER = load_tokenizer(read_tokenizer_definition(SENTENCEPIECE_FILE))
FRAGMENTS = [*" \n\t'sldre1!é 　\x1c", "  ", "'ll", "'ve", "<|endoftext|>", "<|end"]


def reference_token_counts(rows):
    return [
        (doc_id, len((text or "").encode()), len(TOKENIZER.encode(text or "")))
        for doc_id, text in rows
    ]


@settings(max_examples=400, deadline=None, database=None)
@for_all(
    st.lists(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2)).map("".join))
)
def test_pre_token_encoding_matches_full_text_encoding(texts):
    row_indices, pre_tokens = SPLITTER.split(pa.array(texts, pa.string()))
    for row_index, text in enumerate(texts):
        row_pre_tokens = pre_tokens.filter(row_indices == row_index).to_pylist()
        ids = [
            token_id
            for pre_token in row_pre_tokens
            for token_id in TOKENIZER.encode(pre_token).ids
        ]
        assert ids == TOKENIZER.encode(text).ids
        assert ids == [
            token_id
            for pre_token in row_pre_tokens
            for token_id in SPLITTER.encode(pre_token)
        ]
        if "<|endoftext|>" not in text:
            assert len(row_pre_tokens) == len(
                TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
            )


@settings(max_examples=400, deadline=None, database=None)
@for_all(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, "▁", "<s>"]) | st.text()).map("".join)
    )
)
def test_word_encoding_matches_sentencepiece_full_text_encoding(texts):
    row_indices, pre_tokens = SENTENCEPIECE_SPLITTER.split(pa.array(texts, pa.string()))
    for row_index, text in enumerate(texts):
        encoded_words = map(
            SENTENCEPIECE_SPLITTER.encode,
            pre_tokens.filter(row_indices == row_index).to_pylist(),
        )
        assert [
            token_id for ids in encoded_words for token_id in ids
        ] == SENTENCEPIECE_MODEL.encode(text)


def test_edge_case_counts_match_sentencepiece(cluster_like):
    counts_df = count_tokens(
        documents(cluster_like, EDGE_CASE_ROWS), SENTENCEPIECE_FILE, broadcast_limit=50
    )
    expected = [
        (doc_id, len(SENTENCEPIECE_MODEL.encode(text or "")))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(counts_df.drop("n_bytes")) == to_multiset(expected)


@pytest.mark.parametrize("broadcast_limit", [0, 50])
def test_edge_case_counts_match_for_both_join_strategies(cluster_like, broadcast_limit):
    counts_df = count_tokens(
        documents(cluster_like, EDGE_CASE_ROWS),
        resolve_tokenizer_path(),
        broadcast_limit,
    )
    assert to_multiset(counts_df) == to_multiset(reference_token_counts(EDGE_CASE_ROWS))


def test_query_matches_reference_tokenizer(spark):
    expected = [
        (*row, row[2] > 512)
        for row in reference_token_counts(given("documents", "doc_id", "text"))
    ]
    assert to_multiset(token_counts(spark, data_folder("sf0.01"))) == to_multiset(
        expected
    )


def test_rejects_unsupported_tokenizer_types(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), resolve_tokenizer_path("word_bpe_49k.json"))
