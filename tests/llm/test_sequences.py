"""Test that sequences contain each document's tokens at the offsets assigned by packing."""

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakeferry.llm.packing import pack_sequences
from lakeferry.llm.sequences import token_sequences
from lakeferry.llm.token_counts import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, generate_text
from tests.support import make_dataframe

COSTS = {64: 80, 256: 270}
PAD_TOKEN_ID = -1


def load_encoder(path):
    if path.suffix == ".model":
        return SentencePieceProcessor(model_file=str(path)).encode
    tokenizer = Tokenizer.from_file(str(path))
    return lambda text: tokenizer.encode(text).ids


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_preserves_tokens_for_edge_cases_and_hot_keys(cluster_like, name):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "one two"),
        (20, "two one"),
        *[(21, generate_text(21, 10))] * 200,
    ]
    encode = load_encoder(path := resolve_tokenizer_path(name))
    encoded = [(doc_id, tuple(encode(text or ""))) for doc_id, text in rows]

    actual_pieces, placements = [], []
    sequences_df = token_sequences(
        documents(cluster_like, rows), path, COSTS, PAD_TOKEN_ID
    )
    for sequence_id, ids, pieces in sequences_df.collect():
        assert ids.count(PAD_TOKEN_ID) == len(ids) - sum(
            piece.n_tokens for piece in pieces
        )
        for sequence_offset, size, doc_id, doc_offset in pieces:
            actual_pieces.append(
                (
                    doc_id,
                    doc_offset,
                    tuple(ids[sequence_offset : sequence_offset + size]),
                )
            )
            placements.append(
                (doc_id, doc_offset, size, sequence_id, len(ids), sequence_offset)
            )

    expected_pieces = [
        (n, start, ids[start : start + 256])
        for n, ids in encoded
        for start in range(0, len(ids), 256)
    ]
    assert to_multiset(actual_pieces) == to_multiset(expected_pieces)
    counts = [(doc_id, len(ids)) for doc_id, ids in encoded if ids]
    counts_df = make_dataframe(
        cluster_like, {"doc_id": "bigint", "n_tokens": "bigint"}, counts
    )
    assert to_multiset(placements) == to_multiset(pack_sequences(counts_df, COSTS))


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_returns_no_sequences_without_text(spark, rows):
    assert (
        token_sequences(documents(spark, rows), resolve_tokenizer_path()).collect()
        == []
    )
