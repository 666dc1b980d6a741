"""Test that packing preserves all tokens, respects sequence lengths and keeps padding low."""

import random
from collections import Counter, defaultdict

import pytest

from lakeferry.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_sequences
from lakeferry.llm.queries import packed_sequences, token_counts
from tests.llm.corpus import to_multiset
from tests.support import data_folder, make_dataframe

TOKEN_COUNTS_SCHEMA = {"doc_id": "bigint", "n_tokens": "bigint"}


def validate_packing(placements, counts, costs=SEQUENCE_COSTS) -> float:
    """Validate placements against the input token counts and return the padding fraction."""
    sequences = defaultdict(list)
    token_diffs = Counter()
    for piece in placements:
        token_diffs[piece.doc_id] += piece.n_tokens
        assert piece.doc_offset % max(costs) == 0
        assert (piece.sequence_id is None) == (piece.n_tokens == 0)
        if piece.n_tokens:
            sequences[piece.sequence_id].append(piece)
    for doc_id, n_tokens in counts:
        token_diffs[doc_id] -= max(n_tokens or 0, 0)
    assert set(token_diffs.values()) == {0}
    assert {piece.doc_id for piece in placements} == {doc_id for doc_id, _ in counts}

    for pieces in sequences.values():
        used_tokens = 0
        for piece in sorted(pieces, key=lambda piece: piece.sequence_offset):
            assert piece.sequence_offset == used_tokens
            used_tokens += piece.n_tokens
        assert {piece.sequence_length for piece in pieces} == {
            min(n for n in costs if n >= used_tokens)
        }
    total_capacity = sum(pieces[0].sequence_length for pieces in sequences.values())
    return 1 - sum(piece.n_tokens for piece in placements) / total_capacity


def test_best_fit_minimizes_remaining_capacity():
    assert pack_best_fit([7, 6, 3], {10: 1}) == [(0, 10, 0), (1, 10, 0), (0, 10, 7)]


def test_new_sequence_uses_length_with_lowest_cost_per_token():
    assert {length for _, length, _ in pack_best_fit([4] * 4, {4: 4, 8: 6})} == {8}
    assert {length for _, length, _ in pack_best_fit([4] * 4, {4: 4, 8: 9})} == {4}


def test_downsizes_underfilled_sequences():
    assert pack_best_fit([6, 6], {6: 6, 10: 7}) == [(0, 6, 0), (1, 6, 0)]


def test_packs_edge_cases_and_hot_keys_efficiently_regardless_of_partitioning(
    cluster_like,
):
    rng = random.Random(0)
    counts = [(n, int(rng.lognormvariate(6, 1.3))) for n in range(3_000)]
    counts += [
        (None, 70),
        (None, 70),
        (-1, None),
        (-2, 0),
        (-3, 8_192),
        (-4, 100_000),
        (-5, -1),
    ]
    counts += [(-6, 300)] * 1_500
    counts_df = make_dataframe(cluster_like, TOKEN_COUNTS_SCHEMA, counts).selectExpr(
        "*", "0 AS shard", "0 AS copies"
    )
    placements = pack_sequences(counts_df, pieces_per_shard=1_000).collect()
    assert validate_packing(placements, counts) < 0.02
    shard_sizes = Counter(
        piece.sequence_id % 5 for piece in placements if piece.n_tokens
    )
    assert max(shard_sizes.values()) < 1_100
    assert to_multiset(placements) == to_multiset(
        pack_sequences(counts_df.repartition(5), pieces_per_shard=1_000)
    )


def test_query_packs_every_token(spark):
    folder = data_folder("sf0.001")
    counts = token_counts(spark, folder).select("doc_id", "n_tokens").collect()
    assert validate_packing(packed_sequences(spark, folder).collect(), counts) < 0.05


def test_lengths_must_be_positive(spark):
    with pytest.raises(ValueError):
        pack_sequences(make_dataframe(spark, TOKEN_COUNTS_SCHEMA, []), {0: 1})
