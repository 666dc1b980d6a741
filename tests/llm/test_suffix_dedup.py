"""Test suffix arrays against a naive sort, and deduplication against brute-force substring counts."""

import hashlib
import random
import re
from collections import Counter
from itertools import compress

import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from lakeferry.llm.queries import suffix_dedup
from lakeferry.llm.suffix_array import build_suffix_arrays
from lakeferry.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    apply_random_edits,
    given,
    generate_text,
)
from tests.support import data_folder


def brute_force(rows, size=200):
    """Yield the document ID, retained bytes and number of removed spans for each row."""
    texts = [(text or "").encode() for _, text in rows]
    substring_counts = Counter(
        text[start : start + size]
        for text in texts
        for start in range(len(text) - size + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = bytearray(b"\1" * len(text))
        for start in range(len(text) - size + 1):
            if substring_counts[text[start : start + size]] > 1:
                keep_mask[start : start + size] = bytes(size)
        yield doc_id, bytes(compress(text, keep_mask)), len(
            re.findall(b"\0+", keep_mask)
        )


@settings(max_examples=300, deadline=None, database=None)
@for_all(
    st.lists(st.binary() | st.lists(st.sampled_from(b"\0ab")).map(bytes), min_size=1)
)
def test_suffix_arrays_match_naive_sort(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[start:], start) for start in range(len(text)))
        ]
        offset += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([*map(len, texts)])
    assert build_suffix_arrays(data, lengths).tolist() == expected


def test_duplicates_require_min_length_and_do_not_cross_document_boundaries(spark):
    short_text, min_length_text, split_text = (
        random.Random(seed).randbytes(100).hex() for seed in range(3)
    )
    rows = [
        (1, f"<{short_text[1:]}>{min_length_text}<"),
        (2, f"[{short_text[1:]}]{min_length_text}["),
        (3, split_text),
    ]
    rows += [(4, split_text[:100]), (5, split_text[100:])]
    removed_df = remove_repeated_bytes(documents(spark, rows)).selectExpr(
        "doc_id", "inline(removed)"
    )
    assert to_multiset(removed_df) == to_multiset([(1, 201, 401), (2, 201, 401)])


@pytest.mark.parametrize("size, segments_per_shard", [(200, 16), (12, 2)])
def test_handles_edge_case_rows_and_skewed_shards(
    cluster_like, size, segments_per_shard
):
    rng = random.Random(2)
    passage = generate_text(50, 60)
    rows = [
        (100 + n, generate_text(n, 30) + passage + generate_text(n % 7, 30))
        for n in range(60)
    ]
    rows += [
        (200 + n, apply_random_edits(generate_text(51, 200), 3, rng)) for n in range(60)
    ]
    rows += [
        (300, "!" + rng.randbytes(35).hex() * 4),
        (301, "b" * 201),
        (302, "c" * 200),
    ]
    rows += EDGE_CASE_ROWS
    deduped_df = remove_repeated_bytes(
        documents(cluster_like, rows), size, segments_per_shard
    )
    expected = brute_force(rows, size)
    assert to_multiset(
        deduped_df.selectExpr("doc_id", "kept", "size(removed)")
    ) == to_multiset(expected)


def test_query_matches_brute_force(spark):
    rows = given("documents", "doc_id", "text", scale="sf0.001")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(deduped_bytes),
            n_spans,
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, deduped_bytes, n_spans in brute_force(rows)
    ]
    assert to_multiset(suffix_dedup(spark, data_folder("sf0.001"))) == to_multiset(
        expected
    )
