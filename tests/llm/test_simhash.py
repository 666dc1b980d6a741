"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import pytest
import xxhash

from lakeferry.llm.queries import simhash_groups
from lakeferry.llm.simhash import (
    find_near_duplicate_edges,
    build_covering_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, given
from tests.support import data_folder, make_dataframe


def reference_fingerprint(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    bit_counts = [sum(value >> bit & 1 for value in hashes) for bit in range(64)]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return components


def find_near_duplicate_pairs(fingerprints):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]


def brute_force(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    components = connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )
    rows_with_ids = [
        (doc_id, value)
        for (doc_id, _), value in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in rows_with_ids if other in components[value]),
                default=None,
            ),
        )
        for (doc_id, _), value in zip(rows, fingerprints)
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    masks = build_covering_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(not mask & sum(1 << bit for bit in bits) for mask in masks)


def test_oversized_buckets_preserve_connected_components(cluster_like):
    rng, fingerprints = random.Random(3), set()
    for base_fingerprint in (0, 2**64 - 1, rng.getrandbits(64)):
        for _ in range(250):
            flip_mask = sum(
                1 << bit for bit in rng.sample(range(3, 64, 3), rng.randint(2, 5))
            )
            fingerprints.add((base_fingerprint ^ flip_mask) - 2**63)
    fingerprints_df = make_dataframe(
        cluster_like, {"fingerprint": "bigint"}, [(value,) for value in fingerprints]
    )
    edges = find_near_duplicate_edges(fingerprints_df, 2, bucket_size=8).collect()
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints)
    )


def test_groups_edge_case_rows_and_keeps_one_per_group(cluster_like):
    docs_df = documents(cluster_like, EDGE_CASE_ROWS)
    expected = brute_force(EDGE_CASE_ROWS)
    groups = find_near_duplicate_groups(docs_df).collect()
    assert to_multiset(
        (doc_id, value % 2**64, min_id) for doc_id, value, min_id in groups
    ) == to_multiset(expected)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert to_multiset(deduped_df.select("doc_id")) == to_multiset(
        (min_id,) for _, min_id in {r[1:] for r in expected}
    )


def test_query_matches_brute_force(spark):
    rows = brute_force(given("documents", "doc_id", "text"))
    expected = [
        (doc_id, f"{fingerprint:016x}", min_id) for doc_id, fingerprint, min_id in rows
    ]
    assert to_multiset(simhash_groups(spark, data_folder("sf0.01"))) == to_multiset(
        expected
    )
