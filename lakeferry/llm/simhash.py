"""Group near-duplicate documents by SimHash, using a covering LSH family.

Pagh's covering masks ("Locality-sensitive hashing without false negatives", 2016) guarantee that
two fingerprints within the Hamming radius collide under at least one mask. Identical fingerprints
are deduplicated first. Oversized buckets are split with further masks over the bits in which their
members may still differ, so every bucket sent to a task is small and no match is missed.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import slice_batches, chunk_by_weight
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys
from lakeferry.llm.steps import materialize, materialize_with_metrics, working_space
from lakeferry.operators.components import connected_components, find_min_reachable
from lakeferry.operators.skew import spread_join
from lakeferry.sources.frames import union_all

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_SIZE = 256
_SEED = 42
_CHUNK_SIZE = 2**14


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit SimHash by a bitwise majority vote of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _CHUNK_SIZE):
        bits = np.unpackbits(
            hashes[start : start + _CHUNK_SIZE].astype(">u8").view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def build_covering_masks(radius: int, base_mask: int = 0) -> list[int]:
    """Extend ``base_mask`` into signed masks so that some mask excludes any ``radius`` free bits.

    Each free bit is assigned a non-zero vector of ``radius + 1`` bits, and each mask selects the
    bits whose vector is not orthogonal to its own. For any ``radius`` vectors, there is a non-zero
    vector orthogonal to all of them.
    """
    vectors = sorted(range(1, 2 ** (radius + 1)), key=int.bit_count)
    free_bits = [
        bit
        for bit in (*(1 << shift for shift in range(63)), -(1 << 63))
        if not base_mask & bit
    ]
    labelled_bits = [
        (bit, vectors[i % len(vectors)]) for i, bit in enumerate(free_bits)
    ]
    return [
        base_mask
        + sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def _compute_fingerprints(
    shingle_words: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        texts = batch["text"].cast(pa.large_binary()).to_pylist()
        fingerprints = pa.array(
            [fingerprint(text, shingle_words) for text in texts], pa.int64()
        )
        yield batch.drop_columns("text").append_column("fingerprint", fingerprints)


def _link_buckets(radius: int, batches: Iterator) -> Iterator[pa.RecordBatch]:
    """Emit at most one edge per member, preserving each bucket's near-duplicate components."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy()
        for start, stop in chunk_by_weight(sizes, _CHUNK_SIZE):
            members = batch["members"][start:stop].flatten().to_numpy()
            bucket_ends = sizes[start:stop].cumsum().repeat(sizes[start:stop])
            left, matched_pairs = np.arange(len(members)), []
            for offset in range(1, sizes[start:stop].max()):
                left = left[left + offset < bucket_ends[left]]
                distances = np.bitwise_count(
                    (members[left] ^ members[left + offset]).view(np.uint64)
                )
                matched_pairs.append(
                    left[distances <= radius] + np.array([[0], [offset]])
                )
            roots = members[
                find_min_reachable(*np.concatenate(matched_pairs, axis=1), len(members))
            ]
            yield pa.record_batch({"left": members, "right": roots}).filter(
                members != roots
            )


def find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``left``-``right`` edges between distinct fingerprints.

    The edges form the same connected components as the set of all pairs within ``radius``.
    """
    if not 0 <= radius < bucket_size.bit_length():
        raise ValueError(
            "The radius must not be negative, and buckets must hold 2^radius members"
        )
    pending, masks, edges = (
        fingerprints.select("fingerprint", *alias_exprs(mask="0L")),
        [0],
        [],
    )
    while masks:
        mask_families = ", ".join(
            f"{mask}L, array({', '.join(f'{child_mask}L' for child_mask in build_covering_masks(radius, mask))})"
            for mask in masks
        )
        entries = pending.select(
            "fingerprint", *alias_exprs(mask=f"explode(map({mask_families})[mask])")
        )
        entries = entries.select("*", *alias_exprs(bucket="fingerprint & mask"))
        if edges:
            entries = materialize(entries.distinct(), "entries")
        sizes = entries.groupBy("mask", "bucket").agg(*alias_exprs(size="count(*)"))
        oversized_buckets, metrics = materialize_with_metrics(
            sizes.filter(f"size > {bucket_size}").drop("size"),
            "crowded",
            masks="collect_set(mask)",
        )
        small_bucket_entries = spread_join(
            entries, oversized_buckets, ["mask", "bucket"], "left_anti"
        )
        buckets = small_bucket_entries.groupBy("mask", "bucket").agg(
            *alias_exprs(members="collect_list(fingerprint)")
        )
        candidates = buckets.filter("size(members) > 1").select("members")
        edges.append(
            candidates.mapInArrow(
                partial(_link_buckets, radius), "left bigint, right bigint"
            )
        )
        pending = spread_join(
            entries, oversized_buckets, ["mask", "bucket"], "left_semi"
        )
        masks = sorted(metrics["masks"])
    return union_all(edges)


def _assign_groups(
    keyed_docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's keys, ``fingerprint`` and ``leader``, the minimum member of its group."""
    with working_space(keyed_docs.sparkSession) as materialize_result:
        fingerprints = keyed_docs.select(*KEY_COLUMNS, "doc_id", "text").mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            "id bigint, version bigint, doc_id bigint, fingerprint bigint",
        )
        fingerprints = materialize(fingerprints, "fingerprints")
        leader_agg = alias_exprs(
            leader="min(struct(id, isnull(doc_id) AS unnamed, version, doc_id))"
        )
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(*leader_agg), "distinct"
        )

        components = connected_components(
            find_near_duplicate_edges(distinct, max_distance)
        )
        components = components.withColumnRenamed("node", "fingerprint")
        members = components.join(distinct, "fingerprint")
        leaders = members.groupBy("component").agg(
            *alias_exprs(linked_leader="min(leader)")
        )
        member_leaders = spread_join(components, leaders, ["component"])
        assignments = distinct.join(member_leaders, "fingerprint", "left").select(
            "fingerprint", *alias_exprs(leader="coalesce(linked_leader, leader)")
        )
        return materialize_result(
            spread_join(fingerprints, assignments, ["fingerprint"])
        )


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's lowest id).

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
    shingle counts as one shingle; null and blank texts have fingerprint 0 and match like any other.
    Fingerprints within Hamming distance ``max_distance`` are grouped transitively. Duplicate rows
    are preserved, and the component id is null only if every id in the group is null.
    """
    groups = _assign_groups(add_document_keys(documents), shingle_words, max_distance)
    return groups.select(
        "doc_id", "fingerprint", *alias_exprs(component_id="leader.doc_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per group: the lowest id, with ties broken by the lowest hash."""
    keyed_docs = add_document_keys(documents)
    groups = _assign_groups(keyed_docs, shingle_words, max_distance)
    leaders = groups.select("leader.id", "leader.version").distinct()
    deduplicated = keyed_docs.groupBy(*KEY_COLUMNS).agg(
        *alias_exprs(row="min_by(row, xxhash64(string(row)))")
    )
    return deduplicated.join(leaders, KEY_COLUMNS).select("row.*")
