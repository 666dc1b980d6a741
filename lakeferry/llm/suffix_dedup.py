"""Remove long duplicate substrings from a corpus using sharded suffix arrays.

Suffixes are sharded by their anchor (minimizer), the n-gram with the lowest hash in their first
``min_bytes`` bytes, so suffixes that share that prefix always land in the same shard. Adjacent
suffixes usually share an anchor and are shuffled as one text segment. Segments are deduplicated
before any text is shuffled, and single-segment shards are skipped unless the segment may repeat
internally. Every other shard gets a suffix array, in which repeats are adjacent. Oversized shards
are resharded with a longer anchor, up to the full prefix, so frequent passages cannot skew a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import (
    to_byte_buffer,
    hash_ngrams,
    ranges,
    find_runs,
    slice_batches,
    slide,
    chunk_by_weight,
)
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys, remove_ranges
from lakeferry.llm.steps import materialize, materialize_with_metrics, working_space
from lakeferry.llm.suffix_array import build_suffix_arrays
from lakeferry.operators.skew import spread_join
from lakeferry.sources.frames import union_all

SEGMENTS_PER_SHARD = 16
_HASH_BATCH_BYTES = 2**16
_SORT_BATCH_BYTES = 2**19

# A piece is a whole document or, after resharding, the segment at byte offset ``origin`` in it.
_PIECE_KEY = [*KEY_COLUMNS, "origin"]
_SEGMENT_KEY = [*_PIECE_KEY, "start", "stop"]


def _may_self_repeat(segment: bytes, min_bytes: int) -> bool:
    """Return whether a segment could contain the same ``min_bytes`` substring twice.

    Every such substring covers the segment's middle, so two can match only if the middle recurs.
    """
    start = len(segment) - min_bytes
    return segment.find(segment[start:min_bytes], start + 1) >= 0


def _split_into_segments(
    min_bytes: int, anchor_bytes: int, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    """Split pieces into segments of at most ``min_bytes`` suffixes that share an anchor."""
    for batch in slice_batches(batches, limit=_HASH_BATCH_BYTES):
        data, offsets = to_byte_buffer(batch["text"])
        anchors = slide(
            hash_ngrams(data, anchor_bytes), min_bytes - anchor_bytes + 1, np.minimum
        )
        tail_starts = np.maximum(offsets[1:] - min_bytes + 1, offsets[:-1])
        split_points = np.unique(
            np.concatenate([find_runs(anchors)[0], offsets, tail_starts])
        )
        segment_counts = -(-np.diff(split_points) // min_bytes)
        starts = split_points[:-1].repeat(segment_counts) + min_bytes * ranges(
            0 * segment_counts, segment_counts
        )
        stops = np.append(starts, len(data))[1:] + min_bytes - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        starts, stops, rows = np.stack([starts, stops, rows])[
            :, starts < tail_starts[rows]
        ]

        raw_bytes = data.tobytes()
        texts = [
            raw_bytes[start:stop]
            for start, stop in zip(starts.tolist(), stops.tolist())
        ]
        digests = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64)
        shifts = batch["origin"].to_numpy()[rows] - offsets[rows]
        yield (
            batch.select(_PIECE_KEY)
            .take(rows)
            .append_column("start", pa.array(starts + shifts, pa.int32()))
            .append_column("stop", pa.array(stops + shifts, pa.int32()))
            .append_column("anchor", pa.array(anchors[starts].view(np.int64)))
            .append_column("digest", pa.array(digests.view(np.int64)))
            .append_column(
                "loops",
                pa.array([_may_self_repeat(t, min_bytes) for t in texts], pa.bool_()),
            )
        )


def _fetch_segment_bytes(batches: Iterator) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each piece's candidate segments."""
    for batch in slice_batches(batches):
        data, offsets = to_byte_buffer(batch["text"])
        rows = np.arange(len(batch)).repeat(batch["wanted"].value_lengths().to_numpy())
        candidates = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        shifts = offsets[rows] - batch["origin"].to_numpy()[rows]
        starts, stops = (
            (candidates[column].to_numpy() + shifts).tolist()
            for column in ("start", "stop")
        )
        raw_bytes = data.tobytes()
        texts = pa.array(
            [raw_bytes[start:stop] for start, stop in zip(starts, stops)], pa.binary()
        )
        keys = batch.select(KEY_COLUMNS).take(rows).columns
        columns = [
            *keys,
            candidates["start"],
            candidates["anchor"],
            candidates["size"],
            texts,
        ]
        yield pa.record_batch(columns, [*_PIECE_KEY, "anchor", "size", "text"])


def _find_repeats_in_batch(shards: pa.ListArray, min_bytes: int) -> pa.RecordBatch:
    """Return the byte ranges of ``min_bytes`` prefixes shared by adjacent suffix array entries."""
    segments = pa.RecordBatch.from_struct_array(shards.flatten())
    data, offsets = to_byte_buffer(segments["text"])
    shard_ends = offsets[shards.value_lengths().to_numpy().cumsum()]
    suffix_array = build_suffix_arrays(data, np.diff(shard_ends, prepend=0))

    has_full_prefix = np.zeros(len(data), bool)
    has_full_prefix[ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)] = True
    suffix_array = suffix_array[has_full_prefix[suffix_array]]
    prefixes = (
        sliding_window_view(data, min_bytes)[suffix_array].view(f"S{min_bytes}").ravel()
    )
    matches_next = prefixes[1:] == prefixes[:-1]
    is_repeated = np.zeros(len(data), bool)
    is_repeated[suffix_array[1:][matches_next]] = is_repeated[
        suffix_array[:-1][matches_next]
    ] = True

    positions = np.flatnonzero(is_repeated)
    rows = np.searchsorted(offsets, positions, "right") - 1
    run_starts, run_lengths = find_runs(positions + rows - np.arange(len(positions)))
    rows = rows[run_starts]
    starts = positions[run_starts] - offsets[rows] + segments["origin"].to_numpy()[rows]
    return (
        segments.select(KEY_COLUMNS)
        .take(rows)
        .append_column("start", pa.array(starts, pa.int32()))
        .append_column(
            "stop", pa.array(starts + run_lengths + min_bytes - 1, pa.int32())
        )
    )


def _search_shards(min_bytes: int, batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, stop in chunk_by_weight(
            batch["bytes"].to_numpy(), _SORT_BATCH_BYTES
        ):
            yield _find_repeats_in_batch(batch["segments"][start:stop], min_bytes)


def _find_repeats_within_shards(segments: DataFrame, min_bytes: int) -> DataFrame:
    grouped = segments.groupBy("anchor").agg(
        *alias_exprs(segments="collect_set(struct(id, version, origin, text))")
    )
    size_expr = (
        "aggregate(segments, 0, (total, segment) -> total + length(segment.text))"
    )
    # A batch's suffix arrays are built in lockstep, so batch shards of similar size together.
    shards = grouped.select(
        "segments", *alias_exprs(bytes=size_expr)
    ).sortWithinPartitions("bytes")
    schema = "id bigint, version bigint, start int, stop int"
    return shards.mapInArrow(partial(_search_shards, min_bytes), schema)


def _deduplicate_segments(
    pieces: DataFrame, min_bytes: int, anchor_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ranges of duplicate segments and one occurrence of each segment to suffix-sort."""
    with working_space(pieces.sparkSession) as persist_result:
        segments = pieces.mapInArrow(
            partial(_split_into_segments, min_bytes, anchor_bytes),
            "id bigint, version bigint, origin int, start int, stop int, "
            "anchor bigint, digest bigint, loops boolean",
        )
        segments = materialize(segments, "segments")
        first_exprs = {name: f"first({name})" for name in (*_SEGMENT_KEY, "loops")}
        distinct = segments.groupBy("anchor", "digest").agg(
            *alias_exprs(copies="count(*)", **first_exprs)
        )
        distinct = materialize(distinct, "distinct")

        shards = distinct.groupBy("anchor").agg(
            *alias_exprs(size="count(*)", loops="any(loops)")
        )
        shards = materialize(shards.filter("size > 1 OR loops").drop("loops"), "shards")
        candidates = spread_join(
            distinct.select(*_SEGMENT_KEY, "anchor"), shards, ["anchor"]
        )
        duplicate_keys = distinct.filter("copies > 1").select("anchor", "digest")
        duplicates = spread_join(
            segments, duplicate_keys, ["anchor", "digest"], "left_semi"
        )
        return persist_result(
            duplicates.select(*KEY_COLUMNS, "start", "stop")
        ), persist_result(candidates)


def find_repeated_ranges(
    texts: DataFrame, min_bytes: int, segments_per_shard: int
) -> DataFrame:
    """Return the ``start``-``stop`` ranges of repeats in keyed binary texts. Ranges may overlap."""
    pieces = texts.select(*KEY_COLUMNS, *alias_exprs(origin="0"), "text")
    range_dfs = []
    for anchor_bytes in sorted({-(-min_bytes // 3), -(-min_bytes * 5 // 6), min_bytes}):
        duplicates, candidates = _deduplicate_segments(pieces, min_bytes, anchor_bytes)
        candidates = candidates.groupBy(*_PIECE_KEY).agg(
            *alias_exprs(wanted="collect_list(struct(start, stop, anchor, size))")
        )
        schema = "id bigint, version bigint, origin int, anchor bigint, size bigint, text binary"
        segments = pieces.join(candidates, _PIECE_KEY).mapInArrow(
            _fetch_segment_bytes, schema
        )
        is_oversized = (
            f"size > {segments_per_shard}" if anchor_bytes < min_bytes else "false"
        )
        segments, metrics = materialize_with_metrics(
            segments, "wanted", crowded=f"count_if({is_oversized})"
        )
        range_dfs += [
            duplicates,
            _find_repeats_within_shards(
                segments.filter(f"NOT ({is_oversized})"), min_bytes
            ),
        ]
        if not metrics["crowded"]:
            break
        pieces = segments.filter(is_oversized).select(*_PIECE_KEY, "text")
    return union_all(range_dfs)


def remove_repeated_bytes(
    documents: DataFrame,
    min_bytes: int = 200,
    segments_per_shard: int = SEGMENTS_PER_SHARD,
) -> DataFrame:
    """Return each row's ``doc_id``, ``kept`` UTF-8 bytes and maximal ``removed`` byte ranges.

    A byte is removed if it lies in a substring of ``min_bytes`` bytes that also occurs at another
    position in any row. All occurrences are removed, so no tie-breaking is needed, and duplicate
    rows count as repeats of each other. Ranges may split a multi-byte character. Null and empty
    texts yield no bytes. Segments are treated as duplicates when two independent 64-bit hashes
    match; everything else is compared byte by byte.
    """
    if min_bytes < 1:
        raise ValueError("A repeat has at least one byte")
    texts = add_document_keys(documents).withColumn("text", col("text").cast("binary"))
    with working_space(documents.sparkSession) as persist_result:
        repeated_ranges = persist_result(
            find_repeated_ranges(texts, min_bytes, segments_per_shard)
        )
    return remove_ranges(texts, repeated_ranges)
