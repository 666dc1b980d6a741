"""Pack documents into training sequences of several allowed lengths.

Uses best-fit decreasing bin packing: pieces are placed longest first, each in the open sequence
with the tightest fit. If none has capacity, a new sequence is opened at the length with the lowest
cost per token it can still be filled with. Finally, each sequence is downsized to the cheapest
length that holds its contents. Pieces are hash-partitioned into shards of similar size and length
distribution, which are packed in parallel.
"""

import math
from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.sql import to_ddl, alias_exprs
from lakeferry.llm.steps import materialize_with_metrics

# Cost by sequence length: fixed overhead + linear token cost + quadratic attention cost.
SEQUENCE_COSTS = {
    length: 128 + length + length**2 / 32_768
    for length in (512, 1024, 2048, 4096, 8192)
}
PIECES_PER_SHARD = 20_000

_PLACEMENT_SCHEMA = "sequence_id bigint, sequence_length int, sequence_offset int"


def get_max_sequence_length(costs: Mapping[int, float]) -> int:
    """Return the maximum allowed sequence length, above which documents are split."""
    if not costs or min(costs) < 1:
        raise ValueError(
            "At least one sequence length is needed, and all must be positive"
        )
    return max(costs)


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> list[tuple[int, int, int]]:
    """Pack pieces by best fit and return (sequence index, final sequence length, offset) for each.

    ``sizes`` must be sorted in descending order.
    """
    lengths = sorted(costs)
    remaining_tokens = sum(sizes)
    used_tokens: list[int] = []
    open_sequences: list[tuple[int, int]] = []
    placements = []
    for size in sizes:
        best_fit = bisect_left(open_sequences, (size, 0))
        if best_fit < len(open_sequences):
            capacity, sequence_index = open_sequences.pop(best_fit)
        else:
            candidate_lengths = lengths[bisect_left(lengths, size) :]
            capacity = min(
                candidate_lengths,
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            sequence_index = len(used_tokens)
            used_tokens.append(0)
        placements.append((sequence_index, used_tokens[sequence_index]))
        used_tokens[sequence_index] += size
        remaining_tokens -= size
        if capacity > size:
            insort(open_sequences, (capacity - size, sequence_index))
    final_lengths = [
        min(lengths[bisect_left(lengths, used) :], key=costs.get)
        for used in used_tokens
    ]
    return [
        (sequence_index, final_lengths[sequence_index], offset)
        for sequence_index, offset in placements
    ]


def pack_sequences(
    token_counts_df: DataFrame,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    pieces_per_shard: int = PIECES_PER_SHARD,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Pack rows with ``doc_id`` and ``n_tokens``, assigning each token to exactly one sequence.

    Only documents over the maximum length are split, into full-length pieces and a remainder.
    Returns one row per piece: ``doc_id``, ``doc_offset``, ``n_tokens``, ``sequence_id``,
    ``sequence_length`` and ``sequence_offset``. Ties in size are broken by ID, nulls last, and
    duplicate rows are each packed. A document with a zero or null token count is returned once,
    with null sequence columns.

    Args:
        costs: Cost of one sequence for each allowed length.
        pieces_per_shard: Approximate number of pieces that one task packs together.
        carry: Extra columns passed through to each piece, to distinguish documents sharing an ID.
    """
    costs, max_length = dict(costs), get_max_sequence_length(costs)
    totals_df = token_counts_df.select(
        *carry,
        *alias_exprs(doc_id="bigint(doc_id)", total="greatest(bigint(n_tokens), 0)"),
    )
    offsets_expr = (
        f"explode(sequence(0, greatest(total - 1, 0), {max_length})) AS doc_offset"
    )
    size_exprs = alias_exprs(n_tokens=f"int(least(total - doc_offset, {max_length}))")
    pieces_df = totals_df.selectExpr("*", offsets_expr).select(
        "doc_id", "doc_offset", *size_exprs, *carry
    )
    distinct_df = pieces_df.groupBy(*pieces_df.columns).agg(
        *alias_exprs(copies="count(*)")
    )
    distinct_df, metrics = materialize_with_metrics(
        distinct_df, "pieces", pieces="sum(copies)"
    )
    num_shards = math.ceil((metrics["pieces"] or 1) / pieces_per_shard)

    def pack_shard(shard: pa.Table) -> pa.Table:
        tie_breakers = (
            (name, "ascending") for name in ("doc_id", "doc_offset", *carry)
        )
        shard = shard.sort_by([("n_tokens", "descending"), *tie_breakers])
        sequence_indices, lengths, offsets = zip(
            *pack_best_fit(shard["n_tokens"].to_pylist(), costs)
        )
        shard_id = shard["shard"][0].as_py()
        return (
            shard.drop_columns("shard")
            .append_column(
                "sequence_id",
                pa.array([shard_id + i * num_shards for i in sequence_indices]),
            )
            .append_column("sequence_length", pa.array(lengths, pa.int32()))
            .append_column("sequence_offset", pa.array(offsets, pa.int32()))
        )

    # Distribute duplicate rows round-robin across shards to avoid skew.
    base_shard_expr = f"pmod(xxhash64(doc_id, doc_offset, n_tokens), {num_shards})"
    sharded_df = (
        distinct_df.filter("n_tokens > 0")
        .withColumn(
            "turn", expr(f"explode(sequence(0, least(copies, {num_shards}) - 1))")
        )
        .withColumn("copy", expr(f"explode(sequence(turn, copies - 1, {num_shards}))"))
        .select(
            *pieces_df.columns,
            *alias_exprs(shard=f"({base_shard_expr} + turn) % {num_shards}"),
        )
    )
    packed_df = sharded_df.groupBy("shard").applyInArrow(
        pack_shard, f"{to_ddl(dict(pieces_df.dtypes))}, {_PLACEMENT_SCHEMA}"
    )
    empty_documents_df = distinct_df.filter("n_tokens = 0").select(*pieces_df.columns)
    return packed_df.unionByName(empty_documents_df, allowMissingColumns=True)
