"""Seeded random sampling of rows and keys without a global sort."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, rand

from lakeferry.functions.sql import alias_exprs, quote
from lakeferry.functions.values import row_hash
from lakeferry.operators.skew import get_shuffle_partitions

_COPIES_PER_TASK = 10_000
_BITS_PER_PASS = 14


def is_key_sampled(key: str, share: float, seed: int) -> str:
    """Return SQL that samples non-null keys with probability ``share``, consistently across tables."""
    uniform_hash = f"shiftrightunsigned(xxhash64({seed}L, {key}), 11) / {2**53}D"
    return f"({key} IS NOT NULL AND {uniform_hash} < {share!r}D)"


def sample_exactly(rows: DataFrame, size: int, total: int, seed: int) -> DataFrame:
    """Return a uniform sample of ``size`` of the ``total`` rows, without replacement.

    Keeps the rows with the smallest random values. A pre-filter at the scan, with a safety margin
    of twelve standard deviations, limits the sort to slightly more rows than the sample size.
    """
    if size >= total:
        return rows
    fraction = (size + 12 * math.sqrt(size) + 144) / total
    candidates_df = rows.withColumn("_draw", rand(seed)).filter(col("_draw") < fraction)
    return candidates_df.orderBy("_draw").limit(size).drop("_draw")


def _number_duplicates(rows: DataFrame) -> DataFrame:
    """Add ``_copy``, a zero-based index within each group of identical rows.

    Duplicates are counted and then regenerated with ``explode``, which spreads a very frequent row
    over many tasks. A window function would number all of its duplicates in a single task.
    """
    columns = [quote(name) for name in rows.columns]
    counts_df = rows.groupBy(*columns).agg(*alias_exprs(_copies="count(*)"))
    unskewed_df = counts_df.filter(f"_copies <= {_COPIES_PER_TASK}").selectExpr(
        "*", "0L AS _first"
    )
    skewed_df = (
        counts_df.filter(f"_copies > {_COPIES_PER_TASK}")
        .selectExpr(
            "*", f"explode(sequence(0, _copies - 1, {_COPIES_PER_TASK})) AS _first"
        )
        .repartition(get_shuffle_partitions(rows), "_first", *columns)
    )
    indices_sql = f"sequence(_first, least(_first + {_COPIES_PER_TASK}, _copies) - 1)"
    return unskewed_df.unionByName(skewed_df).selectExpr(
        *columns, f"explode({indices_sql}) AS _copy"
    )


def with_random_draws(rows: DataFrame, names: Sequence[str], seed: int) -> DataFrame:
    """Add an independent uniform random column per name, for use with ``build_sample_filters``.

    Each value is a hash of the row and its duplicate index, so the result is independent of input
    order and partitioning. At 128 bits, collisions are negligible.
    """
    hash_columns = [*rows.columns, "_copy"]

    def build_draw_sql(name: str) -> str:
        high, low = (
            row_hash(hash_columns, seed, name, half) for half in ("high", "low")
        )
        return f"named_struct('high', {high}, 'low', {low})"

    return (
        _number_duplicates(rows)
        .select("*", *alias_exprs(**{n: build_draw_sql(n) for n in names}))
        .drop("_copy")
    )


@dataclass(frozen=True)
class _CutoffSearch:
    """Radix select state: the cutoff is the ``rank``-th of ``size`` draws with bit prefix ``bucket``."""

    name: str
    rank: int
    bucket: int = 0
    shift: int = 64
    size: float = math.inf

    @property
    def high(self) -> str:
        return f"{quote(self.name)}.high"

    @property
    def holds(self) -> str:
        in_bucket = f"shiftright({self.high}, {self.shift}) = {self.bucket}L"
        return in_bucket if self.shift < 64 else "true"


def _refine_cutoffs(
    draws_df: DataFrame, searches: list[_CutoffSearch]
) -> list[_CutoffSearch]:
    """Resolve the next ``_BITS_PER_PASS`` bits of every cutoff in a single pass."""
    buckets_sql = ", ".join(
        f"if({search.holds}, shiftright({search.high}, {search.shift - _BITS_PER_PASS}), NULL)"
        for search in searches
    )
    grouped = (
        draws_df.selectExpr(f"posexplode(array({buckets_sql}))")
        .dropna()
        .groupBy("pos", "col")
    )
    histograms = grouped.count().toArrow().sort_by("col")
    refined = []
    for position, search in enumerate(searches):
        histogram = histograms.filter(pc.field("pos") == position)
        cumulative_counts = [0, *accumulate(histogram["count"].to_pylist())]
        rank = min(search.rank, cumulative_counts[-1])
        bucket_index = bisect_left(cumulative_counts, rank) - 1
        bucket, size = (
            histogram[c][bucket_index].as_py() if rank else 0 for c in ("col", "count")
        )
        shift = search.shift - _BITS_PER_PASS
        refined.append(
            _CutoffSearch(
                search.name, rank - cumulative_counts[bucket_index], bucket, shift, size
            )
        )
    return refined


def build_sample_filters(
    draws_df: DataFrame, sample_sizes: Sequence[tuple[str, int]]
) -> list[str]:
    """Return a SQL predicate per ``(name, count)`` selecting that column's ``count`` smallest draws.

    Cutoffs are found by radix select, using histograms of the draws' leading bits. Each pass
    narrows every search to one bucket, until the buckets are small enough to collect to the driver.
    """
    searches = [_CutoffSearch(name, max(count, 0)) for name, count in sample_sizes]
    if not searches:
        return []
    while any(search.size > 2**_BITS_PER_PASS for search in searches):
        searches = _refine_cutoffs(draws_df, searches)
    draws_sql = ", ".join(
        f"if({search.holds}, {quote(search.name)}, NULL)" for search in searches
    )
    candidates = (
        draws_df.selectExpr(f"posexplode(array({draws_sql}))")
        .filter("col IS NOT NULL")
        .collect()
    )

    def build_predicate(position: int, search: _CutoffSearch) -> str:
        if not search.rank:
            return "false"
        high, low = sorted(draw for pos, draw in candidates if pos == position)[
            search.rank - 1
        ]
        tiebreaker = f"{search.high} = {high}L AND {quote(search.name)}.low <= {low}L"
        return f"({search.high} < {high}L OR {tiebreaker})"

    return [
        build_predicate(position, search) for position, search in enumerate(searches)
    ]
