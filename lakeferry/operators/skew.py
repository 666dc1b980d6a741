"""Hot key detection and salted joins for skewed data."""

import math
from collections import defaultdict
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.sql import join_quoted_names, quote
from lakeferry.functions.values import is_in

# A hash bucket is hot when it exceeds a quarter of the average partition's row count.
SPLITS_PER_PARTITION = 4
# Keys are counted by hash bucket, so hot key detection uses the same memory on any input.
# With this many buckets per split, salting grows the lookup by at most an eighth.
BUCKETS_PER_SPLIT = 16
# The counts only determine the salt factors, so sampling a large input is enough.
SAMPLED_BYTES = 256 * 2**20
MIN_SAMPLE_FRACTION = 1e-4
# The broadcast threshold is conservative because it applies to estimates from compressed files.
# A measured in-memory size may be this many times the threshold: 120 MB by default.
MEASURED_BROADCAST_FACTOR = 12


def _estimate_size_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold. Triggers no job."""
    return _estimate_size_bytes(rows) <= _get_broadcast_threshold(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Run a job to check whether the rows fit a broadcast hash table. Assumes no nested columns."""
    max_bytes = MEASURED_BROADCAST_FACTOR * _get_broadcast_threshold(rows)
    if max_bytes <= 0:
        return False
    varlen_columns = [
        quote(name) for name, dtype in rows.dtypes if dtype in ("string", "binary")
    ]
    # One 8-byte word per column, plus four for the null bitmap, padding and hash table entry.
    size_exprs = [
        str(8 * (len(rows.columns) + 4)),
        *(f"coalesce(octet_length({c}), 0)" for c in varlen_columns),
    ]
    return (
        rows.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
        <= max_bytes
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def hash_bucket_sql(keys: Sequence[str], slots: int) -> str:
    """Return SQL that hashes the key columns into one of ``slots`` buckets."""
    return f"pmod(xxhash64({join_quoted_names(keys)}), {slots})"


def _salt_count_sql(
    slot: str, bucket_counts: dict[int, int], pieces: int
) -> str | None:
    """Return SQL for a bucket's salt count, or None if no bucket is hot.

    Salt counts are rounded up to a power of two, so any number of hot buckets needs only a few
    set lookups.
    """
    total = sum(bucket_counts.values())
    tiers = defaultdict(list)
    for bucket, count in bucket_counts.items():
        if count * pieces > total:
            tiers[2 ** math.ceil(math.log2(pieces * count / total))].append(bucket)
    cases = " ".join(
        f"WHEN {is_in(slot, tiers[n])} THEN {n}" for n in sorted(tiers, reverse=True)
    )
    return f"CASE {cases} ELSE 1 END" if tiers else None


class HotKeys:
    """Hot key statistics for a DataFrame, computed lazily in one pass and reused across joins."""

    def __init__(self, rows: DataFrame, *key_lists: Sequence[str]):
        self._rows = rows
        self._key_lists = [tuple(keys) for keys in key_lists]

    def pieces(self, keys: Sequence[str]) -> str | None:
        """Return SQL for each key's salt count, or None if no key is hot."""
        return self._found[0][self._key_lists.index(tuple(keys))]

    def row_count(self) -> float:
        """Return the estimated row count."""
        return self._found[1]

    @cached_property
    def _found(self) -> tuple[list[str | None], float]:
        num_splits = SPLITS_PER_PARTITION * get_shuffle_partitions(self._rows)
        bucket_exprs = [
            hash_bucket_sql(keys, BUCKETS_PER_SPLIT * num_splits)
            for keys in self._key_lists
        ]
        keys_df = self._rows.select(
            *sorted({key for keys in self._key_lists for key in keys})
        )
        fraction = min(
            max(
                SAMPLED_BYTES / (_estimate_size_bytes(keys_df) + 1), MIN_SAMPLE_FRACTION
            ),
            1.0,
        )
        sample_df = keys_df.sample(fraction, seed=0).selectExpr(
            f"posexplode(array({', '.join(bucket_exprs)}))"
        )
        counts = sample_df.groupBy("pos", "col").count().toArrow()
        histograms = [{} for _ in bucket_exprs]
        for position, bucket, count in zip(
            *(column.to_pylist() for column in counts.columns)
        ):
            histograms[position][bucket] = count
        salt_counts = [
            _salt_count_sql(expr, hist, num_splits)
            for expr, hist in zip(bucket_exprs, histograms)
        ]
        return salt_counts, sum(histograms[0].values()) / fraction


def _salt_join_sides(
    skewed_df: DataFrame,
    copied: DataFrame,
    pieces: str,
    salt_column: str,
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Salt the hot keys of ``skewed_df`` and replicate the matching ``copied`` rows for each salt.

    The salt is derived from the input partition id, which also separates exact duplicates, and the
    ``salt_by`` columns. Unlike a random salt, it is deterministic across task retries.
    """
    salt_source = "spark_partition_id()" + (
        f" + bigint(hash({join_quoted_names(salt_by)}))" if salt_by else ""
    )
    return (
        skewed_df.selectExpr(
            "*", f"int(pmod({salt_source}, {pieces})) AS {salt_column}"
        ),
        copied.selectExpr("*", f"explode(sequence(0, {pieces} - 1)) AS {salt_column}"),
    )


def spread_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    condition: str | None = None,
    keys_like: DataFrame | HotKeys | None = None,
    salt_by: Sequence[str] | None = None,
    lookup_repeats: bool = False,
    rows_per_task: int | None = None,
    lookup_is_large: bool = False,
) -> DataFrame:
    """Equi-join ``rows``, whose keys may be heavily skewed, to ``lookup``.

    A lookup within the broadcast threshold is joined as is, and Spark broadcasts it. For a
    larger one, a pass over the join keys detects the hot keys and only those are salted.

    Args:
        keys: join keys, with the same names and types on both sides. Null keys never match.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        condition: an additional SQL join predicate.
        keys_like: a DataFrame with the same key distribution as ``rows`` that is cheaper to scan,
            or its ``HotKeys``.
        salt_by: columns that distinguish the rows of a hot key, even if an earlier shuffle put
            them in one partition. Defaults to the first non-key ``bigint`` column.
        lookup_repeats: whether the lookup may also have hot keys. Supported for inner joins, and
            for left joins without a condition, whose unmatched rows come from a separate anti join.
        rows_per_task: target number of ``rows`` per task. Raises the partition count above the
            session's shuffle partitions when needed.
        lookup_is_large: never broadcast the lookup, regardless of Spark's size estimate.
    """
    two_sided_join_types = ("inner",) if condition else ("inner", "left")
    if how not in (
        two_sided_join_types
        if lookup_repeats
        else ("inner", "left", "left_semi", "left_anti")
    ):
        raise ValueError(f"A {how} join would return the copies that salting makes")
    salt_columns = []
    unmatched_df = None
    num_partitions = 0
    if lookup_is_large or not is_small(lookup):
        if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
            raise TypeError(
                f"The join keys {keys} have different types on the two sides"
            )
        if not isinstance(keys_like, HotKeys):
            keys_like = HotKeys(rows if keys_like is None else keys_like, keys)
        if salt_by is None:
            salt_by = [
                name
                for name, dtype in rows.dtypes
                if dtype == "bigint" and name not in keys
            ][:1]
        lookup_salt_count = lookup_repeats and HotKeys(lookup, keys).pieces(keys)
        if lookup_salt_count and how == "left":
            lookup_keys_df = lookup.select(*keys).distinct()
            how = "inner"
            unmatched_df = spread_join(
                rows,
                lookup_keys_df,
                keys,
                "left_anti",
                keys_like=keys_like,
                salt_by=salt_by,
            )
        if row_salt_count := keys_like.pieces(keys):
            salt_columns.append("_row_salt")
            rows, lookup = _salt_join_sides(
                rows, lookup, row_salt_count, salt_columns[-1], salt_by
            )
        if lookup_salt_count:
            salt_columns.append("_partner_salt")
            lookup, rows = _salt_join_sides(
                lookup, rows, lookup_salt_count, salt_columns[-1]
            )
        if rows_per_task:
            num_partitions = math.ceil(keys_like.row_count() / rows_per_task)
    if num_partitions and num_partitions > get_shuffle_partitions(rows):
        shuffle_keys = [quote(key) for key in (*keys, *salt_columns)]
        rows, lookup = rows.repartition(
            num_partitions, *shuffle_keys
        ), lookup.repartition(num_partitions, *shuffle_keys)
    if lookup_is_large:
        lookup = lookup.hint("merge")
    lookup_aliases = {key: f"_lookup_{key}" for key in (*keys, *salt_columns)}
    predicates = [
        f"{quote(key)} = {quote(alias)}" for key, alias in lookup_aliases.items()
    ]
    if condition:
        predicates.append(f"({condition})")
    joined_df = rows.join(
        lookup.withColumnsRenamed(lookup_aliases), F.expr(" AND ".join(predicates)), how
    )
    joined_df = joined_df.drop(*salt_columns, *lookup_aliases.values())
    return (
        joined_df
        if unmatched_df is None
        else joined_df.unionByName(unmatched_df, allowMissingColumns=True)
    )
