"""Filter wide rows by a list of IDs, avoiding a shuffle where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from lakeferry.functions.sql import alias_exprs, quote
from lakeferry.operators.skew import spread_join
from lakeferry.sources.scratch import materialize_measured

# About 100 MB as a hash table, which is worth broadcasting to avoid shuffling whole files.
MAX_BROADCAST_IDS = 2_000_000
# IDs per 64-bit word, chosen to keep the Bloom filter's false positive rate low.
IDS_PER_BLOOM_WORD = 8


def filter_by_ids(rows: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """Semi or anti join against a single column of integer IDs, which are counted first.

    Up to ``MAX_BROADCAST_IDS`` the IDs are broadcast; beyond that the rows are shuffled. A semi
    join also pushes the ID range down to the scan.
    """
    (join_key,) = ids.columns
    min_max_exprs = {
        agg_func: f"{agg_func}({quote(join_key)})" for agg_func in ("min", "max")
    }
    ids, metrics = materialize_measured(ids, "ids", size="count(*)", **min_max_exprs)
    if not metrics["size"]:
        return rows.limit(0) if how == "left_semi" else rows
    if how == "left_semi":
        rows = rows.filter(col(join_key).between(metrics["min"], metrics["max"]))
    if metrics["size"] > MAX_BROADCAST_IDS:
        return spread_join(rows, ids, [join_key], how)
    return rows.join(broadcast(ids), join_key, how).select(*rows.columns)


def bloom_anti_join(rows: DataFrame, ids: DataFrame, id_count: int) -> DataFrame:
    """Run an exact anti join against one column of about ``id_count`` IDs, too many to broadcast.

    A Bloom filter of bounded size is broadcast instead. Definite non-matches skip the shuffle;
    only possible matches, read in a second scan, are shuffled and joined to the IDs.
    """
    (join_key,) = ids.columns
    word_count = min(id_count // IDS_PER_BLOOM_WORD + 1, MAX_BROADCAST_IDS)
    word_index = f"pmod(xxhash64({quote(join_key)}), {word_count})"
    bitmask = " | ".join(
        f"shiftleft(1L, pmod(hash({quote(join_key)}, {seed}), 64))" for seed in range(3)
    )
    bloom_df = broadcast(
        ids.groupBy(*alias_exprs(_word=word_index)).agg(
            *alias_exprs(_bits=f"bit_or({bitmask})")
        )
    )
    might_contain = expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    unmatched_df, candidates_df = (
        rows.join(bloom_df, might_contain, how) for how in ("left_anti", "left_semi")
    )
    false_positives_df = spread_join(
        candidates_df,
        ids,
        [join_key],
        "left_anti",
        keys_like=rows,
        lookup_is_large=True,
    )
    return unmatched_df.unionByName(false_positives_df)
