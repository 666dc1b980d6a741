"""Edit distance similarity join within each block, without comparing all pairs.

If a string is split into ``max_edits + 1`` segments, at least one appears unchanged in any
match, at nearly the same position (Li et al., "Pass-Join", VLDB 2012). Strings are therefore
compared only within buckets that share a segment. A frequent segment, such as a common suffix,
would still produce an oversized bucket. In that case the segment is removed and the remainders
are split again until no bucket is oversized. The result stays exact: no match is ever dropped.

An *entry* holds a string's ``id``, a bucket and the string's remainder in that bucket, ``rest``.
Its ``longer_by`` is how much longer it is than the strings it probes for, or null if it is the
shorter side of the pair.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from lakeferry.functions.sql import alias_exprs, explode_rows
from lakeferry.operators.skew import HotKeys, spread_join
from lakeferry.sources.frames import union_all
from lakeferry.sources.scratch import materialize, materialize_measured, scratch_scope

# A bucket is oversized if it would produce more than this many candidate pairs per entry.
PAIRS_PER_ENTRY = 32


def _segments_sql(max_edits: int) -> str:
    """Return SQL enumerating the segments for the shorter side and each ``longer_by`` value.

    A segment may be shifted in the longer string. At least one unchanged segment has no more
    edits than segments before it, and likewise after it, which bounds the shifts to try.
    """
    segments = []
    for index in range(max_edits + 1):
        segments.append(
            {"as_longer_by": "int(NULL)", "piece": str(index), "shift": "0"}
        )
        for length_diff in range(max_edits + 1):
            segments += [
                {
                    "as_longer_by": str(length_diff),
                    "piece": str(index),
                    "shift": str(shift),
                }
                for shift in range(-index, index + 1)
                if abs(length_diff - shift) <= max_edits - index
            ]
    return explode_rows(segments)


def _split_buckets(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Explode each entry into one sub-bucket per segment, removing that segment from ``rest``."""
    base_length = "(length(rest) - coalesce(longer_by, 0))"
    segment = "substr(rest, cut_from + 1, cut_to - cut_from)"
    start = f"int({base_length} * piece DIV {max_edits + 1}) + shift"
    end = f"int({base_length} * (piece + 1) DIV {max_edits + 1}) + shift"
    return (
        entries_df.selectExpr("*", _segments_sql(max_edits))
        .filter("as_longer_by <=> longer_by")
        .select("*", *alias_exprs(size=base_length, cut_from=start, cut_to=end))
        .filter("size >= 0 AND cut_from >= 0 AND cut_to <= length(rest)")
        .select(
            "id",
            "longer_by",
            *alias_exprs(
                bucket=f"xxhash64(bucket, size, piece, {segment})",
                rest="concat(left(rest, cut_from), substr(rest, cut_to + 1))",
            ),
        )
    )


def _find_oversized_buckets(entries_df: DataFrame, max_edits: int) -> DataFrame:
    """Return the oversized buckets that would benefit from another split.

    Once at most ``max_edits`` characters remain, the shorter strings all match each other,
    so their pairs belong in the result and splitting cannot prune them.
    """
    shorter_count = "count_if(longer_by IS NULL)"
    longer_count = "count(longer_by)"
    is_oversized = (
        f"double({shorter_count}) * {longer_count} > {PAIRS_PER_ENTRY} * count(*)"
    )
    splittable_df = entries_df.filter(
        f"length(rest) - coalesce(longer_by, 0) > {max_edits}"
    )
    return (
        splittable_df.groupBy("bucket")
        .agg(*alias_exprs(crowded=is_oversized))
        .filter("crowded")
        .drop("crowded")
    )


def _common_prefix_length_sql(first: str, last: str, max_length: str) -> str:
    """Return SQL that finds the common prefix length of two strings by binary search."""
    bits = f"sequence(int(log2({max_length} + 1)), 0)"
    next_length = "n + shiftleft(1, bit)"
    prefix_matches = f"{next_length} <= {max_length} AND startswith({last}, left({first}, {next_length}))"
    return f"aggregate({bits}, 0, (n, bit) -> if({prefix_matches}, {next_length}, n))"


def _strip_common_affixes(entries_df: DataFrame) -> DataFrame:
    """Strip each bucket's common prefix and suffix, which preserves edit distances.

    Splitting would remove a long affix only one segment at a time, copying the bucket each time.
    """
    min_max_exprs = alias_exprs(
        shortest="min(length(rest) - coalesce(longer_by, 0))",
        lowest="min(rest)",
        highest="max(rest)",
        lowest_back="min(reverse(rest))",
        highest_back="max(reverse(rest))",
    )
    affix_lengths_df = (
        entries_df.groupBy("bucket")
        .agg(*min_max_exprs)
        .select(
            "*",
            *alias_exprs(
                head=_common_prefix_length_sql("lowest", "highest", "shortest")
            ),
        )
        .select(
            "*",
            *alias_exprs(
                tail=_common_prefix_length_sql(
                    "lowest_back", "highest_back", "shortest - head"
                )
            ),
        )
        .select("bucket", "head", "tail")
    )
    stripped_text = expr("substr(rest, head + 1, length(rest) - head - tail)")
    return (
        spread_join(entries_df, affix_lengths_df, ["bucket"])
        .withColumn("rest", stripped_text)
        .drop("head", "tail")
    )


def _filter_by_edit_distance(
    pairs_df: DataFrame, column: str, other: str, max_edits: int
) -> DataFrame:
    """Keep pairs whose two columns are within ``max_edits``, adding the distance as ``edits``.

    Spark's ``levenshtein`` is quadratic even with a threshold, so common affixes are stripped.
    Generator expressions stop the optimizer from inlining and recomputing each step in the next.
    """
    stripped_exprs = (
        f"substr({text_col}, head + 1, length({text_col}) - head - tail)"
        for text_col in (column, other)
    )
    step_exprs = {
        "shortest": f"least(length({column}), length({other}))",
        "back": f"reverse({column})",
        "other_back": f"reverse({other})",
        "head": _common_prefix_length_sql(column, other, "shortest"),
        "tail": _common_prefix_length_sql("back", "other_back", "shortest - head"),
        "edits": f"levenshtein({', '.join(stripped_exprs)}, {max_edits})",
    }
    distances_df = pairs_df
    for name, sql in step_exprs.items():
        distances_df = distances_df.withColumn(name, expr(f"explode(array({sql}))"))
    return distances_df.filter("edits >= 0").select(*pairs_df.columns, "edits")


def _generate_candidate_pairs(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return the distinct ``id``, ``other_id`` pairs whose remainders match in any bucket."""
    length_diffs = f"explode(array_append(sequence(0, {max_edits}), int(NULL)))"
    entries_df = texts.select(
        "id",
        *alias_exprs(longer_by=length_diffs, bucket="xxhash64(block)", rest="text"),
    )
    small_bucket_dfs = []
    while True:
        entries_df = _split_buckets(entries_df, max_edits)
        oversized_df = _find_oversized_buckets(entries_df, max_edits)
        oversized_df, metrics = materialize_measured(
            oversized_df, "crowded", buckets="count(*)"
        )
        if not metrics["buckets"]:
            break
        small_bucket_dfs.append(
            spread_join(entries_df, oversized_df, ["bucket"], "left_anti")
        )
        entries_df = materialize(
            spread_join(entries_df, oversized_df, ["bucket"], "left_semi"), "entries"
        )
        entries_df = materialize(_strip_common_affixes(entries_df), "entries")

    entries_df = union_all([*small_bucket_dfs, entries_df])
    shorter_df = entries_df.filter("longer_by IS NULL").drop("longer_by")
    longer_df = entries_df.filter("longer_by IS NOT NULL")
    longer_df = longer_df.withColumnsRenamed({"id": "other_id", "rest": "other_rest"})
    # Avoid a broadcast: entries far outnumber the input rows that Spark bases size estimates on.
    pairs_df = spread_join(
        longer_df, shorter_df.hint("merge"), ["bucket"], salt_by=["other_id"]
    )
    pairs_df = pairs_df.filter("longer_by > 0 OR id < other_id")
    # Every match shares a bucket where its remainders also match, and those are cheaper to compare.
    return (
        _filter_by_edit_distance(pairs_df, "rest", "other_rest", max_edits)
        .select("id", "other_id")
        .distinct()
    )


def find_similar_texts(texts: DataFrame, max_edits: int) -> DataFrame:
    """Return each block's ``text``, ``other_text`` pairs within ``max_edits``, with their ``edits``.

    Input rows must be distinct on ``block`` and ``text``. An edit inserts, deletes or replaces
    one code point.
    """
    with scratch_scope(texts.sparkSession) as persist_result:
        id_exprs = alias_exprs(id="unhex(md5(to_json(struct(block, text))))")
        texts = materialize(texts.select("block", "text", *id_exprs), "texts")
        other_texts_df = texts.toDF("other_block", "other_text", "other_id")
        pairs_df = materialize(
            _generate_candidate_pairs(texts, max_edits), "candidates"
        )
        hot_keys = HotKeys(pairs_df, ["id"], ["other_id"])
        pairs_df = spread_join(
            pairs_df, texts, ["id"], keys_like=hot_keys, salt_by=["other_id"]
        )
        pairs_df = spread_join(
            pairs_df, other_texts_df, ["other_id"], keys_like=hot_keys, salt_by=["id"]
        )
        matches_df = _filter_by_edit_distance(
            pairs_df.filter("block = other_block"), "text", "other_text", max_edits
        )
        return persist_result(
            matches_df.filter("edits > 0").select(
                "block", "text", "other_text", "edits"
            )
        )
