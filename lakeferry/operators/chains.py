"""Resolve parent links to their roots by pointer jumping, in O(log depth) iterations."""

from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.operators.skew import spread_join
from lakeferry.sources.frames import union_all
from lakeferry.sources.scratch import materialize, materialize_measured, scratch_scope


def _jump_pointers(paths_df: DataFrame, all_paths_df: DataFrame) -> DataFrame:
    """Extend each path by the path from its last node, or mark it as ended if there is none."""
    next_paths_df = all_paths_df.select(
        *alias_exprs(
            reached="node", next_reached="reached", next_hops="hops", next_ended="ended"
        )
    )
    return spread_join(paths_df, next_paths_df, ["reached"], "left").select(
        "node",
        "parent",
        *alias_exprs(
            reached="coalesce(next_reached, reached)",
            hops="hops + coalesce(next_hops, 0)",
            ended="coalesce(next_ended, true)",
        ),
    )


def _traverse_to_roots(edges_df: DataFrame) -> DataFrame:
    """Find each node's root by doubling the length of unresolved paths on every iteration.

    Depths are contiguous, so if an iteration resolves no path, the rest all lead into cycles.
    """
    first_hop_exprs = alias_exprs(reached="parent", hops="1L", ended="false")
    paths_df = materialize(edges_df.select("node", "parent", *first_hop_exprs), "walks")
    resolved_dfs = []
    while True:
        paths_df = _jump_pointers(paths_df, union_all([*resolved_dfs, paths_df]))
        paths_df, counts = materialize_measured(
            paths_df, "walks", ended="count_if(ended)", all="count(*)"
        )
        if counts["ended"] in (0, counts["all"]):
            break
        resolved_dfs.append(paths_df.filter("ended"))
        paths_df = paths_df.filter("NOT ended")
    root_exprs = alias_exprs(
        root="if(ended, reached, NULL)", hops="if(ended, hops, NULL)"
    )
    return union_all([*resolved_dfs, paths_df]).select("node", "parent", *root_exprs)


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return each node's ``root`` and the ``hops`` to it, both null if its path enters a cycle.

    Expects one ``parent`` per ``node``.
    """
    with scratch_scope(edges_df.sparkSession) as persist_result:
        return persist_result(_traverse_to_roots(edges_df))
