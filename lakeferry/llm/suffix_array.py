"""Suffix array construction by Lyndon grouping (Baier, "Linear-time suffix sorting", 2016).

The first phase sorts suffixes by their longest Lyndon prefix. It visits the groups in descending
order, appending each group's prefix to that of its members' previous smaller suffixes. The second
phase scans the array in ascending order and fills every group from the front. Neither recurses.

Both phases are sequential within a text, so they are vectorized across texts: each array
operation advances all texts by one step.
"""

import numpy as np

from lakeferry.llm.batches import ranges, find_runs


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of keys below 2^31, several times faster than NumPy's."""
    return np.sort(keys << 32 | np.arange(len(keys))) & 0xFFFFFFFF


class _SuffixGroups:
    """An ordered partition of suffixes. A group's id is its first slot in the suffix array.

    Members are stored in an append-only pool; stale entries for moved suffixes are skipped on read.
    """

    def __init__(self, keys: np.ndarray):
        order = _stable_argsort(keys)
        self.of, self._size, self._listed, self._first, self._ending_at = np.zeros(
            (5, len(keys)), np.int64
        )
        self._pool = np.empty(2 * len(keys), np.int64)
        self._used = 0
        starts, sizes = find_runs(keys[order])
        self._create(starts, order, starts, sizes)

    def _create(self, group_ids, members, starts, sizes) -> None:
        self.of[members] = group_ids.repeat(sizes)
        self._size[group_ids] = self._listed[group_ids] = sizes
        self._first[group_ids] = self._used + starts
        self._ending_at[group_ids + sizes - 1] = group_ids
        self._pool[self._used : self._used + len(members)] = members
        self._used += len(members)

    def below(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end just before ``slots``, and their members in text order."""
        group_ids = self._ending_at[slots - 1]
        entry_counts = self._listed[group_ids]
        members = self._pool[ranges(self._first[group_ids], entry_counts)]
        return group_ids, members[self.of[members] == group_ids.repeat(entry_counts)]

    def promote(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Move suffixes to new groups directly after their old ones, in ascending rank order."""
        keys = self.of[suffixes] << 32 | ranks
        order = keys.argsort(kind="stable")
        suffixes, keys = suffixes[order], keys[order]
        starts, n_moved = find_runs(keys >> 32)
        old_ids = keys[starts] >> 32
        self._size[old_ids] = n_remaining = self._size[old_ids] - n_moved
        self._ending_at[old_ids + np.maximum(n_remaining - 1, 0)] = old_ids
        starts, sizes = find_runs(keys)
        self._create(
            ranges(old_ids + n_remaining, n_moved)[starts], suffixes, starts, sizes
        )


def _build_lyndon_groups(
    symbols: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each suffix's group id and its next smaller suffix, where its Lyndon prefix ends."""
    groups = _SuffixGroups((np.arange(len(sizes)) << 9).repeat(sizes) | symbols)
    prev_smaller = np.arange(len(symbols)) - 1
    next_smaller = np.arange(len(symbols)) + 1
    cursors = sizes.cumsum()
    lower_bounds = cursors - sizes + 1
    while (is_active := cursors > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        cursors, members = groups.below(cursors[is_active])
        # Consecutive members share the same previous smaller suffix.
        pointers = prev_smaller[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = pointers[1:] != members[:-1]
        starts, run_lengths = find_runs(is_run_start.cumsum())
        parents = pointers[starts]
        ends = next_smaller[members[starts + run_lengths - 1]]
        next_smaller[parents], prev_smaller[ends] = ends, parents
        groups.promote(parents, run_lengths)
    return groups.of, next_smaller


def _fill_groups(
    group_ids: np.ndarray, next_smaller: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Induce each group's order from the already placed suffixes that follow its Lyndon prefix."""
    ends = sizes.cumsum()
    next_smaller[ends - 1] = len(group_ids)
    dependents = _stable_argsort(next_smaller)
    counts = np.bincount(next_smaller)
    offsets = counts.cumsum() - counts

    order = np.empty(len(group_ids), np.int64)
    next_free_slot = np.arange(len(group_ids))
    slots = ends - sizes
    order[slots] = ends - 1
    while len(slots):
        placed = order[slots]
        induced = dependents[ranges(offsets[placed], counts[placed])]
        target_groups = group_ids[induced]
        order[next_free_slot[target_groups]] = induced
        next_free_slot[target_groups] += 1
        is_active = slots + 1 < ends
        slots = slots[is_active] + 1
        ends = ends[is_active]
    return order


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text in a concatenated byte buffer."""
    sizes = lengths + 1
    symbols = np.insert(data.astype(np.int64) + 1, lengths.cumsum(), 0)
    order = _fill_groups(*_build_lyndon_groups(symbols, sizes), sizes)
    positions_without_sentinels = order - np.arange(len(sizes)).repeat(sizes)
    return np.delete(positions_without_sentinels, sizes.cumsum() - sizes)
