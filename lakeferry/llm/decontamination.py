"""Detect benchmark contamination in documents using approximate string matching.

A passage is a substring of a benchmark item, at any offset. By the q-gram lemma, a passage of m
characters that matches with k edits shares at least m + 1 - q(k + 1) q-grams with the text, all
within k diagonals of each other. The q-grams of whole items are therefore indexed, and hits are
counted in a sliding window along overlapping diagonal bands. Only passages that reach the
threshold in a band are aligned (Rasmussen, Stoye and Myers, 2006). There are no false negatives.

Items are broadcast in blocks of bounded size, so documents are searched without a shuffle.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import (
    fold,
    hash_ngrams,
    ranges,
    find_runs,
    slice_batches,
    chunk_by_weight,
)
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys
from lakeferry.llm.steps import materialize, materialize_with_metrics
from lakeferry.sources.frames import union_all

PASSAGES_PER_BLOCK = 10_000
_SEARCH_BATCH_BYTES = 2**19
_HIT_BATCH_SIZE = 2**20
_ALIGNMENT_BATCH_SIZE = 2**12
_ROW_BATCH_SIZE = 16
_OFFSETS_PER_PIECE = 2**10
_HASH_SLOTS = 2**22
_POSITION_MASK = 2**32 - 1
# Normalization removes control characters, so two are free to use as sentinels: a separator
# between texts and a wildcard that pads short passages.
_GAP, _ANYTHING = 0, 1


@dataclass(frozen=True)
class MatchRule:
    """Criteria for a contamination match.

    Matching is case-insensitive and treats each run of non-alphanumeric characters as one space.

    Attributes:
        passage_chars: the passage length. A passage starts at every character of an item, and a
            shorter item is treated as a single passage.
        error_rate: the edits allowed per passage character, capped so one q-gram stays intact.
        q: the q-gram length.
        min_chars: the minimum item length. Shorter items, such as "Yes", are not evidence of
            contamination and are skipped.
        passage_words: this many consecutive words also form a passage if they are shorter than
            ``passage_chars``.
    """

    passage_chars: int = 100
    error_rate: float = 0.1
    q: int = 8
    min_chars: int = 24
    passage_words: int = 13

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_chars <= self.passage_chars and self.error_rate >= 0
        ):
            raise ValueError(
                "Expected 1 <= q <= min_chars <= passage_chars and a rate from 0"
            )
        if self.passage_words < 1:
            raise ValueError("A passage needs at least one word")

    def edit_budget(self, length: int) -> int:
        """Return the maximum edit distance allowed for a passage of this length."""
        return min(math.floor(self.error_rate * length + 1e-9), length // self.q - 1)


def _pieces(rule: MatchRule, batches: Iterator) -> Iterator[pa.RecordBatch]:
    """Normalize items and split long ones into overlapping pieces, so each passage fits in one.

    Each piece has one extra character at either end for detecting word boundaries.
    """
    piece_length = _OFFSETS_PER_PIECE + rule.passage_chars + 1
    for batch in slice_batches(batches):
        characters, _, offsets = fold(batch["text"])
        rows, pieces = [], []
        for row in range(len(batch)):
            item = (
                characters[offsets[row] : offsets[row + 1]]
                .tobytes()
                .decode("utf-32-le")
                .strip()
            )
            last_start = max(len(item) - rule.passage_chars, 0)
            padded = f" {item} "
            if len(item) >= rule.min_chars:
                for start in range(0, last_start + 1, _OFFSETS_PER_PIECE):
                    rows.append(row)
                    pieces.append(padded[start : start + piece_length])
        item_ids = batch["item_id"].take(pa.array(rows, pa.int32()))
        yield pa.record_batch(
            {"item_id": item_ids, "piece": pa.array(pieces, pa.string())}
        )


class _Passages:
    """Passage spans within ``size`` characters. Both starts and stops must be ascending."""

    def __init__(
        self, starts: np.ndarray, stops: np.ndarray, size: int, rule: MatchRule
    ):
        self._starts = starts
        self._stops = stops
        self._q = rule.q
        self._reach = rule.passage_chars - rule.q
        lengths = range(rule.passage_chars + 1)
        thresholds = np.array(
            [n + 1 - rule.q * (rule.edit_budget(n) + 1) for n in lengths], np.int32
        )
        self._needed = thresholds[stops - starts]
        # For each q-gram position, the minimum hit threshold of the passages that contain it.
        self._least = np.full(size, thresholds.max())
        for threshold in np.unique(self._needed)[::-1]:
            start_counts = np.bincount(
                starts[self._needed == threshold], minlength=size
            )
            stop_counts = np.bincount(
                stops[self._needed == threshold] - rule.q + 1, minlength=size
            )
            self._least[(start_counts - stop_counts).cumsum() > 0] = threshold
        self._fewest = self._needed.min(initial=thresholds.max())

    def promising(self, hits: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the band, start and stop of candidate passages that meet the q-gram threshold.

        Args:
            hits: sorted integers, each packing the band and position of a shared q-gram.
        """
        lookahead = hits[self._fewest - 1 :]
        first_indices = np.flatnonzero(
            lookahead - hits[: len(lookahead)] <= self._reach
        )
        first_hits = hits[first_indices]
        last_hits = hits.take(
            first_indices + self._least[first_hits & _POSITION_MASK] - 1, mode="clip"
        )
        first_indices = first_indices[last_hits - first_hits <= self._reach]
        bands = hits[first_indices] >> 32
        positions = hits[first_indices] & _POSITION_MASK
        # A passage is checked at its first hit in a band, so it must start after the previous hit.
        prev_positions = np.where(
            first_indices > 0, hits[first_indices - 1] - (bands << 32), -1
        )
        lower_bounds = np.searchsorted(self._starts, prev_positions, "right")
        lower_bounds = np.maximum(
            lower_bounds, np.searchsorted(self._stops, positions + self._q)
        )
        counts = (
            np.searchsorted(self._starts, positions, "right") - lower_bounds
        ).clip(0)
        for start, stop in chunk_by_weight(counts, _HIT_BATCH_SIZE):
            passages = ranges(lower_bounds[start:stop], counts[start:stop])
            band = bands[start:stop].repeat(counts[start:stop])
            last_indices = (
                first_indices[start:stop].repeat(counts[start:stop])
                + self._needed[passages]
                - 1
            )
            hit_ends = hits.take(last_indices, mode="clip") - (band << 32) + self._q
            meets_threshold = (last_indices < len(hits)) & (
                hit_ends <= self._stops[passages]
            )
            passages = passages[meets_threshold]
            yield np.stack(
                [band[meets_threshold], self._starts[passages], self._stops[passages]]
            )


class PassageIndex:
    """A q-gram index over a block of benchmark item pieces and their passages."""

    def __init__(self, pieces: list[str], rule: MatchRule):
        self._q, self._width = rule.q, rule.passage_chars
        self._budgets = np.array(
            [rule.edit_budget(length) for length in range(self._width + 1)]
        )
        # A band spans two adjacent cells of diagonals, each wider than the largest edit budget.
        self._cell_bits = rule.edit_budget(self._width).bit_length()
        self._diagonals = 2 << self._cell_bits
        self.margin = self._width + self._diagonals

        self._characters = np.frombuffer("".join(pieces).encode("utf-32-le"), np.uint32)
        # Dictionary-encode characters for alignment; those not in any item map to the gap code.
        alphabet = np.union1d(self._characters, [_GAP, _ANYTHING])
        self._codes = np.zeros(alphabet[-1] + 2, np.min_scalar_type(len(alphabet)))
        self._codes[alphabet] = np.arange(len(alphabet))
        self._coded = self._codes[self._characters]
        lengths = np.array([len(piece) - 2 for piece in pieces], np.int64)
        piece_starts = (lengths + 2).cumsum() - lengths - 1
        self._kinds = [
            _Passages(*bounds, len(self._characters), rule)
            for bounds in (
                self._by_length(piece_starts, lengths),
                self._by_words(piece_starts, lengths, rule),
            )
        ]
        positions = ranges(piece_starts, lengths - rule.q + 1)
        slots = self._slots(self._characters)[positions]
        self._places = positions[slots.argsort()]
        self._counts = np.bincount(slots, minlength=_HASH_SLOTS).astype(np.int32)
        self._firsts = self._counts.cumsum(dtype=np.int32) - self._counts

    def _by_length(
        self, piece_starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        widths = np.minimum(lengths, self._width)
        starts = ranges(piece_starts, lengths - widths + 1)
        return starts, starts + widths.repeat(lengths - widths + 1)

    def _by_words(
        self, piece_starts: np.ndarray, lengths: np.ndarray, rule: MatchRule
    ) -> tuple[np.ndarray, ...]:
        spaces = np.flatnonzero(self._characters == ord(" "))
        starts = spaces[: -rule.passage_words] + 1
        stops = spaces[rule.passage_words :]
        in_one_piece = (
            stops
            <= (piece_starts + lengths)[
                np.searchsorted(piece_starts, starts, "right") - 1
            ]
        )
        is_valid = (
            in_one_piece
            & (stops - starts >= rule.min_chars)
            & (stops - starts < self._width)
        )
        return starts[is_valid], stops[is_valid]

    def _slots(self, characters: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a slot. Collisions only inflate hit counts, so no match is missed."""
        return hash_ngrams(characters, self._q).view(np.int64) & (_HASH_SLOTS - 1)

    def _promising(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the band, start and stop of candidate passages in batches for alignment."""
        slots = self._slots(text)
        counts = self._counts[slots]
        for start, stop in chunk_by_weight(counts, _HIT_BATCH_SIZE):
            text_positions = start + np.flatnonzero(counts[start : stop + self.margin])
            item_positions = self._places[
                ranges(self._firsts[slots[text_positions]], counts[text_positions])
            ]
            cells = (
                text_positions.repeat(counts[text_positions]) - item_positions
            ) >> self._cell_bits
            hits = (cells << 32) + item_positions
            hits = np.sort(np.concatenate([hits, hits - (1 << 32)]))
            hits = hits[find_runs(hits)[0]]
            for passages in self._kinds:
                for candidates in passages.promising(hits):
                    for offset in range(0, candidates.shape[1], _ALIGNMENT_BATCH_SIZE):
                        yield candidates[:, offset : offset + _ALIGNMENT_BATCH_SIZE]

    def _advance(
        self, edits: np.ndarray, regions: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Update per-diagonal edit distances with the next passage characters.

        Distances are exact up to the largest edit budget.
        """
        for row, expected in enumerate(passages):
            is_mismatch = (regions[row : row + self._diagonals] != expected) & (
                expected != _ANYTHING
            )
            next_edits = edits + is_mismatch.view(np.uint8)
            np.minimum(next_edits[:-1], edits[1:] + 1, out=next_edits[:-1])
            for step in (1 << bit for bit in range(self._cell_bits)):
                np.minimum(
                    next_edits[step:], next_edits[:-step] + step, out=next_edits[step:]
                )
            edits = next_edits
        return edits

    def _align(self, text: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Run banded alignment, pruning candidates once they exceed their edit budget."""
        edits = np.zeros(
            (self._diagonals, candidates.shape[1]), np.min_scalar_type(self.margin)
        )
        steps = np.arange(_ROW_BATCH_SIZE + self._diagonals)[:, None]
        bands, starts, stops = candidates
        for row in range(0, self._width, _ROW_BATCH_SIZE):
            positions = starts + row + steps[:_ROW_BATCH_SIZE]
            passages = self._coded.take(positions, mode="clip")
            passages[positions >= stops] = _ANYTHING
            regions = text.take(
                starts + row + (bands << self._cell_bits) + steps, mode="clip"
            )
            edits = self._advance(edits, regions, passages)
            within_budget = edits.min(0) <= self._budgets[stops - starts]
            bands = bands[within_budget]
            starts = starts[within_budget]
            stops = stops[within_budget]
            edits = edits.compress(within_budget, axis=1)
            if not within_budget.any():
                break
        ends = stops + (bands << self._cell_bits) + edits.argmin(0)
        return np.stack([starts, stops - starts, ends, edits.min(0)])

    def search(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield matches in normalized text, which must be padded by ``margin`` at both ends.

        Each match holds the passage's position in the concatenated pieces, its length, its end
        position in the text, and the edit distance.
        """
        encoded = self._codes.take(text, mode="clip")
        for candidates in self._promising(text):
            if (matches := self._align(encoded, candidates)).size:
                yield matches


def _search_passages(
    rule: MatchRule, block: Broadcast, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    index = PassageIndex(block.value["piece"].to_pylist(), rule)
    item_ids = block.value["item_id"].combine_chunks()
    piece_ends = pc.utf8_length(block.value["piece"]).to_numpy().cumsum()
    for batch in slice_batches(batches, limit=_SEARCH_BATCH_BYTES):
        characters, source_positions, offsets = fold(batch["text"])
        padded = np.insert(characters, offsets.repeat(index.margin), _GAP)
        padding = index.margin * (1 + np.arange(len(offsets)))
        for positions, lengths, ends, edits in index.search(padded):
            rows = np.searchsorted(offsets + padding, ends) - 1
            pieces = np.searchsorted(piece_ends, positions)
            span = np.stack([ends - lengths, ends - 1]) - padding[rows]
            span = span.clip(offsets[rows], offsets[rows + 1] - 1)
            first, last = source_positions[span] - source_positions[offsets[rows]]
            # A long quotation matches at consecutive offsets; merge them into one row in the task.
            run_starts, _ = find_runs(rows << 32 | pieces)
            yield (
                batch.drop_columns("text")
                .take(rows[run_starts])
                .append_column("item_id", item_ids.take(pieces[run_starts]))
                .append_column(
                    "start",
                    pa.array(np.minimum.reduceat(first, run_starts), pa.int32()),
                )
                .append_column(
                    "stop",
                    pa.array(np.maximum.reduceat(last, run_starts) + 1, pa.int32()),
                )
                .append_column(
                    "edits",
                    pa.array(np.minimum.reduceat(edits, run_starts), pa.int32()),
                )
            )


def _find_leaks(
    keyed_df: DataFrame, benchmark: DataFrame, rule: MatchRule, block_size: int
) -> DataFrame:
    """Return one row per matching pair of keyed document and benchmark item."""
    items = benchmark.select(
        *alias_exprs(
            item_id="bigint(item_id)",
            text="make_valid_utf8(coalesce(string(text), ''))",
        )
    )
    pieces = items.mapInArrow(partial(_pieces, rule), "item_id bigint, piece string")
    pieces, metrics = materialize_with_metrics(
        pieces.distinct(), "pieces", size="sum(length(piece))"
    )
    num_blocks = max(
        math.ceil((metrics["size"] or 0) / (block_size * rule.passage_chars)), 1
    )

    schema = "id bigint, version bigint, item_id bigint, start int, stop int, edits int"
    matches = []
    for block_id in range(num_blocks):
        block = pieces.filter(
            f"pmod(xxhash64(item_id, piece), {num_blocks}) = {block_id}"
        ).toArrow()
        search = partial(
            _search_passages, rule, keyed_df.sparkSession.sparkContext.broadcast(block)
        )
        matches.append(keyed_df.select(*KEY_COLUMNS, "text").mapInArrow(search, schema))
    aggregates = alias_exprs(start="min(start)", stop="max(stop)", edits="min(edits)")
    return materialize(
        union_all(matches).groupBy(*KEY_COLUMNS, "item_id").agg(*aggregates), "leaks"
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    passages_per_block: int = PASSAGES_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id`` and the matching benchmark items (``leaks``) for each document row.

    ``benchmark`` needs ``item_id`` and ``text`` columns. Each leak holds the ``item_id``, the
    minimum ``edits`` of any matching passage, and the ``start``-``stop`` code point range covering
    the item's matches, accurate to within their edit distance.

    Null and empty texts never match on either side. Duplicate items count once, while duplicate
    documents are all returned. Each scan of the documents searches for about
    ``passages_per_block * rule.passage_chars`` characters of benchmark text.
    """
    keyed_df = add_document_keys(documents)
    leaks_df = _find_leaks(keyed_df, benchmark, rule, passages_per_block).groupBy(
        *KEY_COLUMNS
    )
    leaks_df = leaks_df.agg(
        *alias_exprs(
            leaks="sort_array(collect_list(struct(item_id, start, stop, edits)))"
        )
    )
    return keyed_df.join(leaks_df, KEY_COLUMNS, "left").select(
        "doc_id", *alias_exprs(leaks="coalesce(leaks, array())")
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Drop documents that match the benchmark, preserving all original columns."""
    keyed_df = add_document_keys(documents)
    leaks_df = _find_leaks(keyed_df, benchmark, rule, PASSAGES_PER_BLOCK)
    return keyed_df.join(leaks_df, KEY_COLUMNS, "left_anti").select("row.*")
