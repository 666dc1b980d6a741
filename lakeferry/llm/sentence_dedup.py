"""Deduplicate spans of consecutive sentences across the corpus.

Every span is hashed after normalizing case and whitespace. The hashes are joined with their first
occurrence in the corpus, and every sentence covered by a later occurrence is removed. The texts
themselves are shuffled only once, to apply the removals.

When sentences are very long, a duplicate passage may contain no complete sentence span, so word
spans are used as a fallback. They are selected by winnowing (Schleimer, Wilkerson and Aiken,
2003), so all copies of a passage select the same spans regardless of the surrounding text.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import (
    fold,
    positions_to_rows,
    find_runs,
    slice_batches,
    slide,
)
from lakeferry.llm.documents import KEY_COLUMNS, add_document_keys, remove_ranges
from lakeferry.llm.steps import materialize, working_space
from lakeferry.operators.skew import spread_join

# A sentence ends at terminal punctuation plus whitespace, a full-width terminator, or a newline.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?…。！？\n](?:(?<!\n)["'”’)\]]*+\s+|(?<=[。！？\n])\s*)"""
)
_SPACE = ord(" ")
_HASH_BATCH_BYTES = 2**18


def sentence_bounds(text: str) -> list[int]:
    """Return sentence start offsets and the final end offset, including trailing whitespace."""
    start = len(text) - len(text.lstrip())
    return sorted(
        {
            start,
            *(match.end() for match in _SENTENCE_END_PATTERN.finditer(text, start)),
            len(text),
        }
    )


@dataclass(frozen=True)
class SpanRule:
    """Thresholds for sentence spans that are long enough not to repeat by chance.

    A span needs ``sentences`` sentences and ``min_chars`` characters, which excludes
    "Yes. No. Why?". With ``ample_chars`` characters it may have fewer sentences, which covers
    sparsely punctuated prose. A passage of ``passage_words`` words that contains no such span is
    represented by ``span_words`` of its words. ``passage_words=None`` disables this fallback, so
    only whole sentences are removed.
    """

    sentences: int = 3
    min_chars: int = 60
    ample_chars: int = 120
    passage_words: int | None = 50
    span_words: int = 40

    def __post_init__(self):
        if min(self.sentences, self.min_chars, self.ample_chars) < 1:
            raise ValueError("A span needs at least one sentence and one character")
        if (
            self.passage_words is not None
            and not 1 <= self.span_words <= self.passage_words
        ):
            raise ValueError("Expected 1 <= span_words <= passage_words")

    def spans(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shortest qualifying spans that start or end at each sentence.

        Together they cover all longer spans. ``offsets`` holds the cumulative character count
        before each sentence, followed by the total.
        """
        indices = np.arange(len(offsets))
        thresholds = self.min_chars, self.ample_chars
        min_bounds, ample_bounds = (
            offsets.searchsorted(offsets + chars) for chars in thresholds
        )
        stops = np.maximum(
            np.minimum(indices + self.sentences, ample_bounds), min_bounds
        )
        min_bounds, ample_bounds = (
            offsets.searchsorted(offsets - chars, "right") - 1 for chars in thresholds
        )
        starts = np.minimum(
            np.maximum(indices - self.sentences, ample_bounds), min_bounds
        )
        forward = (indices << 32 | stops)[stops < len(indices)]
        backward = (starts << 32 | indices)[starts >= 0]
        packed_spans = np.sort(np.append(forward, backward))
        return np.divmod(packed_spans[find_runs(packed_spans)[0]], 2**32)


class _NormalizedTexts:
    """Concatenated, lowercased texts with collapsed whitespace. Spans include a trailing space."""

    def __init__(self, texts: pa.Array):
        self._texts = texts.to_pylist()
        self._offsets = np.cumsum([0, *map(len, self._texts)])
        self._characters, origins, self._bounds = fold(texts, lambda c: not c.isspace())
        self._origins = np.append(origins, self._offsets[-1])
        self._after_space = np.append(False, self._characters == _SPACE)

    def sentence_spans(self, rule: SpanRule) -> np.ndarray:
        """Return the start and stop offsets of the sentence spans, in sorted order."""
        bounds = list(map(sentence_bounds, self._texts))
        row_ids = np.arange(len(bounds)).repeat(list(map(len, bounds)))
        normalized_bounds = self._origins.searchsorted(
            np.fromiter(chain(*bounds), int) + self._offsets[row_ids]
        )
        lengths = (
            np.diff(normalized_bounds) - self._after_space[normalized_bounds[1:]]
        ).clip(0)
        starts, stops = rule.spans(np.append(0, lengths.cumsum()))
        return normalized_bounds[
            np.stack([starts, stops])[:, row_ids[starts] == row_ids[stops]]
        ]

    def word_spans(self, rule: SpanRule, sentence_spans: np.ndarray) -> np.ndarray:
        """Select the span with the longest first word from each passage with no sentence span."""
        is_start = self._after_space.copy()
        is_start[self._bounds] = True
        bounds = np.flatnonzero(is_start)
        starts, stops = np.stack([bounds[:-1], bounds[1:]])[
            :, self._characters[bounds[:-1]] != _SPACE
        ]
        row_ids = positions_to_rows(starts, self._bounds)

        # For each word, find the earliest stop of any sentence span that starts after it does.
        earliest_stops = np.full(len(starts) + 1, len(self._characters))
        np.minimum.at(
            earliest_stops, starts.searchsorted(sentence_spans[0]), sentence_spans[1]
        )
        earliest_stops = np.minimum.accumulate(earliest_stops[::-1])[::-1][1:]
        first = np.arange(len(starts) - rule.passage_words + 1)
        last = first + rule.passage_words - 1
        uncovered = first[
            (row_ids[first] == row_ids[last]) & (earliest_stops[first] >= stops[last])
        ]

        ranks = (starts - stops + self._after_space[stops]) << 32 | np.arange(
            len(starts)
        )
        selected = (
            slide(ranks, rule.passage_words - rule.span_words + 1, np.minimum)[
                uncovered
            ]
            % 2**32
        )
        selected = selected[find_runs(selected)[0]]
        return np.stack([starts[selected], stops[selected + rule.span_words - 1]])

    def hashed(
        self, keys: pa.RecordBatch, spans: np.ndarray, seed: int
    ) -> pa.RecordBatch:
        """Hash sorted spans, adding document keys, offsets and a within-document duplicate flag."""
        starts, stops = spans
        row_ids = positions_to_rows(starts, self._bounds)
        buffer = self._characters.tobytes()
        byte_ranges = self._characters.itemsize * np.stack(
            [starts, stops - self._after_space[stops]]
        )
        contents = (buffer[start:stop] for start, stop in zip(*byte_ranges.tolist()))
        digests = pa.array(
            list(map(xxhash.xxh3_128_digest, contents, repeat(seed))), pa.binary()
        )
        dedup_keys = row_ids << 32 | digests.dictionary_encode().indices.to_numpy()
        is_duplicate = np.ones(len(row_ids), bool)
        is_duplicate[np.unique(dedup_keys, return_index=True)[1]] = False
        starts, stops = self._origins[spans] - self._offsets[row_ids]
        return (
            keys.take(row_ids)
            .append_column("digest", digests)
            .append_column("start", pa.array(starts, pa.int32()))
            .append_column("stop", pa.array(stops, pa.int32()))
            .append_column("again", pa.array(is_duplicate))
        )


def _hash_spans(rule: SpanRule, batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, limit=_HASH_BATCH_BYTES):
        texts = _NormalizedTexts(batch["text"])
        keys = batch.select(KEY_COLUMNS)
        spans = texts.sentence_spans(rule)
        yield texts.hashed(keys, spans, seed=0)
        if rule.passage_words:
            # Use a different seed so a word span does not match a sentence span with the same text.
            yield texts.hashed(keys, texts.word_spans(rule, spans), seed=1)


def remove_repeated_sentences(
    documents: DataFrame, rule: SpanRule = SpanRule()
) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated text (``kept``) and ``removed`` code-point ranges.

    The first occurrence of a span is the earliest in the document with the lowest id; null ids
    sort last. All rows sharing that id keep the span. Null and empty texts produce empty text.
    Only duplicate text is removed, and every duplicate passage of ``rule.passage_words`` words
    has at least one span removed.
    """
    keyed_docs = add_document_keys(documents)
    with working_space(documents.sparkSession) as materialize_result:
        schema = "id bigint, version bigint, digest binary, start int, stop int, again boolean"
        spans = keyed_docs.select(*KEY_COLUMNS, "text").mapInArrow(
            partial(_hash_spans, rule), schema
        )
        spans = materialize(spans, "spans")
        digest_counts = spans.groupBy("digest").agg(
            *alias_exprs(first_id="min(id)", times="count(*)")
        )
        duplicate_digests = materialize(
            digest_counts.filter("times > 1").drop("times"), "repeated"
        )
        duplicate_spans = spread_join(spans, duplicate_digests, ["digest"]).filter(
            "again OR id > first_id"
        )
        duplicate_spans = materialize_result(
            duplicate_spans.select(*KEY_COLUMNS, "start", "stop")
        )
    return remove_ranges(keyed_docs, duplicate_spans)
