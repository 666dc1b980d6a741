"""Test sentence deduplication against a brute-force search over sentence spans."""

import math
import random
import re
from bisect import bisect_left, bisect_right
from itertools import pairwise

import pytest

from lakeferry.llm.queries import sentence_dedup
from lakeferry.llm.sentence_dedup import (
    SpanRule,
    remove_repeated_sentences,
    sentence_bounds,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    given,
    generate_text,
)
from tests.support import data_folder


def split_sentences(text):
    return [text[start:stop] for start, stop in pairwise(sentence_bounds(text))]


def generate_random_sentences(seed, n_words, avg_words_per_sentence):
    """Generate text with randomly placed sentence boundaries."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).replace(".", "").split()
    return " ".join(
        word + "." * (rng.random() < 1 / avg_words_per_sentence) for word in words
    )


def meets_length_threshold(sentences):
    n_chars = sum(map(len, sentences))
    return n_chars >= 120 or (n_chars >= 60 and len(sentences) >= 3)


def enumerate_spans(text, include_word_spans, max_sentences=40):
    bounds = sentence_bounds(text)
    normalized = [
        " ".join(sentence.lower().split()) for sentence in split_sentences(text)
    ]
    for start in range(len(normalized)):
        for stop in range(start + 1, min(start + max_sentences, len(normalized)) + 1):
            if meets_length_threshold(normalized[start:stop]):
                yield tuple(normalized[start:stop]), bounds[start], bounds[stop]

    words = list(re.finditer(r"(\S+)\s*", text)) * include_word_spans
    for window_start in range(len(words) - 49):
        start = words[window_start].start()
        stop = words[window_start + 49].end()
        if not meets_length_threshold(
            normalized[bisect_right(bounds, start) : bisect_left(bounds, stop) - 1]
        ):
            anchor = max(
                range(window_start, window_start + 11), key=lambda i: len(words[i][1])
            )
            ngram = " ".join(word[1].lower() for word in words[anchor : anchor + 40])
            yield ngram, words[anchor].start(), words[anchor + 39].end()


def brute_force(rows, include_word_spans=True):
    first_ids, result = {}, []
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        text, first_starts = text or "", {}
        removal_mask = bytearray(len(text))
        for span, start, stop in enumerate_spans(text, include_word_spans):
            first_occurrence = first_ids.setdefault(
                span, doc_id
            ), first_starts.setdefault(span, start)
            if first_occurrence != (doc_id, start):
                removal_mask[start:stop] = b"\1" * (stop - start)
        result.append(
            (
                doc_id,
                "".join(
                    c for c, is_removed in zip(text, removal_mask) if not is_removed
                ),
            )
        )
    return result


def test_splits_sentences_on_punctuation_and_newlines():
    text = ' Pi is 3.14. "Really?" Yes!!\n"A line\n\n漢字。かな'
    expected = [
        "Pi is 3.14. ",
        '"Really?" ',
        "Yes!!\n",
        '"A line\n\n',
        "漢字。",
        "かな",
    ]
    assert split_sentences(text) == expected


def test_keeps_duplicate_passage_only_in_first_document(spark):
    passage = generate_text(100, 54)
    rows = [
        (1, f"{generate_text(1)} {passage} {generate_text(2)}"),
        (
            2,
            f"{generate_text(3)} {passage.upper().replace(' ', '  ')}\n{generate_text(4)}",
        ),
        (3, f"Yes. No. Why? {generate_text(5)}"),
        (4, f"Yes. No. Why? {generate_text(6)}"),
    ]
    deduped_df = remove_repeated_sentences(documents(spark, rows)).select(
        "doc_id", "kept"
    )
    assert to_multiset(deduped_df) == to_multiset(
        [rows[0], (2, f"{generate_text(3)} {generate_text(4)}"), *rows[2:]]
    )


def test_detects_duplicate_fifty_word_passages_at_any_offset(spark):
    rows = []
    for n in range(300):
        passage = generate_random_sentences(n, 50, [8, 20, 1_000][n % 3])
        for doc_id in (n, 1_000 + n):
            prefix, suffix = (
                generate_random_sentences(doc_id + seed_offset, n % 40, 20)
                for seed_offset in (2_000, 4_000)
            )
            rows.append(
                (doc_id, f"{prefix} before{doc_id} {passage} after{doc_id} {suffix}")
            )
    deduped_rows = (
        remove_repeated_sentences(documents(spark, rows))
        .select("doc_id", "kept")
        .collect()
    )
    assert to_multiset(deduped_rows) == to_multiset(brute_force(rows))
    for (doc_id, text), (_, deduped_text) in zip(sorted(rows), sorted(deduped_rows)):
        assert (deduped_text == text) == (doc_id < 1_000)
        assert deduped_text.startswith(text[: text.index("before")])
        assert deduped_text.endswith(text[text.index("after") :])


def test_rejects_passage_shorter_than_word_span():
    with pytest.raises(ValueError):
        SpanRule(passage_words=30)


@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(passage_words=None)])
def test_handles_edge_case_rows_and_high_frequency_passage(cluster_like, rule):
    rng = random.Random(1)
    sentences = [
        generate_text(seed, rng.choice([1, 2, 5, 8])) + rng.choice(" \n")
        for seed in range(6)
    ]
    rows = [
        (n, "".join(rng.choices(sentences, k=12)) + generate_text(7) * (n < 50))
        for n in range(20, 110)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        (200, "la " * 5_000),
        (201, f"{generate_random_sentences(201, 70, 1_000)} " * 3),
    ]
    deduped_df = remove_repeated_sentences(documents(cluster_like, rows), rule)
    assert to_multiset(deduped_df.select("doc_id", "kept")) == to_multiset(
        brute_force(rows, bool(rule.passage_words))
    )


def test_query_matches_brute_force(spark):
    texts = dict(given("documents", "doc_id", "text", scale="sf0.001"))
    expected = [
        (n, len(texts[n]) - len(deduped_text), deduped_text)
        for n, deduped_text in brute_force(texts.items())
    ]
    assert to_multiset(
        sentence_dedup(spark, data_folder("sf0.001")).drop("n_spans")
    ) == to_multiset(expected)
