"""Term extraction and lexicon- and regex-based labeling functions for toxicity.

A text's terms are its lowercase words, their prefix stems ("idio*"), stems shared by several of
its words ("idio**"), and the names of the patterns it matches ("<threat>").
A labeling function fires if the text contains any of its terms.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lakeferry.llm.batches import Frequencies, tokenize_words

_STEM_LENGTHS = range(4, 9)

# RE2 patterns for phrases associated with abuse.
REGEX_PATTERNS = {
    "<name calling>": r"you(?: are|'re) (?:such an?|nothing but|a (?:total|complete|waste of)) ",
    "<dismissal>": r"shut (?:up|your mouth)|go to hell|nobody (?:likes|wants) you|i hate you",
    "<threat>": r"(?:kill|hang) yourself|(?:will|'ll|gonna) (?:kill|hurt) you|hope you die",
    "<masked swearing>": r"f[*#]{1,2}c?k|sh[*!1]t|b[*!1]tch|a[*$]{2}hole",
}


@dataclass(frozen=True)
class LabelingFunction:
    """Labels a text toxic or non-toxic if it contains any of the terms, and abstains otherwise."""

    name: str
    terms: Sequence[str]
    toxic: bool = True


# Common abusive and polite English words. Lexicons for other languages are induced from the data.
LABELING_FUNCTIONS = (
    LabelingFunction(
        "insults",
        "idiot idiots moron morons imbecile loser losers jerk clown cretin".split(),
    ),
    LabelingFunction(
        "belittling", "stupid dumb pathetic worthless brainless idiotic".split()
    ),
    LabelingFunction(
        "disgust", "scum trash filth vermin disgusting vile subhuman".split()
    ),
    LabelingFunction("swearing", "fuck fucking shit bitch asshole bastard".split()),
    LabelingFunction(
        "courtesy", "please thanks thank sorry welcome appreciate".split(), toxic=False
    ),
    *(LabelingFunction(name.strip("<>"), [name]) for name in REGEX_PATTERNS),
)


def _find_matching_indices(texts: pa.Array, pattern: str) -> np.ndarray:
    return np.flatnonzero(pc.match_substring_regex(texts, pattern, ignore_case=True))


def _is_in(terms: pa.Array, values: Sequence[str]) -> np.ndarray:
    return np.asarray(pc.is_in(terms, pa.array(values, pa.string())))


def _append_wildcard(terms: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(terms, "*", "")


def extract_terms(
    texts: pa.Array, known_terms: Sequence[str] | None = None
) -> Frequencies:
    """Extract the terms of each text, restricting stems to those in ``known_terms`` if given."""
    rows, words = tokenize_words(texts)
    word_freqs = Frequencies.of(rows, words.dictionary_encode())
    terms = [word_freqs.terms]
    rows = [word_freqs.row]
    term_ids = [word_freqs.term]

    known_stems = [
        f"{term.rstrip('*')}*" for term in known_terms or () if term.endswith("*")
    ]
    for length in (
        _STEM_LENGTHS
        if known_terms is None
        else {len(stem) - 1 for stem in known_stems}
    ):
        stems = _append_wildcard(pc.utf8_slice_codeunits(word_freqs.terms, 0, length))
        stem_mask = (
            _is_in(stems, known_stems)
            if known_stems
            else np.asarray(pc.utf8_length(stems)) > length
        )
        has_stem = stem_mask[word_freqs.term]
        encoded_stems = (
            stems.filter(stem_mask)
            .dictionary_encode()
            .take(stem_mask.cumsum()[word_freqs.term[has_stem]] - 1)
        )
        stem_freqs = Frequencies.of(word_freqs.row[has_stem], encoded_stems)
        for min_count, stem_terms in (
            (1, stem_freqs.terms),
            (2, _append_wildcard(stem_freqs.terms)),
        ):
            rows.append(stem_freqs.row[stem_freqs.count >= min_count])
            term_ids.append(
                sum(map(len, terms)) + stem_freqs.term[stem_freqs.count >= min_count]
            )
            terms.append(stem_terms)

    candidate_rows = _find_matching_indices(texts, "|".join(REGEX_PATTERNS.values()))
    for name, pattern in REGEX_PATTERNS.items():
        rows.append(
            candidate_rows[_find_matching_indices(texts.take(candidate_rows), pattern)]
        )
        term_ids.append(np.full(len(rows[-1]), sum(map(len, terms))))
        terms.append(pa.array([name]))
    occurrences = pa.DictionaryArray.from_arrays(
        np.concatenate(term_ids), pa.concat_arrays(terms)
    )
    return Frequencies.of(np.concatenate(rows), occurrences)


def collect_terms(lfs: Sequence[LabelingFunction]) -> list[str]:
    """Return the sorted, distinct terms used by the labeling functions."""
    return sorted({term for lf in lfs for term in lf.terms})


def add_lexicon_functions(
    lfs: Sequence[LabelingFunction], terms: Sequence[str], max_lexicons: int
) -> list[LabelingFunction]:
    """Return ``lfs`` plus new labeling functions that are assigned ``terms`` round-robin.

    Terms that overlap an existing term are skipped, so that one word cannot vote twice.
    """
    used_terms = set()
    overlapping = set()
    new_terms = []
    existing_terms = collect_terms(lfs)
    for index, term in enumerate([*existing_terms, *terms]):
        max_stem_length = 0 if term.endswith("**") else len(term.rstrip("*"))
        stems = {
            f"{term[:length]}*" for length in _STEM_LENGTHS if length <= max_stem_length
        }
        if index >= len(existing_terms):
            if term in overlapping or stems & used_terms:
                continue
            new_terms.append(term)
        used_terms.add(term)
        overlapping |= {term, *stems}
    lexicon_indices = range(min(max_lexicons, len(new_terms)))
    return [
        *lfs,
        *(
            LabelingFunction(f"learnt {i}", new_terms[i::max_lexicons])
            for i in lexicon_indices
        ),
    ]


def compute_vote_bitmasks(
    lfs: Sequence[LabelingFunction], term_freqs: Frequencies, num_texts: int
) -> np.ndarray:
    """Return one bitmask per text, with a bit set for each labeling function that fires."""
    bitmasks = np.zeros(num_texts, np.int64)
    is_match = _is_in(term_freqs.terms, collect_terms(lfs))[term_freqs.term]
    rows = term_freqs.row[is_match]
    terms = term_freqs.terms.take(term_freqs.term[is_match])
    for bit, lf in enumerate(lfs):
        bitmasks[rows[_is_in(terms, lf.terms)]] |= 1 << bit
    return bitmasks


def to_vote_matrix(bitmasks: np.ndarray, num_lfs: int) -> np.ndarray:
    """Unpack vote bitmasks into a binary matrix with one column per labeling function."""
    return bitmasks[:, None] >> np.arange(num_lfs) & 1


def get_vocabulary_terms(
    term_freqs: Frequencies, vocabulary: Sequence[str], num_texts: int
) -> pa.ListArray:
    """Return the in-vocabulary terms of each text."""
    in_vocabulary = _is_in(term_freqs.terms, vocabulary)[term_freqs.term]
    offsets = np.searchsorted(
        term_freqs.row[in_vocabulary], np.arange(num_texts + 1)
    ).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, term_freqs.terms.take(term_freqs.term[in_vocabulary])
    )
