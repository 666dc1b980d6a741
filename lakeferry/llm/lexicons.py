"""Induce toxicity lexicons in any language, from labels and from term co-occurrence."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    desc,
    lit,
    ln,
    sqrt,
    substring,
    xxhash64,
)

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import slice_batches
from lakeferry.llm.copies import DuplicateGroups
from lakeferry.llm.label_model import LabelModel
from lakeferry.llm.steps import materialize, materialize_with_metrics
from lakeferry.llm.voters import (
    LabelingFunction,
    collect_terms,
    compute_vote_bitmasks,
    get_vocabulary_terms,
    extract_terms,
    to_vote_matrix,
)
from lakeferry.operators.skew import spread_join
from lakeferry.sources.frames import union_all

# Minimum z-score (observed vs. expected toxic text count) for a term to be associated with toxicity.
_MIN_ASSOCIATION = 3


@dataclass(frozen=True)
class InductionConfig:
    """Configuration for lexicon induction.

    Attributes:
        max_per_class: Maximum labelled texts per class, sampled by lowest hash. Duplicates count
            once. Capped at 32,768 because the sample must fit in a single Spark bitmap.
        min_texts: Minimum toxic texts a term must cover beyond those covered by earlier terms.
        min_ratio: Minimum ratio of the share of toxic texts a term newly covers to the share of
            harmless texts that contain it.
        max_terms: Maximum additional terms used as classifier features, and the batch size for
            fetching lexicon candidates. Does not affect the lexicons induced from labels.
        voters: Number of lexicons the selected terms are distributed across.
    """

    max_per_class: int = 32_768
    min_texts: int = 3
    min_ratio: float = 15.0
    max_terms: int = 5_000
    voters: int = 10

    def __post_init__(self):
        if not 1 <= self.max_per_class <= 32_768:
            raise ValueError(
                "Between 1 and 32,768 labelled documents per class can be used"
            )


def _sample_labelled_texts(
    documents_df: DataFrame,
    labels_df: DataFrame,
    duplicates: DuplicateGroups,
    max_per_class: int,
) -> DataFrame:
    """Sample up to ``max_per_class`` texts per class.

    Returns ``text``, ``label`` and ``number``, the text's index within its class. A duplicate group
    contributes one text to each class it has a label in, since near-duplicates may differ only in
    their toxic content.
    """
    labelled_df = spread_join(
        documents_df.select("doc_id", "version"), labels_df, ["doc_id"]
    )
    deduplicated = duplicates.with_original(labelled_df).groupBy("original", "label")
    deduplicated = materialize(
        deduplicated.agg(*alias_exprs(version="min(version)")), "representatives"
    )
    hashed_df = deduplicated.withColumn("draw", xxhash64("version"))
    ids_df = union_all(
        hashed_df.filter(f"label = {label}").orderBy("draw").limit(max_per_class)
        for label in (0, 1)
    )
    ids_df = ids_df.select(
        "*",
        *alias_exprs(number="row_number() OVER (PARTITION BY label ORDER BY draw) - 1"),
    )
    return (
        documents_df.join(broadcast(ids_df), "version")
        .select("number", "label", "text")
        .distinct()
    )


def _count_terms_by_label(batches: Iterator) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        matches = extract_terms(batch["text"])
        is_toxic = batch["label"].to_numpy()[matches.row] == 1
        toxic_counts = np.bincount(matches.term[is_toxic], minlength=len(matches.terms))
        harmless_counts = np.bincount(
            matches.term[~is_toxic], minlength=len(matches.terms)
        )
        term_counts = pa.record_batch(
            {"term": matches.terms, "toxic": toxic_counts, "harmless": harmless_counts}
        )
        yield term_counts.filter(toxic_counts + harmless_counts > 0)


def _extract_candidate_terms(
    candidates: list[str], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        terms = get_vocabulary_terms(
            extract_terms(batch["text"], candidates), candidates, len(batch)
        )
        yield pa.record_batch({"number": batch["number"], "terms": terms})


def _aggregate_label_counts(sample_df: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``harmless`` texts that contain each term."""
    partial_counts_df = sample_df.mapInArrow(
        _count_terms_by_label, "term string, toxic bigint, harmless bigint"
    )
    return partial_counts_df.groupBy("term").agg(
        *alias_exprs(toxic="sum(toxic)", harmless="sum(harmless)")
    )


def _build_term_bitsets(texts_df: DataFrame, terms: list[str]) -> dict[str, int]:
    """Map each term to a bitset of the texts that contain it, indexed by ``number``."""
    matches_df = texts_df.mapInArrow(
        partial(_extract_candidate_terms, terms), "number int, terms array<string>"
    )
    bitmaps = matches_df.select("number", *alias_exprs(term="explode(terms)")).groupBy(
        "term"
    )
    bitmaps = bitmaps.agg(bitmap_construct_agg("number")).collect()
    return {term: int.from_bytes(bits, "little") for term, bits in bitmaps}


def _greedy_cover(
    term_bitsets: dict[str, int],
    required_counts: dict[str, float],
    min_texts: int,
    cutoff_rank: tuple | None,
) -> Iterator[tuple[str, int]]:
    """Select terms by greedy set cover, yielding each with a bitset of the texts it newly covers.

    The most discriminative terms come first. Only uncovered texts count towards a term's rank,
    which excludes terms that merely co-occur with a selected one.

    ``cutoff_rank`` is the rank of the best term outside this batch. Ranks only worsen as texts are
    covered, so a batch's best term is the global best if it beats the cutoff.
    """
    while True:
        term_bitsets = {
            t: b
            for t, b in term_bitsets.items()
            if b.bit_count() >= max(required_counts[t], min_texts)
        }
        if not term_bitsets:
            return
        best_rank = min(
            (required_counts[t] / bits.bit_count(), len(t), t)
            for t, bits in term_bitsets.items()
        )
        if cutoff_rank and cutoff_rank < best_rank:
            return
        covered_bits = term_bitsets[best_rank[-1]]
        yield best_rank[-1], covered_bits
        term_bitsets = {
            term: bits & ~covered_bits for term, bits in term_bitsets.items()
        }


def find_discriminative_terms(
    documents_df: DataFrame,
    labels_df: DataFrame,
    duplicates: DuplicateGroups,
    config: InductionConfig,
) -> list[str]:
    """Return the words and stems that predict ``label`` 1, most discriminative first.

    Candidates are fetched in batches and recounted over the uncovered texts until none qualifies.
    """
    sample_df, class_sizes = materialize_with_metrics(
        _sample_labelled_texts(
            documents_df, labels_df, duplicates, config.max_per_class
        ),
        "labelled",
        toxic="count_if(label = 1)",
        harmless="count_if(label = 0)",
    )
    if not (class_sizes["toxic"] and class_sizes["harmless"]):
        return []

    min_texts = max(config.min_texts, 1)
    batch_size = max(config.max_terms, 1)
    candidate_filter = f"toxic >= greatest(needed, {min_texts})"
    min_toxic_per_harmless = (
        config.min_ratio * class_sizes["toxic"] / class_sizes["harmless"]
    )
    counts_df = _aggregate_label_counts(sample_df).withColumn(
        "needed", (col("harmless") + 0.5) * min_toxic_per_harmless
    )
    candidates_df = initial_candidates_df = materialize(
        counts_df.filter(candidate_filter), "candidates"
    )
    uncovered_df = toxic_df = sample_df.filter("label = 1")
    selected_terms, covered_bits = [], 0
    while True:
        scored_df = candidates_df.select(
            *alias_exprs(doubt="needed / toxic", letters="length(term)"), "*"
        )
        top_rows = scored_df.orderBy("doubt", "letters", "term").take(batch_size + 1)
        required_counts = {row.term: row.needed for row in top_rows[:batch_size]}
        cutoff_rank = next(
            ((row.doubt, row.letters, row.term) for row in top_rows[batch_size:]), None
        )
        for term, bits in _greedy_cover(
            _build_term_bitsets(uncovered_df, list(required_counts)),
            required_counts,
            min_texts,
            cutoff_rank,
        ):
            selected_terms.append(term)
            covered_bits |= bits
        if not cutoff_rank:
            return selected_terms
        covered_flags = lit(
            bytes(covered_bits >> index & 1 for index in range(class_sizes["toxic"]))
        )
        uncovered_df = toxic_df.filter(
            substring(covered_flags, col("number") + 1, 1) == lit(b"\0")
        )
        candidates_df = _aggregate_label_counts(uncovered_df).join(
            initial_candidates_df.select("term", "needed"), "term"
        )
        candidates_df = candidates_df.filter(candidate_filter)


def _count_terms_by_prediction(
    labeling_functions: Sequence[LabelingFunction], model: LabelModel, batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        matches = extract_terms(batch["text"], collect_terms(labeling_functions))
        vote_bitmasks = compute_vote_bitmasks(labeling_functions, matches, len(batch))
        is_toxic = (
            model.posterior(to_vote_matrix(vote_bitmasks, len(labeling_functions)))
            >= 0.5
        )[matches.row]
        toxic_counts = np.bincount(matches.term[is_toxic], minlength=len(matches.terms))
        harmless_counts = np.bincount(
            matches.term[~is_toxic], minlength=len(matches.terms)
        )
        vote_pattern_bits = np.zeros(len(matches.terms), np.int64)
        np.bitwise_or.at(
            vote_pattern_bits,
            matches.term[is_toxic],
            1 << vote_bitmasks[matches.row[is_toxic]] % 61,
        )
        columns = {
            "term": matches.terms,
            "toxic": toxic_counts,
            "harmless": harmless_counts,
            "kinds": vote_pattern_bits,
        }
        yield pa.record_batch(columns)


def find_associated_terms(
    documents_df: DataFrame,
    duplicates: DuplicateGroups,
    labeling_functions: Sequence[LabelingFunction],
    model: LabelModel,
    limit: int,
) -> dict[str, bool]:
    """Return the terms most associated with texts predicted as toxic, counting duplicates once.

    Each term maps to whether it is predictive enough to vote on its own. That test counts distinct
    vote patterns rather than toxic texts, so terms from one heavily duplicated text don't qualify.
    """
    texts_df = duplicates.original_texts(documents_df)
    schema = "term string, toxic bigint, harmless bigint, kinds bigint"
    partial_counts_df = texts_df.mapInArrow(
        partial(_count_terms_by_prediction, labeling_functions, model), schema
    )
    counts_df = partial_counts_df.groupBy("term").agg(
        *alias_exprs(
            toxic="sum(toxic)",
            harmless="sum(harmless)",
            varied="bit_count(bit_or(kinds))",
        )
    )
    toxic_count, harmless_count, pattern_count = map(
        col, ("toxic", "harmless", "varied")
    )
    prior = float(model.prior)
    z_score = (toxic_count - (toxic_count + harmless_count) * prior) / sqrt(
        (toxic_count + harmless_count) * prior + 1
    )
    toxic_rate = (pattern_count + 0.01) / (pattern_count + harmless_count + 0.02)
    log_likelihood_ratio = pattern_count * ln(toxic_rate / prior) + harmless_count * ln(
        (1 - toxic_rate) / (1 - prior)
    )
    is_predictive = (toxic_rate >= max(0.5, prior)) & (
        log_likelihood_ratio >= math.log(duplicates.groups + 1)
    )
    associated_df = counts_df.filter(z_score >= _MIN_ASSOCIATION).withColumn(
        "telling", is_predictive
    )
    top_terms_df = associated_df.orderBy(desc("telling"), z_score.desc(), "term").limit(
        limit
    )
    return dict(
        materialize(top_terms_df.select("term", "telling"), "leaning").collect()
    )
