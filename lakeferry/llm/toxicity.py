"""Score toxicity using weak supervision.

Lexicon and regex labeling functions vote on every document. Some are predefined; others are
induced from labels and term co-occurrence. A generative label model estimates their accuracies and
correlations from joint vote counts and converts the votes into probabilistic labels. A logistic
regression on term features is then trained on those labels over the whole corpus. Exact and near
duplicates count once for lexicon induction and the label model.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from lakeferry.functions.sql import alias_exprs
from lakeferry.llm.batches import slice_batches
from lakeferry.llm.copies import DuplicateGroups
from lakeferry.llm.documents import add_document_keys
from lakeferry.llm.label_model import LabelModel, fit_label_model
from lakeferry.llm.lexicons import (
    InductionConfig,
    find_associated_terms,
    find_discriminative_terms,
)
from lakeferry.llm.steps import materialize, working_space
from lakeferry.llm.voters import (
    LABELING_FUNCTIONS,
    LabelingFunction,
    collect_terms,
    compute_vote_bitmasks,
    get_vocabulary_terms,
    extract_terms,
    to_vote_matrix,
    add_lexicon_functions,
)
from lakeferry.operators.skew import spread_join

# The label model is fitted on distinct vote combinations: up to 2^n for n labeling functions.
MAX_VOTERS = 20
# With at least this many labels, labelled documents outweigh any number of unlabelled ones.
_AMPLE_LABELS, _LABEL_ADVANTAGE = 500, 4
# Votes alone can't distinguish rare kinds of abuse from false positives, so place some prior
# trust in the labeling functions.
_TRUST_WITHOUT_LABELS = 2.0
# L2 regularization strength, relative to the loss summed over all documents.
_REG_PARAM = 0.02


def _compute_batch_votes(
    lfs: Sequence[LabelingFunction], vocabulary: list[str], batches: Iterator
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        term_freqs = extract_terms(batch["text"], collect_terms(lfs))
        bitmasks = compute_vote_bitmasks(lfs, term_freqs, len(batch))
        terms = get_vocabulary_terms(term_freqs, vocabulary, len(batch))
        keys = {"doc_id": batch["doc_id"], "version": batch["version"]}
        yield pa.record_batch({**keys, "ballot": bitmasks, "terms": terms})


def _apply_voters(
    keyed_docs: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabelingFunction],
    vocabulary: list[str],
) -> DataFrame:
    """Return each row's vote bitmask (``ballot``), vocabulary ``terms`` and ``label``, if any."""
    if len(lfs) > MAX_VOTERS:
        raise ValueError(
            f"At most {MAX_VOTERS} voters are supported; merge some lexicons"
        )
    schema = "doc_id bigint, version bigint, ballot bigint, terms array<string>"
    texts = keyed_docs.select("doc_id", "version", "text")
    votes_df = texts.mapInArrow(partial(_compute_batch_votes, lfs, vocabulary), schema)
    return materialize(
        spread_join(materialize(votes_df, "ballots"), labels, ["doc_id"], "left"),
        "polled",
    )


def _train_label_model(
    votes_df: DataFrame, duplicates: DuplicateGroups, lfs: Sequence[LabelingFunction]
) -> LabelModel:
    deduplicated = (
        duplicates.with_original(votes_df)
        .select("original", "ballot", "label")
        .distinct()
    )
    vote_counts = deduplicated.groupBy("ballot", "label").count().toArrow()
    vote_counts = vote_counts.sort_by([("ballot", "ascending"), ("label", "ascending")])
    votes = to_vote_matrix(vote_counts["ballot"].to_numpy(), len(lfs))
    counts = vote_counts["count"].to_numpy()
    labels = vote_counts["label"].cast(pa.float64()).fill_null(np.nan).to_numpy()

    num_labelled = counts[~np.isnan(labels)].sum()
    label_weight = max(
        _LABEL_ADVANTAGE
        * (counts.sum() - num_labelled)
        / max(num_labelled, _AMPLE_LABELS),
        1,
    )
    counts = counts * np.where(np.isnan(labels), 1, label_weight)
    majority_vote = votes @ np.array([1 if lf.toxic else -1 for lf in lfs]) > 0
    prior_strength = 0.0 if num_labelled else _TRUST_WITHOUT_LABELS
    return fit_label_model(
        votes, counts, labels, majority_vote.astype(float), prior_strength
    )


def _add_posterior(votes_df: DataFrame, model: LabelModel) -> DataFrame:
    def compute_posterior(bitmasks: pa.Array) -> pa.Array:
        return pa.array(
            model.posterior(
                to_vote_matrix(bitmasks.to_numpy(), len(model.parents))
            ).round(6)
        )

    return votes_df.withColumn(
        "posterior", arrow_udf(compute_posterior, "double")("ballot")
    )


def _train_and_score(
    examples: DataFrame, num_docs: int, vocabulary: list[str]
) -> DataFrame:
    """Train a logistic regression on soft labels and score every example.

    Each example contributes to both classes, weighted by its class probability.
    """
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features", binary=True
    )
    soft_label_expr = "CAST(coalesce(label, posterior) AS decimal(7, 6))"
    grouped = examples.groupBy(*alias_exprs(terms="sort_array(terms)"))
    grouped = grouped.agg(
        *alias_exprs(texts="count(*)", toxic=f"double(sum({soft_label_expr}))")
    )
    class_rows_expr = (
        "stack(2, 1D, toxic + 1e-6, 0D, texts - toxic + 1e-6) AS (label, weight)"
    )
    train_df = grouped.selectExpr("terms", class_rows_expr).hint("rebalance", "terms")
    train_df = materialize(train_df.sortWithinPartitions("terms", "label"), "training")
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=_REG_PARAM / num_docs,
        standardization=False,
        maxIter=40,
    )
    model = estimator.fit(vectorizer.transform(train_df))
    weights = dict(zip(vocabulary, model.coefficients.toArray().tolist()))
    intercept = model.intercept

    def score(terms: pa.Array) -> pa.Array:
        margins = np.array(
            [math.fsum(map(weights.get, doc_terms)) for doc_terms in terms.to_pylist()]
        )
        return pa.array(np.exp(-np.logaddexp(0, -intercept - margins)).round(6))

    return examples.withColumn("score", arrow_udf(score, "double")("terms"))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    lfs: Sequence[LabelingFunction] = LABELING_FUNCTIONS,
    induction_config: InductionConfig = InductionConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, classifier ``score`` (0 to 1) and label model ``posterior``.

    A score depends only on the text. Null and empty texts score the same as a text with no
    vocabulary terms. Duplicate rows are preserved.

    Args:
        labels: ``doc_id`` and ``toxic`` (0 or 1) of the labelled documents; may be empty.
            Used to induce additional lexicons and supervise the label model. Other values are
            ignored, and an id with conflicting labels is treated as toxic.
    """
    keyed_docs = add_document_keys(documents)
    if not (num_docs := keyed_docs.count()):
        return keyed_docs.select("doc_id", *alias_exprs(score="0D", posterior="0D"))
    valid_labels = labels.select(
        *alias_exprs(doc_id="bigint(doc_id)", toxic="try_cast(toxic AS int)")
    )
    valid_labels = valid_labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    with working_space(documents.sparkSession) as persist_result:
        labels = materialize(
            valid_labels.groupBy("doc_id").agg(*alias_exprs(label="max(toxic)")),
            "labels",
        )
        duplicates = DuplicateGroups(keyed_docs)
        induced_terms = find_discriminative_terms(
            keyed_docs, labels, duplicates, induction_config
        )
        initial_lfs = add_lexicon_functions(lfs, induced_terms, induction_config.voters)
        initial_model = _train_label_model(
            _apply_voters(keyed_docs, labels, initial_lfs, []), duplicates, initial_lfs
        )

        associated_terms = find_associated_terms(
            keyed_docs,
            duplicates,
            initial_lfs,
            initial_model,
            induction_config.max_terms,
        )
        induced_terms += sorted(
            term
            for term, is_discriminative in associated_terms.items()
            if is_discriminative
        )
        lfs = add_lexicon_functions(lfs, induced_terms, induction_config.voters)
        vocabulary = sorted({*associated_terms, *collect_terms(lfs)})
        votes_df = _apply_voters(keyed_docs, labels, lfs, vocabulary)
        examples = _add_posterior(
            votes_df, _train_label_model(votes_df, duplicates, lfs)
        )
        return persist_result(
            _train_and_score(examples, num_docs, vocabulary).select(
                "doc_id", "score", "posterior"
            )
        )
