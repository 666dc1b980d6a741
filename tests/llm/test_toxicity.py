"""Test the label model on simulated labeling functions and the classifier on held-out labels."""

import zlib

import numpy as np
import pyarrow as pa

from lakeferry.llm.copies import DuplicateGroups
from lakeferry.llm.documents import add_document_keys
from lakeferry.llm.label_model import fit_label_model
from lakeferry.llm.lexicons import InductionConfig, find_discriminative_terms
from lakeferry.llm.queries import toxicity_scores
from lakeferry.llm.toxicity import score_toxicity
from lakeferry.llm.voters import get_vocabulary_terms, extract_terms
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    given,
    generate_text,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    data_folder,
    make_dataframe,
    write_file,
)

LABELS_SCHEMA = {"doc_id": "bigint", "toxic": "int"}


def test_label_model_learns_accuracies_and_dependencies_without_labels():
    rng = np.random.default_rng(0)
    hit_rates = np.array([0.8, 0.6, 0.7, 0.5, 0.6])
    y_true = rng.random(60_000) < 0.2
    votes = rng.random((len(y_true), 5)) < np.where(y_true[:, None], hit_rates, 0.03)
    votes = np.column_stack(
        [votes, votes[:, 0] ^ (rng.random(len(y_true)) < 0.01)]
    ).astype(int)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    missing_labels = np.full(len(vote_patterns), np.nan)
    model = fit_label_model(
        vote_patterns, counts, missing_labels, vote_patterns.any(axis=1).astype(float)
    )

    assert model.parents[5] == 0 or model.parents[0] == 5
    assert abs(model.prior - 0.2) < 0.02
    posterior = model.posterior(votes)
    assert np.allclose(posterior @ votes[:, :5] / posterior.sum(), hit_rates, atol=0.05)
    assert model.posterior(np.array([[1, 0, 0, 0, 0, 1]]))[0] < 0.5


def test_extracts_words_stems_shared_stems_and_patterns():
    # The toxic text is synthetic test data.
    texts = pa.array(["IDIOT, idiot!", "Idiotic idiots, shut up", "", "idi"])
    vocabulary = ["<dismissal>", "idio*", "idio**", "idiot"]
    for extracted in (extract_terms(texts), extract_terms(texts, vocabulary)):
        actual = [
            sorted(terms)
            for terms in get_vocabulary_terms(
                extracted, vocabulary, len(texts)
            ).to_pylist()
        ]
        assert actual == [["idio*", "idiot"], vocabulary[:3], [], []]


def test_classifier_learns_term_unknown_to_labeling_functions(spark):
    # The toxic text is synthetic test data.
    toxic_phrases = [
        "stupid idiot zorblat",
        "vile dumb zorblat",
        "Shut up, moron zorblat",
        "loser scum",
    ]
    rows = [
        (n, f"{generate_text(n, 30)} {toxic_phrases[n % 4] if n < 80 else ''}")
        for n in range(600)
    ]
    scored_df = score_toxicity(
        documents(spark, [*rows, (-1, "zorblat")]),
        make_dataframe(spark, LABELS_SCHEMA, []),
    )
    scores = {row.doc_id: row.score for row in scored_df.collect()}
    assert all((scores[n] >= 0.5) == (n < 80) for n in range(600))
    assert scores[-1] > 10 * scores[599]


def test_handles_edge_case_rows_and_labels(cluster_like):
    rows = [
        *EDGE_CASE_ROWS,
        *(
            (100 + n, f"{generate_text(50 + n)} {'Grmbl' * (n < 12)}")
            for n in range(80)
        ),
    ]
    labels = [(100 + n, int(n < 12)) for n in range(1, 80)]
    labels += [(None, 1), (1, None), (2, 7), (101, 0), (101, 1), (999, 1)]
    scored_df = score_toxicity(
        documents(cluster_like, rows),
        make_dataframe(cluster_like, LABELS_SCHEMA, labels),
    )
    expected = [(n, n is not None and 100 <= n < 112) for n, _ in rows]
    assert to_multiset(scored_df.selectExpr("doc_id", "score >= 0.5")) == to_multiset(
        expected
    )


def test_duplicates_of_long_toxic_document_do_not_displace_toxic_terms(spark):
    # The toxic text is synthetic test data.
    toxic_terms = ["grmbl", "zorblat", "fnargh"]
    long_text = " ".join(f"w{n}" for n in range(6_000))
    rows = [
        (n, f"{generate_text(n, 30)} {toxic_terms[n % 3] * (n < 36)}")
        for n in range(400)
    ]
    duplicates = [
        (1_000 + n, f"{long_text} grmbl {f'x{n}' * (n % 2)}") for n in range(60)
    ]
    labels = [(n, int(n < 36 or n >= 1_000)) for n, _ in [*rows[6:], *duplicates]]
    scored_df = score_toxicity(
        documents(spark, [*rows, *duplicates]),
        make_dataframe(spark, LABELS_SCHEMA, labels),
    )
    flagged_ids = {row.doc_id for row in scored_df.filter("score >= 0.5").collect()}
    assert flagged_ids == {*range(36), *range(1_000, 1_060)}


def test_lexicon_is_independent_of_duplicates_and_candidate_batch_size(spark):
    # The toxic text is synthetic test data.
    toxic_terms = ["grmbl"] * 7 + ["zorb"] * 5 + ["fna"] * 3 + [""] * 200
    examples = [
        (f"{generate_text(n, 8)} {word}", int(bool(word)))
        for n, word in enumerate(toxic_terms)
    ]
    long_text = " ".join(f"w{n}" for n in range(3_000))
    examples += [(f"{long_text} x{n // 2}", 1) for n in range(40)]
    docs_df = add_document_keys(
        documents(spark, [(n, text) for n, (text, _) in enumerate(examples)])
    )
    labels_df = make_dataframe(
        spark, LABELS_SCHEMA, [(n, label) for n, (_, label) in enumerate(examples)]
    )
    labels_df = labels_df.toDF("doc_id", "label")
    duplicate_groups = DuplicateGroups(docs_df)
    for config in (InductionConfig(), InductionConfig(max_terms=2)):
        assert find_discriminative_terms(
            docs_df, labels_df, duplicate_groups, config
        ) == ["grmb*", "zorb", "fna"]


def test_held_out_f1_score_meets_threshold(spark):
    scored_df = toxicity_scores(spark, data_folder("sf0.1")).filter("held_out")
    predictions = dict(scored_df.select("doc_id", "predicted").collect())
    labels = given("labels", "doc_id", "toxic", scale="sf0.1")
    confusion = to_multiset(
        (toxic, predictions[n]) for n, toxic in labels if n in predictions
    )
    # About 6% of the sample's toxic labels have no signal in the text, so no model can predict them.
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.92
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    labels = given("labels", "doc_id", "toxic", scale="sf0.001")
    flipped_labels = [
        (n, toxic ^ (zlib.crc32(str(n).encode()) % 5 == 0)) for n, toxic in labels
    ]
    write_file(
        tmp_path / "labels.parquet", make_arrow_table(LABELS_SCHEMA, flipped_labels)
    )
    (tmp_path / "documents.parquet").symlink_to(
        f"{data_folder('sf0.001')}/documents.parquet"
    )
    assert_same_rows(
        toxicity_scores(spark, str(tmp_path)),
        toxicity_scores(spark, data_folder("sf0.001")),
    )
