"""Positive-unlabelled (PU) toxicity classifier, evaluated on held-out documents. The "insults" are synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from duedesk.llm.arrays import logistic
from duedesk.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    fit_toxicity,
    risk_gradients,
    score_toxicity,
)
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, rows_of

INSULTS = [
    f"{prefix}qz{suffix}"
    for prefix in ("grob", "snarf", "blat")
    for suffix in ("er", "ish", "oid")
]


def make_corpus(seed, size):
    """Generate (doc_id, text) rows in which every tenth document is toxic."""
    generator = TextGenerator(seed)
    insults = (
        generator.random.choices(INSULTS, k=4 if doc_id % 10 == 0 else 0)
        for doc_id in range(size)
    )
    return [
        (doc_id, " ".join([generator.prose(generator.random.randint(20, 150)), *words]))
        for doc_id, words in enumerate(insults)
    ]


def ids(spark, doc_ids):
    return make_dataframe(spark, "doc_id bigint", zip(doc_ids))


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*make_corpus(1, 2000), *make_edge_case_rows()])
    )
    # Only a third of the toxic documents are labelled positive; the rest stay in the unlabelled set.
    positive_ids_df = ids(spark, [*range(0, 2000, 30), 0, None, -5])
    return fit_toxicity(
        docs_df, positive_ids_df, 0.1, TrainingConfig(max_unlabelled=1800)
    )


def test_classifies_held_out_documents_when_most_positives_are_unlabelled(spark, model):
    doc_ids, scores = np.array(
        rows_of(
            score_toxicity(make_documents(spark, make_corpus(2, 1000)), model),
            "doc_id",
            "score",
        )
    ).T
    assert np.mean(scores[doc_ids % 10 == 0] >= 0.5) >= 0.95
    assert np.mean(scores[doc_ids % 10 != 0] >= 0.5) <= 0.01


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    rows = [*make_edge_case_rows(), (1, "calm " * 100_000 + " ".join(INSULTS))]
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    scored_df = score_toxicity(docs_df, model)
    scores = rows_of(scored_df, "doc_id", "score")
    assert scored_df.columns == docs_df.columns and len(scores) == len(rows)
    assert all(
        0 <= score <= 1 and (score >= 0.5) == (doc_id == 1) for doc_id, score in scores
    )


def test_detects_toxic_passage_within_long_benign_text(spark, model):
    words = TextGenerator(3).prose(20_050).split()
    passage = INSULTS[:4]
    texts = [
        words,
        passage,
        *(
            words[:offset] + passage + words[offset:]
            for offset in (0, 198, 12_798, len(words))
        ),
    ]
    scored_df = score_toxicity(
        make_documents(spark, enumerate(map(" ".join, texts))), model
    )
    assert [score >= 0.5 for _, score in rows_of(scored_df, "doc_id", "score")] == [
        False,
        *5 * [True],
    ]


def test_empty_training_set_falls_back_to_prior(spark):
    model = fit_toxicity(make_documents(spark, []), ids(spark, []), 0.2)
    assert model == ToxicityModel({}, pytest.approx(np.log(0.25)))
    assert not score_toxicity(make_documents(spark, []), model).collect()
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity(make_documents(spark, []), ids(spark, []), 1.0)


@pytest.mark.parametrize(
    "log_odds", [[1, 0.5, 2, -1, 0], [4, 5, -4, -5, -3]], ids=["plain", "overfitted"]
)
def test_risk_gradients_match_finite_differences_with_non_negative_correction(log_odds):
    is_toxic, log_odds, prior = np.arange(5) < 2, np.array(log_odds), 0.3

    def objective(logits):
        scores = logistic(logits)
        benign_risk = scores[~is_toxic].mean() - prior * scores[is_toxic].mean()
        return (
            prior * (1 - scores[is_toxic]).mean() + benign_risk
            if benign_risk >= 0
            else -benign_risk
        )

    expected = [
        (objective(log_odds + step) - objective(log_odds - step)) / 2e-6
        for step in 1e-6 * np.eye(5)
    ]
    assert risk_gradients(log_odds, is_toxic, ~is_toxic, prior) == pytest.approx(
        expected, rel=1e-4
    )
