"""Test the quality discriminant against its closed form and on held-out documents. Low-quality text is synthetic."""

from __future__ import annotations

import numpy as np
import pytest

from duedesk.llm.quality import (
    drop_low_quality,
    fit_discriminant,
    fit_quality,
    score_quality,
)
from tests.llm.corpus import (
    TextGenerator,
    make_documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import make_dataframe, rows_of

TEXT_CORRUPTIONS = (
    str.upper,
    lambda text: text.replace(" ", " #> "),
    lambda text: text[:12] * 60,
)


def make_corpus(seed, n_docs):
    """Generate (doc_id, text) rows in which every fifth document is corrupted."""
    generator = TextGenerator(seed)
    texts = (generator.prose(generator.random.randint(15, 400)) for _ in range(n_docs))
    return [
        (doc_id, text if doc_id % 5 else TEXT_CORRUPTIONS[doc_id % 3](text))
        for doc_id, text in enumerate(texts)
    ]


def labels(spark, rows):
    return make_dataframe(spark, "doc_id bigint, quality int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = with_conflicting_columns(
        make_documents(spark, [*make_corpus(1, 600), *make_edge_case_rows()])
    )
    label_rows = [
        *((doc_id, int(doc_id % 5 > 0)) for doc_id in range(600)),
        (1, 1),
        (2, None),
        (None, 0),
        (-7, 0),
    ]
    return fit_quality(
        docs_df, with_conflicting_columns(labels(spark, label_rows)), max_examples=400
    )


def test_drops_only_low_quality_held_out_documents(spark, model):
    rows = make_corpus(2, 500)
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert rows_of(filtered_df, "doc_id", "text") == [row for row in rows if row[0] % 5]


def test_scores_edge_case_rows_and_treats_null_text_as_empty(spark, model):
    scored = score_quality(
        with_conflicting_columns(make_documents(spark, make_edge_case_rows())), model
    ).collect()
    assert len(scored) == len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    empty_text_scores = [row.score for row in scored if not row.text]
    assert empty_text_scores == pytest.approx(3 * empty_text_scores[:1])


@pytest.mark.parametrize(("known", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_falls_back_to_prior_when_a_class_is_missing(spark, known, score):
    docs_df = make_documents(spark, make_corpus(1, 5))
    model = fit_quality(docs_df, labels(spark, known))
    assert [
        row.score for row in score_quality(docs_df, model).collect()
    ] == pytest.approx(5 * [score])
    assert not score_quality(make_documents(spark, []), model).collect()


def test_scores_match_gaussian_posterior_with_covariance_shrinkage():
    rng = np.random.default_rng(0)
    is_positive = np.arange(300) < 200
    features = (
        rng.normal(size=(300, 4))
        @ rng.normal(size=(4, 4))
        * np.where(is_positive, 1, 2)[:, None]
    )
    pooled_covariance = (
        2 * np.cov(features[is_positive].T) + np.cov(features[~is_positive].T)
    ) / 3

    def compute_weighted_density(class_samples):
        covariance = 0.9 * (
            0.7 * np.cov(class_samples.T) + 0.3 * pooled_covariance
        ) + 0.1 * np.diag(features.var(axis=0) + 0.01)
        centred = features - class_samples.mean(axis=0)
        mahalanobis = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        density = np.exp(-mahalanobis / 2) / np.linalg.det(covariance) ** 0.5
        return (len(class_samples) + 1) * density

    expected = compute_weighted_density(features[is_positive]) / (
        compute_weighted_density(features[is_positive])
        + compute_weighted_density(features[~is_positive])
    )
    assert fit_discriminant(features, is_positive, pooling=0.3, ridge=0.1).probability(
        features
    ) == pytest.approx(expected)
