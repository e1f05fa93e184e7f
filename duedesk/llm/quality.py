"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Each class is a Gaussian over transformed text statistics. Good prose clusters tightly while junk
deviates in many directions, which per-class covariances can capture but a linear decision boundary
cannot. Covariances are shrunk towards the pooled covariance and the identity, following Friedman (1989).
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from dataclasses import dataclass
from functools import cache
from itertools import pairwise, product
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, broadcast, col

from duedesk.llm.arrays import as_strings, logistic
from duedesk.llm.frames import bounded_sample, expand_struct
from duedesk.llm.tasks import apply_per_chunk, utf8_bytes

# The (pooled covariance weight, identity weight) pairs searched by cross-validation.
SHRINKAGE_GRID = tuple(product((0.0, 0.1, 0.5, 0.9), (0.3, 0.1, 0.03, 0.01)))
_CV_FOLDS = 5

_LETTER, _CAPITAL, _DIGIT, _SPACE, _PUNCTUATION, _SYMBOL = _KINDS = range(6)
# Punctuation found in ordinary prose; any other punctuation is classed as a symbol.
_PROSE_PUNCTUATION = ".,;:?'\"()-¿«»–—‘’“”„…、。，"
# Smooth ratios as if every text had this much extra plain prose, so very short texts aren't outliers.
_EXTRA_CHARACTERS, _EXTRA_WORDS = 20, 3
_N_FEATURES = 12


@dataclass(frozen=True)
class Gaussian:
    """One class's distribution. ``whitening`` is the inverse Cholesky factor of its covariance, computed at fit time."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        squared_mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(
            axis=1
        )
        return self.log_weight - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    junk: Gaussian
    good: Gaussian

    def probability(self, features: np.ndarray) -> np.ndarray:
        return logistic(
            self.good.log_density(features) - self.junk.log_density(features)
        )

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        return [self.probability(np.array(_extract_batch_features(texts)[0]))]


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the row's full ``text`` is good quality.

    Null text is scored as an empty string. Rows are scored independently, so duplicate rows and nulls in
    other columns pass through, and empty input gives an empty result.
    """
    return expand_struct(
        docs,
        apply_per_chunk(docs.sparkSession, model, "score double", utf8_bytes("text")),
    )


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = 0.3
) -> DataFrame:
    """Return the rows, unchanged, whose ``score_quality`` score is at least ``min_score``."""
    return docs.filter(
        apply_per_chunk(docs.sparkSession, model, "score double", utf8_bytes("text"))[
            "score"
        ]
        >= min_score
    )


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> QualityModel:
    """Train on (doc_id, text) rows and at most ``max_examples`` (doc_id, quality) labels: 1 for good, 0 for junk.

    Null labels are ignored. Each doc_id counts once, and is junk if any of its labels is junk. If either
    class has fewer than two examples, the model scores every text with the smoothed fraction of good
    examples, which is 0.5 for an empty training set.
    """
    sampled_labels = bounded_sample(
        labels.select("doc_id", "quality").dropna(), "doc_id", max_examples
    )
    doc_labels = sampled_labels.groupBy("doc_id").agg(
        bool_and(col("quality") == 1).alias("good")
    )
    labelled = docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id")
    featurised = expand_struct(
        labelled,
        apply_per_chunk(
            docs.sparkSession,
            _extract_batch_features,
            "point array<double>",
            utf8_bytes("text"),
        ),
    )
    sample = (
        featurised.drop("text").dropDuplicates(["doc_id"]).toArrow().sort_by("doc_id")
    )
    features = (
        sample["point"].combine_chunks().flatten().to_numpy().reshape(-1, _N_FEATURES)
    )
    is_good = sample["good"].to_numpy().astype(bool)
    return fit_discriminant(
        features,
        is_good,
        *min(
            SHRINKAGE_GRID,
            key=lambda params: _cross_validation_error(features, is_good, *params),
        ),
    )


def fit_discriminant(
    features: np.ndarray, is_good: np.ndarray, pooling: float, ridge: float
) -> QualityModel:
    """Fit one Gaussian per class. ``ridge`` shrinks towards the identity in standardised feature space."""
    classes = (features[~is_good], features[is_good])
    n_features = features.shape[1]
    log_priors = [
        np.log((len(examples) + 1) / (len(features) + 2)) for examples in classes
    ]
    if min(map(len, classes)) < 2:
        return QualityModel(
            *(
                Gaussian(
                    np.zeros(n_features), np.zeros((n_features, n_features)), prior
                )
                for prior in log_priors
            )
        )

    class_covs = [np.cov(examples, rowvar=False) for examples in classes]
    pooled_cov = np.average(class_covs, axis=0, weights=list(map(len, classes)))
    # The variance floor stops a feature that is constant in the sample from dominating the prediction.
    ridge_target = np.diag(features.var(axis=0) + 0.01)
    gaussians = []
    for examples, class_cov, log_prior in zip(classes, class_covs, log_priors):
        factor = np.linalg.cholesky(
            (1 - ridge) * ((1 - pooling) * class_cov + pooling * pooled_cov)
            + ridge * ridge_target
        )
        log_weight = log_prior - np.log(factor.diagonal()).sum()
        gaussians.append(
            Gaussian(examples.mean(axis=0), np.linalg.inv(factor), log_weight)
        )
    return QualityModel(*gaussians)


def extract_features(text: str) -> np.ndarray:
    """Return the logs of two length statistics and the square roots of ten ratios.

    The transforms bring each feature closer to a normal distribution.
    """
    words = text.casefold().split()
    word_counts = Counter(words)
    lines = [line for line in text.splitlines() if line.strip()]
    char_class_counts = np.bincount(
        _character_class_table().take(_code_points(text), mode="clip"),
        minlength=len(_KINDS),
    )
    repetition_counts = (
        len(words) - len(word_counts),
        max(word_counts.values(), default=1) - 1,
        sum(map(eq, words, words[1:])),
        len(words[1:]) - len(set(pairwise(words))),
    )
    n_chars = len(text) + _EXTRA_CHARACTERS
    n_words = len(words) + _EXTRA_WORDS
    duplicate_line_chars = sum(map(len, lines)) - sum(map(len, set(lines)))
    ratios = np.append(
        np.append(char_class_counts[1:], duplicate_line_chars) / n_chars,
        np.array(repetition_counts) / n_words,
    )
    return np.append(np.log([n_words, n_chars / n_words]), np.sqrt(ratios))


def _extract_batch_features(texts: pa.Array) -> list[list[np.ndarray]]:
    return [[extract_features(text) for text in as_strings(texts)]]


def _cross_validation_error(
    features: np.ndarray, is_good: np.ndarray, pooling: float, ridge: float
) -> float:
    """Return the summed cross-validated Brier score, rounded so that near-ties favour more shrinkage."""
    error = 0.0
    for fold in range(_CV_FOLDS):
        is_holdout = np.arange(len(features)) % _CV_FOLDS == fold
        model = fit_discriminant(
            features[~is_holdout], is_good[~is_holdout], pooling, ridge
        )
        error += np.square(
            model.probability(features[is_holdout]) - is_good[is_holdout]
        ).sum()
    return round(error)


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


@cache
def _character_class_table() -> np.ndarray:
    """Build a character class lookup table for the Basic Multilingual Plane.

    The last entry, a symbol, is also used for all higher code points.
    """

    def classify(character: str) -> int:
        if character.isspace():
            return _SPACE
        if character in _PROSE_PUNCTUATION:
            return _PUNCTUATION
        if character.isupper():
            return _CAPITAL
        return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
            unicodedata.category(character)[0], _SYMBOL
        )

    return np.array([classify(chr(code)) for code in range(0x10000)], np.uint8)
