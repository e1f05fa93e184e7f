"""A toxicity classifier trained with positive-unlabelled (PU) learning.

Reports confirm that some documents are toxic, but provide no negative labels. Given the fraction of
toxic documents (the class prior), the negative-class risk can still be estimated: it is the risk of
classifying all unlabelled text as non-toxic, minus the contribution of toxic text. A flexible model
can push that estimate below zero by overfitting, so it is clamped at zero. This is the
non-negative risk estimator of Kiryo, Niu, du Plessis and Sugiyama (2017).
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from math import fsum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    broadcast,
    col,
    count_if,
    explode,
    greatest,
    lit,
    log,
)

from duedesk.llm.arrays import as_strings, logistic
from duedesk.llm.frames import bounded_sample, expand_struct
from duedesk.llm.tasks import apply_per_chunk, utf8_bytes
from duedesk.sources.scratch import materialise

_WORD_PATTERN = re.compile(r"\w+")
_STEM_LENGTH = 5
_SHORT_TEXT_TERMS = 300
# Two blocks, including stems, have about as many terms as a short text.
_WORDS_PER_BLOCK = 100


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training on at most ``max_confirmed`` toxic and ``max_unlabelled`` unlabelled documents.

    Feature selection keeps up to ``max_terms`` terms: those most over-represented in toxic documents,
    with a log-likelihood ratio of at least ``min_evidence``. ``penalty`` is the L2 regularisation strength.
    """

    max_confirmed: int = 10_000
    max_unlabelled: int = 30_000
    max_terms: int = 1_000
    min_evidence: float = 3.0
    penalty: float = 0.02
    steps: int = 300
    step_size: float = 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log-odds are the bias plus the length-normalised weights of a passage's distinct terms.

    A text gets the maximum score over its passages, including the full text, so benign padding can't hide toxicity.
    Terms are words and their stems; the stems generalise to word forms unseen in training.
    """

    weights: dict[str, float]
    bias: float

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        evidence = [
            max(map(self._evidence, _iter_passage_terms(text)))
            for text in as_strings(texts)
        ]
        return [logistic(self.bias + np.array(evidence))]

    def _evidence(self, terms: set[str]) -> float:
        return _length_normalisation(len(terms)) * fsum(
            map(self.weights.get, self.weights.keys() & terms)
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the toxicity of each row's full ``text`` from 0 to 1.

    A null or empty text scores the same as one with no known terms. Rows are scored independently, so
    duplicate rows and nulls in other columns pass through, and an empty input stays empty.
    """
    return expand_struct(
        docs,
        apply_per_chunk(docs.sparkSession, model, "score double", utf8_bytes("text")),
    )


def fit_toxicity(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model from (doc_id, text) rows, the doc_ids ``confirmed`` as toxic, and the toxic class ``prior``.

    All of ``docs``, including confirmed documents, are treated as unlabelled. Rows with a null doc_id
    are ignored, and the rest are deduplicated by doc_id. If ``docs`` has no confirmed document, the
    model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must lie strictly between 0 and 1")
    examples = materialise(_sample_training_examples(docs, confirmed, config))
    n_toxic, n_unlabelled = examples.agg(
        count_if("toxic"), count_if("unlabelled")
    ).first()
    terms = (
        _select_discriminative_terms(examples, n_toxic, n_unlabelled, config)
        if n_toxic and n_unlabelled
        else []
    )
    if not terms:
        return ToxicityModel({}, float(np.log(prior / (1 - prior))))

    # The driver collects at most max_confirmed + max_unlabelled rows, each with at most max_terms terms.
    selected_terms = F.filter("terms", lambda term: term.isin(terms)).alias("terms")
    sample = examples.select(
        "doc_id",
        "toxic",
        "unlabelled",
        F.size("terms").alias("n_terms"),
        selected_terms,
    )
    return _minimise_risk(sample.toArrow().sort_by("doc_id"), terms, prior, config)


def risk_gradients(
    log_odds: np.ndarray, is_toxic: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative sigmoid-loss risk with respect to each example's log-odds."""
    scores = logistic(log_odds)
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    # A negative-class risk below zero indicates overfitting, so switch to gradient ascent on that term.
    weights = (
        negative_weights - positive_weights
        if negative_weights @ scores >= 0
        else -negative_weights
    )
    return weights * scores * (1 - scores)


def _words(text: str) -> list[str]:
    return _WORD_PATTERN.findall(text.casefold())


def _extract_terms(words: Iterable[str]) -> set[str]:
    words = set(words)
    return words | {
        f"{word[:_STEM_LENGTH]}-" for word in words if len(word) > _STEM_LENGTH
    }


def _iter_passage_terms(text: str) -> Iterator[set[str]]:
    """Yield the terms of sliding windows of 2, 4, 8... blocks with 50% overlap, up to the full text."""
    words = _words(text)
    blocks = [
        _extract_terms(words[i : i + _WORDS_PER_BLOCK])
        for i in range(0, len(words), _WORDS_PER_BLOCK)
    ]
    while len(blocks) > 2:
        passages = [left | right for left, right in pairwise(blocks)]
        yield from passages
        blocks = passages[::2] + (blocks[-1:] if len(blocks) % 2 else [])
    yield set().union(*blocks)


def _length_normalisation(n_terms: int | np.ndarray) -> float | np.ndarray:
    """Return a factor that down-weights long texts, which contain more discriminative terms by chance."""
    return (1 + n_terms / _SHORT_TEXT_TERMS) ** -0.5


def _term_lists(texts: pa.Array) -> list[list[list[str]]]:
    return [[list(_extract_terms(_words(text))) for text in as_strings(texts)]]


def _sample_training_examples(
    docs: DataFrame, confirmed: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return (doc_id, toxic, unlabelled, terms) for the toxic and unlabelled samples, which may overlap."""

    def sample_ids(df: DataFrame, size: int, is_toxic: bool) -> DataFrame:
        return bounded_sample(df.select("doc_id").dropna(), "doc_id", size).withColumn(
            "toxic", lit(is_toxic)
        )

    sampled = sample_ids(confirmed, config.max_confirmed, True).union(
        sample_ids(docs, config.max_unlabelled, False)
    )
    labels = sampled.groupBy("doc_id").agg(
        bool_or("toxic").alias("toxic"), (~bool_and("toxic")).alias("unlabelled")
    )
    texts = (
        docs.select("doc_id", "text")
        .join(broadcast(labels), "doc_id")
        .dropDuplicates(["doc_id"])
    )
    terms = apply_per_chunk(
        docs.sparkSession, _term_lists, "terms array<string>", utf8_bytes("text")
    )
    return expand_struct(texts, terms).drop("text")


def _select_discriminative_terms(
    examples: DataFrame, n_toxic: int, n_unlabelled: int, config: TrainingConfig
) -> list[str]:
    doc_terms = examples.select("toxic", "unlabelled", explode("terms").alias("term"))
    counts = doc_terms.groupBy("term").agg(
        count_if("toxic").alias("seen"), count_if("unlabelled").alias("usual")
    )
    toxic_freq = col("seen")
    base_freq = col("usual") + 1
    rate = (toxic_freq + base_freq) / (n_toxic + n_unlabelled)
    llr = toxic_freq * log(toxic_freq / (n_toxic * rate)) + base_freq * log(
        base_freq / (n_unlabelled * rate)
    )
    candidates = counts.filter(
        (toxic_freq > greatest(n_toxic * rate, lit(1))) & (llr >= config.min_evidence)
    )
    return [
        row.term
        for row in candidates.orderBy(llr.desc(), "term")
        .limit(config.max_terms)
        .collect()
    ]


def _minimise_risk(
    sample: pa.Table, terms: list[str], prior: float, config: TrainingConfig
) -> ToxicityModel:
    """Run full-batch Adam on (toxic, unlabelled, n_terms, terms), with linear learning rate decay."""
    is_toxic = sample["toxic"].to_numpy()
    is_unlabelled = sample["unlabelled"].to_numpy()
    doc_terms = sample["terms"].combine_chunks()
    rows = doc_terms.value_parent_indices().to_numpy()
    cols = pc.index_in(doc_terms.flatten(), pa.array(terms)).to_numpy()
    length_norm = _length_normalisation(sample["n_terms"].to_numpy())

    parameters = np.append(np.zeros(len(terms)), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, config.steps + 1):
        log_odds = parameters[-1] + length_norm * np.bincount(
            rows, weights[cols], len(is_toxic)
        )
        # Scale the risk by the number of confirmed examples, so regularisation weakens as that number grows.
        log_odds_grads = (
            risk_gradients(log_odds, is_toxic, is_unlabelled, prior)
            * is_toxic.sum()
            / prior
        )
        weight_grads = (
            np.bincount(cols, (log_odds_grads * length_norm)[rows], len(terms))
            + config.penalty * weights
        )
        gradient = np.append(weight_grads, log_odds_grads.sum())
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters -= config.step_size * (1 - (step - 1) / config.steps) * direction
        # Clip weights at zero; otherwise toxic text could evade detection by adding negative-weight terms.
        np.maximum(weights, 0, out=weights)
    term_weights = {
        term: weight for term, weight in zip(terms, weights.tolist()) if weight
    }
    return ToxicityModel(term_weights, float(parameters[-1]))
