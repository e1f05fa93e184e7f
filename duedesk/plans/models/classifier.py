"""Shared utilities for the three binary classifiers: target encoding, training, persistence and evaluation.

*Cases* are rows with a boolean ``label`` and a boolean ``is_training``. The labels of held-out
(non-training) cases are used only for evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    floor,
    lit,
    log,
    reduce,
    sort_array,
    struct,
    try_divide,
)

from duedesk.operators.joins import join_summary
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

# Smoothing pseudo-count for target encoding, which shrinks small groups towards the base rate.
PRIOR_CASES = 5


@dataclass(frozen=True)
class Quantisation:
    """Binning precision for training and evaluation. All cases are used, without sampling.

    Attributes:
        feature_decimals: the decimal places to which features are rounded for fitting; scoring uses them unrounded.
        roc_bins: the number of equal-width probability bins used to compute ROC AUC.
    """

    feature_decimals: int = 1
    roc_bins: int = 10_000


def compute_base_rate(cases: DataFrame) -> float:
    """Return the positive rate of the training cases, Laplace-smoothed to lie strictly between 0 and 1."""
    positives, total = (
        cases.filter("is_training").agg(count_if("label"), count("*")).first()
    )
    return (positives + 1) / (total + 2)


def with_target_encoding(cases: DataFrame, group_cols: Mapping[str, str]) -> DataFrame:
    """Add the label's smoothed log odds per group, for each (output column, group column) in ``group_cols``.

    Uses only training cases and excludes the case itself (leave-one-out) to avoid target leakage.
    """
    base_rate = compute_base_rate(cases)
    encoded = cases
    for name, group_col in group_cols.items():
        counts = (
            cases.filter("is_training")
            .groupBy(group_col)
            .agg(
                count_if("label").alias("_true"),
                count_if(~col("label")).alias("_false"),
            )
        )
        positives = coalesce("_true", lit(0)) - (
            col("is_training") & col("label")
        ).cast("int")
        negatives = coalesce("_false", lit(0)) - (
            col("is_training") & ~col("label")
        ).cast("int")
        odds = (positives + PRIOR_CASES * base_rate) / (
            negatives + PRIOR_CASES * (1 - base_rate)
        )
        encoded = (
            join_summary(encoded, counts, group_col)
            .withColumn(name, log(odds))
            .drop("_true", "_false")
        )
    return encoded


def fit(
    cases: DataFrame, features: Mapping[str, Column], decimals: int
) -> LogisticRegressionModel:
    """Fit a logistic regression to the training cases.

    Cases are aggregated by label and rounded features in one pass. The optimiser then iterates
    over those weighted bins, whose number doesn't grow with the data.
    """
    rounded_features = (
        F.round(value.cast("double"), decimals).alias(name)
        for name, value in features.items()
    )
    observed = cases.filter("is_training").select("label", *rounded_features)
    # One all-zero case per class keeps the fit defined when a class is missing from the training data.
    pseudo_cases = cases.sparkSession.range(2, numPartitions=1).select(
        (col("id") == 1).alias("label"), *(lit(0.0).alias(name) for name in features)
    )
    bins = observed.unionByName(pseudo_cases).groupBy("label", *features).count()
    weighted = materialise(bins.sortWithinPartitions("label", *features)).select(
        col("label").cast("double"),
        "count",
        array_to_vector(array(*features)).alias("features"),
    )
    return LogisticRegression(
        weightCol="count", regParam=1e-4, tol=1e-5, family="binomial"
    ).fit(weighted)


def score(
    cases: DataFrame, features: Mapping[str, Column], model_path: str
) -> DataFrame:
    """Add the positive-class ``probability`` predicted by a saved model."""
    vector = array_to_vector(
        array(*(value.cast("double") for value in features.values()))
    )
    scored = LogisticRegressionModel.load(model_path).transform(
        cases.withColumn("features", vector)
    )
    return scored.select(
        *cases.columns, vector_to_array(col("probability"))[1].alias("probability")
    )


def evaluate_predictions(
    scored: DataFrame,
    label_col: str,
    prob_col: str,
    roc_bins: int = Quantisation.roc_bins,
) -> DataFrame:
    """Return one row with the case count, positive rate, mean probability, Brier score and ROC AUC."""
    error = col(prob_col) - col(label_col).cast("int")
    bins = scored.groupBy(floor(col(prob_col) * roc_bins).alias("bin")).agg(
        count_if(label_col).cast("double").alias("true"),
        count_if(~col(label_col)).cast("double").alias("false"),
        F.sum(prob_col).alias("expected"),
        F.sum(error * error).alias("squared_error"),
    )

    def add_bin(acc: Column, next_bin: Column) -> Column:
        """Accumulate concordant pairs: positives outrank negatives in lower bins, and ties count as half."""
        concordant = acc["outranked"] + next_bin["true"] * (
            acc["below"] + next_bin["false"] / 2
        )
        return struct(
            concordant.alias("outranked"),
            (acc["below"] + next_bin["false"]).alias("below"),
        )

    initial = struct(lit(0.0).alias("outranked"), lit(0.0).alias("below"))
    ranked_pairs = reduce(
        sort_array(collect_list(struct("bin", "true", "false"))), initial, add_bin
    )
    num_cases = F.sum("true") + F.sum("false")
    return bins.agg(
        coalesce(num_cases, lit(0)).cast("bigint").alias("cases"),
        (F.sum("true") / num_cases).alias("true_share"),
        (F.sum("expected") / num_cases).alias("mean_probability"),
        (F.sum("squared_error") / num_cases).alias("brier_score"),
        try_divide(ranked_pairs["outranked"], F.sum("true") * F.sum("false")).alias(
            "area_under_roc"
        ),
    )


def publish_predictions(
    store: Store,
    name: str,
    cases: DataFrame,
    features: Mapping[str, Column],
    output_cols: tuple[str, str, str],
    resolution: Quantisation,
) -> DataFrame:
    """Fit and save a model, and score the held-out cases with the reloaded copy.

    ``output_cols`` names the key, label and probability columns of the result, which is published as
    ``name``. ``<name>_quality`` holds the evaluation metrics and the model path.
    """
    key_col, label_col, prob_col = output_cols
    model_path = f"{store.store_dir}/models/{name}/{uuid4().hex}"
    fit(cases, features, resolution.feature_decimals).save(model_path)
    scored = score(cases.filter(~col("is_training")), features, model_path)
    store.replace(
        name, scored.select(key_col, "label", "probability").toDF(*output_cols)
    )
    store.publish()
    metrics = evaluate_predictions(
        store.read(name), label_col, prob_col, resolution.roc_bins
    )
    store.replace(f"{name}_quality", metrics.withColumn("model_path", lit(model_path)))
    store.publish()
    return store.read(name)
