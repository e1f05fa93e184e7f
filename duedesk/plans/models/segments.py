"""Member segmentation using k-means on loan frequency, lateness and recency."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    count,
    datediff,
    exp,
    lit,
    log,
    stddev_pop,
    struct,
)

from duedesk.functions.fines import days_late
from duedesk.policy import DEFAULT_POLICY, Policy
from duedesk.schemas import LOANS
from duedesk.sources.scratch import materialise
from duedesk.sources.store import Store

SEGMENT_CENTROIDS = "member_segment_centres"

# A standard deviation up to this value is floating-point noise, so the feature is treated as constant.
_MIN_DEVIATION = 1e-9


def compute_borrowing_features(loans: DataFrame, today: date) -> DataFrame:
    """Return (member_id, loan_count, late_share, days_since_last) for each member with a loan."""
    return loans.groupBy("member_id").agg(
        count("*").alias("loan_count"),
        (count(days_late(today)) / count("*")).alias("late_share"),
        datediff(lit(today), F.max("loan_date")).alias("days_since_last"),
    )


def _standardise_features(features: DataFrame) -> list[Column] | None:
    """Return the three features scaled to zero mean and unit variance, or None if all are constant."""
    feature_cols = [log("loan_count"), F.col("late_share"), F.col("days_since_last")]
    means, stddevs = features.agg(
        array(*map(avg, feature_cols)), array(*map(stddev_pop, feature_cols))
    ).first()
    if all((stddev or 0) <= _MIN_DEVIATION for stddev in stddevs):
        return None
    return [
        (feature - mean) / stddev if stddev > _MIN_DEVIATION else lit(0.0)
        for feature, mean, stddev in zip(feature_cols, means, stddevs)
    ]


def with_segments(features: DataFrame, segments: int, grid_steps: int) -> DataFrame:
    """Add each member's ``segment``, numbered from 0 in ascending order of loan count.

    K-means is fitted on the non-empty cells of a fine grid, weighted by member count, so its cost
    doesn't grow with the number of members. Each member is then assigned to the nearest centroid.
    """
    scaled_cols = _standardise_features(features)
    if scaled_cols is None:
        return features.withColumn("segment", lit(0))
    cell = array(*(F.round(col * grid_steps) / grid_steps for col in scaled_cols))
    cells = materialise(
        features.groupBy(cell.alias("cell")).count().sortWithinPartitions("cell")
    )
    kmeans = KMeans(
        k=min(segments, cells.count()), weightCol="count", maxIter=100, tol=5e-3, seed=1
    )
    model = kmeans.fit(
        cells.select(array_to_vector(F.col("cell")).alias("features"), "count")
    )

    distances = [
        struct(
            sum(F.pow(col - value, 2) for col, value in zip(scaled_cols, centroid)),
            lit(index).alias("segment"),
        )
        for index, centroid in enumerate(
            sorted(centroid.tolist() for centroid in model.clusterCenters())
        )
    ]
    return features.withColumn("segment", array_min(array(*distances))["segment"])


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in the original feature units."""
    return segmented.groupBy("segment").agg(
        count("*").alias("members"),
        exp(avg(log("loan_count"))).alias("loan_count"),
        avg("late_share").alias("late_share"),
        avg("days_since_last").alias("days_since_last"),
    )


def member_segments(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    segments: int = 5,
    policy: Policy = DEFAULT_POLICY,
    grid_steps: int = 20,
) -> DataFrame:
    """Cluster borrowers into segments by loan frequency, recency and lateness.

    Centroids are fitted on a grid with ``grid_steps`` steps per standard deviation. They are published,
    with each segment's size, as ``member_segment_centres``.
    """
    store = Store(spark, data_dir, store_dir)
    segmented = with_segments(
        materialise(compute_borrowing_features(store.read(LOANS), policy.today)),
        segments,
        grid_steps,
    )
    store.replace(SEGMENT_CENTROIDS, compute_segment_centroids(segmented))
    store.publish()
    return segmented
